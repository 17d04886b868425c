"""Run manifests that prevent a restarted job from resuming a different run's state."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from staycast.functions.columns import digest
from staycast.sources.folders import Folder
from staycast.sources.inputs import Source

MANIFEST_FILE = "run.json"


def ensure_run_manifest(folder: Folder, source: Source, **manifest) -> None:
    """Write the run manifest to ``folder``, or on restart verify that the stored one matches."""
    manifest["input"] = compute_input_digest(folder.spark, source)
    expected_json = json.dumps(manifest, indent=2, sort_keys=True)
    if not (folder / MANIFEST_FILE).exists():
        folder.write_bytes(MANIFEST_FILE, expected_json.encode())
    elif (stored_json := folder.read_bytes(MANIFEST_FILE).decode()) != expected_json:
        raise ValueError(
            f"{folder.path} holds another run, so choose a new output folder. "
            f"It has {stored_json} where this run has {expected_json}"
        )


def compute_input_digest(spark: SparkSession, source: Source) -> str:
    """Hash a DataFrame's rows, or the names, sizes and modification times of a path's files."""
    if isinstance(source, str):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        source = reader.load(Folder(spark, source).require().path).drop("content")
    return source.agg(digest(source.columns)).first()[0]
