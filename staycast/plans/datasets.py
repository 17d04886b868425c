"""Feature job: clean an export, apply a stratified split, and fit features on train rows only."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.model.datasets import Datasets
from staycast.operators.cleaning import LABEL_COL, clean, is_usable
from staycast.operators.features import FeatureState
from staycast.operators.splits import SEED, assign_holdout_splits, with_random_keys
from staycast.session import run_concurrently
from staycast.sources.folders import Folder
from staycast.sources.inputs import Source, read_source
from staycast.sources.tables import VersionedTable
from staycast.spec import TableSpec
from staycast.subscribers import SUBSCRIBERS

log = logging.getLogger(__name__)


class PreparedDatasets(NamedTuple):
    """The written dataset, the fitted feature state and the number of quarantined rows.

    ``rows`` holds the keys, labels, split names and feature vectors.
    """

    rows: DataFrame
    features: FeatureState
    n_unusable: int


def quarantine_unusable_rows(unusable_df: DataFrame, table: VersionedTable) -> int:
    """Write rows with a missing label or a missing or non-finite feature, and return their count."""
    n_unusable = table.write(unusable_df).count()
    log.info("Set aside %d unusable rows in %s", n_unusable, table.folder.path)
    return n_unusable


def prepare_datasets(
    spark: SparkSession,
    source: Source,
    output: str,
    spec: TableSpec = SUBSCRIBERS,
    seed: int = SEED,
    test_share: float = 0.2,
    val_share: float = 0.2,
) -> PreparedDatasets:
    """Write ``datasets``, partitioned by split, along with ``feature_state`` and ``unusable_rows``.

    The export is read and cleaned once.
    """
    export_df = read_source(spark, source)
    folder = Folder(spark, output)
    usable_df, unusable_df = _split_usable_rows(export_df, spec, seed)
    datasets, n_unusable = run_concurrently(
        spark,
        lambda: Datasets.fit(
            assign_holdout_splits(usable_df, LABEL_COL, test_share, val_share), spec
        ),
        lambda: quarantine_unusable_rows(
            unusable_df, VersionedTable(folder / "unusable_rows")
        ),
    )
    encoded_df = datasets.features.with_vector(datasets.split.rows, "features")
    encoded_df = encoded_df.select(*spec.key, LABEL_COL, "split_name", "features")
    written_df, _ = run_concurrently(
        spark,
        lambda: VersionedTable(folder / "datasets").write(
            encoded_df, partition_by=["split_name"]
        ),
        lambda: datasets.features.save(folder / "feature_state"),
    )
    return PreparedDatasets(written_df, datasets.features, n_unusable)


def encode_rows(
    spark: SparkSession,
    source: Source,
    feature_state: FeatureState,
    output: str,
    spec: TableSpec = SUBSCRIBERS,
) -> DataFrame:
    """Encode raw rows with a saved feature state and write their keys and feature vectors.

    Incomplete rows get a null vector.
    """
    cleaned_df = clean(read_source(spark, source), spec, leave=spec.key)
    encoded_df = feature_state.with_vector(cleaned_df, "features").select(
        *spec.key, "features"
    )
    return VersionedTable(Folder(spark, output)).write(encoded_df)


def _split_usable_rows(
    export_df: DataFrame, spec: TableSpec, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return cleaned usable rows with random keys, and raw unusable rows, using a single write."""
    spec.check(export_df)
    cleaned_df = clean(export_df.withColumn("_raw", F.struct("*")), spec)
    cleaned_df = cleaned_df.withColumn("_raw", F.when(~is_usable(spec), F.col("_raw")))
    keyed_df = with_random_keys(cleaned_df, seed, ignored=["_raw"]).withColumn(
        "is_usable", F.isnull("_raw")
    )
    staging_table = VersionedTable(Folder.scratch(export_df.sparkSession, "cleaned"))
    staged_df = staging_table.write(keyed_df, partition_by=["is_usable"])
    unusable_df = staged_df.filter("NOT is_usable").select("_raw.*")
    return staged_df.filter("is_usable").drop("_raw", "is_usable"), unusable_df
