"""Folder operations on Hadoop-compatible file systems, and the session's shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object store folder. ``folder / name`` returns a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def require(self) -> Folder:
        """Return this folder, raising FileNotFoundError if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"Input not found: {self.path}")
        return self

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        fs, path = (self / pattern)._resolve()
        depth = pattern.count("/") + 1
        matched_paths = [
            status.getPath().toString() for status in fs.globStatus(path) or []
        ]
        return sorted("/".join(match.split("/")[-depth:]) for match in matched_paths)

    def matches(self, pattern: str) -> bool:
        """Return whether any path in this folder matches a glob pattern."""
        fs, path = (self / pattern)._resolve()
        return bool(fs.globStatus(path))

    def read_bytes(self, name: str) -> bytes:
        """Read a small file into memory."""
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file to a temporary path and rename it, so partial writes stay hidden."""
        fs, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, (self / name)._resolve()[1]):
            raise OSError(f"Could not write {name} in {self.path}")

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Folder:
        """Create an empty folder accessible to all executors. It is deleted when Spark exits."""
        folder = (
            cls(spark, _get_scratch_root(spark))
            / f"staycast-{purpose}-{uuid.uuid4().hex}"
        )
        fs, path = folder._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return folder

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, purpose: str) -> Iterator[Folder]:
        """Yield a new scratch folder and delete it when the context exits."""
        folder = cls.scratch(spark, purpose)
        try:
            yield folder
        finally:
            fs, path = folder._resolve()
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SCRATCH_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {SCRATCH_DIR_CONF_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
