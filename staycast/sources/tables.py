"""Parquet tables: inputs, intermediate results and versioned job outputs."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.functions.columns import row_hash
from staycast.sources.folders import Folder

CHANGES_PER_SNAPSHOT = 16
KEY_FILE = "key.json"
LAYOUT_FILE = "layout.json"
REMOVED = "_removed"
PART = "key_part"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.parquet(get_table_path(data_dir, name))


def stage(
    rows: DataFrame, staging_dir: Folder | None = None, **options: str
) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage so it survives executor loss.

    The files last as long as ``staging_dir``, or as long as the session if it is not given.
    """
    spark = rows.sparkSession
    path = (
        (staging_dir or Folder.scratch(spark, "stage")) / f"rows-{uuid.uuid4().hex}"
    ).path
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_and_count(
    rows: DataFrame, staging_dir: Folder | None = None
) -> tuple[DataFrame, int]:
    """Stage a DataFrame and count its rows. The count reads only the Parquet footers.

    Using ``observe`` on the write would save that job, but in Spark 4.1 a session that has used
    ``observe`` can no longer apply MLlib's logistic regression.
    """
    staged_df = stage(rows, staging_dir)
    return staged_df, staged_df.count()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few tuples, such as fitted state or metrics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


class TableVersion(NamedTuple):
    """One write to a table: a ``full`` snapshot, or the ``changes`` since the previous version."""

    number: int
    kind: str
    tag: str

    @property
    def name(self) -> str:
        """The directory name of this version."""
        return f"v{self.number:06d}-{self.kind}" + (f"-{self.tag}" if self.tag else "")

    @classmethod
    def parse_all(cls, paths: Iterable[str]) -> list[TableVersion]:
        """Parse versions from the leading directory of each path, and return them oldest first."""
        matches = (re.match(r"v(\d+)-(full|changes)-?([^/]*)", path) for path in paths)
        return sorted(
            cls(int(match[1]), match[2], match[3]) for match in matches if match
        )


class VersionedTable:
    """An output table that stores each write in a new, numbered Parquet directory.

    Readers see the latest version with a ``_SUCCESS`` marker. A rerun therefore replaces the data
    atomically, an interrupted job leaves the previous version readable, and nothing is ever
    deleted. Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder, schema: StructType | None = None):
        self.folder = folder
        self.schema = schema
        self._finished: list[TableVersion] = []

    def versions(self) -> list[TableVersion]:
        """List committed versions, oldest first. Once cached, only newer ones are looked up."""
        if not self._finished:
            self._finished = TableVersion.parse_all(self.folder.find("v*/_SUCCESS"))
        else:
            newer = self._begun_later()
            self._finished += [
                v for v in newer if (self.folder / v.name / "_SUCCESS").exists()
            ]
        return list(self._finished)

    def expired(self, keep: int = 1) -> list[str]:
        """Return the paths of versions older than the last ``keep`` snapshots."""
        versions = self.versions()
        retained = [i for i, version in enumerate(versions) if version.kind == "full"][
            -keep:
        ]
        return [
            (self.folder / version.name).path
            for version in versions[: min(retained, default=0)]
        ]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def has(self, tag: str) -> bool:
        """Return whether a version with this tag is committed, so a restarted job can skip it."""
        return any(version.tag == tag for version in self.versions())

    def write(
        self, rows: DataFrame, tag: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new snapshot and return a DataFrame that reads it back."""
        return self._scan([self._commit(rows, "full", tag, partition_by)]).select(
            *rows.columns
        )

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._scan(self._current())

    def _current(self) -> list[TableVersion]:
        """Return the latest snapshot and the incremental versions after it."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No finished table at {self.folder.path}")
        start = max(i for i, version in enumerate(versions) if version.kind == "full")
        return versions[start:]

    def _begun_later(self) -> list[TableVersion]:
        """List versions after the last cached one, committed or not. Numbering has no gaps."""
        started = []
        number = self._finished[-1].number if self._finished else 0
        while found := TableVersion.parse_all(self.folder.find(f"v{number + 1:06d}-*")):
            started, number = started + found, number + 1
        return started

    def _commit(
        self, rows: DataFrame, kind: str, tag: str, partition_by: Sequence[str] = ()
    ) -> TableVersion:
        started = self.versions() + self._begun_later()
        version = TableVersion(started[-1].number + 1 if started else 1, kind, tag)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            (self.folder / version.name).path, partitionBy=list(partition_by)
        )
        self.schema = rows.schema
        return version

    def _scan(self, versions: Sequence[TableVersion]) -> DataFrame:
        reader = self.folder.spark.read
        reader = reader.schema(self.schema) if self.schema else reader
        return reader.parquet(
            *[(self.folder / version.name).path for version in versions]
        )


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key.

    An upsert writes only the changed rows. After ``CHANGES_PER_SNAPSHOT`` upserts the table is
    compacted into a snapshot, which bounds what a reader has to merge. If the ``REMOVED`` column
    is present, rows where it is true are kept as tombstones and hidden from readers.

    A new table can be hash-partitioned by key into ``parts`` partitions, so that key lookups read
    only the matching ones. The partition count cannot be changed later.
    """

    def __init__(self, folder: Folder, key: Sequence[str], parts: int = 1):
        super().__init__(folder)
        self.key, self.parts = list(key), parts
        if (folder / LAYOUT_FILE).exists():
            layout = json.loads(folder.read_bytes(LAYOUT_FILE))
            self.parts = layout["parts"]
            self.schema = StructType.fromJson(layout["schema"])
        elif (folder / KEY_FILE).exists():
            self.parts = 1

    def upsert(self, changes: DataFrame, tag: str = "") -> None:
        """Insert rows, replacing existing rows with the same key. Key matching is null-safe."""
        self._commit(changes, "changes" if self.exists() else "full", tag)
        if len(self._current()) > CHANGES_PER_SNAPSHOT:
            self._commit(self._merged(), "full", tag)

    def read(self) -> DataFrame:
        """Read the latest row for each key, excluding tombstones."""
        df = self._merged()
        return df.where(~F.col(REMOVED)).drop(REMOVED) if REMOVED in df.columns else df

    def read_keys(self, wanted: DataFrame) -> DataFrame:
        """Read the latest row for each key in ``wanted``, including tombstones.

        ``wanted`` should be materialized. If Spark can broadcast it, only matches are shuffled.
        """
        partition_ids = None
        if self.parts > 1:
            partition_ids = [
                part for (part,) in wanted.select(self._part()).distinct().collect()
            ]
        df = self._with_versions(self._current(), partition_ids)
        return self._newest(df.join(wanted, self._same_key(df, wanted), "left_semi"))

    def read_unmerged(self) -> DataFrame:
        """Scan the table without a merge or shuffle. The result may include superseded rows."""
        return self._scan(self._current())

    def _commit(
        self, rows: DataFrame, kind: str, tag: str, partition_by: Sequence[str] = ()
    ) -> TableVersion:
        schema = rows.schema
        if self.parts > 1:
            if not (self.folder / LAYOUT_FILE).exists():
                layout = {"parts": self.parts, "schema": schema.jsonValue()}
                self.folder.write_bytes(LAYOUT_FILE, json.dumps(layout).encode())
            rows = rows.withColumn(PART, self._part()).hint("rebalance", PART)
            partition_by = [PART]
        if not (self.folder / KEY_FILE).exists():
            self.folder.write_bytes(KEY_FILE, json.dumps(self.key).encode())
        version = super()._commit(rows, kind, tag, partition_by)
        self.schema = schema
        return version

    def _scan(self, versions: Sequence[TableVersion]) -> DataFrame:
        if self.parts == 1:
            return super()._scan(versions)
        paths = [(self.folder / version.name).path for version in versions]
        return self.folder.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _part(self) -> Column:
        return F.pmod(row_hash(self.key, 0), F.lit(self.parts))

    def _merged(self) -> DataFrame:
        snapshot, *changes = self._current()
        if not changes:
            return self._scan([snapshot])
        base_df = self._scan([snapshot])
        changes_df = self._scan(changes)
        unchanged_df = base_df.join(
            changes_df, self._same_key(base_df, changes_df), "left_anti"
        )
        return unchanged_df.unionByName(self._newest(self._with_versions(changes)))

    def _with_versions(
        self, versions: Sequence[TableVersion], parts: Sequence[int] | None = None
    ) -> DataFrame:
        """Scan with a ``_version`` column. The path filter prunes files before any are opened."""
        path = F.col("_metadata.file_path")
        df = self._scan(versions)
        if parts is not None:
            df = df.where(path.rlike(f"/{PART}=({'|'.join(map(str, parts))})/[^/]*$"))
        subpath = F.substring_index(path, "/", -3 if self.parts > 1 else -2)
        return df.withColumn(
            "_version", F.regexp_extract(subpath, "^v([0-9]+)", 1).cast("bigint")
        )

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        ranked_df = versioned_df.withColumn("_place", F.row_number().over(window))
        return ranked_df.where("_place = 1").drop("_version", "_place")

    def _same_key(self, left: DataFrame, right: DataFrame) -> list[Column]:
        return [left[name].eqNullSafe(right[name]) for name in self.key]


def open_table(folder: Folder) -> VersionedTable:
    """Open a folder as a ``KeyedTable`` if it has a key file, otherwise as a ``VersionedTable``."""
    if (folder / KEY_FILE).exists():
        return KeyedTable(folder, json.loads(folder.read_bytes(KEY_FILE)))
    return VersionedTable(folder)
