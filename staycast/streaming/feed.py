"""Helpers for streaming the account change feed and starting checkpointed queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from staycast.operators.changes import UPDATE_SCHEMA
from staycast.sources.folders import Folder
from staycast.sources.tables import KeyedTable

# Late updates must not be dropped, so deduplication state can never be evicted. Keep it on disk
# in RocksDB rather than on the heap, unless the session overrides these settings.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    Attributes:
        every: Processing-time trigger interval, such as '1 minute'. By default the query processes
            the available files and stops, and the next run resumes from the checkpoint.
        bytes_per_batch: Maximum bytes per micro-batch, which limits the work lost on failure.
        files_per_batch: Maximum files per micro-batch. Overrides ``bytes_per_batch``.
    """

    every: str | None = None
    bytes_per_batch: int = 64 * 2**30
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with the configured micro-batch size limit."""
        if self.files_per_batch:
            return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        return spark.readStream.option("maxBytesPerTrigger", self.bytes_per_batch)

    def start(self, writer: DataStreamWriter, output: Folder) -> StreamingQuery:
        """Start a query that stores its offsets and state in ``checkpoint`` under ``output``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _apply_state_store_defaults(output.spark):
            return writer.trigger(**trigger).start(
                checkpointLocation=(output / "checkpoint").path
            )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    defaults = dict(STATE_STORE_CONF)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition gets its own RocksDB instance; 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_updates(spark: SparkSession, path: str, trigger: TriggerConfig) -> DataFrame:
    """Stream updates from a single Parquet file or, recursively, from a directory."""
    parent, sep, name = Folder(spark, path).require().path.rstrip("/").rpartition("/")
    reader = (
        trigger.reader(spark).schema(UPDATE_SCHEMA).option("recursiveFileLookup", True)
    )
    # The file source rejects a plain file path but accepts a glob that matches it.
    return reader.parquet(f"{parent}{sep}{{{name}}}")


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by ``update_id``, however far apart the duplicates arrive.

    Streaming deduplication shuffles all copies of an update to one task. Each Arrow record batch
    is deduplicated first, to limit skew when a producer keeps resending the same update.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["update_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return updates.mapInArrow(deduplicate_batches, updates.schema).dropDuplicates(
        ["update_id"]
    )


def format_batch_tag(batch_id: int) -> str:
    """Return the tag for table versions written by a micro-batch."""
    return f"batch{batch_id}"


def build_upsert_writer(
    aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Build a writer that upserts the changed rows of a streaming aggregation into a table.

    The rows hold totals, not increments, so replaying a batch after a restart is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, format_batch_tag(batch_id))

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
