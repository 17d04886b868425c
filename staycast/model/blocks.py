"""Labelled rows, encoded once and cached as packed blocks for iterative training."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from staycast.model.network import Inputs
from staycast.operators.cleaning import LABEL_COL
from staycast.operators.features import BINARY, NUMERIC, FeatureState
from staycast.operators.splits import DRAW
from staycast.session import get_parallelism

# A block must fit in task memory but have enough rows to train on between model averaging rounds.
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 2_000, 250_000
BLOCKS_AT_ONCE = 8
MAX_BLOCKS_PER_TASK = 8
# Number of blocks a task holds in memory at a time.
BLOCKS_TOGETHER = 4
# Maximum bytes of partial sums aggregated by a single task or by the driver.
MAX_SUM_BYTES = 32 * 2**20
# Up to this many partial sums don't justify a shuffle. More are reduced on the executors first.
MAX_SUMS_COLLECTED = 8

_PACKED = "block int, dense binary, hot binary, labels binary"
_VECTOR = StructType().add("vector", BinaryType())


class Block(NamedTuple):
    """A random subset of the rows, deserialized for use within a task."""

    number: int
    inputs: Inputs
    labels: np.ndarray


def block_count(n_rows: int, wanted: int = 0) -> int:
    """Return the number of blocks, ignoring cluster size so that results are reproducible."""
    if wanted:
        return max(wanted, math.ceil(n_rows / MAX_BLOCK_ROWS))
    if n_rows < BLOCKS_AT_ONCE * MIN_BLOCK_ROWS:
        return max(n_rows // MIN_BLOCK_ROWS, 1)
    return BLOCKS_AT_ONCE * math.ceil(n_rows / (BLOCKS_AT_ONCE * MAX_BLOCK_ROWS))


def task_count(n_rows: int, n_blocks: int, cores: int, n_partitions: int) -> int:
    """Return the number of tasks to distribute the blocks across.

    With more than one full block per core, each task processes a group of blocks together and the
    task count is a multiple of the core count.
    """
    if n_rows > cores * MAX_BLOCK_ROWS:
        return cores * math.ceil(n_blocks / (cores * BLOCKS_TOGETHER))
    return max(min(n_blocks, n_partitions), math.ceil(n_blocks / MAX_BLOCKS_PER_TASK))


class Blocks:
    """Usable rows partitioned into blocks of bounded size and cached until the context exits.

    The random key ``DRAW`` determines each row's block and position, so Spark recomputes identical
    blocks after an executor is lost. Rows are shuffled in batches as arrays, and each block is
    passed to Python as three buffers. Slot indices use the smallest dtype that fits the width.
    """

    def __init__(
        self, df: DataFrame, features: FeatureState, n_rows: int, wanted: int = 0
    ):
        self.spark = df.sparkSession
        self.width = features.width
        self.n_rows = n_rows
        self.n_dense = len(features.features(NUMERIC, BINARY))
        self.n_blocks = block_count(n_rows, wanted)
        cores = self.spark.sparkContext.defaultParallelism
        self._n_tasks = task_count(
            n_rows, self.n_blocks, cores, get_parallelism(self.spark)
        )
        encoded_df = features.encode(df, "_encoded").select(
            F.pmod(DRAW, F.lit(self.n_blocks)).cast("int").alias("block"),
            DRAW,
            "_encoded.dense",
            "_encoded.hot",
            F.col(LABEL_COL).cast("tinyint").alias(LABEL_COL),
        )
        self._slot_type = np.min_scalar_type(-self.width - 1)
        schema = _fragment_schema(self._slot_type)
        self._packed = (
            encoded_df.mapInArrow(
                partial(_split_into_fragments, schema), from_arrow_schema(schema)
            )
            .repartitionById(self._n_tasks, "block")
            .groupBy("block")
            .applyInArrow(_pack, _PACKED)
            .persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_) -> None:
        self._packed.unpersist()

    def add_up(self, func: Callable[[Block], np.ndarray], length: int) -> np.ndarray:
        """Sum each block's float64 vector from ``func``, per task and then by tree aggregation.

        Partial sums are added in task order to keep floating-point rounding deterministic.
        """
        return self.add_up_together(lambda blocks: map(func, blocks), length)

    def add_up_together(
        self, func: Callable[[list[Block]], Iterable[np.ndarray]], length: int
    ) -> np.ndarray:
        """Like ``add_up``, but ``func`` takes a list of blocks and returns one vector per block."""
        slot_dtype = self._slot_type

        def sum_partition(batches):
            blocks = _unpack(batches, slot_dtype)
            groups = iter(lambda: list(islice(blocks, BLOCKS_TOGETHER)), [])
            return _sum_vectors(chain.from_iterable(map(func, groups)))

        sums_df, n_sums = self._packed.mapInArrow(sum_partition, _VECTOR), self._n_tasks
        fan_in = max(MAX_SUM_BYTES // (8 * length), 2)
        while n_sums > min(fan_in, MAX_SUMS_COLLECTED):
            n_sums = math.ceil(n_sums / fan_in)
            shuffled_df = sums_df.withColumn(
                "task", F.spark_partition_id()
            ).repartitionById(n_sums, "task")
            sums_df = shuffled_df.sortWithinPartitions("task").mapInArrow(
                _merge_partial_sums, _VECTOR
            )
        return sum(
            (np.frombuffer(row.vector) for row in sums_df.collect()), np.zeros(length)
        )

    def to_rows(
        self,
        func: Callable[[Block], Iterable[pa.RecordBatch]],
        schema: pa.Schema,
        only_block: int | None = None,
    ) -> DataFrame:
        """Apply ``func`` to every block, or just ``only_block``, and return the resulting rows."""
        slot_dtype = self._slot_type

        def map_blocks(batches):
            for block in _unpack(batches, slot_dtype):
                yield from func(block)

        packed_df = (
            self._packed
            if only_block is None
            else self._packed.where(f"block = {only_block}")
        )
        return packed_df.mapInArrow(map_blocks, from_arrow_schema(schema))


def to_inputs(dense: pa.Array, hot: pa.Array) -> Inputs:
    """Convert two Arrow list arrays of encoded features to ``Inputs``.

    Nulls become 0, and values that overflow float32 are clipped to its finite range.
    """
    values, slots = (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
        for list_array in (dense, hot)
    )
    return Inputs(np.nan_to_num(values), slots)


def _fragment_schema(slot_dtype: np.dtype) -> pa.Schema:
    """Return the schema of a fragment: rows of one block, each column flattened into one list."""
    dtypes = {
        "draws": np.int64,
        "dense": np.float32,
        "hot": slot_dtype,
        "labels": np.int8,
    }
    list_types = {
        name: pa.list_(pa.from_numpy_dtype(dtype)) for name, dtype in dtypes.items()
    }
    return pa.schema({"block": pa.int32()} | list_types)


def _split_into_fragments(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each batch of encoded rows into one fragment per block present in the batch."""
    for batch in filter(len, batches):
        block_ids, inputs = batch["block"].to_numpy(), to_inputs(
            batch["dense"], batch["hot"]
        )
        order = np.argsort(block_ids)
        unique_ids, counts = np.unique(block_ids, return_counts=True)
        offsets = np.append(0, counts.cumsum())
        list_arrays = [
            pa.ListArray.from_arrays(
                offsets * values[0].size, values.take(order, axis=0).ravel()
            )
            for values in (
                batch[DRAW].to_numpy(),
                inputs.dense,
                inputs.hot,
                batch[LABEL_COL].to_numpy(),
            )
        ]
        yield pa.record_batch([unique_ids, *list_arrays], schema=schema)


def _pack(pieces: pa.Table) -> pa.Table:
    def flatten_column(name: str) -> np.ndarray:
        return pieces[name].combine_chunks().flatten().to_numpy()

    order = np.argsort(flatten_column("draws"))
    packed = {
        name: [
            flatten_column(name).reshape(len(order), -1).take(order, axis=0).tobytes()
        ]
        for name in ("dense", "hot", "labels")
    }
    return pa.table({"block": pieces["block"][:1], **packed})


def _unpack(batches: Iterable[pa.RecordBatch], slot_dtype: np.dtype) -> Iterator[Block]:
    for batch in batches:
        for block_id, *buffers in zip(*batch.columns):
            dense, hot, labels = (
                np.frombuffer(buffer.as_buffer(), dtype)
                for buffer, dtype in zip(buffers, (np.float32, slot_dtype, np.int8))
            )
            inputs = Inputs(
                dense.reshape(len(labels), -1), hot.reshape(len(labels), -1)
            )
            yield Block(block_id.as_py(), inputs, labels)


def _sum_vectors(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    first = next(vectors, None)
    if first is not None:
        yield pa.record_batch({"vector": [sum(vectors, first).tobytes()]})


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_vectors(
        np.frombuffer(scalar.as_py()) for batch in batches for scalar in batch["vector"]
    )
