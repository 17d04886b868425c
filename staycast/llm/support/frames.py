"""Helpers for reading text from an input DataFrame and attaching results to it."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.functions.columns import quoted
from staycast.llm.support.words import CHUNK_BYTES, chunk_slices
from staycast.operators.joins import salted_join
from staycast.sources.folders import Folder
from staycast.sources.tables import stage

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be several megabytes, so check the row group size after every row.
WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
VALUES_PER_SLICE = 4096


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(
        F.coalesce(F.col(quoted(col_name)).cast("string"), F.lit(""))
    )


def bytes_or_empty(col_name: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(F.col(quoted(col_name)).cast("binary"), F.lit(b""))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a document key from the id and a text hash, which distinguishes texts sharing an id."""
    return F.struct(
        F.col(quoted(id_col)).alias("id"),
        F.xxhash64(bytes_or_empty(text_col)).alias("text"),
    )


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the quoted column names, excluding ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def annotate(
    docs: DataFrame,
    text_col: str,
    compute_columns: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns returned by ``compute_columns`` for each chunk of texts, without a shuffle."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @F.arrow_udf(result_type)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts, chunk_bytes):
                columns = zip(compute_columns(texts[chunk]), fields, strict=True)
                arrays = [
                    pa.array(values).cast(field.type) for values, field in columns
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in a generator so it runs once even if its result is both filtered and selected.
    results = F.inline(F.array(annotate_batches(text_or_empty(text_col))))
    return docs.select(*columns_except(docs, result_type.names), results)


def join_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left-join ``results`` on its ``row`` column. It must have at most one row per document key."""
    key_col = _unused_column_name(docs)
    result_cols = results.drop("row").columns
    keyed_df = docs.select(*columns_except(docs, result_cols), key.alias(key_col))
    return keyed_df.join(
        results.withColumnRenamed("row", key_col), key_col, "left"
    ).drop(key_col)


def select_canonical_rows(
    docs: DataFrame, id_col: str, text_col: str, members: DataFrame
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, given each ``row``'s ``group`` and ``copies``.

    Exactly one row per group is kept: the one with the smallest id, with nulls ordered last. Ties
    on the id are broken by content hashes.
    """
    groups = members.groupBy("group").agg(
        F.expr("min_by(row, struct(row.id IS NULL, row)) AS keeper"),
        F.sum("copies").alias("group_size"),
    )
    key_col = _unused_column_name(docs)
    results = salted_join(members, groups, ["group"]).select(
        F.col("row").alias(key_col),
        *columns_except(members, ["row", "group", "copies"]),
        F.col("keeper.id").alias("keep_id"),
        "group_size",
        F.expr("row = keeper AS kept"),
    )
    key = row_key(id_col, text_col).alias(key_col)
    keyed_df = docs.select(*columns_except(docs, results.columns), key)
    tiebreaker = F.xxhash64(
        F.struct(*columns_except(keyed_df, [text_col])).cast("string")
    )
    is_first = F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)) == 1
    return (
        keyed_df.join(results, key_col, "left")
        .withColumn("kept", F.col("kept") & is_first)
        .drop(key_col)
    )


def materialize(df: DataFrame, staging_dir: Folder | None = None) -> DataFrame:
    """Stage a DataFrame in the shared folder and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return stage(df, staging_dir, **WIDE_ROW_OPTIONS)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def materialize_and_aggregate(
    df: DataFrame, aggregate: Column, staging_dir: Folder | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with a count, sum or maximum (0 if it is empty)."""
    staged_df = materialize(df, staging_dir)
    return staged_df, staged_df.agg(aggregate).first()[0] or 0


def sum_batch_vectors(
    df: DataFrame, compute_vector: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the equal-length vectors that ``compute_vector`` returns for each record batch.

    Each task computes a partial sum, and the partial sums are then reduced in parallel by slice.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(compute_vector(batch).astype(np.float64) for batch in batches)
        if np.ndim(total):
            starts = np.arange(0, len(total), VALUES_PER_SLICE)
            yield pa.record_batch(
                {"start": starts, "values": np.split(total, starts[1:])}
            )

    def sum_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + batch["values"].flatten().to_numpy().reshape(
                len(batch), -1
            ).sum(0)
        yield pa.record_batch({"start": batch["start"][:1], "values": [total]})

    schema = "start long, values array<double>"
    slices = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_slice, schema)
    )
    return (
        slices.toArrow()
        .sort_by("start")["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(cloudpickle.dumps(model)))


def first_serial() -> int:
    """Return the first of the 2^40 positive ids reserved for the current task's partition."""
    return (TaskContext.get().partitionId() << 40) + 1


class _PickleByValue:
    def __init__(self, pickled: bytes):
        self.pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def _unused_column_name(docs: DataFrame) -> str:
    return "row".rjust(max(map(len, docs.columns)) + 4, "_")
