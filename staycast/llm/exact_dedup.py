"""Exact deduplication using deterministic block ids.

Based on Karp, Miller and Rosenberg, "Rapid identification of repeated patterns in strings, trees
and arrays" (1972). Texts are split into fixed-size blocks, which are sorted to give equal blocks
the same integer id (the ``name`` column). Adjacent ids are paired and assigned new ids in the same
way until each text has a single id. Ids come from comparing contents, so there are no collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.support.frames import (
    bytes_or_empty,
    select_canonical_rows,
    first_serial,
    row_key,
    materialize,
    materialize_and_aggregate,
)
from staycast.sources.folders import Folder


def normalize_whitespace(text_col: str) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces."""
    return F.regexp_replace(
        bytes_or_empty(text_col).cast("string"), r"[ \t-\r]{2,}|[\t-\r]", " "
    )


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 1024,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` for groups of equal whitespace-normalized texts.

    The row with the smallest id is kept, with nulls ordered last. Null and empty texts form one
    group. Duplicate rows all count toward ``group_size``, but only one is kept. A text of n blocks
    requires log2(n) passes over the block ids. Input columns with the same names as the result
    columns are overwritten, and empty input gives empty output.
    """
    texts_df = docs.select(
        row_key(id_col, text_col).alias("row"),
        normalize_whitespace(text_col).cast("binary").alias("bytes"),
    )
    with Folder.temporary(docs.sparkSession, "names") as temp_dir:
        ids_df, max_width = _assign_key_ids(
            _split_into_blocks(texts_df, block_bytes), temp_dir
        )
        level_dfs = [ids_df]
        while max_width > 1:
            ids_df, max_width = _assign_key_ids(
                _pair_adjacent_ids(ids_df.filter("width > 1")), temp_dir
            )
            level_dfs.append(ids_df)
        group_dfs = (
            ids_df.filter("width = 1").withColumn(
                "group", F.array(F.lit(level), "name")
            )
            for level, ids_df in enumerate(level_dfs)
        )
        members_df = reduce(DataFrame.unionByName, group_dfs).groupBy("row", "group")
        members_df = materialize(members_df.agg(F.sum("copies").alias("copies")))
    return select_canonical_rows(docs, id_col, text_col, members_df)


def _split_into_blocks(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into ``width`` blocks. An empty text produces one empty block."""
    starts_sql = f"sequence(1, greatest(length(bytes), 1), {block_bytes})"
    return texts_df.selectExpr(
        "row",
        "1L AS copies",
        f"(greatest(length(bytes), 1) - 1) div {block_bytes} + 1 AS width",
        f"transform({starts_sql}, start -> substring(bytes, start, {block_bytes})) AS blocks",
    ).selectExpr("row", "copies", "width", "posexplode_outer(blocks) AS (place, key)")


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's keys. An unpaired last id is padded with 0."""
    hex_id_sql = "lpad(hex(max(if(place % 2 = {}, name, 0))), 16, '0')"
    pairs_df = ids_df.groupBy("row", F.expr("place div 2 AS pair")).agg(
        F.expr("sum(if(place % 2 = 0, copies, 0)) AS copies"),
        F.expr("(max(width) + 1) div 2 AS width"),
        F.expr(f"unhex(concat({hex_id_sql.format(0)}, {hex_id_sql.format(1)})) AS key"),
    )
    return pairs_df.withColumnRenamed("pair", "place")


def _assign_key_ids(keys_df: DataFrame, temp_dir: Folder) -> tuple[DataFrame, int]:
    """Replace each ``key`` with a positive id in ``name``, and also return the maximum width.

    The leading sort key is a hash only to keep the range bounds small. Range partitioning also uses
    the document, so a hot key is spread across many tasks. Each task emits its boundary keys (about
    two per partition), which are then reconciled so that equal keys share one id.
    """
    hashed_df = keys_df.withColumn("lead", F.xxhash64("key"))
    sorted_df = hashed_df.repartitionByRange(
        "lead", "row", "place"
    ).sortWithinPartitions("lead", "key")
    schema = (
        keys_df.drop("key")
        .selectExpr("*", "0L AS name", "X'' AS edge")
        .schema.toNullable()
    )
    ids_df, max_width = materialize_and_aggregate(
        sorted_df.mapInArrow(_assign_run_ids, schema), F.max("width"), temp_dir
    )
    canonical_id = F.min("name").over(Window.partitionBy("edge")).alias("settled")
    boundaries_df = ids_df.filter("edge IS NOT NULL").select("name", canonical_id)
    joined_df = ids_df.filter("edge IS NULL").join(
        F.broadcast(boundaries_df), "name", "left"
    )
    return (
        joined_df.withColumn("name", F.coalesce("settled", "name")).drop(
            "settled", "edge"
        ),
        max_width,
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_id, last_key, first_hash, boundary_rows = first_serial(), None, None, []
    for batch in batches:
        keys, hashes = batch["key"], batch["lead"].to_numpy()
        key_changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.append(keys[0].as_py() != last_key, key_changed)
        ids = last_id + np.cumsum(is_run_start)
        last_id, last_key = ids[-1], keys[-1].as_py()
        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_hashes = (first_hash, hashes[-1])
        boundary_rows = [
            row for row in boundary_rows if row["lead"] in boundary_hashes
        ] + [
            {"lead": hashes[i], "name": ids[i], "edge": keys[i].as_py()}
            for i in np.flatnonzero(is_run_start & np.isin(hashes, boundary_hashes))
        ]
        passthrough_cols = {
            col: batch[col] for col in batch.column_names if col not in ("key", "lead")
        }
        output_batch = pa.record_batch(
            {**passthrough_cols, "name": ids, "edge": pa.nulls(len(keys), keys.type)}
        )
        yield output_batch
    if boundary_rows:
        yield pa.RecordBatch.from_pylist(boundary_rows, output_batch.schema)
