"""Lookup joins that handle skewed join keys and lookup tables of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.columns import row_hash
from staycast.operators.cleaning import text_columns
from staycast.session import get_parallelism
from staycast.sources.tables import stage

BROADCAST_BYTES = 32 * 2**20
HOT_KEY_SHARE = 0.005


def join_on(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on columns with the same names."""
    right_keys = {name: f"_other_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(right_name))
        for name, right_name in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def look_up(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with scalar columns and one row per join key.

    The table's size is estimated first. A small table is broadcast to avoid shuffling ``rows``;
    a larger one uses a salted join.
    """
    table = stage(table)
    if _estimate_size_bytes(table) <= BROADCAST_BYTES:
        return join_on(rows, F.broadcast(table), on, how)
    return salted_join(rows, table, on, how)


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table of any size with few rows per key, salting hot keys to reduce skew.

    Each hot key is spread across many tasks, and its ``table`` rows are replicated for every salt
    value. ``rows`` is scanned twice.
    """
    key_hash = row_hash(on, 0)
    n_salts = get_parallelism(rows.sparkSession)
    hot_keys = (
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    salts_per_key = F.when(key_hash.isin(hot_keys), n_salts).otherwise(1).cast("bigint")
    salted_df = rows.withColumn(
        "_salt", F.pmod(row_hash(rows.columns, 1), salts_per_key)
    )
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return join_on(salted_df, replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    text_bytes = F.octet_length(F.concat_ws("", *text_columns(table)))
    return table.agg(F.sum(text_bytes + 16 * len(table.columns))).first()[0] or 0
