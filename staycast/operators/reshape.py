"""Operators that change the row count: unpivoting columns and filtering on derived columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.columns import collection_literal


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows like ``where``, but prevent predicate pushdown.

    Use this for conditions on expensive derived columns that are also needed downstream. Spark
    pushes a filter below a projection by inlining its expressions, which would compute those
    columns twice. Exploding each row into zero or one rows is equivalent and is not pushed down.
    """
    singleton_or_null = F.when(condition, F.array(F.lit(True)))
    return df.withColumn("_kept", F.explode(singleton_or_null)).drop("_kept")


def stack_rows(
    df: DataFrame,
    output_columns: Sequence[str],
    rows: Sequence[Sequence[Column | str | float | None]],
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Expand each input row into the given rows, whose cells are expressions or literals.

    If the cells are aggregates, the rows are emitted once for the whole input, even if it is empty.
    """
    cells = [F.lit(cell) for row in rows for cell in row]
    return df.select(
        *id_columns, F.stack(F.lit(len(rows)), *cells).alias(*output_columns)
    )


def count_values(
    df: DataFrame,
    expressions: Mapping[str, Column],
    value_column: str,
    group_keys: Sequence[str] = (),
    skip_null: bool = False,
) -> DataFrame:
    """Count the values of several expressions of the same type in a single scan and shuffle.

    Returns ``n_rows`` for each combination of ``group_keys``, ``feature`` (a key of
    ``expressions``) and ``value_column`` (a value of that expression).
    """
    exploded_df = df.select(
        *group_keys,
        F.posexplode(F.array(*expressions.values())).alias("_place", value_column),
    )
    if skip_null:
        exploded_df = exploded_df.filter(F.isnotnull(value_column))
    counts_df = exploded_df.groupBy(*group_keys, "_place", value_column).agg(
        F.expr("count(*) AS n_rows")
    )
    feature = F.get(
        collection_literal(list(expressions), "array<string>"), "_place"
    ).alias("feature")
    return counts_df.select(feature, value_column, *group_keys, "n_rows")
