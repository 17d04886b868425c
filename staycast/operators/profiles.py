"""Profiling of category distributions and of the target within each category.

The operators take a tidied DataFrame. Null is treated as its own category.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.columns import quoted
from staycast.functions.numbers import round_share
from staycast.operators.cleaning import is_positive, text_columns
from staycast.operators.ranking import with_position
from staycast.operators.reshape import count_values, stack_rows
from staycast.spec import TableSpec

MAX_CATEGORIES = 20
RARE_SHARE = 0.01


def non_key_text_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Return the string columns that are not part of the key."""
    return [name for name in text_columns(df) if name not in spec.key]


def tally(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count rows (``n_rows``) per ``feature``, ``category`` (cast to string) and ``by`` columns."""
    string_exprs = {name: F.expr(f"string({quoted(name)})") for name in columns}
    return count_values(df, string_exprs, "category", by)


def cardinality(
    df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Compute exact distinct counts and flag low-cardinality columns as categorical."""
    rows = [(name, F.count_if(F.col("feature") == name)) for name in columns]
    counts_df = stack_rows(tally(df, columns), ["feature", "n_distinct"], rows)
    return counts_df.withColumn("is_categorical", F.col("n_distinct") <= max_categories)


def least_distinct(name: str) -> Column:
    """Build an aggregate for a lower bound on a column's distinct count, without shuffling values.

    Each value is hashed to one of 64 bits. Free-text columns set nearly all of them, so their
    exact count can be skipped.
    """
    return F.expr(
        f"bit_count(bit_or(shiftleft(1L, int(xxhash64({quoted(name)}) & 63))))"
    )


def categorical_candidates(
    columns: Sequence[str], lower_bounds: Sequence[int | None]
) -> list[str]:
    """Return the columns whose ``least_distinct`` lower bound is at most ``MAX_CATEGORIES``."""
    return [
        name
        for name, bound in zip(columns, lower_bounds)
        if (bound or 0) <= MAX_CATEGORIES
    ]


def category_shares(
    df: DataFrame, columns: Sequence[str], rare_share: float = RARE_SHARE
) -> DataFrame:
    """Compute each category's share for columns with at most ``MAX_CATEGORIES`` distinct values."""
    lower_bounds = df.agg(*map(least_distinct, columns)).first() if columns else []
    return category_shares_from_counts(
        tally(df, categorical_candidates(columns, lower_bounds)), rare_share
    )


def category_shares_from_counts(
    counts_df: DataFrame, rare_share: float = RARE_SHARE
) -> DataFrame:
    """Compute ``category_shares`` from the output of ``tally``."""
    categorical_df = (
        counts_df.groupBy("feature")
        .agg(F.count("*").alias("n_distinct"), F.sum("n_rows").alias("n_table_rows"))
        .filter(F.col("n_distinct") <= MAX_CATEGORIES)
    )
    share = F.col("n_rows") / F.col("n_table_rows")
    # Safe to broadcast: there is at most one row per profiled column.
    return counts_df.join(F.broadcast(categorical_df), "feature").select(
        "feature",
        "category",
        "n_rows",
        share.alias("share"),
        (share < rare_share).alias("is_rare"),
    )


def find_rare_categories(
    df: DataFrame, spec: TableSpec, rare_share: float = RARE_SHARE
) -> DataFrame:
    """Return categories strictly below ``rare_share``, sorted by feature and rounded share."""
    shares_df = category_shares(df, non_key_text_columns(df, spec), rare_share)
    return filter_rare_categories(shares_df).orderBy(
        "feature", "share", F.asc_nulls_last("category")
    )


def filter_rare_categories(shares_df: DataFrame) -> DataFrame:
    """Filter ``category_shares`` output to rare categories and round their shares."""
    rounded_share = round_share(F.col("share")).alias("share")
    return shares_df.filter("is_rare").select("feature", "category", rounded_share)


def compute_target_shares(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute each observed target value's rounded share per category of the profiled columns."""
    return compute_target_shares_from_counts(tally(df, spec.profiled, [spec.target]))


def compute_target_shares_from_counts(counts_df: DataFrame) -> DataFrame:
    """Compute the ``compute_target_shares`` result from a ``tally`` grouped by target."""
    category_total = F.sum("n_rows").over(Window.partitionBy("feature", "category"))
    return counts_df.withColumn("share", round_share(F.col("n_rows") / category_total))


def compute_positive_shares(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Filter ``compute_target_shares`` to the positive class, omitting categories without it."""
    return compute_target_shares(df, spec).filter(is_positive(spec)).drop(spec.target)


def class_balance(df: DataFrame, target: str, weight: Column | int = 1) -> DataFrame:
    """Compute each class's row count, share and sort ``position``, weighting rows by ``weight``."""
    counts_df = df.groupBy(target).agg(F.sum(F.lit(weight)).alias("n_rows"))
    counts_df = with_position(counts_df, F.asc_nulls_last(target))
    share = F.col("n_rows") / counts_df.agg(F.sum("n_rows")).scalar()
    return counts_df.select(target, "n_rows", share.alias("share"), "position")


def churn_rates(
    df: DataFrame, spec: TableSpec, *segments: Column | str, weight: Column | int = 1
) -> DataFrame:
    """Compute the row count, positive-class count and unrounded churn rate per segment."""
    counts_df = df.groupBy(*segments).agg(
        F.sum(F.lit(weight)).alias("n_rows"),
        F.sum(F.when(is_positive(spec), weight).otherwise(0)).alias("n_churned"),
    )
    return _with_churn_rate(counts_df)


def rank_churn_rates(
    df: DataFrame, spec: TableSpec, segment: str, weight: Column | int = 1
) -> DataFrame:
    """Return ``churn_rates`` with each segment's ``position`` by descending churn rate."""
    rates_df = churn_rates(df, spec, segment, weight=weight)
    return with_position(rates_df, F.desc("churn_rate"), F.asc_nulls_last(segment))


def compute_churn_rates_by_bucket(
    df: DataFrame, spec: TableSpec, column: str, width: int
) -> DataFrame:
    """Compute ``churn_rates`` per integer bucket. Nulls and negatives share the null bucket."""
    value = F.col(column)
    bucket_start = F.when(value >= 0, value - value % width)
    bucket_end = F.try_add(bucket_start, F.lit(width - 1))
    return churn_rates(
        df, spec, bucket_start.alias(f"{column}_from"), bucket_end.alias(f"{column}_to")
    )


def compute_churn_rates_by_signals(
    df: DataFrame, spec: TableSpec, signals: Mapping[str, tuple[str, object]]
) -> DataFrame:
    """Compute churn rate and lift for each 'yes'/'no'/'any' combination of (column, value) signals."""
    flags = [
        F.when(F.col(column) == value, "yes").otherwise("no").alias(name)
        for name, (column, value) in signals.items()
    ]
    cube_df = (
        churn_rates(df, spec, *flags)
        .cube(*signals)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_churned").alias("n_churned"))
        .filter("n_rows > 0")
        .fillna("any", list(signals))
    )
    # The grand total has the largest count. This global window sees at most 3 ** len(signals) rows.
    overall_rate = F.max_by("churn_rate", "n_rows").over(Window.partitionBy())
    return _with_churn_rate(cube_df).withColumn(
        "lift", F.try_divide("churn_rate", overall_rate)
    )


def _with_churn_rate(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("churn_rate", F.col("n_churned") / F.col("n_rows"))
