"""Exact statistics of numeric columns: quantiles, moments, outliers and histograms.

Non-finite values are ignored. Quantiles are computed from value counts ranked per range bucket,
because Spark's built-in exact percentile holds all of a group's values in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.numbers import finite_or_null
from staycast.operators.ranking import RangeBucketedRows
from staycast.operators.reshape import count_values, stack_rows

QUARTILES = {"p25": 0.25, "p75": 0.75}
TAILS = {"p01": 0.01, "p99": 0.99}
IQR_MULTIPLIER = 1.5


class Moments(NamedTuple):
    """A column's count, mean and population standard deviation; the last two are None if empty."""

    n_values: int
    mean: float | None
    stddev: float | None


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> RangeBucketedRows:
    """Compute ``n_rows`` per group, ``feature`` and ``value``, range-bucketed for ranking."""
    counts = _count_values(df, columns, by)
    return RangeBucketedRows.of(counts, [*by, "feature"], "value", few_groups=not by)


def value_counts_with_total(
    df: DataFrame, columns: Sequence[str], group: str
) -> RangeBucketedRows:
    """Compute ``value_counts`` per group and overall; ``scope`` is the group or 'all'."""
    scope = F.when(F.grouping(group) == 1, "all").otherwise(group).alias("scope")
    value_keys = ["feature", "value"]
    counts = (
        _count_values(df, columns, [group])
        .groupingSets([[group, *value_keys], value_keys], group, *value_keys)
        .agg(scope, F.sum("n_rows").alias("n_rows"))
    )
    return RangeBucketedRows.of(counts, ["scope", group, "feature"], "value")


def quantiles(counts: RangeBucketedRows, fractions: Mapping[str, float]) -> DataFrame:
    """Compute each group's ``n_values`` and named quantiles, interpolated at ``q * (n - 1)``."""
    positions = {
        name: (F.col("n_total") - 1) * float(q) for name, q in fractions.items()
    }
    ranks, interpolated = {}, []
    for name, position in positions.items():
        ranks |= {f"{name}_below": F.floor(position), f"{name}_above": F.ceil(position)}
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        interpolated.append((lower + (upper - lower) * (position % 1)).alias(name))
    order_stats = counts.keys_at(ranks, F.col("n_rows"))
    return order_stats.select(
        *counts.by, F.col("n_total").alias("n_values"), *interpolated
    )


def iqr_fences(
    counts: RangeBucketedRows, extra_quantiles: Mapping[str, float] | None = None
) -> DataFrame:
    """Compute the quartiles, any extra quantiles, and the fences 1.5 * IQR beyond the quartiles."""
    margin = IQR_MULTIPLIER * (F.col("p75") - F.col("p25"))
    return quantiles(counts, {**QUARTILES, **(extra_quantiles or {})}).withColumns(
        {"lower_fence": F.col("p25") - margin, "upper_fence": F.col("p75") + margin}
    )


def boxplot_summary(
    counts: RangeBucketedRows, extra_quantiles: Mapping[str, float] | None = None
) -> DataFrame:
    """Extend ``iqr_fences`` with whiskers (min and max within the fences) and an outlier count."""
    fences = iqr_fences(counts, extra_quantiles)
    is_inlier = F.col("value").between(F.col("lower_fence"), F.col("upper_fence"))
    return (
        counts.join(fences)
        .groupBy(*fences.columns)
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n_rows"))).alias("n_outliers"),
        )
    )


def iqr_outliers(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return every value strictly outside its column's IQR fences, with its row's ``id_cols``."""
    fences = iqr_fences(value_counts(df, columns)).select(
        "feature", "lower_fence", "upper_fence"
    )
    value = F.col("value")
    side = F.when(value < F.col("lower_fence"), "low").when(
        value > F.col("upper_fence"), "high"
    )
    # The fences are safe to broadcast: there is only one row per column.
    return (
        stack_rows(
            df,
            ["feature", "value"],
            [(name, finite_or_null(name)) for name in columns],
            id_cols,
        )
        .join(F.broadcast(fences), "feature")
        .select(
            *id_cols,
            "feature",
            "value",
            "lower_fence",
            "upper_fence",
            side.alias("side"),
        )
        .filter(F.isnotnull("side"))
    )


def moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of several columns in one scan. A constant's stddev is exactly 0."""
    result = dict.fromkeys(columns, Moments(0, None, None))
    if not columns:
        return result
    values = df.select(*[finite_or_null(name).alias(name) for name in columns])
    agg_fns = (F.count, F.avg, F.stddev_pop, F.min, F.max)
    summary = values.agg(
        *[F.struct(*[agg_fn(name) for agg_fn in agg_fns]) for name in columns]
    )
    for name, (count, mean, stddev, min_value, max_value) in zip(
        columns, summary.first()
    ):
        if count and min_value == max_value:
            mean, stddev = min_value, 0.0
        elif count and not math.isfinite(mean + stddev):
            # Squares of values beyond 1e154 overflow, so rescale by the maximum absolute value.
            scale = max(-min_value, max_value)
            scaled = moments(values.select((F.col(name) / scale).alias(name)), [name])[
                name
            ]
            mean = scaled.mean * scale
            stddev = scaled.stddev * scale
        result[name] = Moments(count, mean, stddev)
    return result


def zscore_outliers(
    df: DataFrame, columns: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Count each column's values with a z-score below ``-threshold`` and above ``threshold``."""
    rows = []
    for name, stats in moments(df, columns).items():
        mean, stddev = (
            F.lit(stat).cast("double") for stat in (stats.mean, stats.stddev)
        )
        n_low = F.count_if(F.col(name) < mean - threshold * stddev)
        n_high = F.count_if(F.col(name) > mean + threshold * stddev)
        rows.append((name, F.count(name), mean, stddev, n_low, n_high))
    values = df.select(*[finite_or_null(name).alias(name) for name in columns])
    return stack_rows(
        values, ["feature", "n_values", "mean", "stddev", "n_low", "n_high"], rows
    )


def histogram(
    df: DataFrame, column: str, bins: int = 30, weight: Column | int = 1
) -> DataFrame:
    """Count rows in equal-width bins from the column's min to its max, including empty bins.

    Bins include their lower edge, and the last also includes its upper edge. A constant column is
    binned over its value +/- 0.5. Values are compared directly with the edges, since dividing by
    the bin width puts some boundary values in the wrong bin. Rows are weighted by ``weight``.
    """
    values = df.select(finite_or_null(column), F.lit(weight)).toDF("value", "n")
    value = F.col("value")
    n_values, low, high = values.agg(F.count(value), F.min(value), F.max(value)).first()
    if low == high:
        low, high = (low or 0.0) - 0.5, (high or 0.0) + 0.5
    bin_width = (high - low) / bins
    edges = [low + i * bin_width for i in range(bins)] + [high]
    cum_counts = [
        F.sum((value < edge).cast("int") * F.col("n"))
        for edge in [*edges[:-1], math.inf]
    ]
    rows = [
        (i, edges[i], edges[i + 1], cum_counts[i + 1] - cum_counts[i])
        for i in range(bins)
    ]
    bin_counts = stack_rows(values, ["bin", "lower_edge", "upper_edge", "n_rows"], rows)
    return bin_counts.filter(F.lit(n_values > 0))


def winsorize(train_df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build expressions that clip columns to their 1st and 99th percentiles in ``train_df``.

    Nulls are preserved, and columns with no finite training values are not clipped.
    """
    clipped = {name: F.col(name).cast("double") for name in columns}
    for name, _, low, high in quantiles(
        value_counts(train_df, columns), TAILS
    ).collect():
        value = clipped[name]
        clipped[name] = (
            F.when(value < low, low).when(value > high, high).otherwise(value)
        )
    return clipped


def _count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return count_values(
        df,
        {name: finite_or_null(name) for name in columns},
        "value",
        by,
        skip_null=True,
    )
