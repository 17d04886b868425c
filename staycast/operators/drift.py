"""Feature drift between current data and the baseline a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.columns import collection_literal
from staycast.functions.numbers import is_finite
from staycast.operators.distributions import value_counts
from staycast.operators.profiles import tally
from staycast.spec import TableSpec

# Lower bound on bucket shares, so the log ratio is defined for empty buckets.
MIN_SHARE = 1e-4


def feature_drift(
    baseline_df: DataFrame, current_df: DataFrame, spec: TableSpec, n_buckets: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI) and share of unseen values.

    Both inputs must be cleaned. Numeric features are bucketed at the baseline's exact quantiles
    (deciles by default), all others by value. Returns no rows if either input is empty.
    """
    combined_df = baseline_df.select(
        *spec.features, F.lit(0).alias("is_current")
    ).unionByName(current_df.select(*spec.features, F.lit(1).alias("is_current")))
    bucketed_df = combined_df.withColumns(
        {
            name: _bucket_index(name, bounds)
            for name, bounds in _compute_bucket_bounds(
                baseline_df, spec, n_buckets
            ).items()
        }
    )
    counts_df = (
        tally(bucketed_df, spec.features, ["is_current"])
        .groupBy("feature", "category")
        .agg(
            F.expr("sum(n_rows * (1 - is_current)) AS n_before"),
            F.expr("sum(n_rows * is_current) AS n_now"),
        )
    )
    n_baseline = baseline_df.count()
    n_current = current_df.count()
    expected = F.greatest(F.try_divide("n_before", F.lit(n_baseline)), F.lit(MIN_SHARE))
    actual = F.greatest(F.try_divide("n_now", F.lit(n_current)), F.lit(MIN_SHARE))
    n_unseen = F.sum(F.when(F.col("n_before") == 0, F.col("n_now")).otherwise(0))
    drift_df = counts_df.groupBy("feature").agg(
        F.count("*").alias("n_buckets"),
        F.sum((actual - expected) * F.ln(actual / expected)).alias("psi"),
        F.try_divide(n_unseen, F.lit(n_current)).alias("unseen_share"),
    )
    return drift_df.filter(F.lit(n_baseline > 0 and n_current > 0))


def _bucket_index(name: str, bounds: list[float]) -> Column:
    bounds_below = F.filter(
        collection_literal(bounds, "array<double>"), lambda bound: bound < F.col(name)
    )
    return F.when(is_finite(name), F.size(bounds_below))


def _compute_bucket_bounds(
    baseline_df: DataFrame, spec: TableSpec, n_buckets: int
) -> dict[str, list[float]]:
    """Return each numeric feature's values at the one-based ranks ``ceil(k * n / n_buckets)``."""
    if not spec.numeric:
        return {}
    ranks = {
        f"cut_{k}": F.expr(f"({k} * n_total - 1) div {n_buckets}")
        for k in range(1, n_buckets)
    }
    quantile_rows = (
        value_counts(baseline_df, spec.numeric)
        .keys_at(ranks, F.col("n_rows"))
        .collect()
    )
    bounds = {row.feature: [row[name] for name in ranks] for row in quantile_rows}
    return {name: bounds.get(name, []) for name in spec.numeric}
