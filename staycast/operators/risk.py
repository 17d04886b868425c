"""Churn risk reports for the retention team. Scored accounts have a nullable ``probability``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.operators.ranking import add_row_index


def get_top_risk_accounts(
    scored_df: DataFrame, key: str, segment: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` accounts most likely to churn in each segment, ranked by ``position``.

    Spark applies the limit in every task before the shuffle, so large segments do not cause skew.
    """
    segment_window = Window.partitionBy(segment).orderBy(*_build_risk_ordering(key))
    return (
        scored_df.filter(F.isnotnull("probability"))
        .withColumn("position", F.row_number().over(segment_window))
        .filter(F.col("position") <= top_n)
    )


def risk_by_segment(
    scored_df: DataFrame, segments: Sequence[str], revenue_column: str
) -> DataFrame:
    """Summarize the accounts predicted to churn and the revenue at risk in each segment."""
    is_flagged = F.col("prediction") == 1
    return scored_df.groupBy(*segments).agg(
        F.count("*").alias("n_subscribers"),
        F.count("probability").alias("n_scored"),
        F.count_if(is_flagged).alias("n_flagged"),
        F.avg("probability").alias("mean_probability"),
        F.sum(F.when(is_flagged, F.col(revenue_column)).otherwise(0.0)).alias(
            "flagged_charges"
        ),
    )


def backtest(scored_df: DataFrame, churned_df: DataFrame, key: str) -> DataFrame:
    """Group scored accounts into risk deciles and measure the observed churn in each."""
    outcomes_df = (
        scored_df.filter(F.isnotnull("probability"))
        .select(key, "probability")
        .join(
            churned_df.select(key).distinct().withColumn("has_left", F.lit(True)),
            key,
            "left",
        )
    )
    ranked_df, n_accounts = add_row_index(
        outcomes_df, _build_risk_ordering(key), "place"
    )
    decile = F.expr(f"int(10 * place div {max(n_accounts, 1)}) + 1")
    deciles_df = ranked_df.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("n_subscribers"),
        F.count("has_left").alias("n_left"),
        F.avg("probability").alias("mean_probability"),
    )
    # These unpartitioned windows are safe because they cover at most ten rows.
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    churn_rate = F.col("n_left") / F.col("n_subscribers")
    n_churned = F.sum("n_left").over(full_window)
    return deciles_df.withColumns(
        {
            "churn_rate": churn_rate,
            "lift": F.try_divide(
                churn_rate, F.try_divide(n_churned, F.lit(n_accounts))
            ),
            "captured_share": F.try_divide(
                F.sum("n_left").over(cumulative_window), n_churned
            ),
        }
    )


def _build_risk_ordering(key: str) -> list[Column]:
    """Order by descending probability, then by key.

    Probabilities are rounded to nine decimals so floating-point noise cannot reorder accounts.
    """
    return [F.rint(F.col("probability") * 1e9).desc(), F.asc(key)]
