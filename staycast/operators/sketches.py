"""Single-pass, fixed-memory estimates for profiling tables too large to audit exactly.

Each task sketches one input partition. The sketches are merged in two levels, first within
``MERGE_GROUPS`` groups of partitions, so that no single task has to merge them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.columns import row_hash
from staycast.functions.numbers import finite_or_null
from staycast.operators.metrics import summarize_counts
from staycast.operators.quality import get_payload_columns, total
from staycast.operators.ranking import RangeBucketedRows
from staycast.operators.reshape import stack_rows
from staycast.spec import TableSpec

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 %.
REGISTER_BITS = 14
# The relative rank error of a quantile sketch is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILE_POINTS = 5_000
AUC_POINTS = 400
MERGE_GROUPS = 128


def approx_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the finite values, with a relative rank error of at most 0.02 %.

    Each merge group is approximated by evenly spaced quantiles, weighted by its row count.
    """
    values_df = stack_rows(
        df, ["feature", "value"], [(name, finite_or_null(name)) for name in columns]
    )
    quantiles_df = _build_quantile_sketches(
        values_df.dropna(), ["feature"], "value", QUANTILE_POINTS
    )
    fractions = [percent / 100 for percent in percents]
    merged_df = quantiles_df.groupBy("feature").agg(
        F.expr(f"sum(n) div {QUANTILE_POINTS} AS n"),
        F.percentile("value", fractions, F.col("n")),
    )
    rows = []
    for name in columns:
        n_values, estimates = (
            F.when(F.col("feature") == name, F.col(column)) for column in ("n", "at")
        )
        rows += [
            (name, p, total(n_values), F.max(estimates[i]))
            for i, p in enumerate(percents)
        ]
    output_columns = ["feature", "percent", "n_values", "estimate"]
    return stack_rows(merged_df.toDF("feature", "n", "at"), output_columns, rows)


def approx_cardinality(normalized_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Estimate distinct counts for each column, for whole rows, and for rows excluding the key."""
    hashed_df = normalized_df.withColumns(
        {name: row_hash([name], 0) for name in normalized_df.columns}
    )
    subjects = {name: F.col(name) for name in normalized_df.columns} | {
        "whole_row": F.xxhash64(*normalized_df.columns),
        "payload": F.xxhash64(*get_payload_columns(normalized_df, spec)),
    }
    sketches = _with_merge_group(hashed_df).groupBy("_group")
    sketches = sketches.agg(
        F.count("*").alias("_n"),
        *(
            F.hll_sketch_agg(value, REGISTER_BITS).alias(name)
            for name, value in subjects.items()
        ),
    )
    n_rows, rows = total(F.col("_n")), []
    for name in subjects:
        rows.append(
            (
                name,
                n_rows,
                F.least(F.hll_sketch_estimate(F.hll_union_agg(name)), n_rows),
            )
        )
    return stack_rows(sketches, ["subject", "n_rows", "distinct_estimate"], rows)


def approx_auc(scored_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each group's class counts and ROC AUC, to within 0.003, without shuffling raw scores.

    Each class is approximated by evenly spaced quantiles of its logits. These match the class's
    distribution to within 1 / (2 * AUC_POINTS) + 1 / QUANTILE_ACCURACY, regardless of range or
    ties, and the error of the resulting AUC is at most twice that.
    """
    quantiles_df = _build_quantile_sketches(
        scored_df, [*group_keys, "label"], "logit", AUC_POINTS
    )
    counts_df = quantiles_df.groupBy(*group_keys, "logit").agg(
        F.expr("sum(n * label) AS pos"), F.expr("sum(n * (1 - label)) AS neg")
    )
    return summarize_counts(
        RangeBucketedRows.at(counts_df, group_keys, "logit", [])
    ).select(
        *group_keys,
        *(
            F.expr(f"{name} div {AUC_POINTS} AS {name}")
            for name in ("n_positive", "n_negative")
        ),
        F.col("auc").alias("auc_estimate"),
    )


def _build_quantile_sketches(
    df: DataFrame, group_keys: Sequence[str], column: str, n_quantiles: int
) -> DataFrame:
    """Compute evenly spaced quantiles and the row count ``n`` per group key and merge group."""
    midpoints = ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
    quantiles = F.percentile_approx(
        column, F.expr(f"array({midpoints})"), QUANTILE_ACCURACY
    )
    sketches_df = (
        _with_merge_group(df)
        .groupBy(*group_keys, "_group")
        .agg(F.count("*"), quantiles)
    )
    sketches_df = sketches_df.toDF(*group_keys, "_group", "n", column)
    return sketches_df.select(*group_keys, "n", F.explode(column).alias(column))


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS)
