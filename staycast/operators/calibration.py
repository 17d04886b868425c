"""Isotonic calibration: the non-decreasing map from logit to label that minimizes squared error.

Pooling adjacent violators gives the same result in any order (Ayer et al., 1955), so each logit
range is pooled in its own task and the few resulting pools are merged across adjacent ranges.
Unlike MLlib's isotonic regression, this fits any number of groups at once and gives step functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.operators.joins import look_up
from staycast.operators.metrics import score_counts
from staycast.operators.ranking import RANGE, RangeBucketedRows

RANGES_PER_MERGE = 64
BUCKETS_PER_UNIT, LAST_BUCKET = 64, 1024


def fit_calibration(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit each group's steps: ``probability`` applies from ``logit_from``, based on ``n_rows``."""

    def pool_adjacent_violators(points: pa.Table) -> pa.Table:
        points, pools = points.sort_by("logit"), []
        counts = zip(points["pos"].to_numpy().tolist(), points["n"].to_numpy().tolist())
        for start, (pos, n) in enumerate(counts):
            while pools and pools[-1][1] * n >= pos * pools[-1][2]:
                start, prev_pos, prev_n = pools.pop()
                pos, n = pos + prev_pos, n + prev_n
            pools.append((start, pos, n))
        starts, pos, n = map(pa.array, zip(*pools))
        pooled = points.drop_columns(["pos", "n"]).take(starts)
        return pooled.append_column("pos", pos).append_column("n", n)

    bucketed = RangeBucketedRows.of(score_counts(scored, by), by, "logit")
    pools = bucketed.rows.select(*by, RANGE, "logit", "pos", F.expr("pos + neg AS n"))
    schema = pools.schema.toNullable()
    for _ in range(1 + math.ceil(math.log(bucketed.n_ranges, RANGES_PER_MERGE))):
        pools = pools.groupBy(*by, RANGE).applyInArrow(pool_adjacent_violators, schema)
        pools = pools.withColumn(RANGE, F.expr(f"int({RANGE} div {RANGES_PER_MERGE})"))
    return pools.select(
        *by, *map(F.expr, ("logit logit_from", "pos / n probability", "n n_rows"))
    )


def calibrate(scored: DataFrame, steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``calibrated`` to rows that have a finite logit and belong to a group with steps.

    A logit below a group's first step takes that step's value. The range join is bucketed: each
    step is exploded into the logit buckets it overlaps, so a row is compared with only a few steps.
    """
    window = Window.partitionBy(*by).orderBy("logit_from")
    lower_bound = F.col("logit_from")
    intervals = steps.select(
        *by,
        F.when(F.row_number().over(window) > 1, lower_bound)
        .otherwise(-math.inf)
        .alias("_from"),
        F.lead(lower_bound, 1, math.inf).over(window).alias("_to"),
        F.col("probability").alias("calibrated"),
    )
    buckets = F.sequence(_bucket(F.col("_from")), _bucket(F.col("_to")))
    bucketed = scored.withColumn("_bucket", _bucket(F.col("logit")))
    joined = look_up(
        bucketed, intervals.withColumn("_bucket", F.explode(buckets)), [*by, "_bucket"]
    )
    return joined.filter("_from <= logit AND logit < _to").drop(
        "_bucket", "_from", "_to"
    )


def _bucket(logit: Column) -> Column:
    """Map a logit to a monotonically non-decreasing bucket ID, with narrower buckets near 0."""
    magnitude = F.least(F.log1p(F.abs(logit)) * BUCKETS_PER_UNIT, F.lit(LAST_BUCKET))
    return F.floor(F.signum(logit) * magnitude)
