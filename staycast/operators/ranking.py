"""Exact ranks and running totals that avoid sorting a large group in a single task.

An ordered window processes each group in one task. Here the sort key is first bucketed into ranges
with a bounded number of rows. Windows are then partitioned by group and range, and the totals of
the preceding ranges are added as an offset. The range boundaries affect only load balancing,
never the results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.columns import any_of, collection_literal
from staycast.operators.joins import join_on, look_up
from staycast.sources.tables import stage, stage_and_count

RANGE = "_range"
ROWS_PER_RANGE = 250_000
MIN_RANGES, MAX_RANGES = 2**6, 2**16
SAMPLES_PER_RANGE = 20


def _choose_num_ranges(n_rows: int) -> int:
    """Return 1 if the rows fit in a single range, otherwise enough ranges to balance the load."""
    n_required = math.ceil(n_rows / ROWS_PER_RANGE)
    return 1 if n_required <= 1 else min(max(n_required, MIN_RANGES), MAX_RANGES)


def _sample_range_boundaries(rows: DataFrame, key: str, n_rows: int) -> list[float]:
    """Estimate the boundaries of evenly sized ranges by sampling a few keys per range."""
    n_ranges = _choose_num_ranges(n_rows)
    if n_ranges == 1:
        return []
    fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / n_rows)
    sampled_keys = np.sort(
        rows.select(key).sample(fraction, seed=0).toArrow()[key].to_numpy()
    )
    step = max(len(sampled_keys) // n_ranges, 1)
    return np.unique(sampled_keys[step::step]).tolist()


@dataclass(frozen=True)
class RangeBucketedRows:
    """Rows grouped on ``by`` and bucketed into ranges whose index is non-decreasing in ``key``.

    Equal keys fall in the same range, so ties within a group should be pre-aggregated to one row.
    ``few_groups`` means the group count has a small, known bound, such as one group per column.
    """

    rows: DataFrame
    by: Sequence[str]
    key: str
    n_ranges: int
    few_groups: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, by: Sequence[str], key: str, few_groups: bool = False
    ) -> RangeBucketedRows:
        """Materialize the rows and bucket them evenly, for any distribution of finite keys."""
        rows, n_rows = stage_and_count(rows)
        return replace(
            cls.at(rows, by, key, _sample_range_boundaries(rows, key, n_rows)),
            few_groups=few_groups,
        )

    @classmethod
    def at(
        cls, rows: DataFrame, by: Sequence[str], key: str, boundaries: Sequence[float]
    ) -> RangeBucketedRows:
        """Bucket the rows at the given boundaries without triggering a Spark job."""
        if not boundaries:
            return cls(rows.withColumn(RANGE, F.lit(0)), by, key, 1)
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf], inputCol=key, outputCol=RANGE
        )
        rows = bucketizer.transform(rows).withColumn(RANGE, F.col(RANGE).cast("int"))
        return cls(rows, by, key, len(boundaries) + 1)

    @classmethod
    def of_hashes(
        cls, rows: DataFrame, by: Sequence[str], key: str, n_rows: int
    ) -> RangeBucketedRows:
        """Bucket a few groups by the leading bits of a uniformly distributed 64-bit hash key."""
        n_ranges = _choose_num_ranges(n_rows)
        if n_ranges == 1:
            return cls.at(rows, by, key, [])
        n_bits = n_ranges.bit_length()
        return cls(
            rows.withColumn(RANGE, F.shiftright(key, 64 - n_bits)),
            by,
            key,
            2**n_bits,
            True,
        )

    def join(self, per_group_df: DataFrame) -> DataFrame:
        """Join the rows to a DataFrame that has one row per group."""
        return self._join_few_per_group(per_group_df, self.by).drop(RANGE)

    def running_totals(
        self,
        terms: Mapping[str, Column],
        descending: bool = False,
        only: Column | None = None,
    ) -> DataFrame:
        """Add each term's inclusive running total, and its group total as ``<name>_total``.

        ``only`` is a predicate on ``<name>_before``, ``<name>_inside`` and ``<name>_total`` that
        selects the few ranges needed per group, so the rest can be pruned before sorting.
        """
        direction = F.desc if descending else F.asc
        range_window = Window.partitionBy(*self.by, RANGE)
        running_window = range_window.orderBy(direction(self.key)).rowsBetween(
            Window.unboundedPreceding, 0
        )
        running_sums = {
            name: F.sum(term).over(running_window) for name, term in terms.items()
        }
        if self.n_ranges == 1:
            totals = {
                f"{name}_total": F.sum(term).over(range_window)
                for name, term in terms.items()
            }
            return self.rows.withColumns(running_sums | totals).drop(RANGE)

        group_window = Window.partitionBy(*self.by)
        preceding_window = group_window.orderBy(direction(RANGE)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        ranges_df = self.rows.groupBy(*self.by, RANGE).agg(
            *[F.sum(term).alias(f"{name}_inside") for name, term in terms.items()]
        )
        for name in terms:
            range_sum = F.sum(f"{name}_inside")
            ranges_df = ranges_df.withColumns(
                {
                    f"{name}_before": F.coalesce(
                        range_sum.over(preceding_window), F.lit(0)
                    ),
                    f"{name}_total": range_sum.over(group_window),
                }
            )
        if only is None:
            rows = look_up(self.rows, ranges_df, [*self.by, RANGE])
        else:
            rows = self._join_few_per_group(ranges_df.filter(only), [*self.by, RANGE])
        rows = rows.withColumns(
            {name: F.col(f"{name}_before") + running_sums[name] for name in terms}
        )
        temp_columns = [
            f"{name}_{suffix}" for name in terms for suffix in ("before", "inside")
        ]
        return rows.drop(RANGE, *temp_columns)

    def keys_at(self, ranks: Mapping[str, Column], weight: Column) -> DataFrame:
        """Return one row per group with its size (``n_total``) and the key at each zero-based rank.

        Each row represents ``weight`` equal keys. Ranks may reference ``n_total`` and the grouping
        columns. A rank past the end of a group gives null, and a group with only such ranks may be
        omitted.
        """
        start = F.col("n_before")
        end = F.col("n_before") + F.col("n_inside")
        contains_rank = any_of(
            (rank >= start) & (rank < end) for rank in ranks.values()
        )
        cumulative_df = self.running_totals({"n": weight}, only=contains_rank)
        key, running_count = F.col(self.key), F.col("n")
        return cumulative_df.groupBy(*self.by).agg(
            F.max("n_total").alias("n_total"),
            *[
                F.min(F.when(running_count > rank, key)).alias(name)
                for name, rank in ranks.items()
            ],
        )

    def _join_few_per_group(self, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
        if self.few_groups:
            return join_on(self.rows, F.broadcast(lookup_df), on)
        return (join_on if self.n_ranges == 1 else look_up)(self.rows, lookup_df, on)


def add_row_index(
    rows: DataFrame, order: Sequence[Column], name: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index in the given order, and return the DataFrame and its row count.

    Inputs too large for one range are range-partitioned, sorted and staged with each row's index
    within its partition. Only the partition sizes are collected, to compute the offsets.
    """
    rows, n_rows = stage_and_count(rows)
    if _choose_num_ranges(n_rows) == 1:
        row_index = F.row_number().over(Window.orderBy(*order)) - 1
        return rows.withColumn(name, row_index.cast("bigint")), n_rows

    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    staged_df = stage(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    # These IDs hold the partition ID in the upper 31 bits and the local row index in the lower 33.
    partition_id = F.shiftright(name, 33).cast("int")
    row_index = F.col(name).bitwiseAND(2**33 - 1)
    partition_sizes = dict(staged_df.groupBy(partition_id).count().collect())
    end_offsets = accumulate(
        partition_sizes.get(i, 0) for i in range(max(partition_sizes))
    )
    offset = F.get(collection_literal([0, *end_offsets], "array<bigint>"), partition_id)
    return staged_df.withColumn(name, offset + row_index), n_rows


def with_position(rows: DataFrame, *order: Column) -> DataFrame:
    """Add each row's one-based ``position`` in the given order."""
    indexed_df, _ = add_row_index(rows, order, "position")
    return indexed_df.withColumn("position", F.expr("int(position + 1)"))
