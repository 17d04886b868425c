"""Stratified splits and folds with exact sizes.

Every row gets a pseudo-random 64-bit key that depends only on the seed and the row's content. Each
class is then split at the key thresholds that give the required row counts. The assignment is
therefore a projection, and is deterministic across input order, partitioning and task retries.
With few classes, the counts and thresholds are inlined as literals; with many, they are joined in
from lookup tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.columns import collection_literal, count_true, row_hash
from staycast.operators.joins import look_up
from staycast.operators.ranking import RangeBucketedRows, add_row_index
from staycast.session import get_parallelism
from staycast.sources.tables import create_small_df, stage

DRAW = "_draw"
SEED = 42
TRAIN, VAL, TEST = "train", "val", "test"
COPIES_PER_TASK = 100_000
INLINE_CLASSES = 200

Part = str | int


@dataclass(frozen=True)
class Split:
    """Rows with their split name in ``column`` and their class in ``label``, plus the split sizes.

    ``class_sizes`` holds the row count per split and class, and is set only if there are few classes.
    """

    rows: DataFrame
    column: str
    label: str
    sizes: dict[Part, int]
    class_sizes: dict[Part, dict[object, int]] | None = None

    @classmethod
    def given(
        cls, rows: DataFrame, label: str, columns: Sequence[str], seed: int
    ) -> Split:
        """Wrap ``columns`` of rows that already have a ``split_name``, adding random keys if absent."""
        if DRAW not in rows.columns:
            rows = stage(with_random_keys(rows.select(*columns, Holdout.column), seed))
        rows = rows.select(*columns, Holdout.column, DRAW)
        sizes_df = rows.agg(
            *[F.count_if(F.col(Holdout.column) == part) for part in Holdout.parts]
        )
        return cls(
            rows, Holdout.column, label, dict(zip(Holdout.parts, sizes_df.first()))
        )

    def part(self, *parts: Part) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.filter(F.col(self.column).isin(*parts))

    def size(self, *parts: Part) -> int:
        """Return the total row count of the given splits."""
        return sum(self.sizes[part] for part in parts)

    def class_size(self, label: object, *parts: Part) -> int:
        """Return the row count of one class in the given splits."""
        if self.class_sizes is None:
            return self.part(*parts).filter(F.col(self.label).eqNullSafe(label)).count()
        return sum(self.class_sizes[part].get(label, 0) for part in parts)


class Holdout:
    """Train/val/test strategy. The test set is held out first, and both holdout sizes round up."""

    column, parts = "split_name", (TRAIN, VAL, TEST)

    def __init__(self, test: float = 0.2, val: float = 0.2):
        test_share = Fraction(str(test))
        val_share = Fraction(str(val))
        if min(test_share, val_share) < 0 or test_share + val_share >= 1:
            raise ValueError(f"Shares of {test} and {val} leave nothing to train on")
        self.cuts = test_share, val_share / (1 - test_share)

    def starts(self, class_sizes: Sequence[int]) -> list[list[int]]:
        """Return the start offset within each class for every split after the first."""
        train_val_sizes = _compute_retained_counts(class_sizes, self.cuts[0])
        return [
            _compute_retained_counts(train_val_sizes, self.cuts[1]),
            train_val_sizes,
        ]

    def with_starts(self, classes_df: DataFrame) -> DataFrame:
        """Add the start offsets as ``start_<n>`` columns to a table of ``class`` and ``size``."""
        train_val_sizes_df = _with_retained_counts(
            classes_df, "size", self.cuts[0], "start_1"
        )
        return _with_retained_counts(
            train_val_sizes_df, "start_1", self.cuts[1], "start_0"
        )


class Folds:
    """K-fold strategy with folds numbered from 1. A class's remainder rows go to the first folds."""

    column = "fold"

    def __init__(self, count: int):
        self.count = count
        self.parts = tuple(range(1, count + 1))

    def starts(self, class_sizes: Sequence[int]) -> list[list[int]]:
        """Return the start offset within each class for every fold after the first."""
        allocations = [divmod(size, self.count) for size in class_sizes]
        return [
            [n * base_size + min(n, remainder) for base_size, remainder in allocations]
            for n in self.parts[:-1]
        ]

    def with_starts(self, classes_df: DataFrame) -> DataFrame:
        """Add the start offsets as ``start_<n>`` columns to a table of ``class`` and ``size``."""
        base_size = f"(size div {self.count})"
        remainder = f"size % {self.count}"
        offset_exprs = (
            f"{n} * {base_size} + least({n}, {remainder}) AS start_{n - 1}"
            for n in self.parts[:-1]
        )
        return classes_df.selectExpr("*", *offset_exprs)


def compute_holdout_class_sizes(
    class_sizes: Sequence[int], test: float = 0.2, val: float = 0.2
) -> dict[Part, list[int]]:
    """Return the per-class row counts of the train, val and test splits."""
    return _allocate_class_sizes(Holdout(test, val), class_sizes)


def with_random_keys(
    rows: DataFrame,
    seed: int = SEED,
    distinct: bool = False,
    ignored: Sequence[str] = (),
) -> DataFrame:
    """Give each row, including each duplicate, its own deterministic pseudo-random key.

    Duplicates are counted, then exploded again with a sequence number. Large duplicate groups are
    spread over multiple tasks. Rows known to be ``distinct`` need no shuffle. The ``ignored``
    columns are excluded from the hash.
    """
    columns = rows.columns
    hash_columns = [name for name in rows.columns if name not in ignored]
    if distinct:
        return rows.withColumn(DRAW, row_hash(hash_columns, seed))
    counts_df = rows.groupBy(*columns).agg(F.count("*").alias("_copies"))
    n_copies = F.col("_copies")
    chunk_start = F.col("_first")
    chunk_size = F.lit(COPIES_PER_TASK)
    overflow_df = (
        counts_df.filter(n_copies > chunk_size)
        .withColumn(
            "_first", F.explode(F.sequence(chunk_size + 1, n_copies, chunk_size))
        )
        .repartition(get_parallelism(rows.sparkSession), "_first", *columns)
    )
    return (
        counts_df.withColumn("_first", F.lit(1))
        .unionByName(overflow_df)
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, n_copies))
            ),
        )
        .select(*columns, row_hash([*hash_columns, "_copy"], seed).alias(DRAW))
    )


def deal(keyed_df: DataFrame, label: str, strategy: Holdout | Folds) -> Split:
    """Assign rows to splits by random key, giving each split its exact allocation of each class.

    A split starts at the key whose rank equals the class's row count in the preceding splits.
    The input is scanned several times, so it should be materialized or cheap to compute.
    """
    class_counts = _count_classes(keyed_df, label).limit(INLINE_CLASSES + 1).collect()
    if len(class_counts) > INLINE_CLASSES:
        return _assign_splits_by_join(keyed_df, label, strategy)
    class_counts.sort(key=lambda row: (row["class"] is None, row["class"]))
    labels, label_strings, class_sizes = (
        [row[i] for row in class_counts] for i in range(3)
    )
    # Null, which sorts last, is the only label that array_position cannot find.
    position = F.array_position(
        collection_literal(label_strings, "array<string>"), F.col(label).cast("string")
    )
    class_index = (F.coalesce(position, F.lit(len(label_strings))) - 1).cast("int")
    start_ranks = {
        f"start_{i}": F.get(collection_literal(offsets, "array<bigint>"), "class_no")
        for i, offsets in enumerate(strategy.starts(class_sizes))
    }
    keys_df = keyed_df.select(class_index.alias("class_no"), DRAW)
    bucketed_keys = RangeBucketedRows.of_hashes(
        keys_df, ["class_no"], DRAW, sum(class_sizes)
    )
    thresholds_by_index = {
        row.class_no: row.asDict()
        for row in bucketed_keys.keys_at(start_ranks, F.lit(1)).collect()
    }
    class_thresholds = [thresholds_by_index.get(i, {}) for i in range(len(labels))]
    threshold_arrays = [
        collection_literal(
            [keys.get(name) for keys in class_thresholds], "array<bigint>"
        )
        for name in start_ranks
    ]
    allocations = _allocate_class_sizes(strategy, class_sizes)
    return Split(
        _with_split_column(
            keyed_df,
            strategy,
            [F.get(thresholds, class_index) for thresholds in threshold_arrays],
        ),
        strategy.column,
        label,
        {part: sum(counts) for part, counts in allocations.items()},
        {part: dict(zip(labels, counts)) for part, counts in allocations.items()},
    )


def assign_holdout_splits(
    keyed_df: DataFrame, label: str, test: float = 0.2, val: float = 0.2
) -> Split:
    """Set ``split_name`` to train, val or test for materialized rows that have random keys."""
    return deal(keyed_df, label, Holdout(test, val))


def stratified_split(
    rows: DataFrame,
    label: str,
    test: float = 0.2,
    val: float = 0.2,
    seed: int = SEED,
    distinct: bool = False,
) -> Split:
    """Split rows into train, val and test sets with exact sizes and the same class distribution."""
    keyed_df = with_random_keys(rows, seed, distinct)
    return assign_holdout_splits(
        keyed_df if distinct else stage(keyed_df), label, test, val
    )


def stratified_folds(
    rows: DataFrame, label: str, folds: int, seed: int = SEED
) -> Split:
    """Distribute each class as evenly as possible across folds, numbered from 1 in ``fold``."""
    return deal(stage(with_random_keys(rows, seed)), label, Folds(folds))


def compute_class_weights(rows: DataFrame, label: str) -> DataFrame:
    """Return each split's negative and positive counts and their ratio, without splitting rows."""
    class_sizes = rows.agg(
        *[F.count_if(F.col(label) == value) for value in (0, 1)]
    ).first()
    counts_df = create_small_df(
        rows.sparkSession,
        [
            (name, *counts)
            for name, counts in compute_holdout_class_sizes(class_sizes).items()
        ],
        "split_name string, n_negative bigint, n_positive bigint",
    )
    return counts_df.withColumn("pos_weight", F.try_divide("n_negative", "n_positive"))


def _count_classes(rows: DataFrame, label: str) -> DataFrame:
    counts_df = rows.groupBy(F.col(label).alias("class")).agg(
        F.count("*").alias("size")
    )
    return counts_df.selectExpr("class", "string(class) AS text", "size")


def _assign_splits_by_join(
    keyed_df: DataFrame, label: str, strategy: Holdout | Folds
) -> Split:
    classes_df = stage(
        strategy.with_starts(stage(_count_classes(keyed_df, label).drop("text")))
    )
    offset_columns = [f"start_{i}" for i in range(len(strategy.parts) - 1)]
    bounds = [0, *classes_df.agg(*map(F.sum, [*offset_columns, "size"])).first()]
    keys_df = look_up(
        keyed_df.select(F.col(label).alias("class"), DRAW), classes_df, ["class"]
    )
    bucketed_keys = replace(
        RangeBucketedRows.of_hashes(keys_df, classes_df.columns, DRAW, bounds[-1]),
        few_groups=False,
    )
    start_ranks = {f"_{name}": F.col(name) for name in offset_columns}
    thresholds_df = bucketed_keys.keys_at(start_ranks, F.lit(1)).select(
        F.col("class").alias(label), *start_ranks
    )
    assigned_df = _with_split_column(
        look_up(keyed_df, thresholds_df, [label], "left"),
        strategy,
        list(map(F.col, start_ranks)),
    )
    sizes = {
        part: stop - start
        for part, (start, stop) in zip(strategy.parts, pairwise(bounds))
    }
    return Split(assigned_df.drop(*start_ranks), strategy.column, label, sizes)


def _with_split_column(
    keyed_df: DataFrame, strategy: Holdout | Folds, thresholds: Sequence[Column]
) -> DataFrame:
    split_index = count_true(
        (F.col(DRAW) >= threshold).eqNullSafe(True) for threshold in thresholds
    )
    return keyed_df.withColumn(
        strategy.column, F.get(F.lit(list(strategy.parts)), split_index)
    )


def _allocate_class_sizes(
    strategy: Holdout | Folds, class_sizes: Sequence[int]
) -> dict[Part, list[int]]:
    bounds = [[0] * len(class_sizes), *strategy.starts(class_sizes), class_sizes]
    return {
        part: [stop - start for start, stop in zip(*split_bounds)]
        for part, split_bounds in zip(strategy.parts, pairwise(bounds))
    }


def _with_retained_counts(
    classes_df: DataFrame, size: str, holdout_share: Fraction, name: str
) -> DataFrame:
    """DataFrame equivalent of ``_compute_retained_counts``.

    Uses decimal arithmetic because the product of two row counts may overflow 64 bits.
    """
    total = classes_df.agg(F.sum(size)).first()[0]
    n_retained = total - math.ceil(total * holdout_share)
    product = f"cast({size} AS decimal(19, 0)) * {n_retained}BD"
    allocations_df = classes_df.withColumn(name, F.expr(f"{product} div {total}BD"))
    n_unallocated = n_retained - allocations_df.agg(F.sum(name)).first()[0]
    remainder_order = [
        F.expr(f"{product} % {total}BD").desc(),
        F.asc_nulls_last("class"),
    ]
    ranked_df, _ = add_row_index(allocations_df, remainder_order, "_place")
    return ranked_df.withColumn(
        name, F.expr(f"{name} + int(_place < {n_unallocated})")
    ).drop("_place")


def _compute_retained_counts(
    class_sizes: Sequence[int], holdout_share: Fraction
) -> list[int]:
    """Return each class's row count after holding out ``holdout_share`` of the rows.

    Uses the largest remainder method, breaking ties in favor of earlier classes.
    """
    total = sum(class_sizes)
    n_retained = total - math.ceil(total * holdout_share)
    allocations = [divmod(size * n_retained, total or 1) for size in class_sizes]
    retained_counts = [quotient for quotient, _ in allocations]
    remainder_order = sorted(range(len(allocations)), key=lambda i: -allocations[i][1])
    for i in remainder_order[: n_retained - sum(retained_counts)]:
        retained_counts[i] += 1
    return retained_counts
