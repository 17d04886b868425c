from __future__ import annotations

import math
from collections import Counter
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from staycast.operators import splits
from staycast.operators.splits import (
    DRAW,
    compute_holdout_class_sizes,
    stratified_folds,
    stratified_split,
)
from staycast.queries import features
from staycast.sources.tables import create_small_df


def count_split_sizes(rows, split_col: str, label_col: str) -> Counter:
    return Counter((row[split_col], row[label_col]) for row in rows)


def get_expected_split_sizes(split_sizes: dict, labels: list) -> Counter:
    return Counter(
        {
            (split, label): n
            for split, sizes in split_sizes.items()
            for label, n in zip(labels, sizes)
        }
    )


def test_holdout_sizes_for_known_class_counts():
    split_sizes = compute_holdout_class_sizes([5174, 1869])
    assert split_sizes == {
        "train": [3104, 1121],
        "val": [1035, 374],
        "test": [1035, 374],
    }


def test_tied_remainders_go_to_the_first_class():
    assert compute_holdout_class_sizes([1, 1, 1]) == {
        "train": [1, 0, 0],
        "val": [0, 1, 0],
        "test": [0, 0, 1],
    }


@given(st.lists(st.integers(1, 10**13), max_size=6))
def test_holdout_sizes_are_exact_and_preserve_class_proportions(class_sizes):
    split_sizes = compute_holdout_class_sizes(class_sizes)
    total = sum(class_sizes)
    n_test = -(-total // 5)
    assert (sum(split_sizes["test"]), sum(split_sizes["val"])) == (
        n_test,
        -(-(total - n_test) // 4),
    )
    for size, train, val, test in zip(class_sizes, *split_sizes.values()):
        assert train + val + test == size and min(train, val, test) >= 0
        assert abs(test * total - size * n_test) < total


def test_rejects_fractions_that_leave_no_training_rows():
    with pytest.raises(ValueError, match="nothing to train on"):
        compute_holdout_class_sizes([10], test=0.5, val=0.5)


@pytest.fixture
def lopsided(spark):
    """Skewed rows and their DataFrame: one-third duplicates, a null class, a single-row class."""
    rows = [("hot", "a")] * 500 + [(None, None)] * 9 + [("x", "é")]
    rows += [(f"id{number}", "ab"[number % 4 == 0]) for number in range(990)]
    return rows, create_small_df(spark, rows, "id string, kind string")


def test_split_is_exact_and_assigns_duplicates_individually(lopsided, as_if_large):
    rows, df = lopsided
    actual = stratified_split(df, "kind").rows.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    expected = get_expected_split_sizes(
        compute_holdout_class_sizes([1242, 248, 1, 9]), ["a", "b", "é", None]
    )
    assert count_split_sizes(actual, "split_name", "kind") == expected
    duplicate_counts = Counter(row.split_name for row in actual if row.id == "hot")
    assert dict(duplicate_counts) == approx(
        {"train": 300, "val": 100, "test": 100}, abs=30
    )


def test_split_depends_on_seed_but_not_row_order(lopsided):
    def collect_assignments(input_df, seed=42):
        return Counter(
            stratified_split(input_df, "kind", seed=seed).rows.drop(DRAW).collect()
        )

    _, df = lopsided
    assert collect_assignments(df) == collect_assignments(
        df.orderBy(F.desc("id")).repartition(7)
    )
    assert collect_assignments(df) != collect_assignments(df, seed=1)


def test_fold_sizes_are_balanced_per_class(lopsided):
    split = stratified_folds(lopsided[1], "kind", 5)
    fold_sizes = count_split_sizes(split.rows.collect(), "fold", "kind")
    assert [fold_sizes[fold, "a"] for fold in range(1, 6)] == [249, 249, 248, 248, 248]
    assert [fold_sizes[fold, None] for fold in range(1, 6)] == [2, 2, 2, 2, 1]
    assert fold_sizes[1, "é"] == split.class_size("é", 1) == 1


def test_empty_table_produces_empty_splits(lopsided):
    split = stratified_split(lopsided[1].limit(0), "kind")
    assert split.rows.collect() == [] and split.size("train") == 0


@pytest.mark.parametrize("deal", [stratified_split, partial(stratified_folds, folds=3)])
def test_join_based_assignment_matches_inline_literals(
    lopsided, as_if_large, monkeypatch, deal
):
    inline = deal(lopsided[1], "kind")
    monkeypatch.setattr(splits, "INLINE_CLASSES", 2)
    joined = deal(lopsided[1], "kind")
    assert Counter(joined.rows.collect()) == Counter(inline.rows.collect())
    assert joined.sizes == inline.sizes
    assert joined.class_size(None, *joined.sizes) == 9


def test_split_sizes_are_exact_for_high_cardinality_labels(spark):
    df = spark.range(70_000).selectExpr("id", "id % 20000 AS kind")
    actual = stratified_split(df, "kind", distinct=True).rows.collect()
    expected = get_expected_split_sizes(
        compute_holdout_class_sizes([4] * 10_000 + [3] * 10_000), range(20_000)
    )
    assert count_split_sizes(actual, "split_name", "kind") == expected


@pytest.mark.parametrize(
    "query, label",
    [
        (features.stratified_split, "label"),
        (features.stratified_split_multiclass, "stratum"),
    ],
)
def test_split_queries_produce_expected_sizes(spark, tiny_dir, query, label):
    rows = query(spark, tiny_dir).collect()
    labels, class_sizes = zip(*sorted(Counter(row[label] for row in rows).items()))
    assert count_split_sizes(rows, "split_name", label) == get_expected_split_sizes(
        compute_holdout_class_sizes(class_sizes), labels
    )
    first_half = sorted(rows, key=lambda row: str(row[0]))[: len(rows) // 2]
    train_fraction = sum(row.split_name == "train" for row in first_half) / len(
        first_half
    )
    assert train_fraction == approx(0.6, abs=2 / math.sqrt(len(rows)))
