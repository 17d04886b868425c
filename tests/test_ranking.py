from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from staycast.operators import joins, ranking
from staycast.operators.distributions import quantiles, value_counts
from staycast.operators.ranking import RANGE, RangeBucketedRows, add_row_index
from staycast.sources.tables import create_small_df

RNG = np.random.default_rng(0)
DISTRIBUTIONS = {
    "one value": np.array([3.0]),
    "a third are equal": np.concatenate([RNG.normal(size=600), np.full(300, 0.25)]),
    "narrow, with far outliers": np.append(
        1e9 + RNG.random(900) / 100, [-1e300, 1e300]
    ),
    "signed zeros": np.array([0.0, -0.0, 1.0, -1.0] * 30),
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_quantiles_match_numpy(spark, as_if_large, shape):
    fractions = {
        "least": 0,
        "p01": 0.01,
        "third": 1 / 3,
        "median": 0.5,
        "p99": 0.99,
        "most": 1,
    }
    df = create_small_df(spark, DISTRIBUTIONS[shape][:, None], "x double").repartition(
        3
    )
    actual = quantiles(value_counts(df, ["x"]), fractions).first()
    assert actual[2:] == approx(
        np.quantile(DISTRIBUTIONS[shape], list(fractions.values())), rel=1e-15
    )


def test_range_buckets_stay_balanced_for_skewed_values(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 1000)
    skewed_col = F.when(F.col("id") < 3, F.col("id") * 1e300).otherwise(
        1 + F.col("id") * 1e-15
    )
    bucketed = RangeBucketedRows.of(
        spark.range(30_000).select(skewed_col.alias("x")), [], "x"
    )
    sizes = [row["count"] for row in bucketed.rows.groupBy(RANGE).count().collect()]
    assert len(sizes) >= 30 and max(sizes) < 2000


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_brute_force_sum(spark, as_if_large, descending):
    rows = [
        (group, float(key), key % 7) for group in ("a", None) for key in range(-60, 90)
    ]
    bucketed = RangeBucketedRows.of(
        create_small_df(spark, rows, "g string, x double, w int"), ["g"], "x"
    )
    actual = bucketed.running_totals({"sum": F.col("w")}, descending).collect()
    sign = -1 if descending else 1
    assert len(actual) == len(rows)
    for row in actual:
        group_rows = [(key, weight) for group, key, weight in rows if group == row.g]
        assert row.sum == sum(
            weight for key, weight in group_rows if sign * key <= sign * row.x
        )
        assert row.sum_total == sum(weight for _, weight in group_rows)


def test_row_index_is_sequential_across_partitions(spark, as_if_large, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(number % 3, f"{number * 7919 % 1000}é") for number in range(1000)]
    sort_order = [F.desc("a"), F.asc("b")]
    indexed_df, count = add_row_index(
        create_small_df(spark, rows, "a int, b string"), sort_order, "place"
    )
    expected = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert count == 1000
    assert indexed_df.sort("place").collect() == [
        (*row, i) for i, row in enumerate(expected)
    ]


def test_large_lookup_join_distributes_skewed_key_and_keeps_all_rows(
    spark, as_if_large, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(6000).select(
        "id", F.when(F.col("id") >= 3000, F.col("id")).alias("key")
    )
    lookup_df = create_small_df(
        spark, [(None, -1), *[(k, k) for k in range(5000)]], "key long, value long"
    )
    joined = joins.look_up(df, lookup_df, ["key"], "left").withColumn(
        "task", F.spark_partition_id()
    )
    joined = joined.collect()
    expected = {n: -1 if n < 3000 else n if n < 5000 else None for n in range(6000)}
    assert len(joined) == 6000 and {row.id: row.value for row in joined} == expected
    assert len({row.task for row in joined if row.key is None}) > 1
