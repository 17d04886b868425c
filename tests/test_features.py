from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pytest import approx

from staycast import SUBSCRIBERS, TableSpec
from staycast.operators import features
from staycast.operators.cleaning import usable_rows
from staycast.operators.features import FeatureState, Slot
from staycast.plans.datasets import prepare_datasets
from staycast.queries import features as queries
from staycast.queries.features_sql import ONE_HOT
from staycast.sources.tables import VersionedTable, create_small_df
from tests.comparison import connect, diff_tables
from tests.made_up import track_scans

SPEC = TableSpec(
    (), "y", "1", numeric=("x", "same"), binary=("flag",), categorical=("kind",)
)
SCHEMA = "x double, same double, flag int, kind string"


@pytest.fixture
def training(spark):
    return create_small_df(
        spark, [(1, 0.1, 0, "b"), (2, 0.1, 1, None), (3, 0.1, 0, "a")], SCHEMA
    )


def test_vectorizes_seen_and_unseen_categories_and_incomplete_rows(spark, training):
    state = FeatureState.fit(training, SPEC)
    rows = [(1, 0.1, 0, "a"), (2, 1.1, 2, "b"), (3, 0.1, 1, None), (2, 0.1, 0, "A")]
    rows += [(math.inf, 0.1, 0, "a"), (2, 0.1, None, "a")]
    vectors = [
        row[0]
        for row in create_small_df(spark, rows, SCHEMA).select(state.vector).collect()
    ]
    assert vectors == [
        approx([-1.224745, 0, 0, 1, 0, 0]),
        approx([0, 1, 2, 0, 1, 0]),
        approx([1.224745, 0, 1, 0, 0, 1]),
        [0, 0, 0, 0, 0, 0],
        None,
        None,
    ]


def test_categories_sort_by_code_point_and_allow_special_characters(spark):
    categories = ["😀", "～", "", "a'b\"c\\", "Z", "${x}", "a\nb"]
    df = create_small_df(
        spark, [(0, 0, 0, category) for category in categories], SCHEMA
    )
    state = FeatureState.fit(df, SPEC)
    assert [slot.category for slot in state.slots[3:]] == sorted(categories)
    assert [
        state.slots[row[0][0]].category for row in df.select(state.hot).collect()
    ] == categories


def test_one_hot_encoding_matches_mllib(export):
    df = usable_rows(export, SUBSCRIBERS).select("payment_method").dropna()
    state = FeatureState.fit(
        df, TableSpec((), "y", "1", categorical=("payment_method",))
    )
    indexer = StringIndexer(
        inputCol="payment_method", outputCol="i", stringOrderType="alphabetAsc"
    )
    encoder = OneHotEncoder(inputCol="i", outputCol="theirs", dropLast=False)
    encoded_df = Pipeline(stages=[indexer, encoder]).fit(df).transform(df.distinct())
    assert all(
        list(row.theirs) == row[1]
        for row in encoded_df.select("theirs", state.vector).collect()
    )


def test_feature_state_save_load_round_trip(training, output):
    state = FeatureState.fit(training, SPEC)
    state.save(output)
    assert FeatureState.load(output) == state


def test_feature_state_rejects_out_of_order_slots():
    with pytest.raises(ValueError, match="numeric, binary, then categorical"):
        FeatureState((Slot("flag", "binary"), Slot("x", "numeric", mean=0, scale=1)))


def test_join_based_encoding_matches_inline_encoding(training, monkeypatch):
    monkeypatch.setattr(features, "INLINE_CATEGORIES", 1)
    state = FeatureState.fit(training.limit(2), SPEC)
    vector_pairs = (
        state.with_vector(training, "joined").select("joined", state.vector).collect()
    )
    assert len(vector_pairs) == training.count() and all(
        joined == inline for joined, inline in vector_pairs
    )


def test_one_hot_joins_vocabulary_too_large_to_collect(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(features, "INLINE_CATEGORIES", 30)
    expected = connect(tiny_dir).sql(ONE_HOT).to_arrow_table()
    assert diff_tables(queries.one_hot(spark, tiny_dir).toArrow(), expected) == []


def test_features_are_fitted_on_train_split_only(spark, export, output):
    tracked_df, get_scan_count = track_scans(export)
    prepared = prepare_datasets(
        spark, tracked_df, output.path, test_share=0.1, val_share=0.3
    )
    rows = VersionedTable(output / "datasets").read().collect()
    assert (get_scan_count(), len(rows) + prepared.n_unusable) == (1, export.count())
    assert sum(row.split_name == "test" for row in rows) == math.ceil(len(rows) / 10)
    assert VersionedTable(output / "unusable_rows").read().exceptAll(export).isEmpty()
    assert (
        VersionedTable(output / "unusable_rows").read().count()
        == prepared.n_unusable
        > 0
    )
    assert FeatureState.load(output / "feature_state") == prepared.features

    x_train = np.array([row.features for row in rows if row.split_name == "train"])
    assert x_train[:, :3].mean(axis=0) == approx(0, abs=1e-6)
    assert x_train[:, :3].std(axis=0) == approx(1)
    assert x_train[:, 9:].max(axis=0) == approx(1) and x_train[:, 9:].sum(
        axis=1
    ) == approx(10)


def test_prepare_datasets_query_serializes_feature_vectors(spark, tiny_dir):
    rows = queries.prepare_datasets(spark, tiny_dir).collect()
    assert sum(row.split_name == "test" for row in rows) == math.ceil(len(rows) / 5)
    assert {row.input_dim - len(row.other_slots.split(",")) for row in rows} == {3}
