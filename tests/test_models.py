from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from staycast import SUBSCRIBERS
from staycast.model import assessment
from staycast.model.churn_model import ChurnModel, export_models
from staycast.operators.cleaning import usable_rows
from staycast.plans.scoring import score_accounts
from staycast.queries import evaluation
from staycast.sources.tables import VersionedTable, load
from tests.brute_force import forward, pairwise_auc
from tests.made_up import create_df, subscriber


def test_save_load_roundtrip_preserves_scores(spark, model, export, output):
    replace(model, val_auc=0.8, test_auc=0.7).save(output)
    loaded = ChurnModel.load(spark, output.path)
    assert replace(loaded, network=model.network) == replace(
        model, val_auc=0.8, test_auc=0.7
    )
    before_df, after_df = (
        m.score(export, SUBSCRIBERS).select("logit") for m in (model, loaded)
    )
    assert before_df.collect() == after_df.collect()


@pytest.mark.parametrize(
    "column, damaged, complaint",
    [
        ("input_dim", "input_dim + 1", "needs dense1.weight of shape"),
        ("slots", "slice(slots, 1, input_dim - 1)", "slots"),
        (
            "tensors",
            "filter(tensors, t -> t.tensor_name != 'norm2.bias')",
            "no such tensor",
        ),
        (
            "tensors",
            "transform(tensors, t -> named_struct("
            "'tensor_name', t.tensor_name, 'shape', t.shape, 'weights', slice(t.weights, 1, 2)))",
            "do not fill",
        ),
    ],
)
def test_inconsistent_model_is_rejected(
    spark, model, output, column, damaged, complaint
):
    corrupt_df = model.to_frame(spark).withColumn(column, F.expr(damaged))
    with pytest.raises(ValueError, match=complaint):
        ChurnModel.load(spark, corrupt_df)
    with pytest.raises(ValueError, match="do not fit its input_dim"):
        export_models(corrupt_df, output)


def test_exported_model_loads_from_its_partition_directory(
    spark, tiny_dir, model, output
):
    export_models(load(spark, tiny_dir, "saved_models"), output)
    (model_dir,) = output.find(f"*/model={model.model_id}")
    loaded = ChurnModel.load(spark, (output / model_dir).path)
    assert replace(loaded, network=model.network) == model
    assert loaded.network.values.tolist() == model.network.values.tolist()


def test_load_selects_latest_model_and_breaks_ties_by_highest_id(spark, tiny_dir):
    models_df = load(spark, tiny_dir, "saved_models")
    ids = sorted(row.model_id for row in models_df.select("model_id").collect())
    backdated_df = models_df.withColumn("saved_at", F.col("model_id") != ids[-1])
    assert ChurnModel.load(spark, backdated_df).model_id == ids[-2]
    with pytest.raises(ValueError, match="no saved model"):
        ChurnModel.load(spark, models_df.limit(0))


def test_scoring_job_keeps_all_accounts_and_overwrites_on_rerun(
    spark, model, export, output
):
    accounts = [
        subscriber(customer_id=" a", total_charges="0"),
        subscriber(
            customer_id="b", total_charges="unbilled", contract=" Month-to-month\t"
        ),
        subscriber(customer_id="c", total_charges="0", contract="month-to-month"),
        subscriber(customer_id="d", gender="Unknown"),
        subscriber(customer_id="e", total_charges="1e300"),
    ]
    score_accounts(spark, export, model, output.path)
    score_accounts(spark, create_df(spark, accounts).drop("churn"), model, output.path)
    scores = {
        row.customer_id: row.probability
        for row in VersionedTable(output).read().collect()
    }
    assert scores.keys() == {" a", "b", "c", "d", "e"}
    assert scores[" a"] == scores["b"] != scores["c"] > 0 and scores["d"] is None
    assert 0 <= scores["e"] <= 1


def test_compare_models_ranks_across_multiple_passes(model, export, monkeypatch):
    monkeypatch.setattr(assessment, "MODELS_PER_PASS", 2)
    model_copies = [replace(model, model_id=model_id) for model_id in (3, 1, 2)]
    actual = assessment.compare_models(
        usable_rows(export, SUBSCRIBERS), model_copies
    ).collect()
    assert sorted((row.model_id, row.position) for row in actual) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_importance_matches_global_permutation(
    spark, tiny_dir, model, export, as_if_large
):
    rows = (
        usable_rows(export, SUBSCRIBERS)
        .select("label", model.features.vector)
        .collect()
    )
    labels, vectors = (np.array(column) for column in zip(*rows))
    importances = evaluation.permutation_importance(spark, tiny_dir).collect()
    rng = np.random.default_rng(0)
    tensors = model.network.tensors
    assert [row.feature for row in importances] == list(SUBSCRIBERS.features)
    for row in importances:
        feature_mask = np.array(
            [slot.feature == row.feature for slot in model.features.slots]
        )
        permuted = (
            np.where(feature_mask, rng.permutation(vectors), vectors) for _ in range(10)
        )
        aucs = [pairwise_auc(labels, forward(tensors, matrix)) for matrix in permuted]
        assert row.base_auc == approx(
            pairwise_auc(labels, forward(tensors, vectors)), abs=1e-5
        )
        assert row.scrambled_auc == approx(
            np.mean(aucs), abs=6 * np.std(aucs)
        ), row.feature


def test_importance_is_null_for_single_class_or_empty_input(model, export):
    for predicate in ("label = 1", "label = 2"):
        df = usable_rows(export, SUBSCRIBERS).filter(predicate)
        importances = assessment.permutation_importance(df, model).collect()
        assert [row[1:] for row in importances] == [(None, None, None)] * 19
