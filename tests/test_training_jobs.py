from __future__ import annotations

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from staycast import SUBSCRIBERS, TableSpec
from staycast.model.baseline import L2_PENALTY, fit_logistic
from staycast.model.churn_model import ChurnModel
from staycast.model.datasets import Datasets
from staycast.model.descent import OptimizerConfig
from staycast.model.network import Network
from staycast.model.training import TrainingSettings
from staycast.operators.splits import assign_holdout_splits
from staycast.plans import end_to_end
from staycast.plans.experiments import compute_baseline_odds_ratios, search_settings
from staycast.plans.promotion import retrain_and_promote
from staycast.plans.training import fine_tune, train_model
from staycast.queries import training as queries
from staycast.session import run_concurrently
from staycast.sources.tables import load
from staycast.subscribers import COLUMNS
from tests.brute_force import pairwise_auc
from tests.made_up import csv_line, create_df, generate_dirty_subscriber, subscriber


def test_five_epochs_match_logistic_regression_test_auc(spark, small_dir):
    scored = queries.fit_classifier(spark, small_dir).toPandas()
    train, test = (scored[scored.split_name == name] for name in ("train", "test"))

    data = Datasets.of_export(load(spark, small_dir, "subscribers_raw"), SUBSCRIBERS)
    with data.blocks() as blocks:
        coefficients = fit_logistic(blocks, data.pos_weight)[:-1]
    labels, vectors = zip(
        *data.split.part("test").select("label", data.features.vector).collect()
    )
    linear_auc = pairwise_auc(labels, np.array(vectors) @ coefficients)
    assert pairwise_auc(test.label, test.probability) > linear_auc - 0.01
    assert train.groupby("label").probability.mean().mean() == approx(0.5, abs=0.05)
    assert (scored.prediction == (scored.probability >= 0.5)).all()


def test_saved_model_reproduces_metrics(spark, export, output):
    run = train_model(
        spark, export, output.path, TrainingSettings(OptimizerConfig(0.01), patience=2)
    )
    metrics = run.metrics.read().first()
    history = run.history.read().sort("epoch_no").collect()
    model = ChurnModel.load(spark, run.model.path)
    scored = model.score_cleaned(
        assign_holdout_splits(run.usable_rows.read(), "label").rows
    ).toPandas()
    val, test = (scored[scored.split_name == name] for name in ("val", "test"))

    assert len(scored) + metrics.n_unusable == export.count()
    assert metrics.n_test == len(test) == math.ceil(len(scored) / 5)
    assert metrics.epochs_run == len(history) == metrics.best_epoch + 2
    assert [row.epoch_no for row in history if row.is_best] == [metrics.best_epoch]
    assert model.val_auc == metrics.val_auc == max(row.val_auc for row in history)
    assert metrics.val_auc == approx(pairwise_auc(val.label, val.logit))
    assert (
        model.test_auc
        == metrics.test_auc
        == approx(pairwise_auc(test.label, test.logit))
    )
    churn_report = run.class_report.read().where("row_name = 'Churn'").first()
    assert (churn_report.f1, churn_report.support) == (
        approx(metrics.test_f1),
        test.label.sum(),
    )
    assert churn_report.precision == approx(test[test.prediction == 1].label.mean())


def test_full_training_run_stops_early_and_is_deterministic(spark, tiny_dir):
    summary, history, trials = run_concurrently(
        spark,
        lambda: queries.train_churn_model(spark, tiny_dir).first(),
        lambda: queries.training_history(spark, tiny_dir).sort("epoch_no").collect(),
        lambda: queries.hyperparameter_search(spark, tiny_dir)
        .sort("trial_no")
        .collect(),
    )
    (best,) = [epoch for epoch in history if epoch.is_best]
    assert (summary.best_epoch, summary.val_auc) == (best.epoch_no, best.val_auc)
    assert summary.epochs_run == len(history) == best.epoch_no + 15
    assert history[0].learning_rate == 0.001 > history[-1].learning_rate
    assert trials[1][1:3] == (0.001, 0.3)
    assert trials[1].val_auc == max(epoch.val_auc for epoch in history[:5])


def test_resumed_run_matches_uninterrupted_run(spark, tiny_dir):
    rows = queries.train_resume(spark, tiny_dir).sort("attempt", "epoch_no").collect()
    resumed, uninterrupted = rows[:6], rows[6:]
    assert [row.start_no for row in rows] == [1, 1, 1, 2, 2, 2] + [1] * 6
    assert [row[3:] for row in resumed] == [row[3:] for row in uninterrupted]


def test_restart_reuses_split_and_ignores_truncated_checkpoint(spark, export, output):
    settings = TrainingSettings(epochs=3)
    run = train_model(spark, export, output.path, settings, pause_after=2)
    assert not run.metrics.exists()
    last_checkpoint = run.saves.read_bytes(run.saves.find("*.npz")[-1])
    run.saves.write_bytes("000003-cut-off.npz", last_checkpoint[:5000])

    with pytest.raises(ValueError, match="holds another run"):
        train_model(spark, export, output.path, replace(settings, seed=1))
    with pytest.raises(ValueError, match="holds another run"):
        train_model(
            spark,
            export.withColumn("tenure", F.col("tenure") + 1),
            output.path,
            settings,
        )
    train_model(spark, export.repartition(3), output.path, settings)
    history = run.history.read().sort("epoch_no").collect()
    assert [row[:2] for row in history] == [(1, 1), (2, 1), (3, 2)]
    assert (
        len({row.n_train for row in history}) == len(run.feature_state.versions()) == 1
    )


def test_training_raises_on_missing_class(spark, export, output):
    with pytest.raises(ValueError, match="needs both classes"):
        train_model(spark, export.withColumn("churn", F.lit("No")), output.path)


def test_training_handles_dirty_and_tiny_datasets(spark, output):
    rng = random.Random(0)
    tables = {
        "odd": [generate_dirty_subscriber(rng) for _ in range(200)]
        + [subscriber(total_charges="1e200")] * 9,
        "few": [
            subscriber(tenure=n, churn=churn) for n in (1, 2) for churn in ("Yes", "No")
        ],
    }
    for name, rows in tables.items():
        run = train_model(
            spark,
            create_df(spark, rows),
            (output / name).path,
            TrainingSettings(epochs=2),
        )
        assert all(math.isfinite(row.val_loss) for row in run.history.read().collect())
    assert run.metrics.read().select("n_train", "best_epoch", "test_auc").first() == (
        2,
        1,
        None,
    )


@pytest.mark.parametrize(
    "roles", [{"numeric": ("amount",)}, {"categorical": ("size",)}]
)
def test_training_supports_custom_table_spec(spark, output, roles):
    orders_df = spark.range(600).selectExpr(
        "id",
        "id AS amount",
        "string(id div 100) AS size",
        "IF(id < 200, 'back', 'kept') AS fate",
    )
    spec = TableSpec(key=("id",), target="fate", positive="back", **roles)
    run = train_model(
        spark,
        orders_df,
        output.path,
        TrainingSettings(OptimizerConfig(0.01), epochs=2),
        spec,
    )
    assert run.metrics.read().first().test_auc > 0.99


def test_training_learns_all_categories_of_high_cardinality_feature(spark, output):
    orders_df = spark.range(48_000).selectExpr(
        "id",
        "string(id % 40000) AS shop",
        "string(id % 3) AS size",
        "string(hash(id) % 4) AS fate",
    )
    spec = TableSpec(("id",), "fate", "0", categorical=("shop", "size"))
    odds_ratios = (
        compute_baseline_odds_ratios(orders_df, spec)
        .toPandas()
        .set_index(["feature", "category"])
        .odds_ratio
    )
    orders_pdf = orders_df.toPandas()
    weights = np.log(odds_ratios)
    logits = (
        sum(orders_pdf[name].map(weights[name]) for name in spec.categorical)
        + weights.iloc[0]
    )
    labels = orders_pdf.fate == "0"
    residuals = (1 / (1 + np.exp(-logits)) - labels) * np.where(
        labels, 1 / labels.mean() - 1, 1
    )
    assert len(odds_ratios) == 40_004 and abs(residuals.mean()) < 1e-11
    for name in spec.categorical:
        gradient = (
            residuals.groupby(orders_pdf[name]).sum() / len(orders_pdf)
            + L2_PENALTY * weights[name]
        )
        assert gradient.abs().max() < 1e-11

    settings = TrainingSettings(
        OptimizerConfig(0.01, 0, 2_000), 1, test_share=0, val_share=0, blocks=2
    )
    data = Datasets.of_export(orders_df, spec, settings)
    data.train_fixed(settings).save(output)
    model = ChurnModel.load(spark, output.path)
    assert model.features.width == 40_003
    assert (
        model.score(orders_df, spec).agg(F.count_distinct("logit")).first()[0] > 40_000
    )


def test_search_saves_and_tests_only_best_trial(spark, export, output):
    trials_df = search_settings(
        spark, export, output.path, (0.003, 1e-6), (0.2,), TrainingSettings(epochs=2)
    )
    low_lr, high_lr = trials_df.sort("trial_no").collect()
    model = ChurnModel.load(spark, (output / "model").path)
    assert (low_lr.learning_rate, low_lr.is_chosen, low_lr.test_auc) == (
        1e-6,
        False,
        None,
    )
    assert high_lr.is_chosen and high_lr.val_auc > low_lr.val_auc
    assert (model.dropout, model.val_auc, model.test_auc) == (
        0.2,
        high_lr.val_auc,
        high_lr.test_auc,
    )


def test_cross_validation_holds_out_each_fold_once_and_meets_min_auc(spark, tiny_dir):
    folds = queries.cross_validation(spark, tiny_dir).toPandas()
    assert (folds.n_train + folds.n_held_out == folds.n_held_out.sum()).all()
    assert folds.n_positive.is_monotonic_decreasing and np.ptp(folds.n_positive) <= 1
    assert folds.auc.min() > 0.75


def test_baseline_churn_odds_decrease_with_contract_length(spark, tiny_dir):
    rows = queries.logistic_baseline(spark, tiny_dir).collect()
    odds_ratios = {
        row.category: row.odds_ratio for row in rows if row.feature == "contract"
    }
    assert [row.slot for row in rows] == list(range(-1, len(rows) - 1))
    assert (
        odds_ratios["Month-to-month"]
        > odds_ratios["One year"]
        > odds_ratios["Two year"]
    )


def test_fine_tuning_starts_from_saved_weights(spark, tiny_dir, model):
    history = queries.fine_tune_model(spark, tiny_dir).sort("epoch_no").collect()
    assert [row[:3] for row in history] == [
        (n, model.model_id, model.features.width) for n in range(4)
    ]
    assert history[0].val_auc > 0.75 and history[3].val_loss != history[0].val_loss
    assert [row for row in history if row.is_best] == [
        max(history, key=lambda row: row.val_auc)
    ]


def test_fine_tuning_keeps_original_weights_when_no_epoch_improves(
    spark, export, model, output
):
    bad_settings = TrainingSettings(
        OptimizerConfig(learning_rate=1.0, weight_decay=100), epochs=1
    )
    fine_tune(spark, export, model, output.path, bad_settings)
    saved_model = ChurnModel.load(spark, (output / "model").path)
    assert saved_model.network.values.tolist() == model.network.values.tolist()
    assert saved_model.features == model.features


def test_promotion_requires_higher_auc_and_retraining_requires_new_outcomes(
    spark, small_dir, export, model, output
):
    updates_df = load(spark, small_dir, "subscriber_updates")
    untrained_model = replace(model, network=Network.fresh(model.features.width, 0))

    def run_cycle(feed_df, settings, **kwargs):
        decisions_df = retrain_and_promote(
            spark, export, feed_df, untrained_model, output.path, settings, **kwargs
        )
        return decisions_df.sort("cycle_no").collect()

    zero_lr_settings = TrainingSettings(OptimizerConfig(learning_rate=0), epochs=1)
    run_cycle(updates_df.where("sent_at < '2025-04-01'"), TrainingSettings(epochs=2))
    first, second = run_cycle(updates_df, zero_lr_settings)
    assert first.is_promoted and first.new_auc > first.live_auc
    assert not second.is_promoted and second.live_model_id == first.new_model_id
    assert second.test_from > first.test_from and second.n_train > first.n_train
    assert (
        ChurnModel.load(spark, (output / "live").path).model_id
        == second.serving_model_id
    )
    assert run_cycle(updates_df.union(updates_df), TrainingSettings()) == [
        first,
        second,
    ]

    *_, third = run_cycle(
        updates_df.where("sent_at >= '2025-05-01'"),
        zero_lr_settings,
        min_test_rows=10**6,
    )
    assert third.cycle_no == 3 and third.n_outcomes < second.n_outcomes
    reasons = [decision.reason for decision in (first, second, third)]
    assert reasons == ["higher AUC", "no higher AUC", "fewer than 1000000 test rows"]


def test_end_to_end_job_skips_completed_stages_on_restart(
    spark, tmp_path, output, monkeypatch
):
    rng = random.Random(1)
    landing_dir = tmp_path / "landing"
    lines = [csv_line(generate_dirty_subscriber(rng)) for _ in range(150)]
    landing_dir.mkdir()
    (landing_dir / "export.csv").write_text(
        "\n".join([",".join(COLUMNS), *lines, "end of export"])
    )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(end_to_end, "train_model", interrupt)
        end_to_end.csv_to_model(
            spark, str(landing_dir), output.path, TrainingSettings(epochs=1)
        )
    monkeypatch.setattr(end_to_end, "ingest_csv", interrupt)
    monkeypatch.setattr(end_to_end, "audit_export", interrupt)
    summary = end_to_end.csv_to_model(
        spark, str(landing_dir), output.path, TrainingSettings(epochs=1)
    ).first()
    assert (summary.n_accepted, summary.n_rejected) == (
        150,
        1,
    ) and summary.test_auc is not None

    (landing_dir / "late.csv").write_text("more")
    with pytest.raises(ValueError, match="holds another run"):
        end_to_end.csv_to_model(
            spark, str(landing_dir), output.path, TrainingSettings(epochs=1)
        )
