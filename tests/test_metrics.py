from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pytest import approx

from staycast import SUBSCRIBERS
from staycast.operators import metrics, sketches
from staycast.operators.cleaning import parse_numeric_columns, tidy
from staycast.queries import audit, evaluation
from staycast.sources.tables import load, create_small_df
from tests.brute_force import pairwise_auc

SCHEMA = "g string, label int, logit double"


@pytest.fixture
def ten_scores(spark):
    """Ten scored rows that include ties and two scores exactly at the decision threshold."""
    labels = [1, 0, 1, 1, 0, 0, 1, 0, 0, 0]
    probabilities = [0.9, 0.8, 0.8, 0.5, 0.5, 0.3, 0.2, 0.1, 0.1, 0.05]
    rows = [
        ("g", label, math.log(p / (1 - p))) for label, p in zip(labels, probabilities)
    ]
    return create_small_df(spark, rows, SCHEMA)


def test_summary_matches_hand_computed_metrics(ten_scores):
    losses = [metrics.weighted_loss(weight) for weight in (1, 1.5)]
    actual = metrics.summarize(ten_scores, []).select("auc", "f1", *losses).first()
    assert actual == approx((19 / 24, 2 / 3, 0.555236, 0.686791), abs=1e-6)


def test_class_report_matches_hand_computed_metrics(ten_scores):
    confusion_df = ten_scores.agg(*metrics.confusion_counts())
    report = {
        row[0]: row[1:]
        for row in metrics.class_report(confusion_df, [], "np").collect()
    }
    assert confusion_df.first() == (3, 2, 1, 4)
    assert report["p"] == approx((0.6, 0.75, 2 / 3, 4))
    assert report["accuracy"] == (None, None, 0.7, 10)
    assert report["weighted avg"][2] == approx(0.703030)


def test_auc_across_range_buckets_matches_pairwise_and_mllib(spark, as_if_large):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 900)
    logits = np.where(rng.random(900) < 1 / 3, 0.5, rng.normal(labels).round(2))
    scored_df = create_small_df(spark, zip([None] * 900, labels, logits), SCHEMA)
    auc = metrics.summarize(scored_df, ["g"]).first().auc
    assert auc == pairwise_auc(labels, logits)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="logit", numBins=0)
    assert auc == approx(evaluator.evaluate(scored_df))


def test_early_stopping_requires_strict_improvement_and_ignores_later_epochs(spark):
    runs = {
        "ties": [0.6, 0.7, 0.7, 0.7, 0.9],
        "just in time": [0.6, 0.5, 0.7, 0.6],
        "undefined": [None, None, 0.8],
    }
    rows = [
        (run, epoch, auc)
        for run, aucs in runs.items()
        for epoch, auc in enumerate(aucs, 1)
    ]
    epochs_df = create_small_df(spark, rows, "run string, epoch_no int, auc double")
    actual = {
        row[0]: row[1:]
        for row in metrics.replay_early_stopping(epochs_df, "run", 2).collect()
    }
    assert actual == {
        "ties": (2, 0.7, 4, True),
        "just in time": (3, 0.7, 4, False),
        "undefined": (None, None, 2, True),
    }


def test_approx_auc_is_accurate_across_logit_distributions(spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(12_000) < 0.2).astype(int)
    base_logits = rng.normal(labels)
    distributions = {
        "huge": base_logits * 1e300,
        "crowded": 5 + base_logits * 1e-12,
        "coarse": base_logits.round(),
        "mostly equal": np.where(rng.random(len(base_logits)) < 0.7, 0.0, base_logits),
        "signed zeros": np.where(labels, -0.0, 0.0),
    }
    rows = [
        (name, *row)
        for name, logits in distributions.items()
        for row in zip(labels, logits)
    ]
    scored_df = create_small_df(
        spark, [*rows, ("one class", 0, 1.0)], SCHEMA
    ).repartition(9)
    actual = {row.g: row[1:] for row in sketches.approx_auc(scored_df, ["g"]).collect()}
    assert actual.pop("one class") == (0, 1, None)
    for name, logits in distributions.items():
        expected_auc = approx(pairwise_auc(labels, logits), abs=0.003)
        assert actual[name] == (labels.sum(), (1 - labels).sum(), expected_auc), name


def test_approx_auc_is_close_to_exact_for_logged_runs(spark, small_dir):
    exact = {
        row[:3]: row.auc
        for row in evaluation.evaluate_scores(spark, small_dir).collect()
    }
    estimates = evaluation.approx_roc_auc(spark, small_dir).collect()
    assert {row[:3]: row.auc_estimate for row in estimates} == approx(exact, abs=0.003)


def test_approx_percentiles_are_within_rank_tolerance(spark, small_dir):
    export_pdf = parse_numeric_columns(
        tidy(load(spark, small_dir, "subscribers_raw")), SUBSCRIBERS
    ).toPandas()
    rows = audit.approx_percentiles(spark, small_dir).collect()
    assert len(rows) == 15
    for feature, percent, n_values, estimate in rows:
        values = export_pdf[feature][np.isfinite(export_pdf[feature])]
        assert n_values == len(values)
        assert (values < estimate).sum() <= (percent / 100 + 0.0002) * n_values + 1
        assert (values <= estimate).sum() >= (percent / 100 - 0.0002) * n_values - 1


def test_approx_cardinality_is_within_three_percent(spark, small_dir):
    export_pdf = tidy(load(spark, small_dir, "subscribers_raw")).toPandas()
    exact = export_pdf.nunique(dropna=False).to_dict() | {
        "whole_row": len(export_pdf.drop_duplicates()),
        "payload": len(export_pdf.drop(columns="customer_id").drop_duplicates()),
    }
    estimates = audit.approx_cardinality(spark, small_dir).collect()
    assert {row.n_rows for row in estimates} == {len(export_pdf)}
    assert {row.subject: row.distinct_estimate for row in estimates} == approx(
        exact, rel=0.03
    )


def test_sketches_handle_empty_table(export):
    empty_df = export.limit(0)
    assert sketches.approx_percentiles(empty_df, ["tenure"], [50]).first() == (
        "tenure",
        50,
        0,
        None,
    )
    estimates = sketches.approx_cardinality(empty_df, SUBSCRIBERS).collect()
    assert [row[1:] for row in estimates] == [(0, 0)] * 23
