"""Check every training method against an MLlib logistic regression baseline on 10,000+ rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from staycast import SUBSCRIBERS
from staycast.model.datasets import positive_class_weight, split_by_settings
from staycast.model.stages import FeatureEncoder
from staycast.model.training import TrainingSettings
from staycast.operators.cleaning import clean, is_complete, usable_rows
from staycast.operators.splits import stratified_folds
from staycast.plans.end_to_end import csv_to_model
from staycast.plans.pipeline import train_and_score
from staycast.queries import training
from staycast.session import run_concurrently
from staycast.sources.csv import write_csv
from staycast.sources.inputs import read_source
from staycast.sources.tables import load
from tests.brute_force import pairwise_auc

METRIC_TOLERANCE = 0.03


@pytest.fixture(scope="module")
def usable(spark, small_dir):
    df = usable_rows(load(spark, small_dir, "subscribers_raw"), SUBSCRIBERS)
    assert df.count() >= 10_000
    return df


def fit_linear_scorer(split, *split_names):
    pos_weight = positive_class_weight(
        *(split.class_size(label, *split_names) for label in (0, 1))
    )
    train_df = split.part(*split_names).withColumn(
        "weight", 1 + (pos_weight - 1) * F.col("label")
    )
    stages = [
        FeatureEncoder(SUBSCRIBERS),
        LogisticRegression(weightCol="weight", maxIter=30),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    score = vector_to_array(F.col("probability"))[1].alias("linear")
    return lambda df, key="label": model.transform(df).select(key, score).toPandas()


def auc(scored_pdf) -> float:
    return pairwise_auc(scored_pdf.label, scored_pdf.linear)


def test_training_jobs_meet_baseline_auc_on_same_split(spark, small_dir, usable):
    split = split_by_settings(usable, TrainingSettings())
    baseline_scorer, trained, best_trial, fine_tuned = run_concurrently(
        spark,
        lambda: fit_linear_scorer(split, "train"),
        lambda: training.train_churn_model(spark, small_dir).first(),
        lambda: training.hyperparameter_search(spark, small_dir)
        .where("is_chosen")
        .first(),
        lambda: training.fine_tune_model(spark, small_dir)
        .where("epoch_no = 3")
        .first(),
    )
    val_auc, test_auc = (
        auc(baseline_scorer(split.part(name))) for name in ("val", "test")
    )
    assert min(trained.val_auc, fine_tuned.val_auc) > val_auc - METRIC_TOLERANCE
    assert min(trained.test_auc, best_trial.test_auc) > test_auc - METRIC_TOLERANCE


def test_every_fold_meets_baseline_auc(spark, small_dir, usable):
    split = stratified_folds(usable, "label", 5)

    def compute_baseline_auc(fold: int) -> float:
        return auc(
            fit_linear_scorer(split, *(split.sizes.keys() - {fold}))(split.part(fold))
        )

    folds_pdf, *baseline_aucs = run_concurrently(
        spark,
        lambda: training.cross_validation(spark, small_dir).sort("fold").toPandas(),
        *(lambda fold=fold: compute_baseline_auc(fold) for fold in split.sizes),
    )
    assert (folds_pdf.auc > np.array(baseline_aucs) - METRIC_TOLERANCE).all()


def test_training_from_csv_meets_baseline_auc(spark, small_dir, output):
    write_csv(load(spark, small_dir, "subscribers_raw"), (output / "csv").path)
    result = csv_to_model(spark, (output / "csv").path, (output / "run").path).first()
    ingested_df = read_source(spark, (output / "run/ingested").path)
    split = split_by_settings(usable_rows(ingested_df, SUBSCRIBERS), TrainingSettings())
    assert result.n_test == split.size("test")
    assert (
        result.test_auc
        > auc(fit_linear_scorer(split, "train")(split.part("test"))) - METRIC_TOLERANCE
    )


def test_saved_pipeline_preserves_scores_and_correlates_with_baseline(
    spark, small_dir, usable
):
    split = split_by_settings(usable, TrainingSettings(test_share=0.1, val_share=0.15))
    baseline_scorer, scores_pdf = run_concurrently(
        spark,
        lambda: fit_linear_scorer(split, "train"),
        lambda: training.train_and_score(spark, small_dir).toPandas(),
    )
    run, n_rows = scores_pdf.iloc[0], usable.count()
    assert (run.n_test, run.n_val) == (
        math.ceil(n_rows / 10),
        math.ceil((n_rows - run.n_test) / 6),
    )
    assert run.test_auc > auc(baseline_scorer(split.part("test"))) - METRIC_TOLERANCE
    assert scores_pdf.probability.equals(scores_pdf.fitted_probability)

    accounts_df = clean(
        load(spark, small_dir, "active_subscribers"), SUBSCRIBERS, SUBSCRIBERS.key
    )
    joined_pdf = scores_pdf.merge(
        baseline_scorer(accounts_df.where(is_complete(SUBSCRIBERS)), "customer_id"),
        "left",
    )
    assert len(
        joined_pdf
    ) == accounts_df.count() and joined_pdf.probability.isna().equals(
        joined_pdf.linear.isna()
    )
    assert joined_pdf.probability.rank().corr(joined_pdf.linear.rank()) > 0.8


def test_run_saves_new_pipeline_version_and_rejects_empty_split(spark, export, output):
    with pytest.raises(ValueError, match="val set empty"):
        train_and_score(
            spark, export, export, output.path, TrainingSettings(val_share=0)
        )
    (output / "pipelines/000007").write_bytes("earlier", b"")
    scores_df = train_and_score(
        spark, export, export, output.path, TrainingSettings(epochs=1)
    )
    pipeline = PipelineModel.load((output / "pipelines/000008").path)
    rescored_df = pipeline.transform(clean(export, SUBSCRIBERS)).select("probability")
    assert rescored_df.collect() == scores_df.select("probability").collect()
