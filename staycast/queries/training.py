"""Queries that train models on the labelled export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.model.churn_model import describe_tensors, export_models
from staycast.model.training import TrainingSettings
from staycast.plans import experiments, pipeline, promotion
from staycast.plans.training import fine_tune, train_model
from staycast.session import run_concurrently
from staycast.sources.folders import Folder
from staycast.sources.tables import load


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job and return its saved sizes and test metrics."""
    raw_df = load(spark, data_dir, "subscribers_raw")
    run = train_model(spark, raw_df, Folder.scratch(spark, "training").path)
    return run.metrics.read().drop("n_unusable")


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pipeline on 75% of the export, save and reload it, and score the active accounts."""
    return pipeline.train_and_score(
        spark,
        load(spark, data_dir, "subscribers_raw"),
        load(spark, data_dir, "active_subscribers"),
        Folder.scratch(spark, "pipeline").path,
        TrainingSettings(test_share=0.1, val_share=0.15),
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job and return its saved history, one row per epoch."""
    raw_df = load(spark, data_dir, "subscribers_raw")
    run = train_model(spark, raw_df, Folder.scratch(spark, "training").path)
    return run.history.read().drop("start_no", "n_train", "best_epoch")


def train_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histories of two six-epoch runs: one uninterrupted, one resumed after epoch 3."""
    raw_df = load(spark, data_dir, "subscribers_raw")
    folder = Folder.scratch(spark, "resume")

    def run_attempt(name: str, *pause_epochs: int) -> DataFrame:
        for pause_epoch in (*pause_epochs, None):
            output_path = (folder / name).path
            run = train_model(
                spark,
                raw_df,
                output_path,
                TrainingSettings(epochs=6),
                pause_after=pause_epoch,
            )
        return run.history.read().select(
            F.lit(name).alias("attempt"),
            *(
                "epoch_no",
                "start_no",
                "n_train",
                "train_loss",
                "val_loss",
                "val_auc",
                "best_epoch",
            ),
        )

    history_dfs = run_concurrently(
        spark, lambda: run_attempt("straight"), lambda: run_attempt("resumed", 3)
    )
    return reduce(DataFrame.unionByName, history_dfs)


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for five epochs and score the training, validation and test sets."""
    return experiments.fit_and_score(load(spark, data_dir, "subscribers_raw"))


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two learning rates and two dropout rates, and test the best by validation AUC."""
    raw_df = load(spark, data_dir, "subscribers_raw")
    return experiments.search_settings(
        spark, raw_df, Folder.scratch(spark, "search").path
    )


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of the network's metrics with stratified five-fold cross-validation."""
    return experiments.cross_validate(load(spark, data_dir, "subscribers_raw"))


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature slot's churn odds ratio under the logistic regression baseline."""
    return experiments.compute_baseline_odds_ratios(
        load(spark, data_dir, "subscribers_raw")
    )


def fine_tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the latest saved model for three epochs and return per-epoch validation metrics."""
    history_df = fine_tune(
        spark,
        load(spark, data_dir, "subscribers_raw"),
        load(spark, data_dir, "saved_models"),
        Folder.scratch(spark, "tuning").path,
    )
    return history_df.select(
        *("epoch_no", "base_model_id", "input_dim", "n_train", "n_val"),
        *("val_loss", "val_auc", "is_best"),
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with change feed labels and decide whether to replace the latest saved model."""
    return promotion.retrain_and_promote(
        spark,
        load(spark, data_dir, "subscribers_raw"),
        load(spark, data_dir, "subscriber_updates"),
        load(spark, data_dir, "saved_models"),
        Folder.scratch(spark, "promotion").path,
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each saved model to its own folder, reload it and describe its tensors."""
    models_df = load(spark, data_dir, "saved_models")
    folder = Folder.scratch(spark, "models")
    return describe_tensors(export_models(models_df, folder))
