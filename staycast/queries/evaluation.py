"""Queries that evaluate training runs from logged logits and saved models on the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.text import strip
from staycast.model import assessment
from staycast.model.churn_model import ChurnModel
from staycast.model.training import TrainingSettings
from staycast.operators import metrics, sketches
from staycast.operators.cleaning import LABEL_COL, tidy, usable_rows
from staycast.operators.joins import look_up
from staycast.operators.splits import TEST, VAL
from staycast.plans.evaluation import EVALUATION_KEY, calibrate_runs, evaluate_runs
from staycast.sources.folders import Folder
from staycast.sources.tables import load
from staycast.subscribers import CLASS_NAMES, SUBSCRIBERS

RUN_KEY = ["run_id"]


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged logit to a probability and a predicted class."""
    predictions_df = metrics.with_predictions(load(spark, data_dir, "eval_logits"))
    return predictions_df.select(
        *EVALUATION_KEY, "customer_id", "probability", "prediction"
    )


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted loss, exact ROC AUC and F1 for each logged evaluation."""
    logits_df = load(spark, data_dir, "eval_logits")
    runs_df = load(spark, data_dir, "training_runs")
    return evaluate_runs(
        spark, logits_df, runs_df, Folder.scratch(spark, "metrics").path
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC for each logged evaluation in a single scan."""
    return sketches.approx_auc(_load_scores(spark, data_dir), EVALUATION_KEY)


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision, which suits imbalanced classes, for each logged evaluation."""
    return metrics.average_precision(_load_scores(spark, data_dir), EVALUATION_KEY)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1, plus accuracy and averages, on each run's test set."""
    confusion_df = (
        _load_scores(spark, data_dir, TEST)
        .groupBy(*RUN_KEY)
        .agg(*metrics.confusion_counts())
    )
    return metrics.class_report(confusion_df, RUN_KEY, CLASS_NAMES)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each run's test set."""
    return metrics.compute_roc_pr_curves(_load_scores(spark, data_dir, TEST), RUN_KEY)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's class-weighted test probabilities with observed churn rates, by bin."""
    return metrics.calibration(_load_scores(spark, data_dir, TEST), RUN_KEY)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each run's probabilities and measure the improvement on the test set."""
    logits_df = load(spark, data_dir, "eval_logits")
    return calibrate_runs(spark, logits_df, Folder.scratch(spark, "calibration").path)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each run's threshold on its last validation epoch and compare it with 0.5 by test F1."""
    val_df = _load_scores(spark, data_dir, VAL)
    last_epochs_df = val_df.groupBy(*RUN_KEY).agg(F.max("epoch_no").alias("last_epoch"))
    scores_df = look_up(_load_scores(spark, data_dir), last_epochs_df, RUN_KEY)
    tuning_df = scores_df.filter(
        (F.col("split_name") == VAL) & (F.col("epoch_no") == F.col("last_epoch"))
    )
    test_df = scores_df.filter(F.col("split_name") == TEST)
    thresholds_df = metrics.tune_threshold(tuning_df, test_df, [*RUN_KEY, "last_epoch"])
    return thresholds_df.withColumnRenamed("last_epoch", "epoch_no")


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test AUC and F1 by customer contract type, looked up in the export."""
    scores_df = _load_scores(spark, data_dir, TEST).withColumn(
        "customer_id", strip("customer_id")
    )
    export_df = tidy(load(spark, data_dir, "subscribers_raw"))
    summary_df = metrics.summarize_by_segment(
        scores_df, RUN_KEY, export_df, "customer_id", "contract"
    )
    return summary_df.select(*RUN_KEY, "contract", "n_rows", "n_positive", "auc", "f1")


def select_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping to find each logged run's best epoch and stopping epoch."""
    epoch_metrics_df = metrics.summarize(
        _load_scores(spark, data_dir, VAL), [*RUN_KEY, "epoch_no"]
    )
    early_stopping_df = metrics.replay_early_stopping(
        epoch_metrics_df, "run_id", TrainingSettings().patience
    )
    runs_df = load(spark, data_dir, "training_runs").select(
        *RUN_KEY, "learning_rate", "dropout"
    )
    return runs_df.join(early_stopping_df, RUN_KEY, "left").fillna(
        {"stopped_early": False}
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's loss, AUC and F1 on the labelled export, ranked best first."""
    usable_df = usable_rows(load(spark, data_dir, "subscribers_raw"), SUBSCRIBERS)
    models = ChurnModel.load_each(load(spark, data_dir, "saved_models"))
    return assessment.compare_models(usable_df, models)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the latest model's AUC on the export when each feature is permuted."""
    usable_df = usable_rows(load(spark, data_dir, "subscribers_raw"), SUBSCRIBERS)
    model = ChurnModel.load(spark, load(spark, data_dir, "saved_models"))
    return assessment.permutation_importance(usable_df, model)


def _load_scores(
    spark: SparkSession, data_dir: str, split_name: str | None = None
) -> DataFrame:
    logits_df = load(spark, data_dir, "eval_logits").withColumnRenamed(
        "true_label", LABEL_COL
    )
    scores_df = metrics.filter_valid_scores(logits_df)
    return (
        scores_df.filter(F.col("split_name") == split_name) if split_name else scores_df
    )
