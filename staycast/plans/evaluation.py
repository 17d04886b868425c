"""Evaluation jobs: compute metrics and calibration from the logits logged by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.scores import sigmoid
from staycast.operators.calibration import calibrate, fit_calibration
from staycast.operators.cleaning import LABEL_COL
from staycast.operators.joins import look_up
from staycast.operators.metrics import summarize, filter_valid_scores, weighted_loss
from staycast.operators.splits import TEST, VAL
from staycast.sources.folders import Folder
from staycast.sources.inputs import Source, read_source
from staycast.sources.tables import VersionedTable

EVALUATION_KEY = ("run_id", "epoch_no", "split_name")


def evaluate_runs(
    spark: SparkSession, logits: Source, runs: Source, output: str
) -> DataFrame:
    """Write the loss, AUC and F1 of every evaluation, partitioned by run, and return them.

    The loss uses the run's ``pos_weight``, and is null if the run has none or is unknown.
    """
    scores_df = filter_valid_scores(
        read_source(spark, logits).withColumnRenamed("true_label", LABEL_COL)
    )
    weights_df = read_source(spark, runs).select("run_id", "pos_weight")
    loss = weighted_loss(F.col("pos_weight")).alias("loss")
    metrics_df = (
        summarize(scores_df, EVALUATION_KEY)
        .join(weights_df, "run_id", "left")
        .select(*EVALUATION_KEY, "n_rows", "n_positive", loss, "auc", "f1")
    )
    return VersionedTable(Folder(spark, output)).write(
        metrics_df, partition_by=["run_id"]
    )


def calibrate_runs(spark: SparkSession, logits: Source, output: str) -> DataFrame:
    """Calibrate each run's class-weighted scores to churn probabilities and measure the improvement.

    Each run's calibration map is fitted on its last validation epoch and saved in ``maps`` for use
    with ``calibrate``. Its test rows are written to ``calibrated``. Returns, per run, the mean
    probabilities and Brier scores of the test rows before and after calibration.
    """
    folder = Folder(spark, output)
    run_key = ["run_id"]
    scores_df = filter_valid_scores(
        read_source(spark, logits).withColumnRenamed("true_label", LABEL_COL)
    )
    val_df, test_df = (
        scores_df.filter(F.col("split_name") == name) for name in (VAL, TEST)
    )
    last_epoch_df = val_df.groupBy(*run_key).agg(F.max("epoch_no").alias("epoch_no"))
    calibration_maps_df = fit_calibration(
        look_up(val_df, last_epoch_df, last_epoch_df.columns), last_epoch_df.columns
    )
    calibration_maps_df = VersionedTable(folder / "maps").write(calibration_maps_df)
    calibrated_df = calibrate(test_df, calibration_maps_df, run_key).withColumn(
        "raw", sigmoid(F.col("logit"))
    )
    calibrated_df = VersionedTable(folder / "calibrated").write(calibrated_df)
    probability_columns = ("raw", "calibrated")
    test_metrics_df = calibrated_df.groupBy(*run_key).agg(
        F.count("*").alias("n_test"),
        F.avg(LABEL_COL).alias("observed_rate"),
        *(F.avg(name).alias(f"mean_{name}") for name in probability_columns),
        *(
            F.avg((F.col(name) - F.col(LABEL_COL)) ** 2).alias(f"brier_{name}")
            for name in probability_columns
        ),
    )
    val_counts_df = calibration_maps_df.groupBy(*last_epoch_df.columns).agg(
        F.sum("n_rows").alias("n_val")
    )
    return val_counts_df.join(test_metrics_df, run_key, "left").fillna({"n_test": 0})
