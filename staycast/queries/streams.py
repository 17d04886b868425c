"""Streaming queries that process all available data in the account change feed and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.model.churn_model import ChurnModel
from staycast.sources.folders import Folder
from staycast.sources.tables import load, get_table_path
from staycast.streaming import monitors, scoring


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality counts on the change feed to catch bad loads early."""
    return _run_monitor_to_completion(spark, data_dir, monitors.QUALITY_MONITOR)


def stream_target_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly churn rates by category, updating them as labels arrive."""
    return _run_monitor_to_completion(spark, data_dir, monitors.PROFILE_MONITOR)


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly evaluation metrics for the latest saved model on labelled updates."""
    return _run_monitor_to_completion(
        spark, data_dir, monitors.model_monitor(_load_latest_model(spark, data_dir))
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account update in the change feed."""
    feed_path = get_table_path(data_dir, "subscriber_updates")
    output_path = Folder.scratch(spark, "stream").path
    scoring.start_scoring(
        spark, feed_path, _load_latest_model(spark, data_dir), output_path
    ).awaitTermination()
    return scoring.read_scores(spark, output_path)


def stream_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest churn risk, flagging accounts that are newly at risk."""
    feed_path = get_table_path(data_dir, "subscriber_updates")
    output_path = Folder.scratch(spark, "stream").path
    scoring.start_risk_tracking(
        spark, feed_path, _load_latest_model(spark, data_dir), output_path
    ).awaitTermination()
    return scoring.read_current_risk(spark, output_path)


def _run_monitor_to_completion(
    spark: SparkSession, data_dir: str, monitor: monitors.Monitor
) -> DataFrame:
    feed_path = get_table_path(data_dir, "subscriber_updates")
    output_path = Folder.scratch(spark, "stream").path
    monitor.start(spark, feed_path, output_path).awaitTermination()
    return monitor.read(spark, output_path)


def _load_latest_model(spark: SparkSession, data_dir: str) -> ChurnModel:
    return ChurnModel.load(spark, load(spark, data_dir, "saved_models"))
