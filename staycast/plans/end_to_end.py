"""End-to-end pipeline from raw CSV files to a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.model.training import TrainingSettings
from staycast.plans.audit import audit_export, read_completed_report
from staycast.plans.ingest import ingest_csv, get_ingested_table
from staycast.plans.runs import ensure_run_manifest
from staycast.plans.training import train_model
from staycast.session import run_concurrently
from staycast.sources.csv import get_accepted_rows, get_quarantined_lines
from staycast.sources.folders import Folder


def csv_to_model(
    spark: SparkSession,
    landing: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Load a folder of CSV files into ``ingested``, then run the ``audit`` and ``training`` stages.

    A restart skips completed stages and resumes training from its last epoch.
    Returns one row of summary metrics, read from the saved outputs.
    """
    folder = Folder(spark, output)
    ensure_run_manifest(folder, landing)
    ingest_path = (folder / "ingested").path
    audit_path = (folder / "audit").path

    table = get_ingested_table(spark, ingest_path)
    ingested_df = (
        table.read() if table.exists() else ingest_csv(spark, landing, ingest_path)
    )
    accepted_df = get_accepted_rows(ingested_df).drop("file_name")
    report_df, training_run = run_concurrently(
        spark,
        lambda: read_completed_report(spark, audit_path)
        or audit_export(spark, accepted_df, audit_path),
        lambda: train_model(spark, accepted_df, (folder / "training").path, settings),
    )

    def get_quality_metric(subject: str, item: str) -> DataFrame:
        is_match = (F.col("subject") == subject) & (F.col("item") == item)
        finding_df = report_df.filter((F.col("section") == "quality") & is_match)
        return finding_df.agg(F.max("value").cast("bigint"))

    summary_metrics = {
        "n_accepted": accepted_df.agg(F.count("*")),
        "n_rejected": get_quarantined_lines(ingested_df).agg(F.count("*")),
        "duplicate_ids": get_quality_metric("*", "duplicate_ids"),
        "blank_totals": get_quality_metric("total_charges", "blank"),
    }
    return training_run.metrics.read().select(
        *[
            metric_df.scalar().alias(name)
            for name, metric_df in summary_metrics.items()
        ],
        *("n_train", "n_val", "n_test", "pos_weight", "test_auc", "test_f1"),
    )
