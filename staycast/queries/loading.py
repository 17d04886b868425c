"""Queries for ingesting and validating exports and maintaining the base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.numbers import without_nan
from staycast.operators import reports
from staycast.plans.accounts import merge_monthly
from staycast.plans.ingest import clean_export, validate_export
from staycast.sources.csv import (
    MALFORMED,
    blank_headers,
    infer_types_by_file,
    scan_csv,
    write_csv,
)
from staycast.sources.folders import Folder
from staycast.sources.tables import load
from staycast.subscribers import SCHEMA


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per input file to detect numeric columns that arrive as strings."""
    lines_df = blank_headers(load(spark, data_dir, "export_lines"))
    return infer_types_by_file(lines_df, SCHEMA.names)


def csv_multiline_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export to CSV and read it back, preserving multiline fields."""
    csv_path = (Folder.scratch(spark, "handover") / "csv").path
    write_csv(load(spark, data_dir, "subscribers_raw").select(*SCHEMA.names), csv_path)
    return scan_csv(spark, csv_path, SCHEMA, line_breaks=True).drop(MALFORMED)


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per input file to trace bad data to its source."""
    return reports.quality_by_file(blank_headers(load(spark, data_dir, "export_lines")))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and encode the export for feature engineering."""
    raw_df = load(spark, data_dir, "subscribers_raw")
    return clean_export(spark, raw_df, Folder.scratch(spark, "cleaned").path)


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export's valid rows, quarantine the rest, and return row counts per verdict."""
    raw_df = load(spark, data_dir, "subscribers_raw")
    return validate_export(spark, raw_df, Folder.scratch(spark, "validated").path)


def subscriber_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all monthly update batches and return the accounts that remain active."""
    accounts_df = merge_monthly(
        spark,
        load(spark, data_dir, "active_subscribers"),
        load(spark, data_dir, "subscriber_updates"),
        Folder.scratch(spark, "accounts").path,
    )
    return accounts_df.withColumn(
        "monthly_charges", without_nan("monthly_charges")
    ).select(
        "customer_id",
        "update_id",
        "tenure",
        "contract",
        "payment_method",
        "monthly_charges",
    )
