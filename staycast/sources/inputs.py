"""A single entry point for reading subscriber data in any supported format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.sources.csv import (
    MALFORMED,
    get_accepted_rows,
    build_parsed_schema,
    scan_csv,
)
from staycast.sources.folders import Folder
from staycast.sources.tables import open_table, stage
from staycast.subscribers import SCHEMA

Source = DataFrame | str


def read_source(
    spark: SparkSession, source: Source, many_scans: bool = False
) -> DataFrame:
    """Read CSV, Parquet or another job's output table from a path, or pass a DataFrame through.

    A CSV record with the wrong field count becomes an all-null row, which is excluded from scoring
    and training. For a table ingested from CSV, only accepted rows are returned. With
    ``many_scans``, CSV input is parsed once and staged as Parquet.
    """
    if isinstance(source, DataFrame):
        return source
    folder = Folder(spark, source).require()
    if source.lower().endswith((".csv", ".csv.gz")) or folder.find("*.{csv,csv.gz}"):
        df = scan_csv(spark, source, SCHEMA).drop(MALFORMED)
        return stage(df) if many_scans else df
    table = open_table(folder)
    df = table.read() if table.exists() else spark.read.parquet(source)
    is_ingested = df.columns == build_parsed_schema(SCHEMA).names
    return get_accepted_rows(df).drop("file_name") if is_ingested else df
