"""Streaming ingestion of CSV exports from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.operators.cleaning import is_positive, tidy
from staycast.operators.quality import lacks_number
from staycast.sources.csv import (
    ACCEPTED,
    SKIPPED,
    parse_lines,
    build_parsed_schema,
    read_lines,
)
from staycast.sources.folders import Folder
from staycast.streaming.feed import TriggerConfig
from staycast.subscribers import SCHEMA, SUBSCRIBERS


def start_ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Append each new file's accepted rows and rejected lines to ``ingested``, exactly once.

    As in the batch load, the two are partitions of one table. They are committed atomically, so an
    interruption can never leave a file's rows loaded without its quarantined lines.
    """
    folder = Folder(spark, output)
    lines_df = read_lines(pace.reader(spark), Folder(spark, landing))
    writer = (
        parse_lines(lines_df, SCHEMA)
        .writeStream.format("parquet")
        .partitionBy("status")
    )
    return pace.start(writer.option("path", (folder / "ingested").path), folder)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Read all committed lines, for ``get_accepted_rows`` and ``get_quarantined_lines``."""
    path = (Folder(spark, output) / "ingested").path
    return spark.read.schema(build_parsed_schema(SCHEMA)).parquet(path)


def summarize_ingestion(ingested_df: DataFrame) -> DataFrame:
    """Count accepted rows, rejected lines, churned subscribers and missing totals per file."""
    is_accepted = F.col("status") == ACCEPTED
    return (
        tidy(
            ingested_df.filter(F.col("status") != SKIPPED),
            leave=["file_name", "status"],
        )
        .groupBy("file_name")
        .agg(
            F.count_if(is_accepted).alias("n_accepted"),
            F.count_if(~is_accepted).alias("n_rejected"),
            F.count_if(is_accepted & is_positive(SUBSCRIBERS)).alias("n_churned"),
            F.count_if(is_accepted & lacks_number("total_charges")).alias(
                "n_missing_totals"
            ),
        )
    )
