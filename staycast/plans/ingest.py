"""Ingestion jobs: load CSV exports into a typed table, and clean and validate raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.functions.columns import any_of
from staycast.operators.cleaning import (
    LABEL_COL,
    count_rule_violations,
    clean,
    is_complete,
    numeric_text_columns,
    tidy,
)
from staycast.operators.quality import lacks_number
from staycast.operators.reshape import filter_without_pushdown, stack_rows
from staycast.session import run_concurrently
from staycast.sources.csv import ACCEPTED, parse_lines, build_parsed_schema, read_lines
from staycast.sources.folders import Folder
from staycast.sources.inputs import Source, read_source
from staycast.sources.tables import VersionedTable
from staycast.spec import TableSpec
from staycast.subscribers import SCHEMA, SUBSCRIBERS


def ingest_csv(
    spark: SparkSession, landing: str, output: str, schema: StructType = SCHEMA
) -> DataFrame:
    """Load a folder of CSV files, quarantining lines that do not match the schema.

    Accepted and quarantined rows go to the ``status=accepted`` and ``status=rejected`` partitions
    of one table, so each line is parsed once and both are committed together. A rerun overwrites
    them. Returns the written rows, for use with ``get_accepted_rows`` and ``get_quarantined_lines``.
    """
    lines_df = read_lines(spark.read, Folder(spark, landing))
    return get_ingested_table(spark, output, schema).write(
        parse_lines(lines_df, schema), partition_by=["status"]
    )


def get_ingested_table(
    spark: SparkSession, output: str, schema: StructType = SCHEMA
) -> VersionedTable:
    """Return the table that ``ingest_csv`` writes."""
    return VersionedTable(Folder(spark, output), build_parsed_schema(schema))


def clean_export(
    spark: SparkSession, source: Source, output: str, spec: TableSpec = SUBSCRIBERS
) -> DataFrame:
    """Write a labelled export's cleaned rows to a table, and return them."""
    export = read_source(spark, source)
    spec.check(export)
    return VersionedTable(Folder(spark, output)).write(clean(export, spec))


def validate_export(
    spark: SparkSession, source: Source, output: str, spec: TableSpec = SUBSCRIBERS
) -> DataFrame:
    """Write cleaned valid rows to ``accepted`` and unmodified invalid rows to ``quarantine``.

    Returns the number of written rows for every possible verdict. A rerun overwrites both tables.
    """
    export = read_source(spark, source)
    folder = Folder(spark, output)
    checked_df, verdicts = _with_verdicts(export, spec)
    is_valid = F.col("verdict") == ACCEPTED
    valid_df = filter_without_pushdown(checked_df, is_valid).drop("_raw", "verdict")
    invalid_df = filter_without_pushdown(checked_df, ~is_valid).select(
        "_raw.*", "verdict"
    )
    accepted_df, quarantined_df = run_concurrently(
        spark,
        lambda: VersionedTable(folder / "accepted").write(valid_df),
        lambda: VersionedTable(folder / "quarantine").write(invalid_df),
    )
    written_df = quarantined_df.select("verdict").union(
        accepted_df.select(F.lit(ACCEPTED))
    )
    counts = [
        (verdict, F.count_if(F.col("verdict") == verdict)) for verdict in verdicts
    ]
    return stack_rows(written_df, ["verdict", "n_rows"], counts)


def _with_verdicts(export: DataFrame, spec: TableSpec) -> tuple[DataFrame, list[str]]:
    """Return cleaned rows with ``_raw`` and ``verdict`` columns, and all possible verdicts.

    ``_raw`` holds the original row. ``verdict`` is the first failed check, or ``ACCEPTED``.
    """
    spec.check(export)
    pre_cleaning_checks = _build_pre_cleaning_checks(export, spec)
    flagged_df = tidy(export.withColumn("_raw", F.struct("*"))).withColumns(
        pre_cleaning_checks
    )
    checks = {
        "no_id": any_of(F.concat_ws("", name) == "" for name in spec.key),
        "bad_label": F.isnull(LABEL_COL),
        "incomplete": ~is_complete(spec),
        **{name: F.col(name) for name in pre_cleaning_checks},
    }
    verdict = F.coalesce(
        *[F.when(failed, name) for name, failed in checks.items()], F.lit(ACCEPTED)
    )
    checked_df = clean(flagged_df, spec, leave=export.columns).withColumn(
        "verdict", verdict
    )
    return checked_df.drop(*pre_cleaning_checks), [*checks, ACCEPTED]


def _build_pre_cleaning_checks(export: DataFrame, spec: TableSpec) -> dict[str, Column]:
    checks = {}
    if spec.age:
        has_missing_number = any_of(
            map(lacks_number, numeric_text_columns(export, spec))
        )
        checks["missing_total"] = (F.col(spec.age) > 0) & has_missing_number
    return checks | {
        f"{rule.name}_rule": count_rule_violations(rule) > 0 for rule in spec.rules
    }
