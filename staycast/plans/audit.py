"""Audit jobs: check an export's data quality, profile churn, and compare two exports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycast.operators.profiles import RARE_SHARE
from staycast.operators.reports import Audit, compare_reports
from staycast.session import run_concurrently
from staycast.sources.folders import Folder
from staycast.sources.inputs import Source, read_source
from staycast.sources.tables import VersionedTable
from staycast.spec import TableSpec
from staycast.subscribers import SUBSCRIBERS

CHARTED_AMOUNT = "monthly_charges"
CHARTED_SEGMENT = "contract"


def audit_export(
    spark: SparkSession,
    source: Source,
    output: str,
    spec: TableSpec = SUBSCRIBERS,
    profiled: Sequence[str] | None = None,
    rare_share: float = RARE_SHARE,
) -> DataFrame:
    """Write an export's ``report`` and chart data, and return the report.

    ``profiled`` overrides the spec's profiled columns. A category is rare if it accounts for less
    than ``rare_share`` of the rows. The charts cover class balance and, if the spec has those
    columns, monthly charges and churn by contract. Quality issues are counted without dropping any
    rows. A rerun overwrites all tables.
    """
    export_df = read_source(spark, source, many_scans=True)
    folder = Folder(spark, output)
    segments = [name for name in spec.categorical if name == CHARTED_SEGMENT]
    audit = Audit(export_df, _override_profiled_columns(spec, profiled), segments)
    builders = _get_table_builders(spec, rare_share)

    def write_table(name: str) -> DataFrame:
        return VersionedTable(folder / name).write(builders[name](audit))

    report_df, *_ = run_concurrently(
        spark, *[partial(write_table, name) for name in builders]
    )
    return report_df


def compare_exports(
    spark: SparkSession,
    old: Source,
    new: Source,
    output: str,
    spec: TableSpec = SUBSCRIBERS,
    profiled: Sequence[str] | None = None,
    rare_share: float = RARE_SHARE,
) -> DataFrame:
    """Audit two exports with the same settings to show which issues grew, appeared or were resolved.

    Writes ``old_report``, ``new_report`` and ``comparison``, and returns the comparison. Issue
    counts are also reported as rates, since the exports differ in size. A rerun overwrites all
    three tables.
    """
    folder, spec = Folder(spark, output), _override_profiled_columns(spec, profiled)
    export_dfs = [read_source(spark, source, many_scans=True) for source in (old, new)]
    for export_df in export_dfs:
        spec.check(export_df)

    def write_report(name: str, export_df: DataFrame) -> DataFrame:
        findings_df = Audit(export_df, spec).report(spec.target, rare_share)
        return VersionedTable(folder / f"{name}_report").write(findings_df)

    named_exports = zip(("old", "new"), export_dfs)
    report_dfs = run_concurrently(
        spark, *[partial(write_report, *named_export) for named_export in named_exports]
    )
    return VersionedTable(folder / "comparison").write(compare_reports(*report_dfs))


def read_completed_report(
    spark: SparkSession, output: str, spec: TableSpec = SUBSCRIBERS
) -> DataFrame | None:
    """Read the report from an audit's output folder, or return None if any table is missing."""
    folder = Folder(spark, output)
    if all(
        VersionedTable(folder / name).exists()
        for name in _get_table_builders(spec, RARE_SHARE)
    ):
        return VersionedTable(folder / "report").read()
    return None


def _get_table_builders(
    spec: TableSpec, rare_share: float
) -> dict[str, Callable[[Audit], DataFrame]]:
    builders = {
        "report": lambda audit: audit.report(spec.target, rare_share),
        "class_balance": Audit.class_balance,
    }
    if CHARTED_AMOUNT in spec.numeric:
        builders["charges_histogram"] = lambda audit: audit.histogram(CHARTED_AMOUNT)
    if CHARTED_SEGMENT in spec.categorical:
        builders["contract_churn_rates"] = lambda audit: audit.churn_rates(
            CHARTED_SEGMENT
        )
    return builders


def _override_profiled_columns(
    spec: TableSpec, profiled: Sequence[str] | None
) -> TableSpec:
    return spec if profiled is None else replace(spec, profiled=tuple(profiled))
