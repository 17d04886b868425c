"""Test physical plan properties that only matter on large tables."""

from __future__ import annotations

import re

import pytest

from staycast import SUBSCRIBERS
from staycast.operators.changes import get_latest_updates
from staycast.operators.cleaning import tidy, usable_rows
from staycast.operators.profiles import churn_rates
from staycast.operators.splits import with_random_keys
from staycast.plans.audit import audit_export
from staycast.queries import audit, evaluation, features, scoring
from staycast.sources.csv import blank_headers, parse_lines
from staycast.sources.tables import VersionedTable, load
from staycast.subscribers import SCHEMA
from tests.made_up import track_scans

# The JVM does not JIT-compile methods above this bytecode size; interpreting them is much slower.
JIT_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_unused_columns_are_pruned(export, explain):
    plan = explain(churn_rates(tidy(export), SUBSCRIBERS, "contract"))
    assert "ReadSchema: struct<contract:string,churn:string>" in plan


def test_filters_are_pushed_down(spark, tiny_dir, explain):
    plan = explain(evaluation.class_report(spark, tiny_dir))
    assert "EqualTo(split_name,test)" in plan and "customer_id" not in plan


@pytest.mark.parametrize(
    "query",
    [
        audit.audit_table,
        features.one_hot,
        features.standard_scale,
        features.stratified_split_multiclass,
        evaluation.predict_labels,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(
    spark, tiny_dir, explain, query
):
    assert not re.search("Exchange|Python", explain(query(spark, tiny_dir)))


@pytest.mark.parametrize(
    "query",
    [audit.tail_percentiles, evaluation.roc_curve, evaluation.metrics_by_segment],
)
def test_ranking_avoids_single_partition(spark, tiny_dir, as_if_large, explain, query):
    plan = explain(query(spark, tiny_dir))
    assert re.search(r"hashpartitioning\([^)]*_range", plan)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|percentile", plan)


def test_window_group_limits_apply_before_shuffle(spark, tiny_dir, explain):
    top_risk_plan = explain(scoring.top_risk_subscribers(spark, tiny_dir), "simple")
    updates_plan = explain(
        get_latest_updates(load(spark, tiny_dir, "subscriber_updates")), "simple"
    )
    assert all(
        re.search("WindowGroupLimit.*Partial", plan)
        for plan in (top_risk_plan, updates_plan)
    )
    assert top_risk_plan.count("ArrowEvalPython") == 1


def test_widest_codegen_stages_stay_below_jit_limit(
    spark, tiny_dir, export, explain, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    stages = {
        "draws": with_random_keys(usable_rows(export, SUBSCRIBERS)),
        "duplicates": audit.duplicate_rows(spark, tiny_dir),
        "lines": parse_lines(
            blank_headers(load(spark, tiny_dir, "export_lines")), SCHEMA
        ),
    }
    for name, df in stages.items():
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_LIMIT, name


@pytest.mark.parametrize(
    "query",
    [audit.approx_percentiles, audit.approx_cardinality, evaluation.approx_roc_auc],
)
def test_approx_queries_scan_once_without_coalescing(spark, tiny_dir, explain, query):
    plan = explain(query(spark, tiny_dir), "simple")
    assert "Coalesce" not in plan and plan.count("FileScan") == 1


def test_audit_job_scans_export_four_times(spark, tiny_dir, export, output):
    tracked_df, get_scan_count = track_scans(export)
    audit_export(spark, tracked_df, output.path)
    assert get_scan_count() == 4
    chart_queries = {
        "class_balance": audit.class_balance,
        "charges_histogram": audit.charges_histogram,
        "contract_churn_rates": audit.churn_rate_by_contract,
    }
    for name, query in chart_queries.items():
        assert set(VersionedTable(output / name).read().collect()) == set(
            query(spark, tiny_dir).collect()
        )
