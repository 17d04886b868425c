from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from staycast import SUBSCRIBERS, Rule, TableSpec
from staycast.operators import distributions, profiles
from staycast.operators.cleaning import tidy
from staycast.operators.reports import build_audit_report
from staycast.plans.audit import audit_export, read_completed_report
from staycast.sources.csv import MALFORMED, scan_csv
from staycast.sources.tables import VersionedTable, create_small_df
from staycast.subscribers import COLUMNS
from tests.made_up import csv_line, subscriber

# Synthetic data with one example of each data quality issue.
EDGE_CASE_CSV = """id,tenure,phone,lines,contract,monthly,total,churn
A,1,Yes,No,Month-to-month,20.0,20.0,Yes
A,1,Yes,No," Month-to-month ",20.0,20.0,Yes
B,1,Yes,No,Month-to-month,20.0,20.0,Yes
B,12,Yes,Yes,One year,50.0,600.0,No
C,0,No,No phone service,Two year,30.0," ",No
D,5,No,Yes,Month-to-month,40.0,abc,No
E,24,No,,One year,60.0,,Yes
F,72,Maybe,No,Two year,500.0,36000.0,No
"""
EDGE_CASE_SPEC = TableSpec(
    key=("id",),
    target="churn",
    positive="Yes",
    numeric=("monthly", "total"),
    profiled=("contract",),
    rules=(Rule("phone", "phone", "No", ("lines",), "No phone service"),),
    age="tenure",
)


@pytest.fixture
def edge(spark, tmp_path):
    (tmp_path / "edge.csv").write_text(EDGE_CASE_CSV)
    return scan_csv(spark, str(tmp_path / "edge.csv")).drop(MALFORMED)


def column(spark, values, sql_type="double"):
    return create_small_df(spark, [(value,) for value in values], f"x {sql_type}")


def test_report_matches_hand_computed_metrics(edge):
    report = {
        row[:3]: row.value for row in build_audit_report(edge, EDGE_CASE_SPEC).collect()
    }
    expected = {
        "*": dict(
            rows=8, columns=8, duplicate_rows=1, duplicate_ids=2, duplicate_payloads=2
        ),
        "total": dict(
            blank=1, missing=3, missing_tenure_zero=1, missing_tenure_positive=2
        ),
        "lines": dict(mismatches=2),
        "monthly": dict(
            p01=20, p99=469.2, iqr_lower=-28.75, iqr_upper=101.25, iqr_outliers=1
        ),
    }
    for subject, metrics in expected.items():
        assert {
            metric: report["quality", subject, metric] for metric in metrics
        } == approx(metrics)
    target_rates = {
        key[2]: value for key, value in report.items() if key[0] == "target"
    }
    assert target_rates == {"Month-to-month": 0.75, "One year": 0.5}


def test_segment_without_churners_has_zero_churn_rate(edge):
    rates = profiles.rank_churn_rates(tidy(edge), EDGE_CASE_SPEC, "contract").collect()
    assert [(row.contract, row.churn_rate) for row in rates] == [
        ("Month-to-month", 0.75),
        ("One year", 0.5),
        ("Two year", 0),
    ]


def test_audit_requires_only_key_and_target(edge):
    report_df = build_audit_report(
        edge.select("id", "churn"), TableSpec(("id",), "churn", "Yes")
    )
    assert report_df.count() == 5


def test_rare_category_frequency_and_cardinality_thresholds_are_exact(spark):
    def collect_rare_categories(values):
        rare_df = profiles.find_rare_categories(
            column(spark, values, "string"), TableSpec((), "x", "a")
        )
        return [(row.category, row.share) for row in rare_df.collect()]

    base_values = (
        ["a"] * 181 + ["one percent"] * 2 + [None] + [f"r{i:02}" for i in range(16)]
    )
    assert collect_rare_categories(base_values) == [
        *[(f"r{i:02}", 0.005) for i in range(16)],
        (None, 0.005),
    ]
    assert len(collect_rare_categories([*base_values, "twentieth"])) == 19
    assert collect_rare_categories([*base_values, "twentieth", "one too many"]) == []


@pytest.mark.parametrize(
    "values", [np.arange(1825, 11_876, 5) / 100, [7.0] * 3, [-1e9, 0, 1e-9]]
)
def test_histogram_matches_numpy(spark, values):
    bins = distributions.histogram(
        column(spark, [*values, None, np.nan, np.inf]), "x"
    ).collect()
    counts, edges = np.histogram(values, 30)
    assert [row.n_rows for row in bins] == counts.tolist()
    assert [row.lower_edge for row in bins] + [bins[-1].upper_edge] == edges.tolist()


def test_constant_column_has_no_outliers_despite_rounding(spark):
    actual = distributions.zscore_outliers(column(spark, [0.1] * 30), ["x"]).first()
    assert actual == ("x", 30, 0.1, 0.0, 0, 0)


def test_moments_do_not_overflow_on_large_values(spark):
    actual = distributions.moments(column(spark, [1e300, 3e300]), ["x"])["x"]
    assert actual == approx((2, 2e300, 1e300))


def test_audit_job_writes_report_and_charts_and_overwrites_on_rerun(
    spark, tmp_path, output
):
    path = tmp_path / "export.csv"
    header = ",".join(name.title() for name in COLUMNS)
    assert read_completed_report(spark, output.path) is None
    for n_rows in (5, 2):
        path.write_text(
            "\n".join([header, *[csv_line(subscriber(tenure="?"))] * n_rows])
        )
        audit_export(spark, str(path), output.path)
    assert (
        read_completed_report(spark, output.path)
        .filter("item = 'rows'")
        .collect()[0]
        .value
        == 2
    )
    assert VersionedTable(output / "class_balance").read().collect() == [
        ("No", 2, 1.0, 1)
    ]
    assert VersionedTable(output / "charges_histogram").read().count() == 30
    assert VersionedTable(output / "contract_churn_rates").read().first().n_rows == 2


def test_audit_job_raises_on_missing_column(spark, export, output):
    with pytest.raises(ValueError, match=f"{SUBSCRIBERS.target} is missing"):
        audit_export(spark, export.drop(SUBSCRIBERS.target), output.path)
