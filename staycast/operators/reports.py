"""Build audit reports from data quality checks and column profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.text import is_blank
from staycast.operators import profiles, quality
from staycast.operators.cleaning import (
    count_rule_violations,
    is_positive,
    parse_numeric_columns,
    numeric_text_columns,
    tidy,
)
from staycast.operators.distributions import (
    TAILS,
    boxplot_summary,
    histogram,
    value_counts,
)
from staycast.operators.ranking import RangeBucketedRows
from staycast.operators.reshape import stack_rows
from staycast.session import run_concurrently
from staycast.sources.csv import ACCEPTED, REJECTED, parse_lines
from staycast.sources.tables import create_small_df, stage
from staycast.spec import TableSpec
from staycast.subscribers import SCHEMA, SUBSCRIBERS

FINDING_COLUMNS = ("subject", "item", "value")
# Quality findings that are descriptive statistics. All others are counts of data quality issues.
DESCRIPTIVE_ITEMS = ("rows", "columns", "p01", "p99", "iqr_lower", "iqr_upper")


class Audit:
    """Aggregates from four scans of a raw table, used to build the report and chart data.

    The scans count quality issues, duplicates, numeric values, and categories by target class. The
    last scan skips columns that the first identified as free text. ``segments`` lists additional
    columns to make available to ``churn_rates``.
    """

    def __init__(self, df: DataFrame, spec: TableSpec, segments: Sequence[str] = ()):
        spec.check(df)
        spark, normalized_df = df.sparkSession, tidy(df)
        self.spec = spec

        def count_issues_and_categories() -> None:
            checks = _build_count_checks(normalized_df, spec)
            text_columns = profiles.non_key_text_columns(normalized_df, spec)
            counts = F.array(*(count.cast("double") for _, _, count in checks))
            counts, *cardinality_bounds = normalized_df.agg(
                counts, *map(profiles.least_distinct, text_columns)
            ).first()
            findings = [
                (subject, item, count)
                for (subject, item, _), count in zip(checks, counts)
            ]
            self._counted = create_small_df(
                spark, findings, "subject string, item string, value double"
            )
            self._categorical = profiles.categorical_candidates(
                text_columns, cardinality_bounds
            )
            columns = dict.fromkeys(
                [spec.target, *spec.profiled, *segments, *self._categorical]
            )
            self._tally = stage(
                profiles.tally(normalized_df, list(columns), [spec.target])
            )

        _, self._duplicates, self._amounts = run_concurrently(
            spark,
            count_issues_and_categories,
            lambda: stage(quality.count_duplicates(normalized_df, spec)),
            lambda: _amounts(normalized_df, spec),
        )

    def report(
        self, target_section: str = "target", rare_share: float = profiles.RARE_SHARE
    ) -> DataFrame:
        """Return the findings as rows of ``section``, ``subject``, ``item`` and ``value``.

        The sections are the quality summary (see ``build_quality_summary``), the positive class
        rate of each profiled category, and the ``rare`` categories, which account for less than
        ``rare_share`` of the rows.
        """
        target_shares_df = profiles.compute_target_shares_from_counts(
            self._counts_of(self.spec.profiled)
        )
        positive_df = target_shares_df.filter(is_positive(self.spec))
        by_category = self._counts_of(self._categorical).groupBy("feature", "category")
        category_shares_df = profiles.category_shares_from_counts(
            by_category.agg(F.expr("sum(n_rows) n_rows")), rare_share
        )
        sections = {
            "quality": _combine_quality_findings(
                self._counted, self._duplicates, self._amounts, self.spec
            ),
            target_section: positive_df.select("feature", "category", "share"),
            "rare": profiles.filter_rare_categories(category_shares_df),
        }
        section_dfs = (
            findings_df.toDF(*FINDING_COLUMNS).select(
                F.lit(name).alias("section"), *FINDING_COLUMNS
            )
            for name, findings_df in sections.items()
        )
        return reduce(DataFrame.unionByName, section_dfs)

    def class_balance(self) -> DataFrame:
        """Return the row count and share of each target class."""
        target = self.spec.target
        return profiles.class_balance(
            self._counts_of([target]), target, F.col("n_rows")
        )

    def churn_rates(self, segment: str) -> DataFrame:
        """Return ranked churn rates for a profiled column or one of the ``segments``."""
        counts_df = self._counts_of([segment]).withColumnRenamed("category", segment)
        return profiles.rank_churn_rates(counts_df, self.spec, segment, F.col("n_rows"))

    def histogram(self, feature: str) -> DataFrame:
        """Return an equal-width histogram of a numeric feature."""
        counts_df = self._amounts.rows.filter(F.col("feature") == feature)
        return histogram(counts_df, "value", weight=F.col("n_rows"))

    def _counts_of(self, features: Sequence[str]) -> DataFrame:
        return self._tally.filter(F.col("feature").isin(*features))


def build_audit_report(
    df: DataFrame, spec: TableSpec, rare_share: float = profiles.RARE_SHARE
) -> DataFrame:
    """Audit a raw table and return its ``Audit.report``."""
    return Audit(df, spec).report(rare_share=rare_share)


def compare_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two stored reports side by side, adding a per-row rate for each issue count."""
    is_issue = (F.col("section") == "quality") & ~F.col("item").isin(*DESCRIPTIVE_ITEMS)

    def with_side_and_rate(name: str, report_df: DataFrame) -> DataFrame:
        row_count = report_df.filter(
            "section = 'quality' AND subject = '*' AND item = 'rows'"
        ).first()
        rate = F.when(is_issue, F.try_divide("value", F.lit(row_count.value)))
        return report_df.withColumns({"side": F.lit(name), "rate": rate})

    combined_df = with_side_and_rate("old", old_df).unionByName(
        with_side_and_rate("new", new_df)
    )
    return combined_df.groupBy("section", "subject", "item").agg(
        F.expr("IF(count(*) = 2, 'both', max(side)) AS found_in"),
        *(
            F.expr(f"max(IF(side = '{name}', {column}, NULL)) AS {name}_{column}")
            for column in ("value", "rate")
            for name in ("old", "new")
        ),
    )


def build_quality_summary(normalized_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Summarize shape, duplicates, missing numbers, rule violations, tail percentiles and outliers.

    Returns one row per finding. ``subject`` is a column name, or '*' for the whole table.
    """
    counts_df = _build_findings(normalized_df, _build_count_checks(normalized_df, spec))
    return _combine_quality_findings(
        counts_df,
        quality.count_duplicates(normalized_df, spec),
        _amounts(normalized_df, spec),
        spec,
    )


def quality_by_file(lines_df: DataFrame) -> DataFrame:
    """Count rejected lines and quality issues in accepted rows for each subscriber CSV file."""
    group_keys = ["file_name"]
    parsed_df = stage(parse_lines(lines_df, SCHEMA).drop("raw_line", "reason"))
    accepted_df = tidy(parsed_df.filter(F.col("status") == ACCEPTED), leave=group_keys)
    file_counts_df = parsed_df.groupBy(*group_keys).agg(
        F.count_if(F.col("status") == ACCEPTED).alias("n_accepted"),
        F.count_if(F.col("status") == REJECTED).alias("n_rejected"),
    )
    duplicate_kinds = ("duplicate_rows", "duplicate_ids")
    checks_df = accepted_df.groupBy(*group_keys).agg(
        F.count_if(quality.lacks_number("total_charges")).alias("missing_totals"),
        *quality.build_mismatch_aggregates(SUBSCRIBERS.rules),
        (F.count_if(is_positive(SUBSCRIBERS)) / F.count("*")).alias("churn_rate"),
    )
    outliers_df = boxplot_summary(
        value_counts(accepted_df, ["monthly_charges"], group_keys)
    )
    report_df = (
        file_counts_df.join(
            quality.count_duplicates(
                accepted_df, SUBSCRIBERS, group_keys, duplicate_kinds
            ),
            group_keys,
            "left",
        )
        .join(checks_df, group_keys, "left")
        .join(
            outliers_df.select(
                *group_keys, F.col("n_outliers").alias("charge_outliers")
            ),
            group_keys,
            "left",
        )
    )
    count_columns = [
        name for name in report_df.columns if name not in (*group_keys, "churn_rate")
    ]
    return report_df.fillna(0, count_columns).select(
        *group_keys, *count_columns, "churn_rate"
    )


def _amounts(normalized_df: DataFrame, spec: TableSpec) -> RangeBucketedRows | None:
    return (
        value_counts(parse_numeric_columns(normalized_df, spec), spec.numeric)
        if spec.numeric
        else None
    )


def _combine_quality_findings(
    counts_df: DataFrame,
    duplicates_df: DataFrame,
    numeric_counts: RangeBucketedRows | None,
    spec: TableSpec,
) -> DataFrame:
    duplicate_checks = [("*", name, F.col(name)) for name in duplicates_df.columns]
    finding_dfs = [counts_df, _build_findings(duplicates_df, duplicate_checks)]
    if numeric_counts:
        outlier_checks = [
            check for name in spec.numeric for check in _build_outlier_checks(name)
        ]
        finding_dfs.append(
            _build_findings(boxplot_summary(numeric_counts, TAILS), outlier_checks)
        )
    return reduce(DataFrame.unionByName, finding_dfs)


def _build_count_checks(normalized_df: DataFrame, spec: TableSpec) -> list[tuple]:
    checks = [
        ("*", "rows", F.count("*")),
        ("*", "columns", F.lit(len(normalized_df.columns))),
    ]
    for name in numeric_text_columns(normalized_df, spec):
        is_missing = quality.lacks_number(name)
        checks.append((name, "blank", F.count_if(is_blank(F.col(name)))))
        checks.append((name, "missing", F.count_if(is_missing)))
        for age_group in ("zero", "positive") if spec.age else ():
            in_age_group = quality.build_age_conditions(spec.age)[age_group]
            checks.append(
                (
                    name,
                    f"missing_{spec.age}_{age_group}",
                    F.count_if(in_age_group & is_missing),
                )
            )
    for rule in spec.rules:
        violations = {
            name: quality.total(count_rule_violations(rule, name))
            for name in rule.dependents
        }
        checks += [(name, "mismatches", count) for name, count in violations.items()]
        if len(violations) > 1:
            checks.append((rule.column, "mismatches", sum(violations.values())))
    return checks


def _build_outlier_checks(name: str) -> list[tuple]:
    """Build checks as aggregates over box plot summaries, so an empty column still yields rows."""
    is_feature = F.col("feature") == name
    item_columns = {
        "p01": "p01",
        "p99": "p99",
        "iqr_lower": "lower_fence",
        "iqr_upper": "upper_fence",
    }
    checks = [
        (name, item, F.max(F.when(is_feature, F.col(column))))
        for item, column in item_columns.items()
    ]
    return [
        *checks,
        (name, "iqr_outliers", quality.total(F.when(is_feature, F.col("n_outliers")))),
    ]


def _build_findings(df: DataFrame, checks: list[tuple]) -> DataFrame:
    rows = [(subject, item, value.cast("double")) for subject, item, value in checks]
    return stack_rows(df, FINDING_COLUMNS, rows)
