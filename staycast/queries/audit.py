"""Data quality and churn profiling queries for the labelled export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators import distributions, profiles, quality, reports, sketches
from staycast.operators.cleaning import (
    with_parse_diagnostics,
    parse_numeric_columns,
    tidy,
)
from staycast.plans.audit import audit_export, compare_exports
from staycast.sources.csv import get_accepted_rows, blank_headers, parse_lines
from staycast.sources.folders import Folder
from staycast.sources.tables import load, stage
from staycast.spec import TableSpec
from staycast.subscribers import RISK_SIGNALS, SCHEMA, SUBSCRIBERS

PERCENTS = (1, 25, 50, 75, 99)

ORDER_LINES = TableSpec(
    key=("l_orderkey", "l_linenumber"),
    target="l_returnflag",
    positive="R",
    numeric=("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
    profiled=("l_linestatus",),
)


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full audit job on the export and return its saved report."""
    export = load(spark, data_dir, "subscribers_raw")
    return audit_export(spark, export, Folder.scratch(spark, "audit").path)


def audit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the export with the newly delivered files.

    Profiles the household and contract columns, with a rare-category threshold of 0.5%.
    """
    lines_df = blank_headers(load(spark, data_dir, "export_lines"))
    accepted_df = get_accepted_rows(parse_lines(lines_df, SCHEMA))
    return compare_exports(
        spark,
        load(spark, data_dir, "subscribers_raw"),
        stage(accepted_df.drop("file_name")),
        Folder.scratch(spark, "comparison").path,
        profiled=("gender", "partner", "dependents", "contract"),
        rare_share=0.005,
    )


def audit_other_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same audit on order lines, with returned items as the positive class."""
    return reports.build_audit_report(load(spark, data_dir, "lineitem"), ORDER_LINES)


def audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export with trimmed strings and the text, blank flag and parsed value of the total."""
    return with_parse_diagnostics(
        _load_tidied_export(spark, data_dir), "total_charges", "total"
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the audit's data quality checks, without profiling or writing output."""
    return reports.build_quality_summary(
        _load_tidied_export(spark, data_dir), SUBSCRIBERS
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates beyond the first occurrence by full row, customer ID and non-key columns."""
    return quality.count_duplicates(_load_tidied_export(spark, data_dir), SUBSCRIBERS)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer IDs, distinguishing exact duplicates from conflicting records."""
    return quality.find_duplicate_keys(
        _load_tidied_export(spark, data_dir), SUBSCRIBERS
    )


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are identical apart from customer ID, such as a subscriber entered twice."""
    display_cols = [*SUBSCRIBERS.numeric, SUBSCRIBERS.target]
    return quality.find_duplicate_payloads(
        _load_tidied_export(spark, data_dir), SUBSCRIBERS, display_cols
    )


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, padded and unparsable values in every column."""
    return quality.missing_counts(load(spark, data_dir, "subscribers_raw"), SUBSCRIBERS)


def conditional_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing totals for new subscribers, where 0 is the correct value, and for existing ones."""
    return quality.count_missing_by_age(
        _load_tidied_export(spark, data_dir), "total_charges", SUBSCRIBERS.age
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistencies between an absent base service and the options that depend on it."""
    return quality.rule_violations(
        _load_tidied_export(spark, data_dir), SUBSCRIBERS.rules
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unexpected categories and negative numeric values."""
    export = parse_numeric_columns(_load_tidied_export(spark, data_dir), SUBSCRIBERS)
    return quality.domain_violations(export, SUBSCRIBERS)


def tail_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tail percentiles and quartiles of numeric columns, overall and by contract type."""
    export = _load_parsed_export(spark, data_dir)
    counts = distributions.value_counts_with_total(
        export, SUBSCRIBERS.numeric, "contract"
    )
    fractions = {f"p{percent:02d}": percent / 100 for percent in PERCENTS}
    return distributions.quantiles(counts, fractions)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every numeric value outside the IQR fences, with its customer ID, for review."""
    export = _load_parsed_export(spark, data_dir)
    return distributions.iqr_outliers(export, SUBSCRIBERS.numeric, SUBSCRIBERS.key)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric values more than three standard deviations from their column mean."""
    return distributions.zscore_outliers(
        _load_parsed_export(spark, data_dir), SUBSCRIBERS.numeric
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per string column, to distinguish categorical columns from free text."""
    export = _load_tidied_export(spark, data_dir)
    return profiles.cardinality(
        export, profiles.non_key_text_columns(export, SUBSCRIBERS)
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of every categorical string column, flagging rare categories."""
    export = _load_tidied_export(spark, data_dir)
    return profiles.category_shares(
        export, profiles.non_key_text_columns(export, SUBSCRIBERS)
    )


def rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List categories too rare to learn much from (under 1% of rows), rarest first."""
    return profiles.find_rare_categories(
        _load_tidied_export(spark, data_dir), SUBSCRIBERS
    )


def target_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target distribution within each category of the five profiled features."""
    return profiles.compute_target_shares(
        _load_tidied_export(spark, data_dir), SUBSCRIBERS
    )


def positive_rate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn count and rate for each category of the five profiled features."""
    return profiles.compute_positive_shares(
        _load_tidied_export(spark, data_dir), SUBSCRIBERS
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance in the target column."""
    return profiles.class_balance(
        _load_tidied_export(spark, data_dir), SUBSCRIBERS.target
    )


def charges_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of monthly charges with 30 equal-width bins."""
    return distributions.histogram(
        load(spark, data_dir, "subscribers_raw"), "monthly_charges"
    )


def charges_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of monthly charges for churned and retained subscribers."""
    has_valid_label = F.col("churn").isin(SUBSCRIBERS.positive, SUBSCRIBERS.negative)
    labelled_df = _load_tidied_export(spark, data_dir).filter(has_valid_label)
    counts = distributions.value_counts(labelled_df, ["monthly_charges"], by=["churn"])
    return distributions.boxplot_summary(counts, {"median": 0.5}).selectExpr(
        *("churn", "n_values", "p25 AS q1", "median", "p75 AS q3"),
        *("whisker_low", "whisker_high", "n_outliers"),
    )


def churn_rate_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contract types by churn rate."""
    return profiles.rank_churn_rates(
        _load_tidied_export(spark, data_dir), SUBSCRIBERS, "contract"
    )


def churn_by_tenure_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each 12-month tenure bucket."""
    return profiles.compute_churn_rates_by_bucket(
        _load_tidied_export(spark, data_dir), SUBSCRIBERS, "tenure", 12
    )


def risk_signal_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for the three strongest risk signals, alone and in every combination."""
    return profiles.compute_churn_rates_by_signals(
        _load_tidied_export(spark, data_dir), SUBSCRIBERS, RISK_SIGNALS
    )


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail percentiles and quartiles of numeric columns in a single scan."""
    return sketches.approx_percentiles(
        _load_parsed_export(spark, data_dir), SUBSCRIBERS.numeric, PERCENTS
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for each column and for full rows in a single scan."""
    return sketches.approx_cardinality(
        _load_tidied_export(spark, data_dir), SUBSCRIBERS
    )


def _load_tidied_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return tidy(load(spark, data_dir, "subscribers_raw"))


def _load_parsed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_numeric_columns(_load_tidied_export(spark, data_dir), SUBSCRIBERS)
