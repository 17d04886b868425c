"""Data quality checks that count issues without dropping or modifying rows.

All checks take a tidied DataFrame except ``missing_counts``, which needs the untrimmed values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.columns import fingerprint
from staycast.functions.numbers import without_nan
from staycast.functions.text import NUMBER_PATTERN, is_blank, strip
from staycast.operators.cleaning import count_rule_violations, rule_applies, is_positive
from staycast.operators.reshape import count_values, stack_rows
from staycast.spec import Rule, TableSpec

DUPLICATE_CHECKS = ("duplicate_rows", "duplicate_ids", "duplicate_payloads")


def total(column: Column) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def lacks_number(name: str) -> Column:
    """Return true where a trimmed string column is null, blank or otherwise non-numeric."""
    return ~F.col(name).rlike(NUMBER_PATTERN).eqNullSafe(True)


def build_mismatch_aggregates(rules: Sequence[Rule]) -> list[Column]:
    """Build ``<rule>_mismatches`` aggregates that count the values violating each rule."""
    return [
        total(count_rule_violations(rule)).alias(f"{rule.name}_mismatches")
        for rule in rules
    ]


def get_payload_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Return all non-key columns."""
    return [name for name in df.columns if name not in spec.key]


def count_duplicates(
    df: DataFrame,
    spec: TableSpec,
    by: Sequence[str] = (),
    checks: Sequence[str] = DUPLICATE_CHECKS,
) -> DataFrame:
    """Count duplicate rows, keys and payloads (non-key columns) per group.

    Three identical rows count as two duplicates, and nulls compare equal. All checks share one
    scan and one shuffle.
    """
    key_hash_columns = ("_key_high", "_key_low")
    payload_hash_columns = ("_payload_high", "_payload_low")
    hashes = (*fingerprint(spec.key), *fingerprint(get_payload_columns(df, spec)))
    hashed_df = df.select(*by, *hashes).toDF(
        *by, *key_hash_columns, *payload_hash_columns
    )
    fingerprints = {
        "duplicate_rows": map(F.xxhash64, key_hash_columns, payload_hash_columns),
        "duplicate_ids": map(F.col, key_hash_columns),
        "duplicate_payloads": map(F.col, payload_hash_columns),
    }
    rows = [(i, *fingerprints[check]) for i, check in enumerate(checks)]
    names = ["_kind", "_high", "_low"]
    counts_df = stack_rows(hashed_df, names, rows, by).groupBy(*by, *names).count()
    n_duplicates = F.col("count") - 1
    return counts_df.groupBy(*by).agg(
        *[
            total(F.when(F.col("_kind") == i, n_duplicates)).alias(check)
            for i, check in enumerate(checks)
        ]
    )


def find_duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find keys with multiple rows, counting exact duplicates and flagging conflicting labels."""
    target = F.col(spec.target)
    is_negative = (
        target != spec.positive if spec.negative is None else target == spec.negative
    )
    return (
        _count_row_occurrences(df, spec, [spec.target])
        .groupBy(*spec.key)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.sum(F.col("count") - 1).alias("n_copies"),
            (F.bool_or(is_positive(spec)) & (F.count_if(is_negative) > 0)).alias(
                "label_conflict"
            ),
        )
        .filter("n_rows > 1")
    )


def find_duplicate_payloads(
    df: DataFrame, spec: TableSpec, extra_columns: Sequence[str]
) -> DataFrame:
    """Find groups of rows with identical payloads, with their minimum key and ``extra_columns``."""
    key = F.col(spec.key[0]) if len(spec.key) == 1 else F.struct(*spec.key)
    return (
        _count_row_occurrences(df, spec, extra_columns)
        .groupBy("_high", "_low", *extra_columns)
        .agg(
            F.min(key).alias("first_id"),
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_ids"),
        )
        .filter("n_rows > 1")
        .select("first_id", "n_rows", "n_ids", *extra_columns)
    )


def missing_counts(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count null, blank, whitespace-padded and unparsable values per column of a raw table."""
    rows, zero = [], F.lit(0).cast("bigint")
    for name, sql_type in raw_df.dtypes:
        n_blank = n_padded = n_unparsable = zero
        value = without_nan(name) if sql_type in ("float", "double") else F.col(name)
        if sql_type == "string":
            trimmed = strip(name)
            n_blank = F.count_if(trimmed == "")
            n_padded = F.count_if(trimmed != value)
            if name in spec.numeric:
                n_unparsable = F.count_if(_is_unparsable(trimmed))
        n_null = F.count("*") - F.count(value)
        rows.append((name, F.count("*"), n_null, n_blank, n_padded, n_unparsable))
    names = ["column_name", "n_rows", "n_null", "n_blank", "n_padded", "n_unparsable"]
    return _with_missing_total(stack_rows(raw_df, names, rows))


def build_age_conditions(age: str) -> dict[str, Column]:
    """Build conditions that classify a row's age as zero, positive, negative or unknown."""
    age = F.col(age)
    return {
        "zero": age == 0,
        "positive": age > 0,
        "negative": age < 0,
        "unknown": age.isNull(),
    }


def count_missing_by_age(df: DataFrame, amount: str, age: str) -> DataFrame:
    """Count null, blank and unparsable ``amount`` strings per ``build_age_conditions`` class."""
    text = F.col(amount)
    checks = [F.lit(True), text.isNull(), is_blank(text), _is_unparsable(text)]
    rows = [
        (name, *[F.count_if(age_condition & check) for check in checks])
        for name, age_condition in build_age_conditions(age).items()
    ]
    names = [f"{age}_class", "n_rows", "n_null", "n_blank", "n_unparsable"]
    counts_df = _with_missing_total(stack_rows(df, names, rows))
    return counts_df.withColumn("missing_share", F.try_divide("n_missing", "n_rows"))


def rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count violating values and rows per dependent column, and per rule with a ``total_name``."""
    rows = []
    for rule in rules:
        violations = {
            name: count_rule_violations(rule, name) for name in rule.dependents
        }
        if rule.total_name:
            violations[rule.total_name] = count_rule_violations(rule)
        n_checked = F.count_if(rule_applies(rule))
        rows += [
            (name, n_checked, total(n), F.count_if(n > 0))
            for name, n in violations.items()
        ]
    return stack_rows(
        df, ["dependent", "n_checked", "n_violations", "n_rows_hit"], rows
    )


def domain_violations(parsed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count each value outside its column's domain, and the negatives in each numeric column."""
    invalid_values = {}
    for name, allowed in spec.domains.items():
        text = F.col(name).cast("string")
        invalid_values[name] = F.when(~text.isin(*allowed), text)
    invalid_values |= {
        name: F.when(F.col(name) < 0, "negative") for name in spec.numeric
    }
    n_table_rows = parsed_df.agg(F.count("*")).scalar()
    return (
        count_values(parsed_df, invalid_values, "bad_value", skip_null=True)
        .withColumnRenamed("feature", "column_name")
        .withColumn("share", F.col("n_rows") / n_table_rows)
    )


def _count_row_occurrences(
    df: DataFrame, spec: TableSpec, extra_columns: Sequence[str]
) -> DataFrame:
    """Count occurrences of each distinct row. Grouping by key and payload limits skew in either."""
    high, low = fingerprint(get_payload_columns(df, spec))
    return df.groupBy(
        high.alias("_high"), low.alias("_low"), *spec.key, *extra_columns
    ).count()


def _is_unparsable(trimmed: Column) -> Column:
    return (trimmed != "") & ~trimmed.rlike(NUMBER_PATTERN)


def _with_missing_total(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("n_missing", F.expr("n_null + n_blank + n_unparsable"))
