"""Row-level cleaning of a raw table. All transformations are narrow and work on streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.columns import collection_literal, count_true
from staycast.functions.numbers import is_finite, without_nan
from staycast.functions.text import is_blank, strip, to_number
from staycast.operators.reshape import filter_without_pushdown
from staycast.spec import Rule, TableSpec

LABEL_COL = "label"


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, sql_type in df.dtypes if sql_type == "string"]


def numeric_text_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Return the names of the numeric features stored as strings."""
    return [name for name in spec.numeric if name in text_columns(df)]


def tidy(df: DataFrame, leave: Sequence[str] = ()) -> DataFrame:
    """Normalize all columns except ``leave``: trim strings and convert NaN to null. Keeps types."""
    normalizers = {"string": strip, "float": without_nan, "double": without_nan}
    return df.withColumns(
        {
            name: normalizers[sql_type](name)
            for name, sql_type in df.dtypes
            if sql_type in normalizers and name not in leave
        }
    )


def parse_numeric_columns(normalized: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse numeric features stored as strings. Unparseable values become null."""
    return normalized.withColumns(
        {
            name: to_number(F.col(name))
            for name in numeric_text_columns(normalized, spec)
        }
    )


def with_parse_diagnostics(normalized: DataFrame, name: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_blank`` and ``<prefix>_value`` alongside a numeric string column."""
    text = F.col(name)
    return normalized.withColumns(
        {f"{prefix}_blank": is_blank(text), f"{prefix}_value": to_number(text)}
    )


def is_positive(spec: TableSpec) -> Column:
    """Return true if a normalized row belongs to the positive class, otherwise false."""
    return F.col(spec.target).eqNullSafe(spec.positive)


def clean(df: DataFrame, spec: TableSpec, leave: Sequence[str] = ()) -> DataFrame:
    """Prepare a raw table for feature engineering without dropping any rows.

    Strings outside ``leave`` are trimmed, numeric features stored as strings are parsed (0 if
    unparseable), and binary features stored as strings are mapped to their codes or null. The
    target column, if present, is replaced by ``label``.
    """
    has_target = spec.target in df.columns
    spec.check(df, has_target)
    codes = collection_literal(dict(spec.binary_codes), "map<string, int>")
    binary_text_cols = [name for name in spec.binary if name in text_columns(df)]
    cleaned = (
        parse_numeric_columns(tidy(df, leave), spec)
        .withColumns(
            {
                name: F.coalesce(name, F.lit(0.0))
                for name in numeric_text_columns(df, spec)
            }
        )
        .withColumns({name: F.try_element_at(codes, name) for name in binary_text_cols})
    )
    if not has_target:
        return cleaned
    return cleaned.withColumn(spec.target, _encode_label(spec)).withColumnRenamed(
        spec.target, LABEL_COL
    )


def is_complete(spec: TableSpec) -> Column:
    """Return true if a cleaned row can be scored: all numeric and binary features are finite."""
    return is_finite(*spec.numeric, *spec.binary)


def is_usable(spec: TableSpec) -> Column:
    """Return true if a cleaned row is usable for training: it is complete and has a label."""
    return F.isnotnull(LABEL_COL) & is_complete(spec)


def usable_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean a raw, labelled table and keep the rows usable for training."""
    spec.check(df)
    return filter_without_pushdown(clean(df, spec), is_usable(spec))


def unusable_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows rejected by ``usable_rows``, with their raw values."""
    spec.check(df)
    cleaned = clean(df.withColumn("_raw", F.struct("*")), spec)
    return filter_without_pushdown(cleaned, ~is_usable(spec)).select("_raw.*")


def rule_applies(rule: Rule) -> Column:
    """Return true if a normalized row matches the rule's condition."""
    return F.col(rule.column).eqNullSafe(rule.value)


def count_rule_violations(rule: Rule, *dependents: str) -> Column:
    """Count the dependent columns (all by default) in which a normalized row violates the rule."""
    violations = (
        ~F.col(name).eqNullSafe(rule.expected) for name in dependents or rule.dependents
    )
    return F.when(rule_applies(rule), count_true(violations)).otherwise(0)


def _encode_label(spec: TableSpec) -> Column:
    if spec.negative is None:
        return (F.col(spec.target) == spec.positive).cast("int")
    labels = collection_literal(
        {spec.positive: 1, spec.negative: 0}, "map<string, int>"
    )
    return F.try_element_at(labels, spec.target)
