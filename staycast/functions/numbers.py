"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions.columns import quoted


def is_finite(*col_names: str) -> Column:
    """Return true where all the given columns are finite numbers, and false otherwise."""
    return F.expr(
        f"({' AND '.join(['true', *map(_is_finite_sql, col_names)])}) IS TRUE"
    )


def finite_or_null(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    return F.expr(f"IF({_is_finite_sql(name)}, double({quoted(name)}), NULL)")


def without_nan(name: str) -> Column:
    """Replace NaN with null in a floating-point column."""
    return F.expr(f"IF(isnan({quoted(name)}), NULL, {quoted(name)})")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_share(fraction: Column) -> Column:
    """Round a fraction to four decimals, using half-to-even on the scaled double to match NumPy."""
    return F.rint(fraction * 10_000) / 10_000


def _is_finite_sql(name: str) -> str:
    """Build a SQL finiteness check. Spark orders NaN above infinity, so this excludes both."""
    return f"abs(double({quoted(name)})) < double('inf')"
