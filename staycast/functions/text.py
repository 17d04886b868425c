"""String expressions for trimming whitespace and parsing numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions.columns import quoted

# The 29 characters that Python treats as whitespace. Spark's trim only removes spaces by default.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
N_ASCII_SPACES = sum(map(str.isascii, WHITESPACE))

# Spark's built-in cast is too lenient: it also accepts '88d', '0x1p4' and 'nan'.
NUMBER_PATTERN = (
    "(?i)^[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)$"
)
INTEGER_PATTERN = "^[+-]?[0-9]{1,18}$"


def strip(name: str) -> Column:
    """Trim leading and trailing whitespace from a string column.

    The cost is proportional to the size of the trim set, so ASCII text (one byte per character) is
    only checked for the ten ASCII whitespace characters. The trim set is written as a hex literal
    to keep line breaks out of query plans.
    """
    col_sql = quoted(name)
    trim_bytes = WHITESPACE.encode()
    n_bytes = f"IF(length({col_sql}) = octet_length({col_sql}), {N_ASCII_SPACES}, {len(trim_bytes)})"
    return F.expr(
        f"btrim({col_sql}, string(substring(X'{trim_bytes.hex()}', 1, {n_bytes})))"
    )


def is_blank(stripped: Column) -> Column:
    """Return true where stripped text is empty. Null counts as missing, not blank."""
    return stripped.eqNullSafe("")


def to_number(stripped: Column) -> Column:
    """Parse stripped text as a double, returning null unless it is a decimal number or infinity."""
    return F.when(stripped.rlike(NUMBER_PATTERN), stripped.try_cast("double"))


def to_bigint(stripped: Column) -> Column:
    """Parse stripped text as a bigint; null unless it is integral (e.g. '12.0') and fits in 64 bits."""
    magnitude = F.abs(to_number(stripped))
    as_decimal = stripped.try_cast("decimal(38, 19)")
    return (
        F.when(stripped.rlike(INTEGER_PATTERN), stripped.try_cast("bigint"))
        .when(magnitude == 0, 0)
        .when(
            magnitude.between(1, 1e19),
            F.when(as_decimal % 1 == 0, as_decimal.try_cast("bigint")),
        )
    )
