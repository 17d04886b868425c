"""Column helpers for identifier quoting, literals, predicates and row hashing."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def collection_literal(value: list | dict[str, Any], sql_type: str) -> Column:
    """Build an array or map literal, sending it to the JVM in one call regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true where at least one condition is true."""
    return reduce(operator.or_, conditions, F.lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true, returning null if any of them is null."""
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def row_hash(col_names: Iterable[str], seed: int) -> Column:
    """Compute a seeded 64-bit hash of the given columns.

    Spark's hash functions skip nulls, so (null, 'a') would collide with ('a', null). To avoid this,
    each value is followed by its null flag.
    """
    hash_inputs = [f"{quoted(name)}, {quoted(name)} IS NULL" for name in col_names]
    return F.expr(f"xxhash64({', '.join([str(seed), *hash_inputs])})")


def fingerprint(col_names: Iterable[str]) -> tuple[Column, Column]:
    """Return two hashes to use in place of the given columns when comparing rows.

    Shuffling 16 bytes is far cheaper than shuffling a wide row. Across a trillion distinct rows,
    the probability of any 128-bit collision is about one in 10^15.
    """
    col_names = list(col_names)
    return row_hash(col_names, 1), row_hash(col_names, 2)


def digest(col_names: Iterable[str]) -> Column:
    """Aggregate rows into an order-independent checksum of the given columns."""
    hash_sum = F.sum(row_hash(col_names, 0).cast("decimal(28, 0)"))
    return F.lower(F.hex(F.xxhash64(F.count("*"), hash_sum)))
