"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def diff_tables(actual: pa.Table, expected: pa.Table) -> list[str]:
    """List schema or row differences, ignoring row order and floating-point error."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return [f"columns {schemas[0]} != {schemas[1]}"]
    if actual.num_rows != expected.num_rows:
        return [f"{actual.num_rows} rows != {expected.num_rows}"]
    tolerances = [
        2e-7 if field.type == pa.float32() else 1e-9 for field in actual.schema
    ]
    pairs = zip(_sort_rows(actual), _sort_rows(expected))
    return [
        f"{a} != {b}" for a, b in pairs if not all(map(_values_match, a, b, tolerances))
    ][:3]


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Sort by non-float columns, then rounded floats, so float error does not affect the order."""
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> list:
        exact_values = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        float_values = [value for value, is_float in zip(row, float_mask) if is_float]
        return [
            exact_values,
            [(value is None, round(value or 0, 9)) for value in float_values],
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
    return a == b
