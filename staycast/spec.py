"""The roles that a table's columns play in the audit and in training."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType


@dataclass(frozen=True)
class Rule:
    """Rows where ``column`` is ``value`` must hold ``expected`` in each of ``dependents``.

    A rule runs one way only, and a null dependent breaks it. ``total_name`` labels the sum over
    the dependents in reports.
    """

    name: str
    column: str
    value: str
    dependents: tuple[str, ...]
    expected: str
    total_name: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """What the columns of a labelled table mean.

    Attributes:
        key: Columns meant to identify a row. They are never features.
        target: The text column with the outcome.
        positive: The outcome that is label 1.
        negative: The outcome that is label 0. If None, every other non-null outcome is.
        numeric: Amounts. Those stored as text are parsed.
        binary: Flags. Those stored as text are looked up in ``binary_codes``.
        categorical: Text features with one slot per category.
        profiled: Columns whose outcome rates the audit reports.
        rules: Consistency rules between columns.
        binary_codes: The number for each spelling of a flag.
        domains: The allowed values of columns, as text.
        age: A column that is 0 on new rows, where a missing amount is to be expected.
    """

    key: tuple[str, ...]
    target: str
    positive: str
    negative: str | None = None
    numeric: tuple[str, ...] = ()
    binary: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    profiled: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    binary_codes: Mapping[str, int] = field(default_factory=dict)
    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    age: str | None = None

    @property
    def features(self) -> tuple[str, ...]:
        """All features, in slot order."""
        return self.numeric + self.binary + self.categorical

    def check(self, table: DataFrame, labelled: bool = True) -> None:
        """Raise a ValueError, before any job runs, if a column is absent or of an unfit type."""
        ruled = [
            name for rule in self.rules for name in (rule.column, *rule.dependents)
        ]
        text = [*self.categorical, *ruled, *([self.target] if labelled else [])]
        problems = [
            *_find_schema_errors(
                table, [*self.key, *self.profiled], DataType, "any type"
            ),
            *_find_schema_errors(
                table,
                self.numeric + self.binary,
                NumericType | StringType,
                "number or text",
            ),
            *_find_schema_errors(
                table, [self.age] if self.age else [], NumericType, "number"
            ),
            *_find_schema_errors(table, text, StringType, "text"),
        ]
        if problems:
            listed = "; ".join(dict.fromkeys(problems))
            raise ValueError(f"The table does not fit its column roles: {listed}")


def _find_schema_errors(
    table: DataFrame, names: Iterable[str], fitting: type, wanted: str
) -> Iterable[str]:
    types = {column.name: column.dataType for column in table.schema}
    for name in names:
        if name not in types:
            yield f"column {name} is missing"
        elif not isinstance(types[name], fitting):
            yield f"column {name} is {types[name].simpleString()}, expected {wanted}"
