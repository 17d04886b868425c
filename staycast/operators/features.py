"""Feature encoding for cleaned rows: standardization, one-hot encoding and their fitted state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.columns import collection_literal, quoted
from staycast.functions.numbers import finite_or_null, is_finite
from staycast.operators.distributions import moments
from staycast.operators.joins import join_on, look_up
from staycast.operators.profiles import tally
from staycast.operators.ranking import add_row_index
from staycast.session import run_concurrently
from staycast.sources.folders import Folder
from staycast.sources.tables import VersionedTable, create_small_df
from staycast.spec import TableSpec

NUMERIC = "numeric"
BINARY = "binary"
CATEGORICAL = "categorical"
KINDS = (NUMERIC, BINARY, CATEGORICAL)
SLOT_FIELDS = "feature string, kind string, category string, mean double, scale double"

# Map literal lookups are linear scans in Spark, so use a join above this many categories.
INLINE_CATEGORIES = 500


class Slot(NamedTuple):
    """One position in the feature vector. Fields that do not apply to its kind are None."""

    feature: str
    kind: str
    category: str | None = None
    mean: float | None = None
    scale: float | None = None


@dataclass(frozen=True)
class FeatureState:
    """Encoding parameters fitted on the training data, used to encode later data consistently.

    Slots are ordered as standardized numeric features, binary features, then one slot per category
    of each categorical feature, sorted by code point with nulls last. Like the model weights, the
    state grows with the number of categories rather than the number of rows.
    """

    slots: tuple[Slot, ...]

    def __post_init__(self):
        kind_indices = [KINDS.index(slot.kind) for slot in self.slots]
        feature_runs = [
            feature for feature, _ in groupby(slot.feature for slot in self.slots)
        ]
        if kind_indices != sorted(kind_indices) or len(feature_runs) != len(
            set(feature_runs)
        ):
            raise ValueError(
                "Slots must be numeric, binary, then categorical, feature by feature"
            )

    @classmethod
    def fit(cls, usable_df: DataFrame, spec: TableSpec) -> FeatureState:
        """Fit means, population standard deviations (1 if constant) and categories on usable rows."""
        stats_by_feature, category_slots = run_concurrently(
            usable_df.sparkSession,
            lambda: moments(usable_df, spec.numeric),
            lambda: _build_category_slots(
                tally(usable_df, spec.categorical), spec.categorical
            ),
        )
        if any(not stats.n_values for stats in stats_by_feature.values()) or (
            spec.categorical and not category_slots
        ):
            raise ValueError("There are no usable rows to fit the features on")
        numeric_slots = [
            Slot(name, NUMERIC, mean=stats.mean, scale=stats.stddev or 1.0)
            for name, stats in stats_by_feature.items()
        ]
        return cls(
            (
                *numeric_slots,
                *[Slot(name, BINARY) for name in spec.binary],
                *category_slots,
            )
        )

    @classmethod
    def load(cls, folder: Folder) -> FeatureState:
        """Load a state written by ``save``."""
        rows = VersionedTable(folder).read().select("slot", *Slot._fields).collect()
        return cls(tuple(Slot(*fields) for _, *fields in sorted(rows)))

    def save(self, folder: Folder) -> None:
        """Write the state as a table with one row per slot."""
        VersionedTable(folder).write(self.to_frame(folder.spark))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per slot, indexed from 0."""
        rows = [(index, *slot) for index, slot in enumerate(self.slots)]
        slots_df = create_small_df(spark, rows, f"slot int, {SLOT_FIELDS}")
        return slots_df.select("slot", "kind", "feature", "category", "mean", "scale")

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(self.slots)

    def features(self, *kinds: str) -> list[str]:
        """Return the source columns of the given kinds (all by default) in slot order."""
        names = (slot.feature for slot in self.slots if slot.kind in (kinds or KINDS))
        return list(dict.fromkeys(names))

    @cached_property
    def is_complete(self) -> Column:
        """True for a cleaned row whose numeric and binary features are all finite."""
        return is_finite(*self.features(NUMERIC, BINARY))

    @cached_property
    def dense(self) -> Column:
        """A cleaned row's numeric and binary slots as 32-bit floats."""
        values = [
            (
                (F.col(slot.feature) - slot.mean) / slot.scale
                if slot.kind == NUMERIC
                else slot.feature
            )
            for slot in self.slots
            if slot.kind != CATEGORICAL
        ]
        return F.array(*values).cast("array<float>")

    @cached_property
    def hot(self) -> Column:
        """The active slot index of each categorical feature, or -1 for an unseen category."""
        return self._compact({})["hot"]

    @cached_property
    def vector(self) -> Column:
        """A cleaned row's full feature vector. ``encode`` is faster at high cardinality."""
        return self.expanded(self._compact({}))

    def encode(self, df: DataFrame, name: str) -> DataFrame:
        """Add a compact feature struct (``dense``, ``hot``, ``is_complete``) to cleaned rows.

        High-cardinality features use broadcast joins, whose size is bounded by this state's.
        """
        joined_columns = {}
        for feature, slot_indices in self._category_numbers().items():
            if len(slot_indices) > INLINE_CATEGORIES:
                joined_columns[feature] = f"_slot_{len(joined_columns)}"
                slots_df = create_small_df(
                    df.sparkSession, slot_indices.items(), "value string, slot int"
                )
                slots_df = F.broadcast(slots_df.toDF(feature, joined_columns[feature]))
                df = join_on(df, slots_df, [feature], "left")
        return df.withColumn(name, self._compact(joined_columns)).drop(
            *joined_columns.values()
        )

    def expanded(self, compact: Column) -> Column:
        """Expand a compact feature struct to the full vector, or null for an incomplete row."""

        def to_one_hot(active_index: Column, feature_slots: Column) -> Column:
            return F.transform(
                feature_slots, lambda slot: (slot == active_index).cast("float")
            )

        slot_indices = [
            list(slots.values()) for slots in self._category_numbers().values()
        ]
        one_hots = F.zip_with(
            compact["hot"],
            collection_literal(slot_indices, "array<array<int>>"),
            to_one_hot,
        )
        return F.when(
            compact["is_complete"], F.concat(compact["dense"], F.flatten(one_hots))
        )

    def with_vector(self, df: DataFrame, name: str) -> DataFrame:
        """Add the full feature vector to cleaned rows."""
        return self.encode(df, name).withColumn(name, self.expanded(F.col(name)))

    def _compact(self, joined_columns: dict[str, str]) -> Column:
        active_indices = [
            (
                F.coalesce(joined_columns[name], F.lit(-1))
                if name in joined_columns
                else _lookup_slot(name, slots)
            )
            for name, slots in self._category_numbers().items()
        ]
        fields = {
            "dense": self.dense,
            "hot": F.array(*active_indices).cast("array<int>"),
        }
        fields["is_complete"] = self.is_complete
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def _category_numbers(self) -> dict[str, dict[str | None, int]]:
        """Return the mapping from category to slot index for each categorical feature."""
        slot_indices = {name: {} for name in self.features(CATEGORICAL)}
        for index, slot in enumerate(self.slots):
            if slot.kind == CATEGORICAL:
                slot_indices[slot.feature][slot.category] = index
        return slot_indices


def standardize(train_df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build ``(value - mean) / stddev`` expressions from statistics fitted on ``train_df``.

    The result is null for a non-finite value, or if the column had no values to fit on.
    """
    return {
        name: (finite_or_null(name) - F.lit(stats.mean)) / (stats.stddev or 1.0)
        for name, stats in moments(train_df, columns).items()
    }


def one_hot_encode(
    train_df: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return ``rows`` with ``hot`` (each column's slot index, -1 if unseen) and the slot count.

    Categories are fitted on ``train_df``. Small category sets are looked up inline; large ones
    stay distributed and are joined to the rows.
    """
    slots = _build_category_slots(
        tally(train_df, columns).limit(INLINE_CATEGORIES + 1), columns
    )
    if 0 < len(slots) <= INLINE_CATEGORIES:
        encoded_df = FeatureState(tuple(slots)).encode(rows, "hot")
        return encoded_df.withColumn("hot", F.col("hot.hot")), len(slots)
    order = [
        F.array_position(F.lit(list(columns)), F.col("feature")),
        F.asc_nulls_last("category"),
    ]
    indexed_df, width = add_row_index(tally(train_df, columns), order, "slot")
    for name in columns:
        lookup_df = indexed_df.filter(F.col("feature") == name).select(
            "category", "slot"
        )
        rows = look_up(rows, lookup_df.toDF(name, f"_slot_{name}"), [name], "left")
    slot_columns = [f"_slot_{name}" for name in columns]
    return (
        rows.fillna(-1, slot_columns)
        .withColumn("hot", F.array(*slot_columns))
        .drop(*slot_columns),
        width,
    )


def with_billing_features(parsed_df: DataFrame) -> DataFrame:
    """Add a new-customer flag and average-charge features without imputing missing totals."""
    tenure = F.col("tenure")
    avg_charge = F.when(
        tenure > 0, F.try_divide(finite_or_null("total_charges"), tenure)
    )
    return parsed_df.withColumns(
        {"is_new_customer": (tenure == 0).cast("int"), "avg_monthly_charge": avg_charge}
    ).withColumn(
        "avg_monthly_total_ratio",
        F.try_divide("avg_monthly_charge", finite_or_null("monthly_charges")),
    )


def _lookup_slot(name: str, slot_indices: dict[str | None, int]) -> Column:
    non_null_indices = {
        category: index
        for category, index in slot_indices.items()
        if category is not None
    }
    matched_index = F.try_element_at(
        collection_literal(non_null_indices, "map<string, int>"), name
    )
    return F.coalesce(
        matched_index,
        F.expr(f"IF({quoted(name)} IS NULL, {slot_indices.get(None, -1)}, -1)"),
    )


def _build_category_slots(counts_df: DataFrame, columns: Sequence[str]) -> list[Slot]:
    rows = counts_df.collect() if columns else []
    rows.sort(
        key=lambda row: (columns.index(row.feature), row.category is None, row.category)
    )
    return [Slot(row.feature, CATEGORICAL, row.category) for row in rows]
