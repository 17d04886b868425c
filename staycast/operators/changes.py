"""Operators for the account change feed (CDC), where each row is a full snapshot of one account.

Updates can be late, out of order or duplicated. They are ordered by ``changed_at`` and then by
``update_id``, never by arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from staycast.functions.text import strip
from staycast.sources.tables import REMOVED
from staycast.subscribers import SCHEMA, SUBSCRIBERS

ACCOUNT_KEY = "customer_id"
ORDER = ("changed_at", "update_id")

UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("sent_at", TimestampNTZType()),
        *SCHEMA,
    ]
)


def has_left() -> Column:
    """Return true if a raw update marks the account as churned, otherwise false."""
    return strip(SUBSCRIBERS.target).eqNullSafe(SUBSCRIBERS.positive)


def with_delete_flag(updates: DataFrame) -> DataFrame:
    """Flag raw updates of churned accounts for deletion from a keyed table."""
    return updates.withColumn(REMOVED, has_left())


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep updates with a non-null account key and change timestamp."""
    return updates.filter(F.isnotnull(ACCOUNT_KEY) & F.isnotnull("changed_at"))


def filter_dated_outcomes(updates: DataFrame) -> DataFrame:
    """Keep raw updates with a change timestamp and a known outcome (churned or retained)."""
    has_outcome = strip(SUBSCRIBERS.target).isin(
        SUBSCRIBERS.positive, SUBSCRIBERS.negative
    )
    return updates.filter(F.isnotnull("changed_at") & has_outcome)


def get_latest_updates(updates: DataFrame, per_account: int = 1) -> DataFrame:
    """Return the latest ``per_account`` updates for each account.

    Spark applies the limit in every task before the shuffle, so even a heavily skewed account
    shuffles only a few rows per task.
    """
    newest_first = Window.partitionBy(ACCOUNT_KEY).orderBy(*map(F.desc, ORDER))
    ranked = filter_valid_updates(updates).withColumn(
        "_place", F.row_number().over(newest_first)
    )
    return ranked.filter(F.col("_place") <= per_account).drop("_place")


def filter_newer_than_stored(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep updates that are strictly newer than every stored row for the same account."""
    stored_versions = stored.filter(F.isnotnull("update_id")).select(
        F.col(ACCOUNT_KEY).alias("_account"), F.struct(*ORDER).alias("_order")
    )
    is_stale = (F.col(ACCOUNT_KEY) == F.col("_account")) & (
        F.struct(*ORDER) <= F.col("_order")
    )
    return latest.join(stored_versions, is_stale, "left_anti")


def to_baseline_updates(accounts: DataFrame) -> DataFrame:
    """Convert open accounts to the update schema, as baseline rows any real update supersedes."""
    missing_fields = [
        field for field in UPDATE_SCHEMA if field.name not in accounts.columns
    ]
    null_cols = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return accounts.withColumns(null_cols).select(*UPDATE_SCHEMA.names)
