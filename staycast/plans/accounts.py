"""Maintain the table of open accounts by merging monthly batches of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.columns import digest
from staycast.operators import changes
from staycast.sources.folders import Folder
from staycast.sources.inputs import Source, read_source
from staycast.sources.tables import KeyedTable, stage

MONTHS_MERGED_ALONE = 36
OTHER_MONTHS = "others"


class AccountTable:
    """A table holding the latest state of each account.

    A merge writes only the changed accounts and becomes visible only once it completes. Churned
    accounts keep a tombstone with their deletion time, so a late-arriving older update cannot
    restore them. Merges are therefore idempotent and independent of batch order.
    """

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder, [changes.ACCOUNT_KEY])

    def start_from(self, accounts: DataFrame) -> None:
        """Initialize the table with the open accounts, unless it already exists."""
        if not self.table.exists():
            self.table.write(
                changes.with_delete_flag(changes.to_baseline_updates(accounts))
            )

    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        """Apply a batch of upserts and deletes, unless a batch of this name was already merged."""
        if not self.table.has(batch_name):
            latest_df = changes.get_latest_updates(
                batch_df.select(*changes.UPDATE_SCHEMA.names)
            )
            newer_df = changes.filter_newer_than_stored(
                latest_df, self.table.read_unmerged()
            )
            self.table.upsert(changes.with_delete_flag(newer_df), batch_name)

    def open_accounts(self) -> DataFrame:
        """Return the accounts that have not churned. ``update_id`` is null if never updated."""
        return self.table.read()


def merge_monthly(
    spark: SparkSession, accounts: Source, updates: Source, output: str
) -> DataFrame:
    """Merge updates in batches by calendar month of ``sent_at`` and return the open accounts.

    A batch is identified by its month and update ids, so a restart merges only new or changed
    batches. The feed is read twice. The largest ``MONTHS_MERGED_ALONE`` months are merged
    individually; any others, such as those from outlier dates, are combined into one batch.
    """
    account_table = AccountTable(Folder(spark, output))
    updates = read_source(spark, updates)
    account_table.start_from(read_source(spark, accounts))
    month = F.coalesce(
        F.expr("string(year(sent_at) * 100 + month(sent_at))"), F.lit("undated")
    )
    month_stats_df = updates.groupBy(month).agg(F.count("*"), digest(["update_id"]))
    with Folder.temporary(spark, "deliveries") as staging_folder:
        batch_names = _build_delivery_names(
            stage(month_stats_df.toDF("month", "size", "ids"), staging_folder)
        )
        pending_keys = sorted(
            key
            for key, name in batch_names.items()
            if not account_table.table.has(name)
        )
        if pending_keys:
            batch_key = F.when(month.isin(*batch_names), month).otherwise(OTHER_MONTHS)
            pending_df = updates.withColumn("delivery", batch_key).filter(
                F.col("delivery").isin(pending_keys)
            )
            pending_df.write.parquet(
                (staging_folder / "feed").path, partitionBy=["delivery"]
            )
        for key in pending_keys:
            path = (staging_folder / f"feed/delivery={key}").path
            account_table.merge(
                spark.read.schema(updates.schema).parquet(path), batch_names[key]
            )
    return account_table.open_accounts()


def _build_delivery_names(month_stats_df: DataFrame) -> dict[str, str]:
    largest_months = (
        month_stats_df.orderBy(F.desc("size"), "month")
        .limit(MONTHS_MERGED_ALONE)
        .collect()
    )
    digests = {row.month: row.ids for row in largest_months}
    other_months_df = month_stats_df.filter(~F.col("month").isin(*digests))
    if len(digests) == MONTHS_MERGED_ALONE and not other_months_df.isEmpty():
        digests[OTHER_MONTHS] = other_months_df.agg(digest(["ids"])).first()[0]
    return {key: f"{key}x{value}" for key, value in digests.items()}
