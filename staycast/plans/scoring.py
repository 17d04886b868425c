"""Scoring jobs: batch scoring of all open accounts and incremental scoring of changed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.model.churn_model import ChurnModel
from staycast.operators import changes
from staycast.operators.changes import ACCOUNT_KEY, ORDER
from staycast.sources.folders import Folder
from staycast.sources.inputs import Source, read_source
from staycast.sources.tables import REMOVED, KeyedTable, VersionedTable, stage
from staycast.spec import TableSpec
from staycast.subscribers import SUBSCRIBERS


def score_accounts(
    spark: SparkSession,
    source: Source,
    model: ChurnModel | Source,
    output: str,
    spec: TableSpec = SUBSCRIBERS,
) -> DataFrame:
    """Write every account's churn probability, and return the scores.

    Accounts with a missing or non-finite numeric feature or flag are kept with a null score.
    A rerun overwrites the scores.
    """
    scored_df = ChurnModel.load(spark, model).score(read_source(spark, source), spec)
    output_df = scored_df.select(*spec.key, "model_id", "probability", "prediction")
    return VersionedTable(Folder(spark, output)).write(output_df)


def rescore_changed(
    spark: SparkSession,
    accounts: Source,
    updates: Source,
    model: ChurnModel | Source,
    output: str,
) -> DataFrame:
    """Score only unprocessed updates and upsert the results into the scores table.

    The table is initialised by scoring ``accounts`` and is rebuilt when the model changes. It keeps
    tombstones for churned accounts so that a late-arriving older update cannot reinsert them.
    Returns the open accounts, with their baseline score as ``old_probability``.
    """
    model, table = ChurnModel.load(spark, model), KeyedTable(
        Folder(spark, output), [ACCOUNT_KEY]
    )
    tag = f"model{model.model_id}"

    def score_updates(updates_df: DataFrame) -> DataFrame:
        scored_df = model.score(changes.with_delete_flag(updates_df), SUBSCRIBERS)
        return scored_df.select(
            ACCOUNT_KEY, *ORDER, REMOVED, "probability", "prediction"
        )

    if not table.exists() or table.versions()[-1].tag != tag:
        baseline_df = score_updates(
            changes.to_baseline_updates(read_source(spark, accounts))
        )
        table.write(
            baseline_df.withColumn("old_probability", F.col("probability")), tag
        )

    latest_updates_df = changes.get_latest_updates(read_source(spark, updates))
    new_updates_df = stage(
        changes.filter_newer_than_stored(latest_updates_df, table.read_unmerged())
    )
    if not new_updates_df.isEmpty():
        old_scores_df = table.read_keys(new_updates_df).select(
            ACCOUNT_KEY, "old_probability"
        )
        table.upsert(
            score_updates(new_updates_df).join(old_scores_df, ACCOUNT_KEY, "left"), tag
        )
    return table.read().select(
        ACCOUNT_KEY, "update_id", "old_probability", "probability", "prediction"
    )
