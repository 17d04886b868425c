"""Streaming inference on account changes: a log of all scores, and each account's current risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.model.churn_model import ChurnModel
from staycast.operators.changes import (
    ACCOUNT_KEY,
    ORDER,
    get_latest_updates,
    filter_valid_updates,
)
from staycast.sources.folders import Folder
from staycast.sources.inputs import Source
from staycast.sources.tables import KeyedTable, stage
from staycast.streaming.feed import (
    TriggerConfig,
    format_batch_tag,
    deduplicate_updates,
    read_updates,
)
from staycast.subscribers import SUBSCRIBERS

SCORE_SCHEMA = "update_id bigint, customer_id string, model_id bigint, probability double, prediction int"


def start_scoring(
    spark: SparkSession,
    feed: str,
    model: ChurnModel | Source,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Append one score per update to ``scores``, exactly once. Incomplete updates score null."""
    model = ChurnModel.load(spark, model)
    folder = Folder(spark, output)
    scored_df = model.score(read_updates(spark, feed, pace), SUBSCRIBERS)
    # Deduplicate after scoring: scoring a few duplicates is cheaper than shuffling every column.
    predictions_df = deduplicate_updates(
        scored_df.select(
            "update_id", ACCOUNT_KEY, "model_id", "probability", "prediction"
        )
    )
    writer = predictions_df.writeStream.format("parquet").option(
        "path", (folder / "scores").path
    )
    return pace.start(writer, folder)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the scores committed by ``start_scoring``."""
    return spark.read.schema(SCORE_SCHEMA).parquet(
        (Folder(spark, output) / "scores").path
    )


def start_risk_tracking(
    spark: SparkSession,
    feed: str,
    model: ChurnModel | Source,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    parts: int = 16,
) -> StreamingQuery:
    """Upsert each account's current risk, and whether it just reached 0.5, into the ``risk`` table.

    Each row also stores the account's last two scored updates. These are unaffected by arrival
    order or duplicates, so the table is the only state and does not grow with the update count.
    A new table has ``parts`` partitions, and a batch reads only those that hold its accounts.
    """
    model = ChurnModel.load(spark, model)
    folder = Folder(spark, output)
    table = _get_risk_table(folder, parts)
    scored_df = model.score(
        filter_valid_updates(read_updates(spark, feed, pace)), SUBSCRIBERS
    )
    predictions_df = scored_df.filter(F.isnotnull("probability")).select(
        ACCOUNT_KEY, *ORDER, "probability"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(format_batch_tag(batch_id)):
            return
        new_scores = F.collect_list(F.struct(*ORDER, "probability")).alias("last_two")
        accounts_df = (
            get_latest_updates(batch_df.distinct(), per_account=2)
            .groupBy(ACCOUNT_KEY)
            .agg(new_scores)
        )
        scores = F.col("last_two")
        with Folder.temporary(spark, "batch") as staging_dir:
            if table.exists():
                accounts_df = stage(accounts_df, staging_dir)
                stored_df = table.read_keys(accounts_df).select(
                    ACCOUNT_KEY, scores.alias("stored")
                )
                accounts_df = accounts_df.join(stored_df, ACCOUNT_KEY, "left")
                scores = F.coalesce(F.array_union(scores, "stored"), scores)
            last_two = F.slice(F.sort_array(scores, asc=False), 1, 2).alias("last_two")
            table.upsert(
                _with_risk(accounts_df.select(ACCOUNT_KEY, last_two)),
                format_batch_tag(batch_id),
            )

    return pace.start(predictions_df.writeStream.foreachBatch(upsert_batch), folder)


def read_current_risk(spark: SparkSession, output: str) -> DataFrame:
    """Read each account's latest and previous probability, and whether it just reached 0.5."""
    return _get_risk_table(Folder(spark, output)).read().drop("last_two")


def _with_risk(accounts_df: DataFrame) -> DataFrame:
    latest = F.get("last_two", 0)
    previous = F.get("last_two", 1)
    crossed_threshold = (latest["probability"] >= 0.5) & (previous["probability"] < 0.5)
    return accounts_df.withColumns(
        {
            "update_id": latest["update_id"],
            "probability": latest["probability"],
            "previous_probability": previous["probability"],
            "newly_at_risk": crossed_threshold.eqNullSafe(True),
        }
    )


def _get_risk_table(output: Folder, parts: int = 1) -> KeyedTable:
    return KeyedTable(output / "risk", [ACCOUNT_KEY], parts)
