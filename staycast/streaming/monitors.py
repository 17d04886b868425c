"""Streaming aggregations over the account change feed: data quality, churn rates and model quality.

Updates are deduplicated and late data is never dropped, so results do not depend on arrival order
or batch boundaries. Each monitor selects only the columns it needs before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.functions.scores import cross_entropy, f1_score
from staycast.functions.text import is_blank
from staycast.model.churn_model import ChurnModel
from staycast.operators.changes import filter_dated_outcomes
from staycast.operators.cleaning import LABEL_COL, tidy
from staycast.operators.metrics import confusion_counts, filter_valid_scores
from staycast.operators.profiles import churn_rates
from staycast.operators.quality import lacks_number, build_mismatch_aggregates
from staycast.operators.reshape import stack_rows
from staycast.sources.folders import Folder
from staycast.sources.tables import KeyedTable
from staycast.streaming.feed import (
    TriggerConfig,
    deduplicate_updates,
    read_updates,
    build_upsert_writer,
)
from staycast.subscribers import SUBSCRIBERS

LATENESS_THRESHOLD = "24 hours"


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation over updates, and the key columns of its result."""

    aggregate: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]

    def start(
        self,
        spark: SparkSession,
        feed: str,
        output: str,
        trigger: TriggerConfig = TriggerConfig(),
    ) -> StreamingQuery:
        """Start a query that upserts results into the ``totals`` table under ``output``."""
        folder = Folder(spark, output)
        totals_df = self.aggregate(read_updates(spark, feed, trigger))
        return trigger.start(
            build_upsert_writer(totals_df, KeyedTable(folder / "totals", self.key)),
            folder,
        )

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the totals as of the last committed batch."""
        return KeyedTable(Folder(spark, output) / "totals", self.key).read()


def daily_quality(updates: DataFrame) -> DataFrame:
    """Count late updates, blank and missing totals, and rule violations by day of change."""
    rule_cols = [
        name for rule in SUBSCRIBERS.rules for name in (rule.column, *rule.dependents)
    ]
    selected_df = updates.select(
        "update_id", "changed_at", "sent_at", "total_charges", *rule_cols
    )
    return (
        tidy(deduplicate_updates(selected_df))
        .groupBy(F.to_date("changed_at").alias("day"))
        .agg(
            F.count("*").alias("n_updates"),
            F.count_if(
                F.expr(f"sent_at > changed_at + INTERVAL {LATENESS_THRESHOLD}")
            ).alias("n_late"),
            F.count_if(is_blank(F.col("total_charges"))).alias("blank_totals"),
            F.count_if(lacks_number("total_charges")).alias("missing_totals"),
            *build_mismatch_aggregates(SUBSCRIBERS.rules),
        )
    )


def monthly_profiles(updates: DataFrame) -> DataFrame:
    """Compute the churn rate for each category of the profiled columns, by month of change."""
    target = SUBSCRIBERS.target
    profiled_cols = SUBSCRIBERS.profiled
    month = F.trunc("changed_at", "month").alias("month")
    selected_df = filter_dated_outcomes(updates).select(
        "update_id", month, target, *profiled_cols
    )
    deduped_df = deduplicate_updates(tidy(selected_df))
    categories = [(name, F.col(name).cast("string")) for name in profiled_cols]
    unpivoted_df = stack_rows(
        deduped_df, ["feature", "category"], categories, ["month", target]
    )
    rates_df = churn_rates(unpivoted_df, SUBSCRIBERS, "month", "feature", "category")
    return rates_df.withColumnRenamed("n_rows", "n_updates")


def weekly_metrics(updates: DataFrame, model: ChurnModel) -> DataFrame:
    """Compute confusion counts, F1 and unweighted loss by week of change, starting on Monday."""
    scored_df = filter_valid_scores(
        model.score(filter_dated_outcomes(updates), SUBSCRIBERS)
    )
    week = F.trunc("changed_at", "week").alias("week_start")
    weekly_df = (
        deduplicate_updates(scored_df.select("update_id", week, LABEL_COL, "logit"))
        .groupBy("week_start")
        .agg(
            *confusion_counts(),
            F.avg(cross_entropy(F.col(LABEL_COL), F.col("logit"))).alias("loss"),
        )
    )
    f1 = f1_score(F.col("tp"), F.col("fp"), F.col("fn"))
    return weekly_df.select(
        "week_start", "tp", "fp", "fn", "tn", f1.alias("f1"), "loss"
    )


QUALITY_MONITOR = Monitor(daily_quality, ("day",))
PROFILE_MONITOR = Monitor(monthly_profiles, ("month", "feature", "category"))


def model_monitor(model: ChurnModel) -> Monitor:
    """Create a monitor that tracks a model's ``weekly_metrics``."""
    return Monitor(partial(weekly_metrics, model=model), ("week_start",))
