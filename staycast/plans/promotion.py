"""Retrain on new outcomes and promote the challenger only if it outperforms the live model."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.columns import digest
from staycast.model.assessment import compare_models
from staycast.model.churn_model import ChurnModel
from staycast.model.datasets import Datasets
from staycast.model.training import TrainingSettings, auc_sort_key
from staycast.operators.changes import filter_dated_outcomes
from staycast.operators.cleaning import LABEL_COL, usable_rows
from staycast.sources.folders import Folder
from staycast.sources.inputs import Source, read_source
from staycast.sources.tables import VersionedTable, create_small_df, stage
from staycast.subscribers import SUBSCRIBERS

TEST_DAYS = 28
MIN_AUC_GAIN = 0.001


class PromotionDecision(NamedTuple):
    """Record of one retraining cycle: its inputs, both models' test metrics, the decision and its reason."""

    cycle_no: int
    outcomes_digest: str
    n_outcomes: int
    test_from: date
    n_train: int
    n_test: int
    live_model_id: int
    live_auc: float | None
    live_loss: float | None
    new_model_id: int
    new_auc: float | None
    new_loss: float | None
    is_promoted: bool
    reason: str


DECISION_SCHEMA = (
    "cycle_no int, outcomes_digest string, "
    "n_outcomes bigint, test_from date, n_train bigint, n_test bigint, "
    "live_model_id bigint, live_auc double, live_loss double, "
    "new_model_id bigint, new_auc double, new_loss double, is_promoted boolean, reason string"
)


def retrain_and_promote(
    spark: SparkSession,
    export: Source,
    updates: Source,
    model: ChurnModel | Source,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    min_test_rows: int = 100,
) -> DataFrame:
    """Run one retraining cycle and return all promotion decisions.

    The cycle is skipped if an earlier one processed exactly the same outcomes.

    The last four weeks of outcomes form the holdout set. A challenger is trained on the export and
    the earlier outcomes, then compared with the live model on the holdout set, which neither was
    trained on. It is promoted to ``live`` only if it improves AUC by more than ``MIN_AUC_GAIN`` on
    at least ``min_test_rows`` rows. ``live`` is initialised from ``model`` and retains its earlier
    versions. Every challenger is saved to ``candidate``, and every decision to ``decisions``.
    """
    folder = Folder(spark, output)
    live_table, candidate_table, log_table = (
        VersionedTable(folder / name) for name in ("live", "candidate", "decisions")
    )
    if not live_table.exists():
        ChurnModel.load(spark, model).save(live_table.folder)
    decisions = (
        sorted(PromotionDecision(*row) for row in log_table.read().collect())
        if log_table.exists()
        else []
    )

    def apply_pending_promotion() -> None:
        cycle_tag = f"cycle{len(decisions)}"
        if decisions and decisions[-1].is_promoted and not live_table.has(cycle_tag):
            live_table.write(candidate_table.read(), cycle_tag)

    # The previous run may have been interrupted after logging a promotion but before applying it.
    apply_pending_promotion()
    dated_outcomes_df = filter_dated_outcomes(read_source(spark, updates))
    outcomes_df = stage(usable_rows(dated_outcomes_df, SUBSCRIBERS).distinct())
    n_outcomes, outcomes_digest = outcomes_df.agg(
        F.count("*"), digest(["update_id"])
    ).first()
    if n_outcomes and all(
        previous.outcomes_digest != outcomes_digest for previous in decisions
    ):
        base_df = usable_rows(read_source(spark, export), SUBSCRIBERS)
        live_model = ChurnModel.load(spark, live_table.read())
        challenger, results = _train_and_evaluate_challenger(
            live_model, base_df, outcomes_df, settings, min_test_rows
        )
        decision = PromotionDecision(
            len(decisions) + 1, outcomes_digest, n_outcomes, **results
        )
        challenger.save(candidate_table.folder)
        decisions.append(decision)
        log_table.write(create_small_df(spark, decisions, DECISION_SCHEMA))
        apply_pending_promotion()
    serving_model_id = F.expr("IF(is_promoted, new_model_id, live_model_id)")
    return create_small_df(spark, decisions, DECISION_SCHEMA).withColumn(
        "serving_model_id", serving_model_id
    )


def _train_and_evaluate_challenger(
    live_model: ChurnModel,
    base_df: DataFrame,
    outcomes_df: DataFrame,
    settings: TrainingSettings,
    min_test_rows: int,
) -> tuple[ChurnModel, dict]:
    """Train a challenger from scratch and compare it with the live model on the holdout set.

    Features are refitted so that new categories get their own feature slots.
    """
    # Use a high percentile rather than the maximum so an outlier date cannot shift the test period.
    end_date = F.percentile_approx(F.to_date("changed_at"), 0.999)
    test_from = outcomes_df.agg(end_date - (TEST_DAYS - 1)).first()[0]
    is_holdout = F.to_date("changed_at") >= test_from

    columns = [*SUBSCRIBERS.features, LABEL_COL]
    train_val_df = base_df.select(*columns).union(
        outcomes_df.filter(~is_holdout).select(*columns)
    )
    datasets = Datasets.without_test(train_val_df, SUBSCRIBERS, settings)
    challenger = datasets.train_validated(settings)

    models = [replace(live_model, model_id=0), replace(challenger, model_id=1)]
    live_metrics, challenger_metrics = sorted(
        compare_models(outcomes_df.filter(is_holdout), models).collect()
    )
    should_promote = (
        auc_sort_key(challenger_metrics.auc) - auc_sort_key(live_metrics.auc)
        > MIN_AUC_GAIN
    )
    reason = "higher AUC" if should_promote else "no higher AUC"
    if challenger_metrics.n_rows < min_test_rows:
        should_promote = False
        reason = f"fewer than {min_test_rows} test rows"
    return replace(challenger, test_auc=challenger_metrics.auc), dict(
        test_from=test_from,
        n_train=datasets.n_train,
        n_test=challenger_metrics.n_rows,
        live_model_id=live_model.model_id,
        live_auc=live_metrics.auc,
        live_loss=live_metrics.loss,
        new_model_id=challenger.model_id,
        new_auc=challenger_metrics.auc,
        new_loss=challenger_metrics.loss,
        is_promoted=should_promote,
        reason=reason,
    )
