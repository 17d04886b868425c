"""Queries that score active accounts with the latest saved model and report on churn risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.model.churn_model import ChurnModel
from staycast.model.reasons import top_reasons
from staycast.operators import risk
from staycast.operators.changes import has_left
from staycast.plans import scoring
from staycast.sources.folders import Folder
from staycast.sources.tables import load
from staycast.subscribers import SUBSCRIBERS

CALL_LIST_SIZE = 100


def score_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the churn probability of each active account."""
    return scoring.score_accounts(
        spark,
        load(spark, data_dir, "active_subscribers"),
        load(spark, data_dir, "saved_models"),
        Folder.scratch(spark, "scores").path,
    )


def rescore_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores after applying the change feed, rescoring only changed accounts."""
    return scoring.rescore_changed(
        spark,
        load(spark, data_dir, "active_subscribers"),
        load(spark, data_dir, "subscriber_updates"),
        load(spark, data_dir, "saved_models"),
        Folder.scratch(spark, "scores").path,
    )


def top_risk_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a call list of the 100 accounts most likely to churn per contract type."""
    top_risk_df = risk.get_top_risk_accounts(
        _score_active_subscribers(spark, data_dir),
        "customer_id",
        "contract",
        CALL_LIST_SIZE,
    )
    return top_risk_df.select(
        "customer_id", "contract", "position", "probability", "monthly_charges"
    )


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increase each active account's score the most."""
    model = ChurnModel.load(spark, load(spark, data_dir, "saved_models"))
    return top_reasons(load(spark, data_dir, "active_subscribers"), model, SUBSCRIBERS)


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted churn and monthly revenue at risk by contract and internet service."""
    segment_cols = ["contract", "internet_service"]
    return risk.risk_by_segment(
        _score_active_subscribers(spark, data_dir), segment_cols, "monthly_charges"
    )


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed churn rate, lift and share of churners captured by risk decile."""
    churned_df = load(spark, data_dir, "subscriber_updates").filter(has_left())
    return risk.backtest(
        _score_active_subscribers(spark, data_dir), churned_df, "customer_id"
    )


def _score_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    model = ChurnModel.load(spark, load(spark, data_dir, "saved_models"))
    return model.score(load(spark, data_dir, "active_subscribers"), SUBSCRIBERS)
