"""Queries that split subscribers and apply feature transforms fitted on the labelled export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.model.churn_model import ChurnModel
from staycast.operators import drift, features, splits
from staycast.operators.cleaning import (
    LABEL_COL,
    clean,
    parse_numeric_columns,
    tidy,
    usable_rows,
)
from staycast.operators.distributions import winsorize
from staycast.operators.features import FeatureState
from staycast.plans import datasets
from staycast.sources.folders import Folder
from staycast.sources.tables import load
from staycast.subscribers import SUBSCRIBERS

SHORT_NAMES = {
    "tenure": "tenure",
    "monthly_charges": "monthly",
    "total_charges": "total",
}


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled subscribers 60/20/20 with exact sizes, stratified by label."""
    labelled_df = (
        _load_cleaned_export(spark, data_dir)
        .select("customer_id", LABEL_COL)
        .filter(F.isnotnull(LABEL_COL))
    )
    return splits.stratified_split(labelled_df, LABEL_COL).rows.drop(splits.DRAW)


def stratified_split_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split orders 60/20/20, stratified by status. The order key is unique, which avoids a shuffle."""
    orders_df = load(spark, data_dir, "orders").selectExpr(
        "o_orderkey", "o_orderstatus AS stratum"
    )
    return splits.stratified_split(orders_df, "stratum", distinct=True).rows.drop(
        splits.DRAW
    )


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's class counts and the loss weight that offsets class imbalance."""
    usable_df = usable_rows(load(spark, data_dir, "subscribers_raw"), SUBSCRIBERS)
    return splits.compute_class_weights(usable_df, LABEL_COL)


def prepare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature pipeline and return the written splits with feature vectors expanded."""
    export_df = load(spark, data_dir, "subscribers_raw")
    output_path = Folder.scratch(spark, "datasets").path
    encoded_df, state, _ = datasets.prepare_datasets(spark, export_df, output_path)
    input_dim = F.lit(state.width).alias("input_dim")
    return encoded_df.select(
        "customer_id",
        LABEL_COL,
        "split_name",
        *_expand_feature_vector(state),
        input_dim,
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode active accounts with the latest model's feature state and expand the vectors."""
    state = ChurnModel.load(spark, load(spark, data_dir, "saved_models")).features
    accounts_df = load(spark, data_dir, "active_subscribers")
    encoded_df = datasets.encode_rows(
        spark, accounts_df, state, Folder.scratch(spark, "vectors").path
    )
    input_dim = F.lit(state.width).alias("input_dim")
    return encoded_df.select("customer_id", input_dim, *_expand_feature_vector(state))


def feature_state_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature state on all usable rows, save it and return the reloaded state."""
    usable_df = usable_rows(load(spark, data_dir, "subscribers_raw"), SUBSCRIBERS)
    folder = Folder.scratch(spark, "features")
    FeatureState.fit(usable_df, SUBSCRIBERS).save(folder)
    return FeatureState.load(folder).to_frame(spark)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize active accounts' numeric features with the export's mean and standard deviation."""
    scaled_exprs = features.standardize(
        _load_cleaned_export(spark, data_dir), SUBSCRIBERS.numeric
    )
    columns = [
        expr.alias(f"{SHORT_NAMES[name]}_scaled") for name, expr in scaled_exprs.items()
    ]
    return _load_cleaned_accounts(spark, data_dir).select("customer_id", *columns)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode active accounts with the export's categories and return the nonzero indices."""
    encoded_df, width = features.one_hot_encode(
        _load_cleaned_export(spark, data_dir),
        _load_cleaned_accounts(spark, data_dir),
        SUBSCRIBERS.categorical,
    )
    known_indices = F.array_remove("hot", -1)
    return encoded_df.select(
        "customer_id",
        F.lit(width).alias("width"),
        F.array_join(known_indices.cast("array<string>"), ",").alias("hot_slots"),
        (F.size("hot") - F.size(known_indices)).alias("n_unseen"),
    )


def percentile_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip active accounts' numeric features to the export's 1st and 99th percentiles."""
    clipped_exprs = winsorize(
        _load_parsed_table(spark, data_dir, "subscribers_raw"), SUBSCRIBERS.numeric
    )
    columns = [
        expr.alias(f"{SHORT_NAMES[name]}_clipped")
        for name, expr in clipped_exprs.items()
    ]
    return _load_parsed_table(spark, data_dir, "active_subscribers").select(
        "customer_id", *columns
    )


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive billing features for each active account.

    Returns a new-customer flag, the average monthly charge and its ratio to the current charge.
    """
    return features.with_billing_features(
        _load_parsed_table(spark, data_dir, "active_subscribers")
    ).select(
        "customer_id",
        "is_new_customer",
        "avg_monthly_charge",
        "avg_monthly_total_ratio",
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training export and the active accounts."""
    return drift.feature_drift(
        _load_cleaned_export(spark, data_dir),
        _load_cleaned_accounts(spark, data_dir),
        SUBSCRIBERS,
    )


def _load_cleaned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(load(spark, data_dir, "subscribers_raw"), SUBSCRIBERS)


def _load_cleaned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(
        load(spark, data_dir, "active_subscribers"), SUBSCRIBERS, leave=SUBSCRIBERS.key
    )


def _load_parsed_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return parse_numeric_columns(
        tidy(load(spark, data_dir, table), leave=SUBSCRIBERS.key), SUBSCRIBERS
    )


def _expand_feature_vector(state: FeatureState) -> list[Column]:
    """Expand ``features`` into a column per numeric feature and a comma-separated string of the rest."""
    numeric_features = state.features(features.NUMERIC)
    scaled_columns = [
        F.get("features", i).alias(f"{SHORT_NAMES[name]}_scaled")
        for i, name in enumerate(numeric_features)
    ]
    other_slots = F.slice("features", len(numeric_features) + 1, state.width).cast(
        "array<bigint>"
    )
    return [
        *scaled_columns,
        F.array_join(other_slots.cast("array<string>"), ",").alias("other_slots"),
    ]
