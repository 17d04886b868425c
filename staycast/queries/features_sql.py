"""DuckDB SQL equivalents of the feature engineering queries."""

from __future__ import annotations

from staycast.queries.common_sql import (
    ACCOUNTS,
    CLEANED_ACCOUNTS,
    CLEANED_EXPORT,
    EXPORT,
    FEATURE_VECTOR,
    LATEST_MODEL,
    USABLE_EXPORT,
    count,
    listed,
    union_all_sql,
)
from staycast.subscribers import SUBSCRIBERS

_FEATURES = list(SUBSCRIBERS.features)
_CATEGORICAL = list(SUBSCRIBERS.categorical)
_CATEGORIES = f"unnest({_CATEGORICAL}) AS feature, unnest([{', '.join(_CATEGORICAL)}]) AS category"

# With two classes, largest-remainder allocation (ties go to the first class) equals rounding half up.
CLASS_WEIGHT = f"""
    WITH sizes AS (
        SELECT count(*) AS n, {count("label = 0")} AS n0,
               n - (n + 4) // 5 AS m, coalesce((2 * n0 * m + n) // nullif(2 * n, 0), 0) AS m0,
               m - (m + 3) // 4 AS t, coalesce((2 * m0 * t + m) // nullif(2 * m, 0), 0) AS t0
        FROM {USABLE_EXPORT})
    SELECT split_name, n_negative, n_rows - n_negative AS n_positive,
           n_negative / nullif(n_rows - n_negative, 0) AS pos_weight
    FROM (
        SELECT unnest(['train', 'val', 'test']) AS split_name, unnest([t, m - t, n - m]) AS n_rows,
               unnest([t0, m0 - t0, n0 - m0]) AS n_negative
        FROM sizes)"""

ASSEMBLE_FEATURES = f"""
    SELECT customer_id, input_dim,
           vector[1] AS tenure_scaled, vector[2] AS monthly_scaled, vector[3] AS total_scaled,
           array_to_string(vector[4:]::BIGINT[], ',') AS other_slots
    FROM (
        SELECT customer_id, input_dim, CASE WHEN complete THEN {FEATURE_VECTOR} END AS vector
        FROM {CLEANED_ACCOUNTS}, {LATEST_MODEL})"""

_NUMERIC_SLOT = """
    SELECT 'numeric' AS kind, '{0}' AS feature, NULL::VARCHAR AS category, avg({0}) AS mean,
           CASE WHEN min({0}) = max({0}) THEN 1 ELSE stddev_pop({0}) END AS scale
    FROM usable"""

FEATURE_STATE_ROUNDTRIP = f"""
    WITH usable AS MATERIALIZED {USABLE_EXPORT}
    SELECT row_number() OVER (
        ORDER BY list_position({_FEATURES}, feature), category NULLS LAST)::INT - 1 AS slot, *
    FROM (
        {union_all_sql(_NUMERIC_SLOT, SUBSCRIBERS.numeric)}
        UNION ALL SELECT 'binary', unnest({list(SUBSCRIBERS.binary)}), NULL, NULL, NULL
        UNION ALL SELECT DISTINCT 'categorical', *, NULL, NULL
        FROM (SELECT {_CATEGORIES} FROM usable))"""


def _scaled(column: str) -> str:
    from_training = f"FROM training WHERE isfinite({column}::DOUBLE)"
    scale_expr = (
        f"CASE WHEN min({column}) = max({column}) THEN 1 ELSE stddev_pop({column}) END"
    )
    return f"""CASE WHEN isfinite(a.{column}::DOUBLE)
        THEN (a.{column} - (SELECT avg({column}) {from_training})) / (SELECT {scale_expr} {from_training}) END"""


STANDARD_SCALE = f"""
    WITH training AS MATERIALIZED {CLEANED_EXPORT}
    SELECT customer_id, {_scaled("tenure")} AS tenure_scaled,
           {_scaled("monthly_charges")} AS monthly_scaled,
           {_scaled("total_charges")} AS total_scaled
    FROM {CLEANED_ACCOUNTS} AS a"""

ONE_HOT = f"""
    WITH slots AS MATERIALIZED (
        SELECT *, row_number() OVER (
            ORDER BY list_position({_CATEGORICAL}, feature), category NULLS LAST) - 1 AS slot
        FROM (SELECT DISTINCT * FROM (SELECT {_CATEGORIES} FROM {EXPORT})))
    SELECT customer_id, (SELECT count(*) FROM slots)::INT AS width,
           coalesce(string_agg(slot::VARCHAR, ',' ORDER BY slot), '') AS hot_slots,
           {count("slot IS NULL")}::INT AS n_unseen
    FROM (SELECT customer_id, {_CATEGORIES} FROM {ACCOUNTS}) AS cells
    LEFT JOIN slots
        ON cells.feature = slots.feature AND cells.category IS NOT DISTINCT FROM slots.category
    GROUP BY customer_id"""


def _clipped(column: str) -> str:
    def training_quantile_sql(quantile: float) -> str:
        value = f"{column}::DOUBLE"
        return f"(SELECT quantile_cont({value}, {quantile}) FROM training WHERE isfinite({value}))"

    return f"""CASE WHEN a.{column} IS NOT NULL
        THEN least(greatest(a.{column}::DOUBLE, {training_quantile_sql(0.01)}), {training_quantile_sql(0.99)}) END"""


PERCENTILE_CLIPPING = f"""
    WITH training AS MATERIALIZED {EXPORT}
    SELECT customer_id, {_clipped("tenure")} AS tenure_clipped,
           {_clipped("monthly_charges")} AS monthly_clipped, {_clipped("total")} AS total_clipped
    FROM {ACCOUNTS} AS a"""

DERIVED_FEATURES = f"""
    SELECT customer_id, (tenure = 0)::INT AS is_new_customer,
           CASE WHEN tenure > 0 AND isfinite(total) THEN total / tenure END AS avg_monthly_charge,
           CASE WHEN isfinite(monthly_charges) AND monthly_charges <> 0
                THEN avg_monthly_charge / monthly_charges END AS avg_monthly_total_ratio
    FROM {ACCOUNTS}"""

_DECILE_BUCKETS = """
    SELECT '{0}' AS feature, is_current,
           CASE WHEN isfinite({0}::DOUBLE)
                THEN len(list_filter(cuts, lambda cut: cut < {0}))::VARCHAR END AS bucket
    FROM together, (
        SELECT list_transform(range(1, 10), lambda k: sorted[ceil(k * len(sorted) / 10)::BIGINT])
               AS cuts
        FROM (SELECT list({0} ORDER BY {0}) AS sorted FROM together
              WHERE NOT is_current AND isfinite({0}::DOUBLE)))"""
_VALUE_BUCKETS = "SELECT '{0}', is_current, {0}::VARCHAR FROM together"

FEATURE_DRIFT = f"""
    WITH together AS MATERIALIZED (
        SELECT false AS is_current, {listed("{0}", _FEATURES)} FROM {CLEANED_EXPORT}
        UNION ALL SELECT true, {listed("{0}", _FEATURES)} FROM {CLEANED_ACCOUNTS}),
    shares AS (
        SELECT feature,
               {count("NOT is_current")} / (SELECT nullif(count(*), 0) FROM subscribers_raw) AS e,
               {count("is_current")} / (SELECT nullif(count(*), 0) FROM active_subscribers) AS a
        FROM (
            {union_all_sql(_DECILE_BUCKETS, SUBSCRIBERS.numeric)}
            UNION ALL {union_all_sql(_VALUE_BUCKETS, SUBSCRIBERS.binary + SUBSCRIBERS.categorical)})
        GROUP BY feature, bucket)
    SELECT feature, count(*) AS n_buckets,
           sum((greatest(a, 0.0001) - greatest(e, 0.0001))
               * ln(greatest(a, 0.0001) / greatest(e, 0.0001))) AS psi,
           sum(CASE WHEN e = 0 THEN a ELSE 0 END) AS unseen_share
    FROM shares WHERE a + e IS NOT NULL GROUP BY feature"""
