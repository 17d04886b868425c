"""DuckDB reference SQL for the streaming queries, evaluated over the entire change feed."""

from __future__ import annotations

from staycast.queries.common_sql import (
    CLEANED_UPDATES,
    F1,
    INTERNET_MISMATCHES,
    PHONE_MISMATCH,
    ROW_LOSS,
    UPDATES,
    count,
    listed,
    score_rows_sql,
)
from staycast.subscribers import SUBSCRIBERS

_SCORED = score_rows_sql(CLEANED_UPDATES)

STREAM_QUALITY_COUNTS = f"""
    SELECT changed_at::DATE AS "day", count(*) AS n_updates,
           {count("sent_at > changed_at + INTERVAL 24 HOURS")} AS n_late,
           {count("total_charges = ''")} AS blank_totals,
           {count("total IS NULL")} AS missing_totals,
           sum({PHONE_MISMATCH})::BIGINT AS phone_mismatches,
           sum({INTERNET_MISMATCHES})::BIGINT AS internet_mismatches
    FROM {UPDATES} GROUP BY ALL"""

STREAM_TARGET_PROFILES = f"""
    SELECT "month", feature, category, count(*) AS n_updates, {count("churn = 'Yes'")} AS n_churned,
           {count("churn = 'Yes'")} / count(*) AS churn_rate
    FROM (
        SELECT date_trunc('month', changed_at)::DATE AS "month", churn,
               unnest({list(SUBSCRIBERS.profiled)}) AS feature,
               unnest([{listed("{0}::VARCHAR", SUBSCRIBERS.profiled)}]) AS category
        FROM {UPDATES} WHERE changed_at IS NOT NULL AND churn IN ('Yes', 'No'))
    GROUP BY ALL"""

STREAM_MODEL_METRICS = f"""
    SELECT date_trunc('week', changed_at)::DATE AS week_start,
           {count("label = 1 AND prediction = 1")} AS tp,
           {count("label = 0 AND prediction = 1")} AS fp,
           {count("label = 1 AND prediction = 0")} AS fn,
           {count("label = 0 AND prediction = 0")} AS tn,
           {F1} AS f1, avg({ROW_LOSS}) AS loss
    FROM {_SCORED} WHERE changed_at IS NOT NULL AND complete AND label IS NOT NULL
    GROUP BY ALL"""

STREAM_SCORING = (
    f"SELECT update_id, customer_id, model_id, probability, prediction FROM {_SCORED}"
)

STREAM_LATEST_RISK = f"""
    SELECT *, coalesce(probability >= 0.5 AND previous_probability < 0.5, false) AS newly_at_risk
    FROM (
        SELECT customer_id, update_id, probability,
               lead(probability) OVER newest_first AS previous_probability
        FROM {_SCORED} WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND complete
        WINDOW newest_first AS (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC)
        QUALIFY row_number() OVER newest_first = 1)"""
