"""DuckDB reference SQL for the scoring and churn risk queries."""

from __future__ import annotations

from staycast.queries.common_sql import (
    CLEANED_ACCOUNTS,
    CLEANED_UPDATES,
    LATEST_UPDATE_FILTER,
    UPDATES,
    count,
    score_rows_sql,
)

_SCORED = score_rows_sql(CLEANED_ACCOUNTS)
_ORDER_BY_RISK_DESC = "ORDER BY round(probability, 9) DESC, customer_id"

SCORE_SUBSCRIBERS = (
    f"SELECT customer_id, model_id, probability, prediction FROM {_SCORED}"
)

RESCORE_CHANGED = f"""
    WITH old AS {_SCORED},
    new AS {score_rows_sql(f"(SELECT * FROM {CLEANED_UPDATES} {LATEST_UPDATE_FILTER})")}
    SELECT customer_id, update_id, old.probability AS old_probability,
           if(update_id IS NULL, old.probability, new.probability) AS probability,
           if(update_id IS NULL, old.prediction, new.prediction) AS prediction
    FROM old FULL JOIN new USING (customer_id)
    WHERE churn IS DISTINCT FROM 'Yes'"""

TOP_RISK_SUBSCRIBERS = f"""
    SELECT customer_id, contract,
           row_number() OVER (PARTITION BY contract {_ORDER_BY_RISK_DESC})::INT AS position,
           probability, monthly_charges
    FROM {_SCORED} WHERE complete QUALIFY position <= 100"""

RISK_BY_SEGMENT = f"""
    SELECT contract, internet_service, count(*) AS n_subscribers, count(probability) AS n_scored,
           {count("probability >= 0.5")} AS n_flagged, avg(probability) AS mean_probability,
           coalesce(sum(monthly_charges) FILTER (WHERE probability >= 0.5), 0) AS flagged_charges
    FROM {_SCORED} GROUP BY contract, internet_service"""

SCORE_BACKTEST = f"""
    WITH placed AS (
        SELECT probability, has_left,
               10 * (row_number() OVER ({_ORDER_BY_RISK_DESC}) - 1) // count(*) OVER () + 1 AS decile
        FROM {_SCORED}
        LEFT JOIN (SELECT DISTINCT customer_id, true AS has_left FROM {UPDATES} WHERE churn = 'Yes')
            USING (customer_id)
        WHERE complete)
    SELECT *, churn_rate / (nullif(sum(n_left) OVER (), 0) / sum(n_subscribers) OVER ()) AS lift,
           sum(n_left) OVER (ORDER BY decile) / nullif(sum(n_left) OVER (), 0) AS captured_share
    FROM (
        SELECT decile::INT AS decile, count(*) AS n_subscribers, count(has_left) AS n_left,
               avg(probability) AS mean_probability, count(has_left) / count(*) AS churn_rate
        FROM placed GROUP BY decile)"""
