"""DuckDB reference SQL for the ingestion and validation queries."""

from __future__ import annotations

from staycast.queries.common_sql import (
    CLEANED_EXPORT,
    EXPORT,
    INTERNET_MISMATCHES,
    LATEST_UPDATE_FILTER,
    PHONE_MISMATCH,
    cleaned,
    count,
    listed,
    number,
    strip,
    tidy_table_sql,
)
from staycast.sources.csv import MISSING_MARKERS
from staycast.subscribers import COLUMNS, NUMBER_TYPES

_FIELD_PATTERN = """',(?:"((?:[^"]|"")*)"?)?([^,]*)'"""

_SPLIT_LINES = f"""(
    SELECT file_name,
           list_transform(texts, lambda t: CASE WHEN t NOT IN {MISSING_MARKERS} THEN t END)
           AS fields
    FROM (
        SELECT file_name, list_transform(
            list_zip(regexp_extract_all(',' || raw_line, {_FIELD_PATTERN}, 1),
                     regexp_extract_all(',' || raw_line, {_FIELD_PATTERN}, 2)),
            lambda parts: concat(replace(parts[1], '""', '"'), parts[2])) AS texts
        FROM export_lines WHERE line_no > 1 AND {strip("raw_line")} <> ''))"""

_NAMED_FIELDS = ", ".join(
    f"fields[{position}] AS {name}" for position, name in enumerate(COLUMNS, 1)
)
_IS_INTEGER = (
    "({0} IS NULL OR {0}_number = floor({0}_number) AND abs({0}_number) < 2 ** 63)"
)

CHECKED_LINES = f"""(
    SELECT * REPLACE (
               TRY_CAST(senior_citizen_number AS BIGINT) AS senior_citizen,
               TRY_CAST(tenure_number AS BIGINT) AS tenure,
               monthly_charges_number AS monthly_charges),
           coalesce(len(fields) = 21 AND {listed(_IS_INTEGER, ["senior_citizen", "tenure"], " AND ")}
                    AND (monthly_charges IS NULL OR monthly_charges_number IS NOT NULL), false)
           AS accepted
    FROM (
        SELECT *, {listed(number(strip("{0}")) + " AS {0}_number", NUMBER_TYPES)}
        FROM (SELECT *, {_NAMED_FIELDS} FROM {_SPLIT_LINES})))"""

CSV_INFER_SCHEMA = f"""
    SELECT file_name, column_name,
           CASE WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
                WHEN count({number("text")}) = count(text) THEN 'double' ELSE 'string'
           END AS inferred_type,
           count(text) AS n_values, {count("text IS NULL")} AS n_null
    FROM (
        SELECT *, {strip("field")} AS text
        FROM (
            SELECT file_name, unnest({list(COLUMNS)}) AS column_name, unnest(fields) AS field
            FROM {_SPLIT_LINES} WHERE len(fields) = 21))
    GROUP BY file_name, column_name"""

QUALITY_BY_FILE = f"""
    WITH checked AS MATERIALIZED {CHECKED_LINES},
    fenced AS (
        SELECT *, quantile_cont(charge, 0.25) OVER per_file AS q1,
               quantile_cont(charge, 0.75) OVER per_file AS q3
        FROM (
            SELECT *, CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS charge
            FROM {tidy_table_sql("checked")} WHERE accepted)
        WINDOW per_file AS (PARTITION BY file_name))
    SELECT file_name, count(accepted) AS n_accepted,
           (SELECT count(*) FROM checked j WHERE j.file_name = files.file_name AND NOT j.accepted)
               AS n_rejected,
           count(accepted) - count(DISTINCT row({", ".join(COLUMNS)})) FILTER (WHERE accepted)
               AS duplicate_rows,
           count(accepted) - count(DISTINCT [customer_id]) FILTER (WHERE accepted) AS duplicate_ids,
           {count("accepted AND total IS NULL")} AS missing_totals,
           sum({PHONE_MISMATCH})::BIGINT AS phone_mismatches,
           sum({INTERNET_MISMATCHES})::BIGINT AS internet_mismatches,
           {count("charge < q1 - 1.5 * (q3 - q1) OR charge > q3 + 1.5 * (q3 - q1)")}
               AS charge_outliers,
           {count("churn = 'Yes'")} / nullif(count(accepted), 0) AS churn_rate
    FROM (SELECT DISTINCT file_name FROM export_lines) AS files LEFT JOIN fenced USING (file_name)
    GROUP BY file_name"""

CLEAN_TABLE = f"SELECT {', '.join(COLUMNS[:-1])}, label FROM {CLEANED_EXPORT}"

_EXPORT_WITH_RULE_CHECKS = f"""(
    SELECT * EXCLUDE (total), {PHONE_MISMATCH} AS phone_cells, {INTERNET_MISMATCHES} AS add_on_cells
    FROM {EXPORT})"""

VALIDATED_LOAD = f"""
    WITH checked AS (
        SELECT true AS present,
               CASE WHEN coalesce(customer_id, '') = '' THEN 'no_id'
                    WHEN label IS NULL THEN 'bad_label'
                    WHEN NOT complete THEN 'incomplete'
                    WHEN tenure > 0 AND total IS NULL THEN 'missing_total'
                    WHEN phone_cells > 0 THEN 'phone_rule'
                    WHEN add_on_cells > 0 THEN 'internet_rule'
                    ELSE 'accepted' END AS verdict
        FROM {cleaned(_EXPORT_WITH_RULE_CHECKS)})
    SELECT verdict, count(present) AS n_rows
    FROM (SELECT unnest(['no_id', 'bad_label', 'incomplete', 'missing_total', 'phone_rule',
                         'internet_rule', 'accepted']) AS verdict)
    LEFT JOIN checked USING (verdict)
    GROUP BY verdict"""

SUBSCRIBER_UPSERT = f"""
    WITH latest AS (SELECT * FROM subscriber_updates {LATEST_UPDATE_FILTER})
    SELECT customer_id, update_id, tenure, contract, payment_method,
           CASE WHEN NOT isnan(monthly_charges) THEN monthly_charges END AS monthly_charges
    FROM (
        SELECT * FROM latest WHERE {strip("churn")} IS DISTINCT FROM 'Yes'
        UNION ALL BY NAME
        SELECT * FROM active_subscribers ANTI JOIN latest USING (customer_id))"""
