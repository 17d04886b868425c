"""DuckDB SQL equivalents of the data quality audit queries."""

from __future__ import annotations

from staycast.queries.common_sql import (
    ADD_ON_MISMATCH,
    EXPORT,
    INTERNET_MISMATCHES,
    PHONE_MISMATCH,
    TEXT_COLUMNS,
    unpivot_amounts_sql,
    count,
    listed,
    number,
    round_share_sql,
    union_all_sql,
    strip,
)
from staycast.subscribers import ADD_ONS, COLUMNS, NUMBER_TYPES, SUBSCRIBERS

_WITH_EXPORT = f"WITH tidy AS MATERIALIZED {EXPORT}"
_CHURNED_COUNT = count("churn = 'Yes'")
_CHURN_RATE_AGGREGATES = f"count(*) AS n_rows, {_CHURNED_COUNT} AS n_churned, {_CHURNED_COUNT} / count(*) AS churn_rate"


def _iqr_fences_sql(values_sql: str, group_by: str) -> str:
    return f"""(
        SELECT {group_by}, count(*) AS n_values,
               quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.25) AS q1,
               quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
               quantile_cont(value, 0.99) AS p99,
               q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM {values_sql} GROUP BY {group_by})"""


def _category_shares_sql(columns: list[str]) -> str:
    counts_template = "SELECT '{0}' AS feature, {0} AS category, count(*) AS n_rows FROM tidy GROUP BY {0}"
    return f"""
        SELECT *, share < 0.01 AS is_rare
        FROM (
            SELECT *, n_rows / (SELECT count(*) FROM tidy) AS share
            FROM ({union_all_sql(counts_template, columns)}))
        QUALIFY count(*) OVER (PARTITION BY feature) <= 20"""


def _rare_categories_sql(columns: list[str]) -> str:
    return f"""
        SELECT feature, category, {round_share_sql("share")} AS share
        FROM ({_category_shares_sql(columns)}) WHERE is_rare"""


def _target_shares_sql(columns: tuple[str, ...], target: str) -> str:
    unpivoted_sql = union_all_sql(
        "SELECT '{0}' AS feature, {0}::VARCHAR AS category, * FROM tidy", columns
    )
    return f"""
        SELECT feature, category, {target}, count(*) AS n_rows,
               {round_share_sql("count(*) / sum(count(*)) OVER (PARTITION BY feature, category)")} AS share
        FROM ({unpivoted_sql}) GROUP BY feature, category, {target}"""


def _table_checks_sql(columns: tuple[str, ...], key_columns: tuple[str, ...]) -> str:
    def duplicate_count_sql(subset) -> str:
        return f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(subset)} FROM tidy))"

    payload_columns = [name for name in columns if name not in key_columns]
    return f"""
        SELECT '*' AS subject, 'rows' AS item, count(*)::DOUBLE AS value FROM tidy
        UNION ALL SELECT '*', 'columns', {len(columns)}
        UNION ALL SELECT '*', 'duplicate_rows', {duplicate_count_sql(columns)} FROM tidy
        UNION ALL SELECT '*', 'duplicate_ids', {duplicate_count_sql(key_columns)} FROM tidy
        UNION ALL SELECT '*', 'duplicate_payloads', {duplicate_count_sql(payload_columns)} FROM tidy"""


def _numeric_checks_sql(values_sql: str, columns: tuple[str, ...]) -> str:
    return f"""
        SELECT feature, unnest(['p01', 'p99', 'iqr_lower', 'iqr_upper', 'iqr_outliers']),
               unnest([p01, p99, lower_fence, upper_fence, n_outliers])
        FROM (
            SELECT feature, p01, p99, lower_fence, upper_fence,
                   {count("value < lower_fence OR value > upper_fence")} AS n_outliers
            FROM (SELECT unnest({list(columns)}) AS feature)
            LEFT JOIN {_iqr_fences_sql(values_sql, "feature")} USING (feature)
            LEFT JOIN {values_sql} USING (feature)
            GROUP BY ALL)"""


def _mismatches(subject: str, mismatch_expr: str) -> str:
    return (
        f"SELECT '{subject}', 'mismatches', coalesce(sum({mismatch_expr}), 0) FROM tidy"
    )


_QUALITY_CHECKS = f"""
    {_table_checks_sql(COLUMNS, SUBSCRIBERS.key)}
    UNION ALL SELECT 'total_charges', 'blank', {count("total_charges = ''")} FROM tidy
    UNION ALL SELECT 'total_charges', 'missing', {count("total IS NULL")} FROM tidy
    UNION ALL SELECT 'total_charges', 'missing_tenure_zero',
                     {count("total IS NULL AND tenure = 0")} FROM tidy
    UNION ALL SELECT 'total_charges', 'missing_tenure_positive',
                     {count("total IS NULL AND tenure > 0")} FROM tidy
    UNION ALL {_mismatches("multiple_lines", PHONE_MISMATCH)}
    UNION ALL {union_all_sql(_mismatches("{0}", ADD_ON_MISMATCH), ADD_ONS)}
    UNION ALL {_mismatches("internet_service", INTERNET_MISMATCHES)}
    UNION ALL {_numeric_checks_sql(unpivot_amounts_sql("tidy"), SUBSCRIBERS.numeric)}"""

_POSITIVE_SHARES = f"""
    SELECT feature, category, n_rows, share
    FROM ({_target_shares_sql(SUBSCRIBERS.profiled, "churn")}) WHERE churn = 'Yes'"""

QUALITY_SUMMARY = _WITH_EXPORT + _QUALITY_CHECKS
CATEGORY_SHARES = _WITH_EXPORT + _category_shares_sql(TEXT_COLUMNS[1:])
RARE_CATEGORIES = _WITH_EXPORT + _rare_categories_sql(TEXT_COLUMNS[1:])
TARGET_PROFILES = _WITH_EXPORT + _target_shares_sql(SUBSCRIBERS.profiled, "churn")
POSITIVE_RATE_PROFILES = _WITH_EXPORT + _POSITIVE_SHARES

PROFILE_REPORT = f"""
    {_WITH_EXPORT}
    SELECT 'quality' AS section, * FROM ({_QUALITY_CHECKS})
    UNION ALL SELECT 'churn', feature, category, share FROM ({_POSITIVE_SHARES})
    UNION ALL SELECT 'rare', * FROM ({_rare_categories_sql(TEXT_COLUMNS[1:])})"""

_LINE_KEY = ("l_orderkey", "l_linenumber")
_LINE_AMOUNTS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
_LINE_TEXT_COLUMNS = ["l_returnflag", "l_linestatus"]
_LINE_COLUMNS = (
    *_LINE_KEY,
    "l_partkey",
    "l_suppkey",
    *_LINE_AMOUNTS,
    *_LINE_TEXT_COLUMNS,
    "l_shipdate",
)
_LINE_VALUES = "SELECT '{0}' AS feature, {0} AS value FROM tidy WHERE isfinite({0})"

AUDIT_OTHER_TABLE = f"""
    WITH tidy AS MATERIALIZED (
        SELECT * REPLACE (
            {listed(strip("{0}") + " AS {0}", _LINE_TEXT_COLUMNS)},
            {listed("CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", _LINE_AMOUNTS)})
        FROM lineitem)
    SELECT 'quality' AS section, * FROM (
        {_table_checks_sql(_LINE_COLUMNS, _LINE_KEY)}
        UNION ALL {_numeric_checks_sql(f"({union_all_sql(_LINE_VALUES, _LINE_AMOUNTS)})", _LINE_AMOUNTS)})
    UNION ALL SELECT 'target', feature, category, share
    FROM ({_target_shares_sql(("l_linestatus",), "l_returnflag")}) WHERE l_returnflag = 'R'
    UNION ALL SELECT 'rare', * FROM ({_rare_categories_sql(_LINE_TEXT_COLUMNS)})"""

AUDIT_TABLE = f"""
    SELECT * EXCLUDE (total), total_charges IS NOT DISTINCT FROM '' AS total_blank,
           total AS total_value
    FROM {EXPORT}"""

DUPLICATE_ROWS = f"""
    {_WITH_EXPORT}
    SELECT max(value) FILTER (WHERE item = 'duplicate_rows')::BIGINT AS duplicate_rows,
           max(value) FILTER (WHERE item = 'duplicate_ids')::BIGINT AS duplicate_ids,
           max(value) FILTER (WHERE item = 'duplicate_payloads')::BIGINT AS duplicate_payloads
    FROM ({_table_checks_sql(COLUMNS, SUBSCRIBERS.key)})"""

DUPLICATE_KEYS = f"""
    SELECT customer_id, count(*) AS n_rows,
           count(DISTINCT row({", ".join(COLUMNS)})) AS n_versions, n_rows - n_versions AS n_copies,
           {_CHURNED_COUNT} > 0 AND {count("churn = 'No'")} > 0 AS label_conflict
    FROM {EXPORT} GROUP BY customer_id HAVING count(*) > 1"""

DUPLICATE_PAYLOADS = f"""
    SELECT min(customer_id) AS first_id, count(*) AS n_rows, count(DISTINCT [customer_id]) AS n_ids,
           tenure, monthly_charges, total_charges, churn
    FROM {EXPORT} GROUP BY {", ".join(COLUMNS[1:])} HAVING count(*) > 1"""

_TEXT_CELLS = "SELECT '{0}' AS column_name, {0} AS cell FROM subscribers_raw"
_NUMBER_CELLS = (
    "SELECT '{0}', CASE WHEN NOT isnan({0}::DOUBLE) THEN '0' END FROM subscribers_raw"
)

MISSING_COUNTS = f"""
    WITH cells AS (
        SELECT *, {strip("cell")} AS text, true AS present
        FROM ({union_all_sql(_TEXT_CELLS, TEXT_COLUMNS)}
              UNION ALL {union_all_sql(_NUMBER_CELLS, NUMBER_TYPES)}))
    SELECT column_name, count(present) AS n_rows, {count("present AND cell IS NULL")} AS n_null,
           {count("text = ''")} AS n_blank, {count("text <> cell")} AS n_padded,
           count(*) FILTER (WHERE column_name = 'total_charges' AND text <> ''
                            AND {number("text")} IS NULL) AS n_unparsable,
           n_null + n_blank + n_unparsable AS n_missing
    FROM (SELECT unnest({list(COLUMNS)}) AS column_name) LEFT JOIN cells USING (column_name)
    GROUP BY column_name"""

CONDITIONAL_MISSING = f"""
    WITH classed AS (
        SELECT *, true AS present,
               CASE sign(tenure) WHEN 0 THEN 'zero' WHEN 1 THEN 'positive' WHEN -1 THEN 'negative'
                    ELSE 'unknown' END AS tenure_class
        FROM {EXPORT})
    SELECT tenure_class, count(present) AS n_rows,
           {count("present AND total_charges IS NULL")} AS n_null,
           {count("total_charges = ''")} AS n_blank,
           {count("total_charges <> '' AND total IS NULL")} AS n_unparsable,
           n_null + n_blank + n_unparsable AS n_missing,
           n_missing / nullif(n_rows, 0) AS missing_share
    FROM (SELECT unnest(['zero', 'positive', 'negative', 'unknown']) AS tenure_class)
    LEFT JOIN classed USING (tenure_class)
    GROUP BY tenure_class"""


def _rule(dependent: str, parent_column: str, mismatch_expr: str) -> str:
    return f"""
        SELECT '{dependent}' AS dependent, {count(parent_column + " = 'No'")} AS n_checked,
               coalesce(sum({mismatch_expr}), 0)::BIGINT AS n_violations,
               {count(mismatch_expr + " > 0")} AS n_rows_hit
        FROM tidy"""


RULE_VIOLATIONS = f"""
    {_WITH_EXPORT}
    {_rule("multiple_lines", "phone_service", PHONE_MISMATCH)}
    UNION ALL {union_all_sql(_rule("{0}", "internet_service", ADD_ON_MISMATCH), ADD_ONS)}
    UNION ALL {_rule("all_addons", "internet_service", INTERNET_MISMATCHES)}"""

_UNEXPECTED_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name}::VARCHAR AS bad_value FROM tidy"
    f" WHERE {name}::VARCHAR NOT IN {allowed}"
    for name, allowed in SUBSCRIBERS.domains.items()
)

DOMAIN_VIOLATIONS = f"""
    {_WITH_EXPORT}
    SELECT column_name, bad_value, count(*) AS n_rows,
           count(*) / (SELECT count(*) FROM tidy) AS share
    FROM (
        {_UNEXPECTED_VALUES}
        UNION ALL SELECT 'tenure', 'negative' FROM tidy WHERE tenure < 0
        UNION ALL SELECT 'monthly_charges', 'negative' FROM tidy WHERE monthly_charges < 0
        UNION ALL SELECT 'total_charges', 'negative' FROM tidy WHERE total < 0)
    GROUP BY column_name, bad_value"""

_PERCENTILES = listed(
    "quantile_cont(value, 0.{0}) AS p{0}", ["01", "25", "50", "75", "99"]
)

TAIL_PERCENTILES = f"""
    SELECT CASE grouping(contract) WHEN 1 THEN 'all' ELSE 'contract' END AS scope,
           contract, feature, count(*) AS n_values, {_PERCENTILES}
    FROM {unpivot_amounts_sql(EXPORT, "contract,")}
    GROUP BY GROUPING SETS ((feature), (feature, contract))"""

IQR_OUTLIERS = f"""
    WITH cells AS MATERIALIZED {unpivot_amounts_sql(EXPORT, "customer_id,")}
    SELECT customer_id, feature, value, lower_fence, upper_fence,
           CASE WHEN value < lower_fence THEN 'low' ELSE 'high' END AS side
    FROM cells JOIN {_iqr_fences_sql("cells", "feature")} USING (feature)
    WHERE value < lower_fence OR value > upper_fence"""

ZSCORE_OUTLIERS = f"""
    WITH cells AS MATERIALIZED {unpivot_amounts_sql(EXPORT)},
    moments AS (
        SELECT feature, avg(value) AS mean, stddev_pop(value) AS stddev FROM cells GROUP BY feature)
    SELECT feature, count(value) AS n_values, mean, stddev,
           {count("stddev > 0 AND value < mean - 3 * stddev")} AS n_low,
           {count("stddev > 0 AND value > mean + 3 * stddev")} AS n_high
    FROM (SELECT unnest({list(SUBSCRIBERS.numeric)}) AS feature)
    LEFT JOIN moments USING (feature) LEFT JOIN cells USING (feature)
    GROUP BY feature, mean, stddev"""

COLUMN_CARDINALITY = _WITH_EXPORT + union_all_sql(
    """SELECT '{0}' AS feature, count(DISTINCT [{0}]) AS n_distinct,
              n_distinct <= 20 AS is_categorical FROM tidy""",
    TEXT_COLUMNS[1:],
)

CLASS_BALANCE = f"""
    SELECT churn, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
           row_number() OVER (ORDER BY churn NULLS LAST)::INT AS position
    FROM {EXPORT} GROUP BY churn"""

CHARGES_HISTOGRAM = """
    WITH charges AS (
        SELECT monthly_charges AS value FROM subscribers_raw WHERE isfinite(monthly_charges)),
    span AS (
        SELECT CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS margin,
               min(value) - margin AS lo, max(value) + margin AS hi, (hi - lo) / 30 AS step,
               unnest(range(30)) AS bin
        FROM charges HAVING count(*) > 0),
    bins AS (
        SELECT bin::INT AS bin, lo + bin * step AS lower_edge,
               CASE WHEN bin = 29 THEN hi ELSE lo + (bin + 1) * step END AS upper_edge
        FROM span)
    SELECT bin, lower_edge, upper_edge, count(value) AS n_rows
    FROM bins LEFT JOIN charges ON value >= lower_edge AND (value < upper_edge OR bin = 29)
    GROUP BY ALL"""

CHARGES_BOXPLOT = f"""
    WITH charges AS MATERIALIZED (
        SELECT churn, monthly_charges AS value FROM {EXPORT}
        WHERE isfinite(monthly_charges) AND churn IN ('Yes', 'No'))
    SELECT churn, n_values, q1, median, q3,
           min(value) FILTER (WHERE value >= lower_fence) AS whisker_low,
           max(value) FILTER (WHERE value <= upper_fence) AS whisker_high,
           {count("value < lower_fence OR value > upper_fence")} AS n_outliers
    FROM charges JOIN {_iqr_fences_sql("charges", "churn")} USING (churn)
    GROUP BY ALL"""

CHURN_RATE_BY_CONTRACT = f"""
    SELECT *, row_number() OVER (ORDER BY churn_rate DESC, contract NULLS LAST)::INT AS position
    FROM (SELECT contract, {_CHURN_RATE_AGGREGATES} FROM {EXPORT} GROUP BY contract)"""

CHURN_BY_TENURE_GROUP = f"""
    SELECT tenure_from, tenure_from + 11 AS tenure_to, {_CHURN_RATE_AGGREGATES}
    FROM (SELECT churn, CASE WHEN tenure >= 0 THEN tenure // 12 * 12 END AS tenure_from
          FROM {EXPORT})
    GROUP BY tenure_from"""

RISK_SIGNAL_COMBINATIONS = f"""
    WITH signals AS MATERIALIZED (
        SELECT churn, CASE WHEN contract = 'Month-to-month' THEN 'yes' ELSE 'no' END AS monthly,
               CASE WHEN payment_method = 'Electronic check' THEN 'yes' ELSE 'no' END AS by_check,
               CASE WHEN senior_citizen = 1 THEN 'yes' ELSE 'no' END AS older
        FROM {EXPORT})
    SELECT *, churn_rate / (SELECT nullif({_CHURNED_COUNT}, 0) / count(*) FROM signals) AS lift
    FROM (
        SELECT coalesce(monthly, 'any') AS month_to_month,
               coalesce(by_check, 'any') AS electronic_check, coalesce(older, 'any') AS senior,
               {_CHURN_RATE_AGGREGATES}
        FROM signals GROUP BY CUBE (monthly, by_check, older) HAVING count(*) > 0)"""
