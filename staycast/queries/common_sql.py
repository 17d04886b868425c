"""Shared DuckDB SQL builders for trimming, cleaning, scoring and ranking."""

from __future__ import annotations

from collections.abc import Iterable

from staycast.subscribers import ADD_ONS, COLUMNS, NUMBER_TYPES, SUBSCRIBERS

TEXT_COLUMNS = [name for name in COLUMNS if name not in NUMBER_TYPES]
TEXT_FEATURES = TEXT_COLUMNS[1:-1]

WHITESPACE_PATTERN = (
    r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NUMBER_PATTERN = (
    r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))"
)


def listed(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.replace("{0}", str(name)) for name in names)


def union_all_sql(template: str, names: Iterable) -> str:
    """Render the query template for each name and combine the queries with UNION ALL."""
    return listed(template, names, "\nUNION ALL ")


def strip(expr: str) -> str:
    """Build an expression that trims leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    """Build an expression that parses a trimmed string as a double, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}') THEN TRY_CAST({expr} AS DOUBLE) END"


def count(condition: str) -> str:
    """Build an aggregate that counts the rows matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def round_share_sql(share: str) -> str:
    """Build an expression that rounds a share to four decimal places, half to even."""
    return f"round_even(({share}) * 10000, 0) / 10000"


def tidy_table_sql(table: str, text_columns: Iterable[str] = TEXT_COLUMNS) -> str:
    """Build a subquery that trims strings, maps NaN to null and parses total charges as ``total``."""
    return f"""(
        SELECT *, {number("total_charges")} AS total
        FROM (
            SELECT * REPLACE (
                {listed(strip("{0}") + " AS {0}", text_columns)},
                CASE WHEN NOT isnan(monthly_charges) THEN monthly_charges END AS monthly_charges)
            FROM {table}))"""


def cleaned(table: str, text_columns: Iterable[str] = TEXT_COLUMNS) -> str:
    """Build a subquery that cleans a subscriber table and adds a ``complete`` flag.

    Also adds ``label`` if ``churn`` is in ``text_columns``.
    """
    binary_columns = [name for name in SUBSCRIBERS.binary if name in TEXT_COLUMNS]
    encode_template = "CASE WHEN {0} IN ('Yes', 'Male') THEN 1 WHEN {0} IN ('No', 'Female') THEN 0 END AS {0}"
    label_sql = ", CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label" * (
        "churn" in text_columns
    )
    all_finite = listed(
        "isfinite({0}::DOUBLE)", SUBSCRIBERS.numeric + SUBSCRIBERS.binary, " AND "
    )
    return f"""(
        SELECT *, coalesce({all_finite}, false) AS complete
        FROM (
            SELECT * REPLACE ({listed(encode_template, binary_columns)}, coalesce(total, 0) AS total_charges) {label_sql}
            FROM {tidy_table_sql(table, text_columns)}))"""


def unpivot_amounts_sql(table: str, id_columns_sql: str = "") -> str:
    """Build a subquery that unpivots a tidied table's finite amounts to ``feature`` and ``value``."""
    return f"""(
        SELECT * FROM (
            SELECT {id_columns_sql} unnest(['tenure', 'monthly_charges', 'total_charges']) AS feature,
                   unnest([tenure::DOUBLE, monthly_charges, total]) AS value
            FROM {table})
        WHERE isfinite(value))"""


EXPORT = tidy_table_sql("subscribers_raw")
CLEANED_EXPORT = cleaned("subscribers_raw")
USABLE_EXPORT = f"(SELECT * FROM {CLEANED_EXPORT} WHERE complete AND label IS NOT NULL)"
ACCOUNTS = tidy_table_sql("active_subscribers", TEXT_FEATURES)
CLEANED_ACCOUNTS = cleaned("active_subscribers", TEXT_FEATURES)
DISTINCT_UPDATES = "(SELECT DISTINCT * FROM subscriber_updates)"
UPDATES = tidy_table_sql(DISTINCT_UPDATES, TEXT_COLUMNS[1:])
CLEANED_UPDATES = cleaned(DISTINCT_UPDATES, TEXT_COLUMNS[1:])
LATEST_MODEL = (
    "(SELECT * FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)"
)

PHONE_MISMATCH = (
    "(phone_service IS NOT DISTINCT FROM 'No'"
    " AND multiple_lines IS DISTINCT FROM 'No phone service')::INT"
)
ADD_ON_MISMATCH = (
    "(internet_service IS NOT DISTINCT FROM 'No'"
    " AND {0} IS DISTINCT FROM 'No internet service')::INT"
)
INTERNET_MISMATCHES = f"({listed(ADD_ON_MISMATCH, ADD_ONS, ' + ')})"

LATEST_UPDATE_FILTER = """
    WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

_CATEGORY_SLOT = "WHEN '{0}' THEN ({0} IS NOT DISTINCT FROM s.category)::INT"

FEATURE_VECTOR = f"""
    list_transform(slots, lambda s: CASE s.feature
        {listed("WHEN '{0}' THEN ({0} - s.mean) / s.scale", SUBSCRIBERS.numeric, " ")}
        {listed("WHEN '{0}' THEN {0}", SUBSCRIBERS.binary, " ")}
        {listed(_CATEGORY_SLOT, SUBSCRIBERS.categorical, " ")}
    END::FLOAT)"""

F1 = f"""coalesce(2 * {count("label = 1 AND logit >= 0")}
    / nullif({count("label = 1")} + {count("logit >= 0")}, 0), 0)"""

ROW_LOSS = "(greatest((1 - 2 * label) * logit, 0) + ln(1 + exp(-abs(logit))))"

# Rank-sum (Mann-Whitney U) formula for ROC AUC. Expects rows from midrank_sql.
AUC = """(sum(label * midrank) - sum(label) * (sum(label) + 1) / 2)
    / nullif(sum(label) * sum(1 - label), 0)"""


def midrank_sql(scores_sql: str, partition_by: str) -> str:
    """Build a subquery that adds ``midrank``, the tie-averaged logit rank within each partition."""
    return f"""(
        SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS midrank
        FROM {scores_sql} WINDOW ascending AS (PARTITION BY {partition_by} ORDER BY logit + 0.0))"""


def score_rows_sql(rows_sql: str, models_sql: str = LATEST_MODEL) -> str:
    """Build a subquery that scores cleaned rows with each model.

    Adds ``logit``, ``probability`` and ``prediction`` columns.
    """

    def tensor_sql(name: str) -> str:
        return f"list_filter(tensors, lambda t: t.tensor_name = '{name}')[1].weights::DOUBLE[]"

    def layer_params_sql(layer: int, fan_in: str, n_units: int) -> str:
        weights = f"({tensor_sql(f'dense{layer}.weight')})[(i - 1) * {fan_in} + 1 : i * {fan_in}]"
        fields = {"b": f"dense{layer}.bias"}
        if layer <= 2:
            batch_norm_params = {
                "gain": "weight",
                "shift": "bias",
                "m": "running_mean",
                "v": "running_var",
            }
            fields |= {
                field: f"norm{layer}.{param}"
                for field, param in batch_norm_params.items()
            }
        scalars = ", ".join(
            f"{field}: ({tensor_sql(name)})[i]" for field, name in fields.items()
        )
        unit_struct = f"{{w: {weights}, {scalars}}}"
        return f"list_transform(range(1, {n_units + 1}), lambda i: {unit_struct}) AS layer{layer}"

    layers = [(1, "input_dim", 128), (2, "128", 64), (3, "64", 32), (4, "32", 1)]
    dense = "list_dot_product(u.w, signal) + u.b"
    batch_norm = f"({dense} - u.m) / sqrt(u.v + 0.00001) * u.gain + u.shift"
    outputs = [
        f"greatest({batch_norm}, 0)",
        f"greatest({batch_norm}, 0)",
        f"greatest({dense}, 0)",
        dense,
    ]
    activations_sql = f"""
        SELECT row_no, model_id, {FEATURE_VECTOR}::DOUBLE[] AS signal
        FROM numbered, networks WHERE complete"""
    for layer, output in enumerate(outputs, 1):
        activations_sql = f"""
            SELECT row_no, model_id, list({output} ORDER BY unit_no) AS signal
            FROM ({activations_sql})
            JOIN (SELECT model_id, unnest(layer{layer}) AS u,
                         generate_subscripts(layer{layer}, 1) AS unit_no FROM networks)
            USING (model_id)
            GROUP BY row_no, model_id"""
    return f"""(
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {rows_sql}),
        networks AS MATERIALIZED (
            SELECT model_id, slots, {", ".join(layer_params_sql(*layer) for layer in layers)} FROM {models_sql})
        SELECT * EXCLUDE (signal), signal[1] AS logit,
               1 / (1 + exp(-signal[1])) AS probability, (signal[1] >= 0)::INT AS prediction
        FROM (SELECT numbered.*, model_id FROM numbered, networks)
        LEFT JOIN ({activations_sql}) USING (row_no, model_id))"""
