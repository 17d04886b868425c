from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast import SUBSCRIBERS, TableSpec
from staycast.functions.columns import fingerprint
from staycast.functions.numbers import round_share
from staycast.functions.text import WHITESPACE, strip, to_number, to_bigint
from staycast.operators.cleaning import clean, unusable_rows, usable_rows
from staycast.plans.ingest import clean_export, validate_export
from staycast.sources.tables import VersionedTable, create_small_df
from tests.made_up import create_df, subscriber


def evaluate_expression(spark, expression, texts) -> list:
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression).collect()]


def test_strip_matches_python(spark):
    assert len(WHITESPACE) == 29
    texts = [
        f"{space}{word}{space * 2}"
        for space in WHITESPACE
        for word in ("a b", "é", "", "😀")
    ]
    texts += ["\u200ba\u200b", "\ufeffa", "\x00a\x01", "à", "…"]
    assert evaluate_expression(spark, strip("text"), [*texts, None]) == [
        *map(str.strip, texts),
        None,
    ]


def test_to_number_parses_only_decimals_and_infinities(spark):
    valid_cases = {
        ".5": 0.5,
        "96.": 96,
        "+64.10": 64.1,
        "7.5E2": 750,
        "-InFinity": -math.inf,
    }
    valid_cases |= {"+inf": math.inf, "1e999": math.inf, "0" * 5000 + "1": 1}
    invalid_cases = [
        "",
        "nan",
        "88d",
        "12f",
        "0x1p4",
        "1_450",
        "1,204.35",
        "١٢",
        ".",
        "1e",
        "--1",
        "ınf",
    ]
    parsed = evaluate_expression(
        spark, to_number(F.col("text")), [*valid_cases, *invalid_cases]
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_cases)]


def test_to_bigint_parses_64_bit_integers_exactly(spark):
    valid_cases = {
        "12.0": 12,
        "+7": 7,
        "1e2": 100,
        "-0.0": 0,
        "1200e-2": 12,
        "0e999999999": 0,
    }
    valid_cases |= {
        str(2**63 - 1): 2**63 - 1,
        f"{-2**63}.0": -(2**63),
        f"{2**53 + 1}.0": 2**53 + 1,
    }
    invalid_cases = [
        "12.5",
        str(2**63),
        "inf",
        "1e-30",
        "1e30",
        "twelve",
        "",
        "12.000000000000000001",
    ]
    parsed = evaluate_expression(
        spark, to_bigint(F.col("text")), [*valid_cases, *invalid_cases]
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_cases)]


def test_round_share_matches_numpy(spark):
    rounded = spark.range(20_001).select(round_share(F.col("id") / 20_000)).toArrow()[0]
    assert rounded.to_pylist() == (np.arange(20_001) / 20_000).round(4).tolist()


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [(None, "a"), ("a", None), ("", "a"), ("a", ""), (None, None), ("", "")]
    fingerprints = (
        create_small_df(spark, rows, "x string, y string")
        .select(*fingerprint("xy"))
        .collect()
    )
    assert len(set(fingerprints)) == len(rows)


def test_clean_encodes_flags_totals_and_label(spark):
    rows = [
        subscriber(
            gender=" Female\t", partner="Male", total_charges="7.5e2", churn="Yes\xa0"
        ),
        subscriber(
            gender="male",
            monthly_charges=math.nan,
            total_charges="unbilled",
            churn="yes",
        ),
    ]
    columns = ["gender", "partner", "monthly_charges", "total_charges", "label"]
    cleaned_rows = clean(create_df(spark, rows), SUBSCRIBERS).select(*columns).collect()
    assert cleaned_rows == [(0, 1, 50.0, 750.0, 1), (None, 1, None, 0.0, None)]


def test_other_classes_get_label_zero_when_negative_class_is_unset(spark):
    orders_df = create_small_df(
        spark, [(1, "R"), (2, "A"), (3, None)], "id int, flag string"
    )
    cleaned_df = clean(orders_df, TableSpec(key=("id",), target="flag", positive="R"))
    assert cleaned_df.collect() == [(1, 1), (2, 0), (3, None)]


def test_unusable_rows_returns_rejected_rows_unmodified(spark):
    invalid_rows = [
        subscriber(churn=" ? "),
        subscriber(tenure=None),
        subscriber(total_charges="inf"),
    ]
    df = create_df(spark, [subscriber(total_charges=" "), *invalid_rows])
    assert usable_rows(df, SUBSCRIBERS).count() == 1
    assert (
        unusable_rows(df, SUBSCRIBERS).collect()
        == create_df(spark, invalid_rows).collect()
    )


def test_table_spec_validates_schema(export):
    invalid_df = export.drop("contract").withColumn("churn", F.lit(1))
    with pytest.raises(
        ValueError, match="contract is missing.*churn is int, expected text"
    ):
        SUBSCRIBERS.check(invalid_df)
    with pytest.raises(ValueError, match="age is missing"):
        replace(SUBSCRIBERS, numeric=("age",)).check(export)


def test_cleaning_job_requires_target_column(spark, export, output):
    with pytest.raises(ValueError, match="churn is missing"):
        clean_export(spark, export.drop("churn"), output.path)


def test_validation_reports_first_failed_check_and_is_idempotent(spark, output):
    invalid_rows = {
        "no_id": subscriber(customer_id=" ", churn="?"),
        "bad_label": subscriber(churn=None, tenure=None),
        "incomplete": subscriber(gender=" F ", total_charges=""),
        "missing_total": subscriber(total_charges="", phone_service="No"),
        "phone_rule": subscriber(
            phone_service="No", multiple_lines=None, internet_service="No"
        ),
        "internet_rule": subscriber(internet_service=" No"),
    }
    df = create_df(
        spark, [subscriber(tenure=0, total_charges=" "), *invalid_rows.values()]
    )
    for _ in range(2):
        counts = dict(validate_export(spark, df, output.path).collect())
    assert counts == dict.fromkeys([*invalid_rows, "accepted"], 1)
    quarantined_rows = {
        row.verdict: row.asDict()
        for row in VersionedTable(output / "quarantine").read().collect()
    }
    assert quarantined_rows == {
        verdict: row | {"verdict": verdict} for verdict, row in invalid_rows.items()
    }
    assert VersionedTable(output / "accepted").read().select(
        "total_charges", "label"
    ).collect() == [(0, 0)]
