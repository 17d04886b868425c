"""Test queries against hand-computed results on small synthetic inputs with ties and nulls."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from staycast import SUBSCRIBERS
from staycast.model.churn_model import ChurnModel
from staycast.model.network import NORM_EPSILON, Network
from staycast.operators.features import FeatureState, Slot
from staycast.queries import get_all_queries
from staycast.session import background
from staycast.subscribers import ADD_ONS, COLUMNS
from tests.made_up import csv_line, subscriber, update, write_tables

NAN, INF, LN_3 = math.nan, math.inf, math.log(3)


def chance(logit: float) -> float:
    return 1 / (1 + math.exp(-logit))


def rows(columns: str, *values: tuple) -> list[dict]:
    return [
        subscriber(**dict(zip(columns.split(), row, strict=True))) for row in values
    ]


def make_logit_rows(
    run_id: int, split_name: str, *scores: tuple, epoch: int = 1
) -> list[dict]:
    columns = ("true_label", "logit", "customer_id")
    metadata = {"run_id": run_id, "epoch_no": epoch, "split_name": split_name}
    return [metadata | dict(zip(columns, score)) for score in scores]


def file(name: str, *lines: dict | str) -> list[dict]:
    raw_lines = [
        ",".join(COLUMNS),
        *(csv_line(line) if isinstance(line, dict) else line for line in lines),
    ]
    return [
        {"file_name": name, "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(raw_lines, 1)
    ]


def make_linear_model() -> ChurnModel:
    """Build a model with logit = tenure + 2 * senior_citizen + partner + (3 if month-to-month) - 10."""
    slots = [Slot(name, "numeric", mean=0.0, scale=1.0) for name in SUBSCRIBERS.numeric]
    slots += [Slot(name, "binary") for name in SUBSCRIBERS.binary]
    slots += [
        Slot(name, "categorical", "Month-to-month") for name in SUBSCRIBERS.categorical
    ]
    network = Network(len(slots))
    coefficients = {"tenure": 1, "senior_citizen": 2, "partner": 1, "contract": 3}
    network.tensors["dense1.weight"][0] = [
        coefficients.get(slot.feature, 0) for slot in slots
    ]
    for layer in ("dense2", "dense3", "dense4"):
        network.tensors[f"{layer}.weight"][0, 0] = 1
    for norm in ("norm1", "norm2"):
        network.tensors[f"{norm}.weight"][:] = 1
        network.tensors[f"{norm}.running_var"][:] = 1 - NORM_EPSILON
    network.tensors["dense4.bias"][:] = -10
    return ChurnModel(1, FeatureState(tuple(slots)), network, 0.0)


TIED_LOGITS = make_logit_rows(
    1,
    "test",
    (1, 2.0),
    (1, 0.0),
    (0, -0.0),
    (0, -1.0),
    (None, 5.0),
    (1, NAN),
    (-1, 1.0),
)
# The linear model gives these accounts logits of 2, 2, -1, null and -2.
ACCOUNTS = rows(
    "customer_id tenure contract monthly_charges",
    ("b", 8, "Month-to-month", 10.0),
    ("a", 8, " Month-to-month", -4.0),
    ("c", 5, "Month-to-month", 7.0),
    ("d", None, "One year", 1.0),
    ("e", 7, None, 2.0),
)
# Query name -> (input tables, filter applied to the result, expected rows).
CASES = {
    "duplicate_keys": (
        {
            "subscribers_raw": rows(
                "customer_id total_charges churn",
                *[("a", "20.0", "Yes"), (" a", "20.0 ", "Yes"), ("a", "20.00", "yes")],
                *[
                    (None, "1", "Yes"),
                    (None, "1", "No"),
                    ("", "1", "No"),
                    ("A", "1", "No"),
                ],
            )
        },
        "true",
        [("a", 3, 2, 1, False), (None, 2, 2, 0, True)],
    ),
    "duplicate_payloads": (
        {
            "subscribers_raw": rows(
                "customer_id monthly_charges",
                *[
                    ("b", NAN),
                    (" a", None),
                    (None, None),
                    (None, 1.0),
                    (None, 1.0),
                    ("c", 2.0),
                ],
            )
        },
        "true",
        [("a", 3, 3, 12, None, "600", "No"), (None, 2, 1, 12, 1.0, "600", "No")],
    ),
    "missing_counts": (
        {
            "subscribers_raw": rows(
                "total_charges monthly_charges",
                (None, NAN),
                ("\xa0", None),
                ("88d", 1),
                (" 5", 1),
            )
        },
        "column_name LIKE '%charges' OR column_name = 'gender'",
        [
            ("total_charges", 4, 1, 1, 2, 1, 3),
            ("monthly_charges", 4, 2, 0, 0, 0, 2),
            ("gender", 4, 0, 0, 0, 0, 0),
        ],
    ),
    "conditional_missing": (
        {
            "subscribers_raw": rows(
                "tenure total_charges", (0, " "), (0, "1"), (3, "x"), (None, None)
            )
        },
        "true",
        [
            ("zero", 2, 0, 1, 0, 1, 0.5),
            ("positive", 1, 0, 0, 1, 1, 1.0),
            ("negative", 0, 0, 0, 0, 0, None),
            ("unknown", 1, 1, 0, 0, 1, 1.0),
        ],
    ),
    "rule_violations": (
        {
            "subscribers_raw": rows(
                "phone_service multiple_lines internet_service online_security",
                ("No ", None, "No", "No internet service"),
                ("No", "No phone service", "No", None),
                ("Yes", "No phone service", "no", "Yes"),
            )
        },
        "true",
        [
            ("multiple_lines", 2, 1, 1),
            ("online_security", 2, 1, 1),
            ("all_addons", 2, 11, 2),
        ]
        + [(name, 2, 2, 2) for name in ADD_ONS[1:]],
    ),
    "domain_violations": (
        {
            "subscribers_raw": rows(
                "gender senior_citizen total_charges",
                *[
                    (" male", 2, "-1"),
                    ("male", None, "x"),
                    (" ", 0, "-inf"),
                    (None, 1, "-0.0"),
                ],
            )
        },
        "true",
        [
            ("gender", "male", 2, 0.5),
            ("gender", "", 1, 0.25),
            ("senior_citizen", "2", 1, 0.25),
            ("total_charges", "negative", 2, 0.5),
        ],
    ),
    "charges_boxplot": (
        {
            "subscribers_raw": rows(
                "churn monthly_charges",
                *[("Yes", value) for value in (1, 2, 3, 10, NAN, INF)],
                *[(" No", 5), ("No", 5), ("no", 9), (None, 9)],
            )
        },
        "true",
        [
            ("Yes", 4, 1.75, 2.5, 4.75, 1.0, 3.0, 1),
            ("No", 2, 5.0, 5.0, 5.0, 5.0, 5.0, 0),
        ],
    ),
    "churn_by_tenure_group": (
        {
            "subscribers_raw": rows(
                "tenure churn",
                *[(0, "Yes "), (11, None), (12, "yes"), (-1, "Yes"), (None, "No")],
                (2**63 - 1, "Yes"),
            )
        },
        "true",
        [(0, 11, 2, 1, 0.5), (12, 23, 1, 0, 0.0), (None, None, 2, 1, 0.5)]
        + [(2**63 - 8, None, 1, 1, 1.0)],
    ),
    "risk_signal_combinations": (
        {
            "subscribers_raw": rows(
                "senior_citizen churn", (1, "Yes"), (None, "Yes"), (0, None), (0, "No")
            )
        },
        "month_to_month = 'yes' AND electronic_check = 'any'",
        [
            ("yes", "any", "yes", 1, 1, 1.0, 2.0),
            ("yes", "any", "no", 3, 1, 1 / 3, 2 / 3),
            ("yes", "any", "any", 4, 2, 0.5, 1.0),
        ],
    ),
    "csv_infer_schema": (
        {
            "export_lines": file("none")
            + file(
                "f",
                "x",
                *rows("tenure total_charges gender", (" 7", " ", "NA"), ("", "1", "")),
            )
        },
        "column_name IN ('tenure', 'total_charges', 'gender', 'monthly_charges')",
        [
            ("f", "tenure", "bigint", 1, 1),
            ("f", "total_charges", "string", 2, 0),
            ("f", "gender", "double", 0, 2),
            ("f", "monthly_charges", "double", 2, 0),
        ],
    ),
    "quality_by_file": (
        {
            "export_lines": file("none")
            + file(
                "f",
                *("cut,off", "", subscriber(), subscriber(customer_id=" A")),
                subscriber(total_charges=" ", phone_service="No", churn="Yes"),
                subscriber(customer_id=None, monthly_charges=99, internet_service="No"),
            )
        },
        "true",
        [("f", 4, 1, 1, 2, 1, 1, 6, 1, 0.25), ("none", 0, 0, 0, 0, 0, 0, 0, 0, None)],
    ),
    "audit_comparison": (
        {
            "subscribers_raw": [subscriber()] * 199
            + [subscriber(gender=None, churn="Yes")],
            "export_lines": file(
                "f", *[subscriber()] * 249, subscriber(partner="?"), "rejected"
            ),
        },
        "subject = 'gender' OR section = 'rare' OR item IN ('rows', 'duplicate_rows')",
        [
            ("quality", "*", "rows", "both", 200.0, 250.0, None, None),
            ("quality", "*", "duplicate_rows", "both", 198.0, 248.0, 0.99, 0.992),
            ("churn", "gender", None, "old", 1.0, None, None, None),
            ("rare", "partner", "?", "new", None, 0.004, None, None),
        ],
    ),
    "standard_scale": (
        {
            "subscribers_raw": rows(
                "tenure monthly_charges total_charges",
                (1, NAN, "x"),
                (2, None, " "),
                (3, INF, "0"),
            ),
            "active_subscribers": rows("customer_id tenure", (" a", 3), ("b", None)),
        },
        "true",
        [(" a", math.sqrt(1.5), None, 600.0), ("b", None, None, 600.0)],
    ),
    "percentile_clipping": (
        {
            "subscribers_raw": rows(
                "tenure total_charges", (0, "x"), (100, None), (None, " ")
            ),
            "active_subscribers": rows(
                "customer_id tenure monthly_charges",
                ("a", -5, NAN),
                ("b", 50, INF),
                ("c", 100, 1),
            ),
        },
        "true",
        [("a", 1.0, None, 600.0), ("b", 50.0, 50.0, 600.0), ("c", 99.0, 50.0, 600.0)],
    ),
    "derived_features": (
        {
            "active_subscribers": rows(
                "customer_id tenure monthly_charges total_charges",
                *[
                    ("a", 0, 5, "9"),
                    ("b", None, 5, "9"),
                    ("c", 4, 0, "-10"),
                    ("d", 4, 5, "10"),
                ],
                ("e", 4, 5, " "),
            )
        },
        "true",
        [("a", 1, None, None), ("b", None, None, None), ("c", 0, -2.5, None)]
        + [("d", 0, 2.5, 0.5), ("e", 0, None, None)],
    ),
    "feature_drift": (
        {
            "subscribers_raw": rows(
                "tenure contract", (1, "x"), (1, "x"), (1, None), (5, None)
            ),
            "active_subscribers": rows(
                "customer_id tenure contract", ("a", 0, "x"), ("b", 5, "X")
            ),
        },
        "feature IN ('tenure', 'contract', 'gender')",
        [
            ("tenure", 2, 0.25 * LN_3, 0.0),
            ("contract", 3, 2 * 0.4999 * math.log(5000), 0.5),
            ("gender", 1, 0.0, 0.0),
        ],
    ),
    "predict_labels": (
        {
            "eval_logits": make_logit_rows(
                1, "x", (0, -0.0, "a"), (1, -LN_3, "b"), (1, INF, "c"), (1, NAN)
            )
        },
        "true",
        [
            (1, 1, "x", *values)
            for values in [("a", 0.5, 1), ("b", 0.25, 0), ("c", 1.0, 1), (None,) * 3]
        ],
    ),
    "pr_auc": (
        {"eval_logits": TIED_LOGITS + make_logit_rows(2, "val", (0, 1.0))},
        "true",
        [(1, 1, "test", 4, 0.5, 5 / 6), (2, 1, "val", 1, 0.0, None)],
    ),
    "roc_curve": (
        {
            "eval_logits": TIED_LOGITS
            + make_logit_rows(2, "test", (0, 1.0))
            + make_logit_rows(2, "Test", (1, 3.0))
        },
        "true",
        [
            (1, 1, 2.0, 1, 0, 0.5, 0.0, 1.0),
            (1, 2, 0.0, 2, 1, 1.0, 0.5, 2 / 3),
            (1, 3, -1.0, 2, 2, 1.0, 1.0, 0.5),
            (2, 1, 1.0, 0, 1, None, 1.0, 0.0),
        ],
    ),
    "calibration_bins": (
        {
            "eval_logits": make_logit_rows(
                1, "test", (1, 0.0), (0, -0.0), (0, LN_3), (1, 1e4), (1, INF)
            )
        },
        "true",
        [(1, 5, 2, 1, 0.5, 0.5), (1, 7, 1, 0, 0.75, 0.0), (1, 9, 1, 1, 1.0, 1.0)],
    ),
    "best_f1_threshold": (
        {
            "eval_logits": TIED_LOGITS
            + make_logit_rows(1, "val", (1, 9.0))
            + make_logit_rows(
                1, "val", (1, 2.0), (0, 1.0), (0, 1.0), (1, -3.0), epoch=2
            )
            + make_logit_rows(2, "val", (1, -0.0))
        },
        "true",
        [(1, 2, 2.0, 2 / 3, 2 / 3, 0.8), (2, 1, 0.0, 1.0, None, None)],
    ),
    "calibrate_scores": (
        {
            "eval_logits": make_logit_rows(1, "val", (0, 9.0))
            + make_logit_rows(
                1, "val", (0, -1.0), (1, 0.0), (0, -0.0), (0, 1.0), (1, 2.0), epoch=2
            )
            + make_logit_rows(
                1, "test", (0, -LN_3), (1, -0.0), (0, LN_3), (1, 1e9), (1, NAN)
            )
            + make_logit_rows(2, "val", (1, 0.0))
            + make_logit_rows(3, "test", (1, 0.0))
        },
        "true",
        [
            (1, 2, 5, 4, 0.5, 0.625, 5 / 12, 0.875 / 4, 5 / 36),
            (2, 1, 1, 0, *[None] * 5),
        ],
    ),
    "metrics_by_segment": (
        {
            "eval_logits": make_logit_rows(
                1, "test", (1, 0.0, " a"), (0, 0.0, "a"), (0, -1.0, "a")
            )
            + make_logit_rows(1, "test", (1, -1.0, "b"), (1, 1.0, ""), (1, 1.0, None)),
            "subscribers_raw": rows(
                "customer_id contract",
                *[
                    ("a", "x"),
                    ("a ", " x"),
                    ("a", None),
                    ("b", "x"),
                    ("b", "y"),
                    ("", "x"),
                ],
            ),
        },
        "true",
        [(1, "x", 3, 1, 0.75, 2 / 3), (1, None, 3, 3, None, 0.8)],
    ),
    "top_risk_subscribers": (
        {"active_subscribers": ACCOUNTS},
        "true",
        [
            ("a", "Month-to-month", 1, chance(2), -4.0),
            ("b", "Month-to-month", 2, chance(2), 10.0),
            ("c", "Month-to-month", 3, chance(-1), 7.0),
            ("e", None, 1, chance(-2), 2.0),
        ],
    ),
    "risk_by_segment": (
        {"active_subscribers": ACCOUNTS},
        "true",
        [
            ("Month-to-month", "DSL", 3, 3, 2, (2 * chance(2) + chance(-1)) / 3, 6.0),
            ("One year", "DSL", 1, 0, 0, None, 0.0),
            (None, "DSL", 1, 1, 0, chance(-2), 0.0),
        ],
    ),
    "score_backtest": (
        {
            "active_subscribers": ACCOUNTS,
            "subscriber_updates": [
                update(index, None, customer_id=customer_id, churn=" Yes")
                for index, customer_id in enumerate(["b", "b", " a", "d", "e"])
            ],
        },
        "true",
        [
            (1, 1, 0, chance(2), 0.0, 0.0, 0.0),
            (3, 1, 1, chance(2), 1.0, 2.0, 0.5),
            (6, 1, 0, chance(-1), 0.0, 0.0, 0.5),
            (8, 1, 1, chance(-2), 1.0, 2.0, 1.0),
        ],
    ),
    "score_reasons": (
        {
            "active_subscribers": rows(
                "customer_id tenure senior_citizen partner contract",
                *[("all", 1, 1, "Yes", "Month-to-month"), ("two", 4, 0, "Yes", None)],
                *[("none", -2, 0, "No", None), ("zero", 0, 0, "No", "A")],
                ("incomplete", None, 1, "Yes", "Month-to-month"),
            )
        },
        "true",
        [
            ("all", 1, "contract", 3.0, chance(-3)),
            ("all", 2, "senior_citizen", 2.0, chance(-3)),
            ("all", 3, "partner", 1.0, chance(-3)),
            ("two", 1, "tenure", 4.0, chance(-5)),
            ("two", 2, "partner", 1.0, chance(-5)),
        ],
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory, tiny_dir):
    """Map each selected case to a future. Cases run concurrently as each leaves most cores idle."""
    models_table = make_linear_model().to_frame(spark).toArrow()

    def run_case(name: str, data_dir) -> list:
        tables, condition, _ = CASES[name]
        write_tables(data_dir, tables, tiny_dir)
        pq.write_table(models_table, data_dir / "saved_models.parquet")
        return get_all_queries()[name](spark, str(data_dir)).filter(condition).collect()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    data_dirs = {
        item.callspec.id: tmp_path_factory.mktemp("case") for item in selected_tests
    }
    with background(spark) as submit:
        yield {
            case[0]: submit(lambda case=case: run_case(*case))
            for case in data_dirs.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_rows(answers, name):
    def non_float_sort_key(row: tuple) -> list[str]:
        return [str(value) for value in row if not isinstance(value, float)]

    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sorted(CASES[name][2], key=non_float_sort_key)
    ]
    assert (
        sorted(map(tuple, answers[name].result()), key=non_float_sort_key) == expected
    )
