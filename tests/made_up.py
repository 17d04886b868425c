"""Synthetic subscribers, updates and scores for tests, including deliberately invalid records."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.operators.changes import UPDATE_SCHEMA
from staycast.subscribers import COLUMNS, SCHEMA, SUBSCRIBERS

NEW_YEAR = datetime(2025, 1, 1)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "yes",
    "No\u200b",
    "\xa0No\x85",
    " Yes\u3000",
    "Ünknown",
    "😀",
    "～",
]
EDGE_CASE_VALUES = {
    "customer_id": [None, "", " ", "hot", " HOT", "HOT\t", "x" * 300],
    "senior_citizen": [None, 2, -1],
    "tenure": [None, 0, -3, 10**9],
    "monthly_charges": [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -15.5, 1e6],
    "total_charges": [
        *(
            None,
            "",
            " ",
            "nan",
            "88d",
            "0x1p4",
            "1_450",
            "1,204.35",
            "١٢",
            "-",
            ".",
            "1e",
            "1e999",
        ),
        *(
            "-Infinity",
            "INF",
            ".5",
            "96.",
            "+64.10",
            "7.5e2",
            " 20.00 ",
            "-42.75",
            'say "hi", ok',
        ),
    ],
}


def subscriber(**overrides) -> dict:
    """Build a subscriber record from valid defaults and the given column overrides."""
    categorical_defaults = {
        name: allowed[0] for name, allowed in SUBSCRIBERS.domains.items()
    }
    numeric_defaults = {
        "senior_citizen": 0,
        "tenure": 12,
        "monthly_charges": 50.0,
        "total_charges": "600",
    }
    return {
        "customer_id": "A",
        **categorical_defaults,
        **numeric_defaults,
        "churn": "No",
        **overrides,
    }


def update(
    update_id: int,
    changed_day: float | None,
    sent_day: float | None = None,
    **overrides,
) -> dict:
    """Build an update from day offsets to ``NEW_YEAR``; ``sent_day`` defaults to ``changed_day``."""
    changed_at = None if changed_day is None else NEW_YEAR + timedelta(changed_day)
    sent_at = NEW_YEAR + timedelta(sent_day or changed_day or 0)
    return subscriber(
        update_id=update_id, changed_at=changed_at, sent_at=sent_at, **overrides
    )


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType = SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def track_scans(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented DataFrame and a function reporting how many times it was scanned."""
    n_rows = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / n_rows


def write_updates(path: Path, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(UPDATE_SCHEMA)), path)


def csv_line(row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        row[name] for name in COLUMNS
    )
    return buffer.getvalue()


def generate_dirty_subscriber(rng: random.Random) -> dict:
    """Generate a subscriber with about 5% edge-case values; a third of rows share one hot key."""
    row = {name: rng.choice(allowed) for name, allowed in SUBSCRIBERS.domains.items()}
    row |= {
        "customer_id": "HOT" if rng.random() < 1 / 3 else f"C{rng.randrange(150)}",
        "senior_citizen": rng.randrange(2),
        "tenure": rng.randrange(73),
        "monthly_charges": rng.randrange(400, 2400) / 20,
        "total_charges": str(rng.randrange(160_000) / 20),
    }
    dirty_columns = [
        name
        for name in COLUMNS
        if rng.random() < (0.12 if name in EDGE_CASE_VALUES else 0.03)
    ]
    return row | {
        name: rng.choice(EDGE_CASE_VALUES.get(name, EDGE_CASE_STRINGS))
        for name in dirty_columns
    }


def generate_dirty_updates(rng: random.Random, count: int) -> list[dict]:
    """Generate shuffled updates with tied or null timestamps, late arrivals and duplicates."""
    rows = []
    for update_id in range(count):
        changed_day = rng.randrange(-4, 150) / 2
        sent_day = changed_day + rng.choice([0, 0, 0.5, 1, 1.001, 35])
        changed_day = None if rng.random() < 0.05 else changed_day
        rows.append(
            update(update_id, changed_day, sent_day, **generate_dirty_subscriber(rng))
        )
    rows += rng.choices(rows, k=count // 5)
    return rng.sample(rows, len(rows))


def generate_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate dirty rows for every table that scales with data volume, keyed by table name."""
    rng = random.Random(seed)
    export = [generate_dirty_subscriber(rng) for _ in range(300)]
    export += rng.choices(export, k=20) + [subscriber(customer_id="HOT")] * 100
    export += [row | {"customer_id": rng.choice([None, "TWIN"])} for row in export[:10]]
    customer_ids = [" C1", "", "HOT", *(f"C{i}" for i in range(130))]
    accounts = [
        generate_dirty_subscriber(rng) | {"customer_id": customer_id}
        for customer_id in customer_ids
    ]
    accounts += [subscriber(customer_id=f"SAME{i}") for i in range(120)]
    return {
        "subscribers_raw": export,
        "active_subscribers": accounts,
        "subscriber_updates": generate_dirty_updates(rng, 250),
        "export_lines": _generate_dirty_csv_lines(rng),
        "eval_logits": _make_edge_case_logits(rng),
        "training_runs": [
            {
                "run_id": run_id,
                "started_at": NEW_YEAR,
                "learning_rate": 0.1,
                "dropout": 0.2,
            }
            | {"pos_weight": None if run_id == 2 else 2.5}
            for run_id in (1, 2, 3, 4, 9)
        ],
        "lineitem": [_make_edge_case_order_line(rng) for _ in range(300)],
    }


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], template_dir: str
) -> str:
    """Write Parquet tables using the schemas in ``template_dir``, and copy its saved models."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    pq.write_table(
        pq.read_table(f"{template_dir}/saved_models.parquet"),
        output_dir / "saved_models.parquet",
    )
    return str(output_dir)


def _generate_dirty_csv_lines(rng: random.Random) -> list[dict]:
    header, rows = ",".join(COLUMNS), []
    corruptions = [
        lambda line: line[: rng.randrange(len(line))],
        lambda line: line + ",extra",
        lambda line: line[:-1],
        lambda line: rng.choice(["", " ", "\xa0", "end of export", header]),
        lambda line: csv_line(
            subscriber(tenure=rng.choice(["12.0", "1e1", " 7 ", "1.5", "ten"]))
        ),
        lambda line: csv_line(
            subscriber(tenure=rng.choice(["NA", " ", "1e30"]), gender="N/A")
        ),
    ]
    row_counts = {"big.csv": 150, " 100% +é.csv": 40, "007": 3, "only_header.csv": 0}
    for file_name, n_rows in row_counts.items():
        quoting_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
        lines = [
            csv_line(generate_dirty_subscriber(rng), rng.choice(quoting_modes))
            for _ in range(n_rows)
        ]
        lines = [
            rng.choice(corruptions)(line) if rng.random() < 0.3 else line
            for line in lines
        ]
        numbered_lines = enumerate(["\ufeff" + header, *lines, *lines[:5]], 1)
        rows += [
            {"file_name": file_name, "line_no": line_no, "raw_line": line}
            for line_no, line in numbered_lines
        ]
    malformed_lines = enumerate(["x,y", "\x00\x00", "\x1a"], 2)
    return rows + [
        {"file_name": "bad.csv", "line_no": line_no, "raw_line": line}
        for line_no, line in malformed_lines
    ]


def _make_edge_case_logits(rng: random.Random) -> list[dict]:
    edge_cases = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1e4, -1e4, 1e-300]
    rows = []
    for run_id, n_epochs in {1: 30, 2: 3, 3: 17, 4: 2, 5: 2}.items():
        evaluations = [(epoch, "val") for epoch in range(1, n_epochs + 1)] + [
            (n_epochs, "Test")
        ]
        for epoch, split_name in evaluations + [(n_epochs, "test")] * (
            0 if run_id == 2 else 4
        ):
            for _ in range(12):
                label = (
                    0 if run_id == 3 else rng.choice([0, 0, 0, 1, 1, 1, 1, -1, None])
                )
                logit = 0.25 if run_id == 4 else round(rng.gauss(label or 0, 1.5), 1)
                rows.append(
                    {"run_id": run_id, "epoch_no": epoch, "split_name": split_name}
                    | {
                        "customer_id": generate_dirty_subscriber(rng)["customer_id"],
                        "true_label": label,
                    }
                    | {
                        "logit": (
                            rng.choice(edge_cases)
                            if rng.random() < 0.1 and run_id != 4
                            else logit
                        )
                    }
                )
    return rows


def _make_edge_case_order_line(rng: random.Random) -> dict:
    return {
        "l_orderkey": rng.randrange(40),
        "l_linenumber": rng.choice([1, 2, None]),
        "l_quantity": rng.choice([1.0, 2.0, 2.0, 3.0, 90.0, None, math.nan]),
        "l_extendedprice": rng.choice([5.0, math.inf]),
        "l_discount": rng.choice([0.0, -0.0]),
        "l_returnflag": rng.choices(["R", " R", "A", None, "r"], [30, 5, 60, 1, 1])[0],
        "l_linestatus": rng.choice(["O", "F", None]),
    }
