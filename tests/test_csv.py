from __future__ import annotations

import csv
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staycast.operators.reports import quality_by_file
from staycast.plans.ingest import ingest_csv, get_ingested_table
from staycast.plans.scoring import score_accounts
from staycast.queries.loading import csv_multiline_roundtrip
from staycast.sources.csv import (
    MALFORMED,
    get_accepted_rows,
    blank_headers,
    get_quarantined_lines,
    scan_csv,
    split_fields,
    write_csv,
)
from staycast.sources.inputs import read_source
from staycast.sources.tables import VersionedTable, create_small_df
from staycast.streaming.ingest import summarize_ingestion, read_ingested, start_ingest
from staycast.subscribers import COLUMNS, SCHEMA
from tests.made_up import csv_line, subscriber, write_tables

HEADER = ",".join(COLUMNS)


def test_split_fields_matches_stdlib_csv_reader(spark):
    rng = random.Random(0)

    def generate_field() -> str:
        text = "".join(rng.choices('a ",\\é\t#', k=rng.randrange(5)))
        quoted = '"' + text.replace('"', '""') + '"'
        return rng.choice([quoted, text.replace(",", "").lstrip('"')])

    # Synthetic lines, half of them truncated at a random offset.
    lines = [",".join(generate_field() for _ in range(4)) for _ in range(3000)]
    lines += [line[: rng.randrange(1, len(line))] for line in lines] + [
        '"' + 'a""' * 20_000
    ]
    df = create_small_df(spark, [(line,) for line in lines], "line string")
    actual = df.select(split_fields(F.col("line"))).toArrow()[0].to_pylist()
    assert actual == [
        [text or None for text in next(csv.reader([line]))] for line in lines
    ]


def test_ingest_accepts_or_quarantines_every_line_once(spark, tmp_path, output):
    valid_rows = [
        subscriber(
            customer_id=" padded ", payment_method='Cash, "now"', total_charges="a\\b"
        ),
        subscriber(
            customer_id="#1", tenure="12.0", gender="NA", monthly_charges=" 1e1 "
        ),
    ]
    # Synthetic malformed lines, mapped to their expected quarantine reasons.
    malformed_lines = {
        "end of export": "expected 21 fields, found 1",
        csv_line(subscriber()) + ",,": "expected 21 fields, found 23",
        HEADER: "senior_citizen is not a bigint",
        csv_line(subscriber(tenure="1.5")): "tenure is not a bigint",
        csv_line(
            subscriber(monthly_charges="29,85")
        ): "monthly_charges is not a double",
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = [
        "\ufeff" + HEADER,
        *map(csv_line, valid_rows),
        "",
        " \xa0",
        *malformed_lines,
    ]
    (landing_dir / "a 1+%.csv").write_bytes("\r\n".join(lines).encode())
    (landing_dir / "only_header.csv").write_text(HEADER + "\n")

    for _ in range(2):
        ingest_csv(spark, str(landing_dir), output.path)
    ingested_df = get_ingested_table(spark, output.path).read()
    expected_rows = [
        valid_rows[0],
        valid_rows[1] | {"tenure": 12, "gender": None, "monthly_charges": 10.0},
    ]
    assert [
        row.asDict()
        for row in get_accepted_rows(ingested_df).sort("customer_id").collect()
    ] == [row | {"file_name": "a 1+%.csv"} for row in expected_rows]
    quarantined_rows = sorted(get_quarantined_lines(ingested_df).collect())
    assert quarantined_rows == sorted(
        ("a 1+%.csv", line, reason) for line, reason in malformed_lines.items()
    )
    assert read_source(spark, output.path).toPandas().shape == (
        len(valid_rows),
        len(COLUMNS),
    )


def test_part_files_take_file_name_from_partition_directory(spark, tmp_path, output):
    partition_dir = tmp_path / "landing" / "file_name=north%2Feast.csv"
    partition_dir.mkdir(parents=True)
    for name in ("part-0.csv", "part-1.csv"):
        (partition_dir / name).write_text(f"{HEADER}\n{csv_line(subscriber())}\n")
    rows = get_accepted_rows(
        ingest_csv(spark, str(partition_dir.parent), output.path)
    ).collect()
    assert [row.file_name for row in rows] == ["north/east.csv"] * 2


def test_missing_input_error_includes_path(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        ingest_csv(spark, str(tmp_path / "nowhere"), output.path)
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_source(spark, str(tmp_path / "nowhere"))


def test_no_data_loss_with_control_characters_blank_header_or_file_splits(
    spark, tmp_path, output, setting
):
    setting("spark.sql.files.maxPartitionBytes", "300")
    # Mix valid records with synthetic corrupt and blank lines.
    lines = [
        csv_line(subscriber()),
        "\x00\x00",
        "\x1a",
        " ",
        csv_line(subscriber()),
    ] * 4
    files = {"plain.csv": [HEADER, *lines], "blank_header.csv": ["", *lines]}
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, file_lines in files.items():
        (landing_dir / name).write_text("\n".join(file_lines))

    start_ingest(spark, str(landing_dir), (output / "stream").path).awaitTermination()
    numbered_lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    lines_df = create_small_df(
        spark, numbered_lines, "file_name string, line_no long, raw_line string"
    )
    for summary_df in (
        summarize_ingestion(
            ingest_csv(spark, str(landing_dir), (output / "batch").path)
        ),
        summarize_ingestion(read_ingested(spark, (output / "stream").path)),
        quality_by_file(blank_headers(lines_df)),
    ):
        assert sorted(row[:3] for row in summary_df.collect()) == [
            (n, 8, 8) for n in sorted(files)
        ]


@pytest.mark.parametrize("name", ["_under.csv", "north/.dot.csv"])
def test_ingest_raises_on_hidden_files_that_spark_would_skip(
    spark, tmp_path, output, name
):
    path = tmp_path / "landing" / name
    path.parent.mkdir(parents=True)
    path.write_text(HEADER)
    for input_path in (tmp_path / "landing", path):
        with pytest.raises(ValueError, match=f"would not read .*{path.name}"):
            ingest_csv(spark, str(input_path), output.path)


def test_scan_normalizes_headers_and_preserves_all_rows(spark, tmp_path):
    first_csv = (
        '\ufeffcustomerID,StreamingTV,tenure,Note\nA," Yes",3.0,x\nB,N/A,ten,\nC\n'
    )
    (tmp_path / "a.csv").write_text(first_csv)
    (tmp_path / "b.csv").write_text(
        "\ncustomer_id,streaming_tv,Tenure,Note\r\nD,No,4,y\r\n"
    )
    df = scan_csv(spark, str(tmp_path), SCHEMA)
    assert df.columns == ["customer_id", "streaming_tv", "tenure", "Note", MALFORMED]
    assert df.sort("customer_id").collect() == [
        (None, None, None, None, "C"),
        ("A", " Yes", 3, "x", None),
        ("B", None, None, None, None),
        ("D", "No", 4, "y", None),
    ]
    (tmp_path / "c.csv").write_text("tenure,customer_id,streaming_tv,Note\n")
    with pytest.raises(Exception, match="found others in .*c.csv"):
        scan_csv(spark, str(tmp_path), SCHEMA).collect()


def test_account_with_decimal_comma_gets_null_score(spark, tmp_path, model, output):
    valid_line = csv_line(subscriber(monthly_charges=29.85))
    (tmp_path / "accounts.csv").write_text(
        "\n".join([HEADER, valid_line, valid_line.replace(".85", ",85")])
    )
    scores_df = score_accounts(
        spark, str(tmp_path / "accounts.csv"), model, output.path
    )
    assert sorted(row.probability is None for row in scores_df.collect()) == [
        False,
        True,
    ]


@pytest.mark.parametrize("split_bytes", [97, 2**20])
def test_multiline_fields_are_preserved_across_file_splits(
    spark, tmp_path, setting, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", str(split_bytes))
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('a ",\\é\r\n\n', k=rng.randrange(9))) or None
        for _ in range(240)
    ]
    rows = [
        *zip(texts[::2], texts[1::2]),
        (None, None),
        ("long\n" * 70, "x" * 300),
        ("a", "b"),
    ]
    write_csv(
        create_small_df(spark, rows, "a string, b string").repartition(2),
        str(tmp_path / "ours"),
    )
    with open(tmp_path / "theirs.csv", "w", newline="") as file:
        csv.writer(file).writerows([("a", "b"), *rows])
    for name in ("ours", "theirs.csv"):
        actual = scan_csv(spark, str(tmp_path / name), line_breaks=True).collect()
        assert Counter(actual) == Counter((*row, None) for row in rows)


def test_export_round_trips_through_csv(spark, tmp_path, tiny_dir):
    expected_rows = [
        subscriber(tenure=2**63 - 1, monthly_charges=-math.inf, contract=' a,"\r\n')
    ] * 2
    expected_rows += [
        subscriber(monthly_charges=1e-300, churn="No\r"),
        dict.fromkeys(COLUMNS),
    ]
    null_marker_row = subscriber(monthly_charges=math.nan, gender="NA", partner="")
    data_dir = write_tables(
        tmp_path, {"subscribers_raw": [*expected_rows, null_marker_row]}, tiny_dir
    )
    expected_rows.append(subscriber(monthly_charges=None, gender=None, partner=None))
    actual_df = csv_multiline_roundtrip(spark, data_dir)
    assert actual_df.schema == SCHEMA
    assert Counter(actual_df.collect()) == Counter(
        tuple(map(row.get, COLUMNS)) for row in expected_rows
    )


def test_scan_infers_types_from_all_values(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text("whole,real,blank,none\n1,1,1,NA\nNA,2.5, ,\n")
    types = [
        sql_type for _, sql_type in scan_csv(spark, str(path)).drop(MALFORMED).dtypes
    ]
    assert types == ["bigint", "double", "string", "double"]


def test_read_source_accepts_dataframe_parquet_or_versioned_table(
    spark, export, tiny_dir, output
):
    VersionedTable(output).write(export)
    sources = [export, f"{tiny_dir}/subscribers_raw.parquet", output.path]
    assert {read_source(spark, source).count() for source in sources} == {
        export.count()
    }
