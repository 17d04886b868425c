from __future__ import annotations

import random

import numpy as np
import pytest

from staycast.llm import repeats, suffix_array
from staycast.llm.repeats import remove_repeats
from staycast.llm.support.cells import pack, unpack
from tests.llm.brute_force import find_repeated_spans, without_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted,
    generate_text,
)


def assert_matches_brute_force(spark, texts, min_bytes):
    rows = collect_sorted(remove_repeats(documents(spark, texts), min_bytes=min_bytes))
    expected = find_repeated_spans(texts, min_bytes)
    assert [row.removed for row in rows] == expected
    assert [row.remainder for row in rows] == list(map(without_spans, texts, expected))


def test_removes_200_byte_repeats_and_keeps_199_byte_repeats(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "RECORDS_PER_RANGE", 300)
    monkeypatch.setattr(repeats, "SLICE_BYTES", 700)
    monkeypatch.setattr(repeats, "PROBING_BLOCK_BYTES", 5_000)
    monkeypatch.setattr(repeats, "SORTING_BLOCK_BYTES", 2_000)
    monkeypatch.setattr(repeats, "PROBES_PER_SHARD", 200)
    rng = random.Random(7)
    at_min, below_min, intra_doc, split_text = (
        generate_text(rng, 100)[:size] for size in (200, 199, 250, 300)
    )
    original = generate_text(rng, 500)
    multibyte = generate_text(rng, 40, "cc")
    texts = EDGE_CASE_TEXTS + [
        f"1{at_min}2",
        f"3{at_min}4",
        f"5{below_min}6",
        f"7{below_min}8",
        f"{intra_doc}|{intra_doc}",
    ]
    texts += [
        split_text,
        split_text[:150],
        split_text[150:],
        f"а{multibyte}б",
        f"ѰА{multibyte}в",
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        "abc" * 600,
        original,
        original,
        apply_random_edits(rng, original, 6),
    ]
    texts += [
        f"{generate_text(rng, 60)} {original[900:1300]} {generate_text(rng, size)}"
        for size in range(12)
    ]
    assert_matches_brute_force(spark, texts, 200)


def test_removes_short_binary_alphabet_repeats_with_two_stage_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr("staycast.llm.support.cells.DIRECT_PARTIES", 2)
    monkeypatch.setattr(repeats, "PROBING_BLOCK_BYTES", 150)
    monkeypatch.setattr(repeats, "SORTING_BLOCK_BYTES", 150)
    monkeypatch.setattr(repeats, "PROBES_PER_SHARD", 50)
    monkeypatch.setattr(suffix_array, "RECORDS_PER_RANGE", 60)
    rng = random.Random(8)
    texts = ["".join(rng.choices("a\x00", k=rng.randrange(60))) for _ in range(40)]
    assert_matches_brute_force(spark, texts, 13)


@pytest.mark.parametrize("length", [3, 9, 10, 26])
def test_finds_repeated_prefixes_across_small_range_partitions(
    spark, output, monkeypatch, length
):
    monkeypatch.setattr(suffix_array, "RECORDS_PER_RANGE", 4)
    monkeypatch.setattr(suffix_array, "SAMPLES_PER_RANGE", 2)
    rng = np.random.default_rng(length)
    texts = [rng.integers(0, 2 if length > 3 else 8, size) for size in (90, 91, 92, 93)]
    texts += [
        np.zeros(80, int),
        np.concatenate([texts[0][:40], texts[1][10:36], texts[2][5:30]]),
    ]
    cells = [(block_id, pack(text, [len(text)])) for block_id, text in enumerate(texts)]
    blocks_df = spark.createDataFrame(cells, "target long, cell binary")
    rows = suffix_array.find_repeated_prefixes(
        blocks_df, sum(map(len, texts)), length, output
    ).collect()
    windows = {
        (block_id, offset): tuple(text[offset : offset + length])
        for block_id, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    }
    all_windows = list(windows.values())
    assert {(row.target, offset) for row in rows for offset in unpack(row.cell)[0]} == {
        position
        for position, window in windows.items()
        if all_windows.count(window) > 1
    }


def test_duplicate_rows_count_as_repeats(spark):
    docs = documents(spark, ["abcd", "abcd", "wxyz"], doc_id=[None, None, None])
    rows = remove_repeats(docs, min_bytes=3).select("text", "remainder").collect()
    assert sorted(rows) == [("abcd", b""), ("abcd", b""), ("wxyz", b"wxyz")]
