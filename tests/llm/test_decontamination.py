from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm import decontamination
from staycast.llm.decontamination import find_closest_passage, mark_contamination
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted,
    generate_text,
)

SYMBOLS = st.integers(0, 2)


def make_benchmark_items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(SYMBOLS, min_size=1, max_size=80), st.lists(SYMBOLS, max_size=120))
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert find_closest_passage(pattern, text) == brute_force.closest_passage(
        pattern, text
    )


def test_detects_benchmark_items_within_max_edit_distance(spark):
    rng = random.Random(9)
    item = " ".join(f"wörd{i}" for i in range(20))
    filler = generate_text(rng, 30)
    texts = [
        item,
        f"{filler} {item.upper().replace(' ', '!! ')} {item}",
        apply_random_edits(rng, item, 4),
    ]
    texts += [
        apply_random_edits(rng, item, 5),
        item[: len(item) // 2],
        filler,
        "yes",
        *EDGE_CASE_TEXTS,
    ]
    items_df = make_benchmark_items(spark, [item, None, "", "Yes."])
    rows = collect_sorted(
        mark_contamination(documents(spark, texts), items_df.union(items_df))
    )
    assert [row.leaks for row in rows[:2]] == [[(0, 0, 19)], [(0, 0, 49)]]
    assert [leak.distance for leak in rows[2].leaks] == [4]
    assert all(row.leaks == [] for row in rows[3:])


@pytest.mark.parametrize("bytes_per_pass", [2**24, 300])
def test_finds_all_matches_in_single_or_multiple_passes(
    spark, monkeypatch, bytes_per_pass
):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", bytes_per_pass)
    rng = random.Random(10)
    items = [" ".join(rng.choices("abc", k=rng.randint(4, 16))) for _ in range(20)]
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(60))) for _ in range(60)]
    marked_df = mark_contamination(
        documents(spark, texts), make_benchmark_items(spark, items), error_rate=0.25
    )
    for row in collect_sorted(marked_df):
        expected = []
        for item_id, item in enumerate(map(str.split, items)):
            distance, end_pos = brute_force.closest_passage(
                item, re.findall(r"\w+", row.text)
            )
            if distance <= len(item) // 4:
                expected.append((distance, item_id, end_pos))
        assert row.leaks == sorted(expected)


def test_empty_benchmark_reports_no_contamination(spark):
    marked_df = mark_contamination(
        documents(spark, ["a b c d", None]), make_benchmark_items(spark, [])
    )
    assert [row.leaks for row in marked_df.collect()] == [[], []]
