from __future__ import annotations

import random
import re

import numpy as np
import pytest

from staycast.llm import gray_index
from staycast.llm.exact_dedup import mark_exact_duplicates
from staycast.llm.simhash import mark_near_duplicates, with_fingerprints
from tests.llm.brute_force import (
    find_near_duplicate_pairs,
    simhash,
    find_connected_components,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted,
    generate_text,
)


def test_blockwise_exact_dedup_groups_by_normalized_text(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab \n", k=rng.randrange(9))) for _ in range(200)]
    texts += (
        ["ab" * size for size in range(9)] * 2
        + ["abababab"] * 120
        + [None, "é é", "é\t\r é"]
    )
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    rows = collect_sorted(mark_exact_duplicates(documents(spark, texts), block_bytes=2))
    assert [(row.keep_id, row.group_size, row.kept) for row in rows] == [
        (
            normalized.index(text),
            normalized.count(text),
            normalized.index(text) == doc_id,
        )
        for doc_id, text in enumerate(normalized)
    ]


@pytest.mark.parametrize("mark", [mark_exact_duplicates, mark_near_duplicates])
def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark, mark):
    docs = documents(
        spark, ["a", "a", "b", "b", "c", "c"], doc_id=[7, 7, 7, None, None, None]
    )
    rows = (
        mark(docs).select("text", "kept", "doc_id", "keep_id", "group_size").collect()
    )
    assert sorted(rows) == [
        ("a", False, 7, 7, 2),
        ("a", True, 7, 7, 2),
        ("b", False, None, 7, 2),
        ("b", True, 7, 7, 2),
        ("c", False, None, None, 2),
        ("c", True, None, None, 2),
    ]


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_reference_simhash(spark, width):
    rng = random.Random(3)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, size).title() for size in (1, 2, 3, 4, 5, 70_000, 30)
    ]
    rows = collect_sorted(
        with_fingerprints(documents(spark, texts), shingle_words=width)
    )
    assert [row.fingerprint % 2**64 for row in rows] == [
        simhash(text, width) for text in texts
    ]


def test_groups_near_duplicates_transitively(spark):
    rng = random.Random(4)
    texts = EDGE_CASE_TEXTS + [generate_text(rng, 300) for _ in range(20)]
    for _ in range(60):
        texts.append(apply_random_edits(rng, rng.choice(texts[-8:]), 1))
    edges = find_near_duplicate_pairs([simhash(text) for text in texts], 4)
    expected = find_connected_components(range(len(texts)), edges)
    rows = mark_near_duplicates(documents(spark, texts)).collect()
    assert {row.doc_id: row.keep_id for row in rows} == expected
    assert len(edges) > 40


@pytest.mark.parametrize(("size", "distance"), [(1_000, 4), (10**8, 3), (1_000, 0)])
def test_index_components_match_brute_force_when_buckets_span_pages(
    spark, output, monkeypatch, setting, size, distance
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(gray_index, "PAGE_SIZE", 40)
    monkeypatch.setattr(gray_index, "FRONTIER_SIZE", 200)
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    for base in [fingerprints[0]] * 400 + fingerprints:
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = (
        np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(fingerprints, "long").toDF("print")
    edges = gray_index.link_fingerprints(
        fingerprints_df, size, distance, output
    ).collect()
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in find_near_duplicate_pairs(fingerprints, distance)
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_gray_tree_stores_each_bit_once_per_root_to_leaf_path():
    fingerprints = np.sort(np.random.default_rng(6).integers(0, 2**12, 100))
    levels = gray_index.GrayTree(fingerprints).levels
    for leaf in range(len(fingerprints)):
        masks = [
            int(node_masks[leaf // gray_index.FANOUT**level])
            for level, (node_masks, _) in enumerate(levels)
        ]
        assert sum(mask % 2**64 for mask in masks) == 2**64 - 1
        assert masks[-1] == -(2**12)
