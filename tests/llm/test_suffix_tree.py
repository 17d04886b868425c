from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staycast.llm import suffix_tree
from staycast.llm.suffix_tree import CONCENTRATION, DISCOUNT, score_with_suffix_tree
from staycast.llm.support.arrays import find, find_hashes, group_hashes, argsort_hashes
from staycast.llm.support.cells import unpack
from tests.llm.brute_force import tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted


def get_context_token_pairs(
    text: str | None, depth: int = 3
) -> list[tuple[list[tuple], object]]:
    """Return a (contexts, token) pair for each token, with contexts ordered shortest first."""
    sequence = ("begin", *tokens(text), "end")
    return [
        ([sequence[i - size : i] for size in range(min(depth, i) + 1)], sequence[i])
        for i in range(1, len(sequence))
    ]


class ReferenceSuffixTree:
    def __init__(self, texts: list[str | None], min_count: int, min_divergence: float):
        events = [event for text in texts for event in get_context_token_pairs(text)]
        next_counts = defaultdict(Counter)
        for contexts, token in events:
            for context in contexts:
                next_counts[context][token] += 1
        self.root, self.states = next_counts[()], {()}
        for context, counts in next_counts.items():
            frequent_tokens = [
                token for token, count in counts.items() if count >= min_count
            ]
            p, q = (
                [c[token] / c.total() for token in frequent_tokens]
                for c in (counts, next_counts[context[1:]])
            )
            pairs = zip([*p, 1 - sum(p)], [*q, 1 - sum(q)])
            divergence = sum(a * math.log(a / b) for a, b in pairs if a > 1e-9)
            bic_penalty = len(frequent_tokens) * math.log(len(events)) / 2
            if (
                divergence >= min_divergence
                and counts.total() * divergence > bic_penalty
            ):
                self.states.update(context[start:] for start in range(len(context)))
        self.counts = defaultdict(Counter)
        for contexts, token in events:
            self.counts[self.state(contexts)][token] += 1

    def state(self, contexts: list[tuple]) -> tuple:
        return max(self.states.intersection(contexts), key=len)

    def chance(self, state: tuple, token: object) -> float:
        base = (self.root[token] + 0.1) / (
            self.root.total() + 0.1 * (len(self.root) + 1)
        )
        if not state:
            return base
        counts = self.counts[state]
        mass = (
            max(counts[token] - DISCOUNT, 0)
            + (CONCENTRATION + DISCOUNT * len(counts)) * base
        )
        return mass / (counts.total() + CONCENTRATION)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(16)
    phrases = ["A b c d", "x b c e", "q b r", "s t", *(f"rare{i}" for i in range(300))]
    weights = [300] * 4 + [1] * 300
    return [
        " ".join(rng.choices(phrases, weights, k=12)) for _ in range(120)
    ] + EDGE_CASE_TEXTS


@pytest.mark.parametrize("direct", [1024, 2])
def test_scores_match_reference_suffix_tree(spark, monkeypatch, texts, direct):
    monkeypatch.setattr("staycast.llm.support.cells.DIRECT_PARTIES", direct)
    monkeypatch.setattr(suffix_tree, "CHUNK_BYTES", 1_000)
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_SHARD", 500)
    tree = ReferenceSuffixTree([text for i, text in enumerate(texts) if i % 4], 3, 0.02)
    assert {len(state) for state in tree.states} == {0, 1, 2, 3}
    assert (b"s", b"t") not in tree.states
    for state in tree.states:
        assert sum(
            tree.chance(state, token) for token in [*tree.root, "new"]
        ) == pytest.approx(1)

    rows = collect_sorted(
        score_with_suffix_tree(documents(spark, texts), F.expr("doc_id % 4 > 0"))
    )
    for row in rows:
        pairs = get_context_token_pairs(row.text)
        assert (row.n_tokens, row.train_tokens) == (len(pairs), tree.root.total())
        assert row.n_known == sum(token in tree.root for _, token in pairs)
        base_score = sum(math.log10(tree.chance((), token)) for _, token in pairs)
        score = sum(
            math.log10(tree.chance(tree.state(contexts), token))
            for contexts, token in pairs
        )
        assert (row.base_score, row.score) == pytest.approx((base_score, score))
    assert all(row.score > row.base_score for row in rows[:120:4])


def test_retains_rare_context_in_large_corpus(spark):
    texts = ["rare pair"] * 3 + ["filler " * 20_000] * 100
    scored_df = score_with_suffix_tree(documents(spark, texts))
    row = scored_df.filter("doc_id = 0").first()
    assert row.train_tokens == 2_000_109
    # Each token follows its state three times. All texts share the start state (two successors).
    expected = 0
    for unigram_count, n_distinct, total in [(3, 2, 103), (3, 1, 3), (103, 1, 3)]:
        base = (unigram_count + 0.1) / (row.train_tokens + 0.5)
        mass = 3 - DISCOUNT + (CONCENTRATION + DISCOUNT * n_distinct) * base
        expected += math.log10(mass / (total + CONCENTRATION))
    assert row.score == pytest.approx(expected)


def test_argsort_hashes_orders_values_differing_only_in_low_bits():
    rng = np.random.default_rng(21)
    hashes = rng.integers(4, size=1_000) << 61 | rng.integers(50, size=1_000)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


@pytest.mark.parametrize("size", [0, 1, 127, 128, 5_000])
def test_find_hashes_handles_prefix_collisions(size):
    rng = np.random.default_rng(size)
    hashes = np.unique(
        rng.integers(500, size=9_000) << 54 | rng.integers(2**20, size=9_000)
    )
    sorted_hashes = np.sort(rng.permutation(hashes)[:size])
    keys = np.append(hashes, [-1, 2**63 - 1])
    assert (
        find_hashes(sorted_hashes, keys).tolist() == find(sorted_hashes, keys).tolist()
    )


def test_frequent_context_is_emitted_once_across_chunks(spark):
    texts_df = spark.range(0, 6, 1, 6).selectExpr(
        "id AS row", "true AS learns", "'a b c' AS text"
    )
    schema = "target long, cell binary, rows array<long>, n_all long, n_train long"
    chunks_df = texts_df.mapInArrow(suffix_tree._tokenize, schema).select(
        "target", "cell"
    )
    rows = (
        suffix_tree._count_sequences(chunks_df, 2, True, 3, 2)
        .filter("target < 0")
        .collect()
    )
    emit_counts = Counter(
        value for row in rows for column in unpack(row.cell) for value in column
    )
    *_, contexts = suffix_tree.Chunk(chunks_df.first().cell).sequences(2)
    assert [emit_counts[context] for context in contexts[1:]] == [1] * 4


def test_group_hashes_groups_only_identical_values():
    rng = np.random.default_rng(22)
    hashes = np.append(
        rng.integers(4, size=1_000) << 61 | rng.integers(50, size=1_000), [-1, -1]
    )
    order, is_first = group_hashes(hashes)
    assert order[is_first].tolist() == np.unique(hashes, return_index=True)[1].tolist()


def test_distinct_pairs_are_split_into_disjoint_batches_with_counts(monkeypatch, texts):
    monkeypatch.setattr(suffix_tree, "first_serial", lambda: 1)
    row_ids = np.arange(120)
    batch = pa.record_batch(
        {"row": row_ids, "learns": row_ids % 4 > 0, "text": texts[:120]}
    )
    chunk = suffix_tree.Chunk(next(suffix_tree._tokenize([batch]))["cell"][0].as_py())
    token_states = np.arange(len(chunk.ids)) % 5 * chunk.predicted
    states = np.arange(5)
    expected = Counter()
    for state, word_hash, is_train in zip(
        token_states, chunk.hashes[chunk.ids], chunk.learns
    ):
        for pair in {(0, word_hash), (state, word_hash)}:
            expected[pair] += int(is_train and word_hash != suffix_tree.BEGIN)

    actual = []
    for cell in suffix_tree._distinct_pairs(chunk, token_states)[1]:
        requests = suffix_tree._PairRequests(cell, states)
        assert 0 < len(requests.keys) < len(expected)
        actual += zip(
            zip(requests.per_pair(states), requests.keys[requests.word]), requests.seen
        )
    assert sorted(actual) == sorted(expected.items())


def test_zero_max_context_falls_back_to_unigram_scores(spark, texts):
    rows = score_with_suffix_tree(documents(spark, texts), max_context=0).collect()
    assert all(row.score == row.base_score < 0 for row in rows)


def test_scores_are_zero_without_training_rows(spark):
    scored_df = score_with_suffix_tree(
        documents(spark, ["a b", None]), F.lit(None).cast("boolean")
    )
    assert [row[2:] for row in collect_sorted(scored_df)] == [
        (3, 0, 0, 0, 0),
        (1, 0, 0, 0, 0),
    ]
