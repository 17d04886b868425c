from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm.support import components
from staycast.llm.support.arrays import sliding_extreme, radix_argsort
from staycast.llm.support.cells import (
    Hashes,
    ShuffleBatch,
    pack,
    unpack_cells,
    emit_cells,
    unpack,
)
from staycast.llm.support.frames import sum_batch_vectors
from staycast.llm.support.words import (
    NOT_SPACE,
    PhraseFinder,
    folded_words,
    split_words,
)
from tests.llm.brute_force import find_connected_components, tokens

fast_settings = settings(
    deadline=None, max_examples=60, derandomize=True, database=None
)
KEYS = st.one_of(st.integers(0, 3), st.integers(0, 2**63 - 1))
PHRASES = st.lists(
    st.lists(st.sampled_from("abc"), max_size=5).map(" ".join), max_size=6
)


@fast_settings
@given(st.lists(st.tuples(KEYS, KEYS, KEYS), max_size=40))
def test_radix_argsort_is_stable_and_lexicographic(rows):
    keys = np.array(rows, np.int64).reshape(-1, 3).T
    assert radix_argsort(*keys).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@fast_settings
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=20), max_size=4))
def test_pack_round_trips_int64_columns(columns):
    columns += [sorted(column) for column in columns]
    assert [column.tolist() for column in unpack(pack(*columns))] == columns


@fast_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=20), st.integers(0, 63))
def test_pack_round_trips_hashes_and_narrow_integers(values, shift):
    wide = np.array(values, np.int64) >> shift
    columns = [
        wide.view(Hashes),
        *(wide.astype(dtype) for dtype in (np.int8, np.int16, np.int32)),
    ]
    columns += [np.sort(col) for col in columns]
    assert [col.tolist() for col in unpack(pack(*columns))] == [
        col.tolist() for col in columns
    ]


@fast_settings
@given(st.lists(st.integers(0, 9), min_size=12, max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_extreme(np.minimum, np.array(values), width).tolist() == expected


@fast_settings
@given(st.lists(st.text("aZé \n\x0b\x00\xa0", max_size=12), max_size=8))
def test_split_words_tokenizes_each_text_independently(texts):
    words = split_words(pa.array(["cut off", *texts])[1:], NOT_SPACE)
    decoded = words.vocabulary.take(words.ids).to_pylist()
    actual = [
        decoded[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [tokens(text) for text in texts]


def test_folded_words_ignore_case_and_punctuation_in_any_script():
    words = folded_words(pa.array(["«ÉTÉ»—Ok,漢字!"]))
    assert (
        b" ".join(words.vocabulary.take(words.ids).to_pylist()).decode()
        == "été ok 漢 字"
    )


@fast_settings
@given(PHRASES, PHRASES)
def test_phrase_finder_finds_all_matches_within_text_boundaries(phrases, texts):
    patterns, words = (
        split_words(pa.array(strings, pa.string()), NOT_SPACE)
        for strings in (phrases, texts)
    )
    matches = PhraseFinder(patterns).find(words, words.coded_by(patterns.vocabulary))
    expected = [
        (start + pos, phrase_id)
        for start, text in zip(words.offsets, map(str.split, texts))
        for pos in range(len(text))
        for phrase_id, phrase in enumerate(map(str.split, phrases))
        if phrase and text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(zip(*matches)) == expected


def test_two_stage_shuffle_bounds_cell_count_at_high_fanout(spark):
    def generate_batches(source: int):
        yield ShuffleBatch(source, np.arange(1_100), [np.arange(1_100) + source])

    cells = emit_cells(
        spark.range(-550, 550), generate_batches, parties=1_100
    ).toArrow()
    assert len(cells) <= 1_100 * 34
    sources, values = unpack_cells(cells.filter(cells["target"].to_numpy() == 7))
    assert sources.tolist() == (values - 7).tolist() == list(range(-550, 550))


def test_long_vectors_are_summed_in_slices(spark):
    total = sum_batch_vectors(
        spark.range(0, 10, 1, 3), lambda batch: np.arange(10_000) * len(batch)
    )
    assert total.tolist() == list(range(0, 100_000, 10))


def test_connected_components_on_path_star_and_random_graphs(
    spark, output, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_PART", 150)
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, -leaf) for leaf in range(1, 200)
    ]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    roots = components.connected_components(edges_df, output).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(roots) == len(nodes)
    assert find_connected_components(nodes, roots) == find_connected_components(
        nodes, edges
    )
    assert len({row.root for row in roots}) == len(
        set(find_connected_components(nodes, edges).values())
    )
