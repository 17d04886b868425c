"""Detect benchmark items in training text using approximate word-level matching.

An item allowed k edits is split into k + 1 segments, so any match must contain at least one segment
unchanged. Exact segment matches produce candidate windows, whose edit distance is computed with
Myers' algorithm ("A fast bit-vector algorithm for approximate string matching", 1999).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.columns import quoted
from staycast.llm.support.arrays import (
    to_list_array,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    radix_argsort,
)
from staycast.llm.support.frames import (
    annotate,
    join_results,
    row_key,
    share,
    materialize,
    text_or_empty,
)
from staycast.llm.support.words import PhraseFinder, folded_words

ITEM_BYTES_PER_PASS = 2**24


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    error_rate: float = 0.2,
    min_words: int = 4,
) -> DataFrame:
    """Add a ``leaks`` array with the ``distance``, ``item_id`` and ``last_word`` of each matched item.

    Texts are compared word by word, ignoring case and punctuation. An item of n words matches if it
    is within floor(n * error_rate) word insertions, deletions or substitutions of some passage.
    The closest passage is reported (the earliest on a tie), and ``leaks`` is sorted by its fields.

    Null items and items shorter than ``min_words`` words are ignored, as they are not evidence of
    contamination. Duplicate items count once. ``leaks`` is empty if the text is null or there are
    no items. Duplicate rows get identical results, an existing ``leaks`` column is overwritten, and
    empty input gives empty output. Items are broadcast in shards of about ``ITEM_BYTES_PER_PASS``
    bytes, and each shard requires one pass over the corpus.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = items.select(F.col(quoted(item_id_col)), text_or_empty(item_text_col)).toDF(
        "id", "text"
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    n_shards = math.ceil(total_bytes / ITEM_BYTES_PER_PASS)
    id_type = items.schema["id"].dataType.simpleString()
    leaks_type = f"array<struct<distance: int, item_id: {id_type}, last_word: long>>"

    def match_shard(df: DataFrame, shard: int):
        shard_df = items.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(n_shards)) == shard
        ).distinct()
        index_bc = share(
            docs.sparkSession, _ItemIndex(shard_df.toArrow(), error_rate, min_words)
        )
        schema = f"leaks {leaks_type}"
        return (
            annotate(df, text_col, lambda texts: [index_bc.value.leaks(texts)], schema),
            index_bc,
        )

    if n_shards == 1:
        return match_shard(docs, 0)[0].withColumn("leaks", F.sort_array("leaks"))
    join_key = row_key(id_col, text_col)
    matches_df = None
    for shard in range(n_shards):
        marked_df, index_bc = match_shard(docs, shard)
        leaks_df = materialize(
            marked_df.select(join_key.alias("row"), F.explode("leaks").alias("leak"))
        )
        matches_df = leaks_df if matches_df is None else matches_df.union(leaks_df)
        index_bc.destroy()
    matches_df = matches_df.groupBy("row").agg(
        F.sort_array(F.collect_set("leak")).alias("leaks")
    )
    return join_results(docs, join_key, matches_df).withColumn(
        "leaks", F.coalesce("leaks", F.array())
    )


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end index of the first best match of ``pattern`` in ``text``.

    Each column of the edit distance matrix is stored as two bit vectors of positive and negative
    vertical deltas (``vp`` and ``vn``). ``hp`` and ``hn`` are the horizontal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp = full_mask
    vn = 0
    distance = len(pattern)
    best_match = (len(pattern), -1)
    for end, symbol in enumerate(text):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = vn | (full_mask & ~(diag_zero | vp))
        hn = vp & diag_zero
        distance += (hp >> last_bit) - (hn >> last_bit)
        if distance < best_match[0]:
            best_match = distance, end
        hp = hp << 1 & full_mask
        vp = (hn << 1 | ~(diag_zero | hp)) & full_mask
        vn = hp & diag_zero
    return best_match


class _ItemIndex:
    """Index of benchmark items, with their maximum edit distances and a trie of their segments."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        self.ids = items["id"].combine_chunks()
        self.words = folded_words(items["text"].combine_chunks())
        self.lengths = self.words.counts
        self.budgets = np.floor(self.lengths * error_rate + 1e-9).astype(np.int64)
        n_segments = np.where(self.lengths >= max(min_words, 1), self.budgets + 1, 0)
        self.item_of = item_idx = lengths_to_run_ids(n_segments)
        segment_idx = concat_ranges(np.zeros_like(n_segments), n_segments)
        self.start_of = segment_idx * self.lengths[item_idx] // n_segments[item_idx]
        sizes = (segment_idx + 1) * self.lengths[item_idx] // n_segments[
            item_idx
        ] - self.start_of
        word_ids = self.words.ids[
            concat_ranges(self.words.offsets[item_idx] + self.start_of, sizes)
        ]
        offsets = np.append(0, np.cumsum(sizes))
        self.pieces = PhraseFinder(self.words._replace(ids=word_ids, offsets=offsets))

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of matching benchmark items for each text."""
        words = folded_words(texts)
        word_ids = words.coded_by(self.words.vocabulary)
        positions, segment_idx = self.pieces.find(words, word_ids)
        doc_idx = words.text_at(positions)
        item_idx = self.item_of[segment_idx]
        aligned_start = positions - self.start_of[segment_idx]
        max_edits = self.budgets[item_idx]
        starts = np.maximum(aligned_start - max_edits, words.offsets[doc_idx])
        stops = np.minimum(
            aligned_start + self.lengths[item_idx] + max_edits,
            words.offsets[doc_idx + 1],
        )

        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for doc, item, start, stop in _merge_overlapping_windows(
            doc_idx, item_idx, starts, stops
        ):
            pattern = self.words.ids[
                self.words.offsets[item] : self.words.offsets[item + 1]
            ]
            distance, match_end = find_closest_passage(
                pattern.tolist(), word_ids[start:stop].tolist()
            )
            if distance <= self.budgets[item]:
                match = distance, start + match_end - words.offsets[doc]
                best_matches[doc, item] = min(
                    match, best_matches.get((doc, item), match)
                )

        matches = np.array(
            [key + match for key, match in best_matches.items()], np.int64
        ).reshape(-1, 4)
        doc_idx, item_idx, distance, last_word = matches.T
        fields = [distance, self.ids.take(item_idx), last_word]
        leaks = pa.StructArray.from_arrays(fields, ["distance", "item_id", "last_word"])
        return to_list_array(np.bincount(doc_idx, minlength=len(texts)), leaks)


def _merge_overlapping_windows(*columns: np.ndarray) -> list[list[int]]:
    """Merge overlapping candidate windows per document and item, so no word is verified twice."""
    doc, item, starts, stops = np.stack(columns)[:, radix_argsort(*columns)]
    is_first = run_start_mask(doc, item) | (starts > np.roll(stops, 1))
    return np.stack(
        [doc[is_first], item[is_first], starts[is_first], stops[np.roll(is_first, -1)]],
        1,
    ).tolist()
