"""Scan texts for licence notices with an exact set-similarity join.

Based on Xiao et al., "Efficient similarity joins for near duplicate detection" (2008). Text blocks
and templates are sets of words, ordered by ascending corpus frequency. Prefix, length and positional
filters prune only pairs that cannot reach the required overlap; the remaining pairs are verified.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.llm.license_templates import NOTICES, PHRASES, Template
from staycast.llm.support.arrays import (
    distinct,
    find,
    to_list_array,
    expand_runs,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    radix_argsort,
)
from staycast.llm.support.frames import (
    annotate,
    share,
    sum_batch_vectors,
    text_or_empty,
)
from staycast.llm.support.words import (
    ALPHANUMERIC,
    PhraseFinder,
    Words,
    chunk_slices,
    split_words,
)

MIN_STRIDE = 8
FINDINGS_SCHEMA = (
    "n_words long, phrases array<struct<word: long, label: string>>,"
    " notices array<struct<word: long, label: string, containment: double>>"
)


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    phrases: Sequence[Template] = PHRASES,
    notices: Sequence[Template] = NOTICES,
    threshold: float = 0.9,
) -> DataFrame:
    """Add ``n_words`` and the matched ``phrases`` and ``notices``, ordered by position in the text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, and
    are indexed from 0. ``phrases`` lists every position where a phrase's words appear consecutively.
    ``notices`` lists every block containing at least ``threshold`` of the distinct words of a notice
    or phrase. A block is two strides long and starts at each stride; see ``stride_for``.

    Null and empty texts get zero words and empty lists, and duplicate rows get identical results.
    Existing output columns are overwritten, and an empty input produces an empty output. The corpus
    is scanned twice, without a shuffle.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    templates = [*phrases, *notices]
    if (
        not templates
        or not _tokenize([template.text for template in templates]).counts.all()
    ):
        raise ValueError("Give at least one template, and none without words")
    vocabulary = _tokenize(
        [f"{template.text} {template.unless}" for template in templates]
    ).vocabulary

    def count_occurrences(batch: pa.RecordBatch) -> np.ndarray:
        texts = batch.column(0)
        word_chunks = (
            split_words(texts[chunk], ALPHANUMERIC) for chunk in chunk_slices(texts)
        )
        encoded_chunks = (words.coded_by(vocabulary) + 1 for words in word_chunks)
        return sum(
            np.bincount(codes, minlength=len(vocabulary) + 1)[1:]
            for codes in encoded_chunks
        )

    frequencies = sum_batch_vectors(
        docs.select(text_or_empty(text_col)), count_occurrences
    )
    sorted_vocabulary = vocabulary.take(
        np.argsort(np.resize(frequencies, len(vocabulary)), kind="stable")
    )
    scanner = share(
        docs.sparkSession, _Scanner(phrases, templates, sorted_vocabulary, threshold)
    )
    return annotate(
        docs, text_col, lambda texts: scanner.value.scan(texts), FINDINGS_SCHEMA
    )


def stride_for(n_words: int) -> int:
    """Return a power-of-two stride large enough that any copy of a template fits in one block."""
    return max(MIN_STRIDE, 1 << (n_words - 1).bit_length())


def _tokenize(texts: Sequence[str]) -> Words:
    return split_words(pa.array(texts, pa.string()), ALPHANUMERIC)


class _WordSets:
    """One set of word ranks per template, rarest first."""

    def __init__(self, words: Words, vocabulary: pa.Array):
        self.width = len(vocabulary)
        entries = distinct(
            lengths_to_run_ids(words.counts) * self.width + words.coded_by(vocabulary)
        )
        self.template, self.rank = np.divmod(entries, self.width)
        self.sizes = np.bincount(self.template, minlength=len(words.counts))
        self.offsets = lengths_to_offsets(self.sizes)

    def overlap(
        self, entries: np.ndarray, block_ids: np.ndarray, template_ids: np.ndarray
    ) -> np.ndarray:
        """Count the words shared by each (block, template) pair, given all (block, rank) entries."""
        pair_ids, word_indices = expand_runs(self.offsets, template_ids)
        is_shared = (
            find(entries, block_ids[pair_ids] * self.width + self.rank[word_indices])
            >= 0
        )
        return np.bincount(pair_ids[is_shared], minlength=len(block_ids))


class _Scanner:
    def __init__(
        self,
        phrases: Sequence[Template],
        templates: Sequence[Template],
        vocabulary: pa.Array,
        threshold: float,
    ):
        self.vocabulary = vocabulary
        self.labels = pa.array([template.label for template in templates])
        phrase_words = _tokenize([phrase.text for phrase in phrases])
        self.phrases = PhraseFinder(
            Words(vocabulary, phrase_words.coded_by(vocabulary), phrase_words.offsets)
        )
        template_words = _tokenize([template.text for template in templates])
        self.sets = sets = _WordSets(template_words, vocabulary)
        self.vetoes = _WordSets(
            _tokenize([template.unless for template in templates]), vocabulary
        )
        self.needed = np.ceil(sets.sizes * threshold - 1e-9).astype(np.int64).clip(1)

        # Prefix filter: index a word only if enough template words remain to reach the threshold.
        remaining = sets.offsets[sets.template + 1] - np.arange(len(sets.rank))
        in_prefix = remaining >= self.needed[sets.template]
        strides = np.array(
            [stride_for(count) for count in template_words.counts.tolist()]
        )
        self.prefixes = {}
        for stride in distinct(strides).tolist():
            is_indexed = in_prefix & (strides[sets.template] == stride)
            ranks = sets.rank[is_indexed]
            offsets = lengths_to_offsets(np.bincount(ranks, minlength=len(vocabulary)))
            self.prefixes[stride] = (
                offsets,
                sets.template[is_indexed][radix_argsort(ranks)],
            )

    def scan(self, texts: pa.Array) -> list:
        """Return the word count, phrase matches and notice matches for each text."""
        words = split_words(texts, ALPHANUMERIC)
        ranks = words.coded_by(self.vocabulary)
        matches = [self._join(words, ranks, stride) for stride in self.prefixes]
        positions, template_ids, containment = map(np.concatenate, zip(*matches))
        return [
            words.counts,
            self._per_text(words, *self.phrases.find(words, ranks)),
            self._per_text(words, positions, template_ids, containment=containment),
        ]

    def _join(
        self, words: Words, ranks: np.ndarray, stride: int
    ) -> tuple[np.ndarray, ...]:
        """Return the start position, template id and containment of each match for one stride."""
        vocab_size = len(self.vocabulary)
        block_offsets = lengths_to_offsets(-(-words.counts // stride))
        positions = np.flatnonzero(ranks >= 0)
        text_ids = words.text_at(positions)
        stride_ids = (positions - words.offsets[text_ids]) // stride
        keys = (block_offsets[text_ids] + stride_ids) * vocab_size + ranks[positions]
        entries = distinct(np.concatenate([keys, keys[stride_ids > 0] - vocab_size]))
        block_ids, entry_ranks = np.divmod(entries, vocab_size)
        sizes = np.diff(
            np.flatnonzero(run_start_mask(block_ids)), append=len(block_ids)
        )
        set_sizes = np.repeat(sizes, sizes)
        set_positions = concat_ranges(np.zeros_like(sizes), sizes)

        offsets, postings = self.prefixes[stride]
        probes = np.flatnonzero(
            set_sizes - set_positions >= self.needed[postings].min()
        )
        probe_ids, posting_ids = expand_runs(offsets, entry_ranks[probes])
        probe_ids = probes[probe_ids]
        template_ids = postings[posting_ids]
        length_mask = set_sizes[probe_ids] >= self.needed[template_ids]
        probe_ids = probe_ids[length_mask]
        template_ids = template_ids[length_mask]
        # Positional filter: enough words must follow the rarest shared word to reach the threshold.
        position_mask = (
            set_sizes[probe_ids] - set_positions[probe_ids] >= self.needed[template_ids]
        )
        candidate_pairs = distinct(
            (block_ids[probe_ids] * len(self.labels) + template_ids)[position_mask]
        )

        block_ids, template_ids = np.divmod(candidate_pairs, len(self.labels))
        overlap = self.sets.overlap(entries, block_ids, template_ids)
        is_excluded = self.vetoes.overlap(entries, block_ids, template_ids) > 0
        is_match = (overlap >= self.needed[template_ids]) & ~is_excluded
        text_ids = np.searchsorted(block_offsets, block_ids, "right") - 1
        starts = (
            words.offsets[text_ids] + (block_ids - block_offsets[text_ids]) * stride
        )
        return (
            starts[is_match],
            template_ids[is_match],
            (overlap / self.sets.sizes[template_ids])[is_match],
        )

    def _per_text(
        self,
        words: Words,
        positions: np.ndarray,
        template_ids: np.ndarray,
        **extra_fields: np.ndarray,
    ) -> pa.Array:
        text_ids = words.text_at(positions)
        fields = {
            "word": positions - words.offsets[text_ids],
            "label": self.labels.take(template_ids),
            **extra_fields,
        }
        matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        counts = np.bincount(text_ids, minlength=len(words.counts))
        return to_list_array(
            counts, matches.take(radix_argsort(positions, template_ids))
        )
