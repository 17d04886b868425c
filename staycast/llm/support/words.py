"""Vectorized word splitting and phrase matching that avoids creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from staycast.llm.support.arrays import (
    to_signed_key,
    bounded_slices,
    distinct,
    find,
    expand_runs,
    factorize_rows,
    lengths_to_offsets,
    radix_argsort,
)

CHUNK_BYTES = 2**21


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a 256-entry lookup table of which byte values match a regex character class."""
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9a-z\x80-\xFF]")


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``to_utf8_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_slices(
    texts: pa.Array, limit: int = CHUNK_BYTES, overhead: int = 1
) -> Iterator[slice]:
    """Group whole texts into slices of about ``limit`` bytes, adding ``overhead`` bytes per text."""
    return bounded_slices(
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + overhead), limit
    )


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts: vocabulary, word ids and per-text offsets."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Words:
        """Split each text into words, the maximal runs of bytes where ``word_mask`` is true."""
        inner_offsets = offsets[(offsets > 0) & (offsets < len(data))]
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
        # Split a run that crosses a text boundary into two words separated by an empty gap.
        splits = np.repeat(
            distinct(
                inner_offsets[word_mask[inner_offsets - 1] & word_mask[inner_offsets]]
            ),
            2,
        )
        boundaries = np.insert(boundaries, boundaries.searchsorted(splits), splits)
        # Words and gaps alternate, so marking the gaps as null avoids copying any bytes.
        validity_bitmap = np.full(len(boundaries) // 8 + 1, 0b01010101, np.uint8)
        buffers = [
            validity_bitmap,
            np.append(boundaries, len(data)),
            np.ascontiguousarray(data),
        ]
        runs = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries), [*map(pa.py_buffer, buffers)]
        )
        encoded = runs.dictionary_encode()
        ids = np.frombuffer(
            encoded.indices.buffers()[1] or b"", np.int32, len(boundaries)
        )[::2].copy()
        return cls(encoded.dictionary, ids, boundaries[::2].searchsorted(offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def coded_by(self, vocabulary: pa.Array) -> np.ndarray:
        """Map each word to its index in another vocabulary, or -1 if it is missing."""
        return find(vocabulary, self.vocabulary)[self.ids]

    def hashes(self) -> np.ndarray:
        """Return a 63-bit hash of each distinct word."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return to_signed_key(
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
        )


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Lowercase ASCII letters and split each text into runs of ``word_bytes``."""
    data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
    word_mask = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
    return Words.cut(data, offsets, word_mask)


def folded_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, one per character in scripts without spaces."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    return split_words(texts, ALPHANUMERIC)


class PhraseFinder:
    """A word-level trie that matches phrases from every position in a batch at once."""

    def __init__(self, phrases: Words):
        self.width = len(phrases.vocabulary)
        self.lengths = phrases.counts
        self.levels = []
        active = np.flatnonzero(self.lengths)
        nodes = np.zeros_like(active)
        while len(active):
            depth = len(self.levels)
            edges = nodes * self.width + phrases.ids[phrases.offsets[active] + depth]
            nodes, first_indices = factorize_rows(edges)
            is_end = self.lengths[active] == depth + 1
            phrase_offsets = lengths_to_offsets(
                np.bincount(nodes[is_end], minlength=len(first_indices))
            )
            self.levels.append(
                (
                    edges[first_indices],
                    phrase_offsets,
                    active[is_end][radix_argsort(nodes[is_end])],
                )
            )
            active, nodes = active[~is_end], nodes[~is_end]

    def find(self, words: Words, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and phrase id of each match; ``codes`` index the phrase vocabulary."""
        positions = np.flatnonzero(codes >= 0)
        nodes = np.zeros_like(positions)
        codes = np.append(codes, -1)
        matches = [(positions[:0], positions[:0])]
        for depth, (edges, phrase_offsets, phrase_ids) in enumerate(self.levels):
            next_codes = codes[positions + depth]
            nodes = find(
                edges, np.where(next_codes >= 0, nodes * self.width + next_codes, -1)
            )
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            match_indices, phrase_indices = expand_runs(phrase_offsets, nodes)
            matches.append((positions[match_indices], phrase_ids[phrase_indices]))
        positions, phrase_ids = map(np.concatenate, zip(*matches))
        within_text = (
            positions + self.lengths[phrase_ids]
            <= words.offsets[words.text_at(positions) + 1]
        )
        return positions[within_text], phrase_ids[within_text]
