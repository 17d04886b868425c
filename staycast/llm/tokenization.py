"""Encode texts as SentencePiece token ids, decode them, and verify the results."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.piece_model import BYTE, SPACE_MARKER, UNKNOWN, PieceModel
from staycast.llm.support.arrays import (
    bounded_slices,
    to_list_array,
    lengths_to_offsets,
)
from staycast.llm.support.frames import annotate, share
from staycast.llm.support.words import Words, to_utf8_buffers
from staycast.sources.folders import Folder

TEXTS_PER_BATCH = 2048
WORDS_PER_LINE = 32
IDS_PER_BATCH = 2**20
# Maximum entry count and word length for each Python worker's token id cache (about 70 MB).
REMEMBERED_WORDS, REMEMBERED_LENGTH = 500_000, 24


class PieceTokenizer:
    """A SentencePiece model, rebuilt in the ``tokenizers`` library and broadcast to the executors.

    ``model_path`` is a local file or a URI that Spark can read. Each task encodes its batches on
    ``threads`` threads.
    """

    def __init__(self, spark: SparkSession, model_path: str, threads: int = 2):
        uri = (
            model_path if ":/" in model_path else f"file:{os.path.abspath(model_path)}"
        )
        folder, _, filename = uri.rpartition("/")
        Folder(spark, uri).require()
        self._codec = share(
            spark, Codec(Folder(spark, folder).read_bytes(filename), threads)
        )

    def encode(
        self, docs: DataFrame, text_col: str = "text", verify: bool = False
    ) -> DataFrame:
        """Add ``ids`` and ``n_byte_ids``, the number of byte-fallback tokens.

        With ``verify``, also add ``parity`` (whether the ``sentencepiece`` library returns the same
        ids) and ``round_trip`` (whether they decode to the input). ``round_trip`` is false if the
        model normalizes the text or the text contains the space marker U+2581 itself.

        Null and empty texts produce no ids, nothing is truncated, and no control tokens are added.
        Duplicate rows get identical ids, existing columns with the output names are replaced, and
        empty input produces empty output. No shuffle is required.
        """
        broadcast_codec = self._codec

        def encode_chunk(texts: pa.Array) -> list:
            codec = broadcast_codec.value
            ids = codec.encode(texts)
            columns = [ids, codec.count_bytes(ids)]
            if verify:
                columns += [
                    codec.agrees(texts, ids),
                    pc.equal(codec.decode(ids), texts),
                ]
            return columns

        verify_fields = ", parity boolean, round_trip boolean" if verify else ""
        return annotate(
            docs,
            text_col,
            encode_chunk,
            "ids array<int>, n_byte_ids long" + verify_fields,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token id arrays to text.

        A null array decodes to an empty string. Null and out-of-vocabulary ids decode to the
        unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
        """
        broadcast_codec = self._codec

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                lengths = batch.value_lengths().fill_null(0).to_numpy()
                for chunk in bounded_slices(lengths_to_offsets(lengths), IDS_PER_BATCH):
                    yield broadcast_codec.value.decode(batch[chunk])

        return decoded(ids)


class Codec:
    """Encodes and decodes Arrow batches of texts and token ids."""

    def __init__(self, model_bytes: bytes, threads: int = 1):
        model = PieceModel.parse(model_bytes)
        self.content, self.threads = model_bytes, threads
        self.tokenizer = model.tokenizer()
        self.by_word = model.has_independent_words()
        self.keeps_words = not model.character_map and SPACE_MARKER in model.pieces
        self.opens_word = np.array(
            [piece.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        self.remembered: dict[bytes, bytes] = {}
        self.unknown = model.kinds.index(UNKNOWN)
        self.is_byte = np.array(model.kinds) == BYTE
        # Each piece has a second surface form for the start of a text, without the prefix marker.
        surfaces = model.surfaces()
        strips_prefix = model.adds_prefix or model.squeezes_spaces
        strip_mask = [
            strips_prefix and piece.startswith(SPACE_MARKER) for piece in model.pieces
        ]
        start_surfaces = [surface[skip:] for surface, skip in zip(surfaces, strip_mask)]
        self.surfaces = pa.array(surfaces + start_surfaces, pa.binary())
        self.is_visible = np.array(
            list(map(bool, start_surfaces if model.squeezes_spaces else surfaces))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, encoding each distinct word once if the model allows."""
        if not self.by_word:
            return _unpack_id_lists(self._encode_all(texts.to_pylist()))
        data, offsets = to_utf8_buffers(texts)
        words = Words.cut(data, offsets, ~_find_word_breaks(data, offsets))
        ids = self._encode_words(words.vocabulary.to_numpy(zero_copy_only=False)).take(
            words.ids
        )
        return to_list_array(
            np.diff(ids.offsets.to_numpy()[words.offsets]), ids.flatten()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self.is_byte)
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, self.unknown
        )
        visible_counts = lengths_to_offsets(self.is_visible[flat_ids])
        is_start = visible_counts[:-1] == np.repeat(
            visible_counts[lengths_to_offsets(lengths)[:-1]], lengths
        )
        texts = pc.binary_join(
            to_list_array(
                lengths, self.surfaces.take(flat_ids + vocab_size * is_start)
            ),
            b"",
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped]
            )

    def count_bytes(self, ids: pa.Array) -> np.ndarray:
        """Count the byte-fallback tokens in each list of ids."""
        cumulative_counts = lengths_to_offsets(self.is_byte[ids.flatten().to_numpy()])
        return np.diff(cumulative_counts[ids.offsets.to_numpy()])

    def agrees(self, texts: pa.Array, ids: pa.Array) -> list[bool]:
        """Check whether ``ids`` match the ``sentencepiece`` library's encoding of each full text."""
        pairs = zip(
            self._by_original(texts.to_pylist()), ids.to_numpy(zero_copy_only=False)
        )
        return [expected == actual.tobytes() for expected, actual in pairs]

    @cached_property
    def original(self) -> sentencepiece.SentencePieceProcessor:
        """The reference ``sentencepiece`` processor for this model."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def _by_original(self, texts: list[str]) -> list[bytes]:
        return [
            array("i", ids).tobytes()
            for ids in self.original.encode(texts, num_threads=1)
        ]

    def _encode_words(self, words: Sequence[bytes]) -> pa.Array:
        ids = list(map(self.remembered.get, words))
        uncached = {
            words[i].decode(): i for i, word_ids in enumerate(ids) if word_ids is None
        }
        joinable = [
            word
            for word in uncached
            if self.keeps_words and " " not in word and SPACE_MARKER not in word
        ]
        remaining = list(uncached.keys() - joinable)
        for word, word_ids in zip(
            joinable + remaining,
            self._encode_joined(joinable) + self._encode_all(remaining),
        ):
            ids[uncached[word]] = word_ids
            if (
                len(self.remembered) < REMEMBERED_WORDS
                and len(word) <= REMEMBERED_LENGTH
            ):
                self.remembered[words[uncached[word]]] = word_ids
        return _unpack_id_lists(ids)

    def _encode_joined(self, words: list[str]) -> list[bytes]:
        """Encode words joined into lines to reduce call overhead, then split at the space markers."""
        starts = range(0, len(words), WORDS_PER_LINE)
        lines = [" ".join(words[start : start + WORDS_PER_LINE]) for start in starts]
        ids = b"".join(self._encode_all(lines))
        bounds = 4 * np.flatnonzero(self.opens_word[np.frombuffer(ids, np.int32)])
        return [
            ids[start:stop] for start, stop in pairwise([*bounds.tolist(), len(ids)])
        ]

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed 32-bit token ids."""
        # The library reads these variables once per process to size its thread pool.
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        ids = []
        for start in range(0, len(texts), TEXTS_PER_BATCH):
            batch = texts[start : start + TEXTS_PER_BATCH]
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [array("i", encoding.ids).tobytes() for encoding in encodings]
        return ids


def _unpack_id_lists(packed: list[bytes]) -> pa.Array:
    lengths = np.fromiter(map(len, packed), np.int64) // 4
    return to_list_array(lengths, np.frombuffer(b"".join(packed), np.int32))


def _find_word_breaks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that a separately encoded word's prefix marker can replace.

    Only the first space in a run qualifies, unless it starts or ends a text or follows a marker.
    """
    breaks = np.append(data == ord(" "), False)
    breaks[1:] &= data != ord(" ")
    first, second, third = SPACE_MARKER.encode()
    breaks[3:] &= (data[:-2] != first) | (data[1:-1] != second) | (data[2:] != third)
    breaks[offsets] = breaks[offsets - 1] = False
    return breaks[:-1]
