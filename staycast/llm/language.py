"""Language identification with a string kernel and kernel ridge regression.

The kernel is the blended-spectrum presence kernel (Ionescu et al., "Can characters reveal your
native language?", 2014): the number of distinct character n-grams, of all lengths up to a limit,
that two texts share, normalised to 1 for identical texts. The Nyström method restricts the
solution to a few landmark texts, and a one-vs-rest regression is fitted for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.columns import quoted
from staycast.llm.support.arrays import distinct, to_list_array, lengths_to_run_ids
from staycast.llm.support.frames import (
    annotate,
    share,
    materialize,
    sum_batch_vectors,
    text_or_empty,
)
from staycast.llm.support.words import byte_class, chunk_slices
from staycast.session import get_parallelism
from staycast.sources.folders import Folder
from staycast.sources.tables import create_small_df

UNDETERMINED = "und"
# N-grams are hashed to 22 bits, leaving 10 bits of a 32-bit word for the text index.
SLOT_BITS = 22
TEXTS_AT_ONCE = 128
CHARACTERS_AT_ONCE = 2**18
COLUMNS_AT_ONCE = 2**14
ASCII_LETTER = byte_class(rb"[a-z\x80-\xFF]")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier in primal form, with one weight per n-gram and language.

    Multiplying a text's n-gram presence vector by these weights is equivalent to multiplying its
    kernel values by the landmark coefficients.
    """

    languages: tuple[str, ...]
    max_length: int
    slots: np.ndarray
    weights: np.ndarray

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``lang_score``, the highest regression output clipped to [0, 1].

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
        is empty. Ties go to the language with more training rows. Duplicate rows get identical
        results, existing output columns are overwritten, and an empty input produces an empty output.
        """
        shared_model = share(
            docs.sparkSession, (_build_column_lookup(self.slots), self.weights)
        )
        languages = self.languages
        max_length = self.max_length

        def predict_batch(texts: pa.Array) -> list:
            labels = pa.array([*languages, UNDETERMINED])
            if not languages:
                return [labels.take(np.zeros(len(texts), int)), np.zeros(len(texts))]
            scores = _multiply_ngram_presence(texts, max_length, *shared_model.value)
            has_letter = _has_letter(texts)
            label_ids = np.where(has_letter, scores.argmax(1), len(languages))
            return [
                labels.take(label_ids),
                np.where(has_letter, scores.max(1).clip(0, 1), 0),
            ]

        return annotate(
            docs, text_col, predict_batch, "lang_pred string, lang_score double"
        )


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_rows: int = 16_000,
    landmarks: int = 256,
    max_length: int = 4,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Fit a model on at most ``max_rows`` labelled texts, with an equal quota per language.

    Rows with a null language or no letters are ignored, and duplicate rows count once. The sample
    and the landmarks are selected by text hash. Every language is included: if there are more than
    ``landmarks``, each gets one landmark, and more than ``max_rows`` raises ValueError.
    The model has a weight per language and landmark n-gram, and must fit in one process's memory.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(quoted(lang_col)).cast("string"), text_or_empty(text_col))
    rows = rows.toDF("lang", "text").filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    rows = rows.withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5)
    lang_counts = rows.groupBy("lang").agg(F.count_distinct("lot").alias("size"))
    lang_counts = (
        lang_counts.orderBy(F.desc("size"), "lang").limit(max_rows + 1).collect()
    )
    if len(lang_counts) > max_rows:
        raise ValueError(
            f"Every language needs a row, but there are more than max_rows={max_rows}"
        )
    if not lang_counts:
        return LanguageModel((), max_length, np.zeros(0, int), np.zeros((0, 0)))

    with Folder.temporary(spark, "languages") as temp_dir:
        sample_df = materialize(
            _sample_per_language(rows, lang_counts, max_rows // len(lang_counts)),
            temp_dir,
        )
        landmarks_df = sample_df.filter(
            F.col("place") <= max(1, landmarks // len(lang_counts))
        )
        basis = _Landmarks(_collect_spectra(landmarks_df, max_length), max_length)
        shared_basis = share(spark, basis)
        n_classes = len(lang_counts)

        def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
            kernel = shared_basis.value.kernel(batch["text"])
            targets = np.eye(n_classes)[batch["label"].to_numpy()]
            return (kernel.T @ np.hstack([kernel, targets])).ravel()

        sums = sum_batch_vectors(sample_df, compute_normal_equations).reshape(
            basis.size, -1
        )
    gram, moments = np.hsplit(sums, [basis.size])
    coefficients = np.linalg.lstsq(
        gram + ridge * basis.own_kernel(), moments, rcond=1e-12
    )[0]
    languages = tuple(row.lang for row in lang_counts)
    return LanguageModel(languages, max_length, basis.slots, basis.fold(coefficients))


def _sample_per_language(rows: DataFrame, lang_counts: list, quota: int) -> DataFrame:
    """Sample the ``quota`` lowest-hash texts per language, pre-filtering to keep the shuffle small."""
    spark = rows.sparkSession
    cutoffs = [
        (lang, label, (1.2 * quota + 30) / size)
        for label, (lang, size) in enumerate(lang_counts)
    ]
    cutoffs = F.broadcast(
        create_small_df(spark, cutoffs, "lang string, label int, cut double")
    )
    candidates_df = (
        rows.join(cutoffs, "lang")
        .filter("lot <= cut")
        .select("label", "lot", "text")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("lot", "text"))
    sample_df = candidates_df.select("label", "text", row_number.alias("place")).filter(
        F.col("place") <= quota
    )
    return sample_df.repartition(
        min(get_parallelism(spark), 1 + quota * len(lang_counts) // 1000)
    )


def _collect_spectra(landmarks_df: DataFrame, max_length: int) -> pa.Array:
    def hash_ngrams(texts: pa.Array) -> list[pa.Array]:
        chunks = _iter_spectra(texts, max_length)
        return [
            pa.concat_arrays(
                [to_list_array(counts, slots) for counts, _, slots in chunks]
            )
        ]

    spectra = (
        annotate(landmarks_df, "text", hash_ngrams, "slots array<int>")
        .drop("text")
        .toArrow()
    )
    spectra = spectra.sort_by([("label", "ascending"), ("place", "ascending")])
    return spectra["slots"].combine_chunks()


class _Landmarks:
    """A bit-packed presence matrix with one row per distinct n-gram in the landmark texts."""

    def __init__(self, spectra: pa.Array, max_length: int):
        counts = spectra.value_lengths().to_numpy()
        slots = spectra.flatten().to_numpy()
        self.max_length = max_length
        self.size = len(counts)
        self.norms = np.sqrt(counts)
        self.slots = distinct(slots)
        self.columns = _build_column_lookup(self.slots)
        self.shape = len(self.slots), self.size
        self.bits = np.zeros((len(self.slots), -(-self.size // 8)), np.uint8)
        byte, bit = np.divmod(lengths_to_run_ids(counts), 8)
        np.bitwise_or.at(
            self.bits, (self.columns[slots], byte), (128 >> bit).astype(np.uint8)
        )

    def __getitem__(self, rows: slice) -> np.ndarray:
        return np.unpackbits(self.bits[rows], axis=1, count=self.size).astype(
            np.float32
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return (
            _multiply_ngram_presence(texts, self.max_length, self.columns, self)
            / self.norms
        )

    def own_kernel(self) -> np.ndarray:
        """Compute the pairwise kernel matrix of the landmarks."""
        overlap_counts = sum(
            self[rows].T @ self[rows] for rows in _column_slices(len(self.slots))
        )
        return overlap_counts / np.outer(self.norms, self.norms)

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to per-n-gram weights.

        Weights are rounded to multiples of 2^-30, whose sums are exact, so that a text's score does
        not depend on how the texts are batched.
        """
        scaled = coefficients / self.norms[:, None] * 2**30
        return (
            np.vstack(
                [self[rows] @ scaled for rows in _column_slices(len(self.slots))]
            ).round()
            / 2**30
        )


def _multiply_ngram_presence(
    texts: pa.Array,
    max_length: int,
    columns: np.ndarray,
    matrix: np.ndarray | _Landmarks,
) -> np.ndarray:
    """Multiply normalised n-gram presence vectors by ``matrix``, in dense blocks of bounded size."""
    products = []
    for counts, text_ids, slots in _iter_spectra(texts, max_length):
        column_ids = columns[slots]
        # Unknown n-grams map to column -1, an extra trailing column excluded from the product.
        presence = np.zeros((len(counts), matrix.shape[0] + 1), bool)
        presence[text_ids, column_ids] = True
        product = sum(
            presence[:, :-1][:, rows] @ matrix[rows]
            for rows in _column_slices(matrix.shape[0])
        )
        products.append(product / np.sqrt(np.maximum(counts, 1))[:, None])
    return np.vstack(products)


def _iter_spectra(texts: pa.Array, max_length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (distinct n-gram counts per text, text indices, n-gram hashes) for each chunk of texts."""
    for chunk in chunk_slices(
        texts, CHARACTERS_AT_ONCE, CHARACTERS_AT_ONCE // TEXTS_AT_ONCE
    ):
        code_points, text_ids = _normalize_characters(texts[chunk])
        entries = np.zeros(0, np.uint32)
        for start in range(0, len(code_points), CHARACTERS_AT_ONCE):
            window = slice(start, start + CHARACTERS_AT_ONCE + max_length - 1)
            ngrams = _iter_ngram_hashes(
                code_points[window], text_ids[window], max_length
            )
            entries = distinct(np.concatenate([entries, *ngrams]))
        text_ids = entries >> SLOT_BITS
        counts = np.bincount(text_ids, minlength=chunk.stop - chunk.start)
        yield counts, text_ids, entries & (2**SLOT_BITS - 1)


def _normalize_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and text indices for lowercased words, each bounded by single spaces."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " ")
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    text_ids = np.repeat(
        np.arange(len(padded), dtype=np.uint32), [len(text) for text in padded]
    )
    is_letter = ASCII_LETTER.take(code_points, mode="clip")
    keep_mask = is_letter | np.append(
        True, is_letter[:-1] | (text_ids[1:] != text_ids[:-1])
    )
    return (
        np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask],
        text_ids[keep_mask],
    )


def _iter_ngram_hashes(
    code_points: np.ndarray, text: np.ndarray, max_length: int
) -> Iterator[np.ndarray]:
    hashes = np.zeros_like(code_points)
    for offset in range(min(max_length, len(code_points))):
        count = len(code_points) - offset
        hashes = (
            hashes[:count] ^ hashes[:count] >> 15 ^ code_points[offset:]
        ) * np.uint32(0x9E3779B1)
        entries = text[offset:] << SLOT_BITS | hashes >> (32 - SLOT_BITS)
        yield entries[
            text[offset:] == text[:count] if offset else code_points != ord(" ")
        ]


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _build_column_lookup(slots: np.ndarray) -> np.ndarray:
    columns = np.full(2**SLOT_BITS, -1, np.int32)
    columns[slots] = np.arange(len(slots))
    return columns


def _column_slices(size: int) -> list[slice]:
    return [
        slice(start, start + COLUMNS_AT_ONCE)
        for start in range(0, size, COLUMNS_AT_ONCE)
    ]
