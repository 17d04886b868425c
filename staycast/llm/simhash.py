"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.gray_index import link_fingerprints
from staycast.llm.support.arrays import concat_ranges
from staycast.llm.support.components import connected_components
from staycast.llm.support.frames import (
    annotate,
    select_canonical_rows,
    row_key,
    materialize,
    materialize_and_aggregate,
    text_or_empty,
)
from staycast.llm.support.words import NOT_SPACE, split_words
from staycast.operators.joins import salted_join
from staycast.sources.folders import Folder

SEED = 42
SHINGLES_PER_BATCH = 2**16
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add ``fingerprint``, a long holding the bitwise majority of the shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle
    counts. A text shorter than ``shingle_words`` words is one shingle; null or blank text gives 0.
    """
    return annotate(
        docs,
        text_col,
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "fingerprint long",
    )


def mark_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Group near-duplicates and add ``fingerprint``, ``keep_id``, ``group_size`` and ``kept``.

    Documents match if their fingerprints are within Hamming distance ``max_distance``. Groups are
    the connected components of the matches, and no match is missed. The row with the smallest id
    is kept (nulls last). Null and blank texts have fingerprint 0 and are matched normally.
    Duplicate rows all count towards the group size, but only one is kept. Existing columns with
    the output names are overwritten, and empty input gives empty output.
    """
    texts = docs.select(
        row_key(id_col, text_col).alias("row"), text_or_empty(text_col).alias("text")
    )
    rows = with_fingerprints(texts, "text", shingle_words).groupBy("row", "fingerprint")
    with Folder.temporary(docs.sparkSession, "simhash") as work_dir:
        rows, num_rows = materialize_and_aggregate(
            rows.agg(F.count("*").alias("copies")), F.count("*"), work_dir
        )
        fingerprints = rows.selectExpr("fingerprint AS print").distinct()
        components = connected_components(
            link_fingerprints(fingerprints, num_rows, max_distance, work_dir), work_dir
        )
        components = components.withColumnRenamed("node", "fingerprint")
        members = salted_join(rows, components, ["fingerprint"], "left")
        members = materialize(
            members.withColumn("group", F.coalesce("root", "fingerprint")).drop("root")
        )
    return select_canonical_rows(docs, id_col, text_col, members)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts, NOT_SPACE)
    shingle_counts = np.where(
        words.counts, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    separator = pa.scalar(b" ", words.vocabulary.type)
    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(starts), SHINGLES_PER_BATCH):
        positions = starts[batch_start : batch_start + SHINGLES_PER_BATCH]
        text_indices = words.text_at(positions)
        remaining_words = words.offsets[text_indices + 1] - positions
        word_columns = [
            words.vocabulary.take(
                pa.array(
                    words.ids.take(positions + k, mode="clip"),
                    mask=remaining_words <= k,
                )
            )
            for k in range(shingle_words)
        ]
        shingles = pc.binary_join_element_wise(
            *word_columns, separator, null_handling="skip"
        )
        hashes = map(
            xxhash.xxh64_intdigest,
            shingles.to_numpy(zero_copy_only=False),
            repeat(SEED),
        )
        hash_bytes = np.fromiter(hashes, "<u8", len(positions)).view(np.uint8)
        batch_counts = bit_counts[text_indices[0] : text_indices[-1] + 1]
        bin_offsets = (text_indices - text_indices[0]) * 256
        for byte in range(8):
            histogram = np.bincount(
                bin_offsets + hash_bytes[byte::8], minlength=256 * len(batch_counts)
            )
            batch_counts[:, byte] += histogram.reshape(-1, 256) @ BITS_OF_BYTE
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")
