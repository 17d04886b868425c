"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka ro mi tu sa ne lo pi".split(),
    "bb": "sch ung ver ach ein keit ü tz".split(),
    "cc": "жи ва но ст ре ко ли да".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "A\x00b",
    "Éa\xa0b\u2028c\x0b\x0cd",
    "😀 漢字 ▁",
    "12 34 !?",
]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    """Build a DataFrame with up to three partitions. ``doc_id`` defaults to the 0-based index."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **columns})
    ).coalesce(3)


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
