"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Every stage takes ``(spark, docs, sf_dir)``. Filter stages preserve the input columns regardless of
their names. Null text is treated as empty and dropped by the language filter. Duplicate rows are
reduced to one, and every stage accepts an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.columns import quoted
from staycast.llm.decontamination import mark_contamination
from staycast.llm.exact_dedup import mark_exact_duplicates
from staycast.llm.language import UNDETERMINED, fit_languages
from staycast.llm.queries import default_piece_model
from staycast.llm.simhash import mark_near_duplicates
from staycast.llm.support.frames import materialize
from staycast.llm.tokenization import PieceTokenizer
from staycast.sources.folders import Folder
from staycast.sources.tables import load

MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    If no row has a language label, there is no reference data, so all documents with letters are kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_known_language = (
        f"lang_pred <> '{UNDETERMINED}' AND lang_score >= {MIN_LANGUAGE_SCORE}"
    )
    return _filter_by_operator(docs, model.predict, is_known_language)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return _filter_by_operator(docs, mark_exact_duplicates, "kept")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster (4-word shingles, Hamming distance <= 4)."""
    return _filter_by_operator(
        docs,
        lambda df: mark_near_duplicates(df, shingle_words=4, max_distance=4),
        "kept",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    benchmark_df = load(spark, sf_dir, "benchmark")
    return _filter_by_operator(
        docs, lambda df: mark_contamination(df, benchmark_df), "size(leaks) = 0"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as SentencePiece ids, with reference-library parity and round-trip checks."""
    encoded_df = PieceTokenizer(spark, default_piece_model()).encode(docs, verify=True)
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "n_byte_ids",
        "parity",
        "round_trip",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next."""
    return _run_stages(spark, sf_dir, len(STAGES), None)


def _run_stages(
    spark: SparkSession, sf_dir: str, n_stages: int, output_dir: Folder | None
) -> DataFrame:
    """Run the first ``n_stages`` stages, deleting each intermediate result once the next is written."""
    if not n_stages:
        return load(spark, sf_dir, "documents")
    with Folder.temporary(spark, "corpus") as temp_dir:
        docs = _run_stages(spark, sf_dir, n_stages - 1, temp_dir)
        _, stage_fn = STAGES[n_stages - 1]
        return materialize(stage_fn(spark, docs, sf_dir), output_dir)


def _filter_by_operator(
    docs: DataFrame, mark_fn: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Filter on an operator's output, aliasing pass-through columns so it cannot overwrite them."""
    aliases = [
        name if name.lower() in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    filtered_df = mark_fn(docs.toDF(*aliases)).filter(condition)
    return filtered_df.select(*map(quoted, aliases)).toDF(*docs.columns)
