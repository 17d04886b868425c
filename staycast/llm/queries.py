"""Queries that run each text operator on a directory of corpus tables, returning a row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.decontamination import mark_contamination
from staycast.llm.exact_dedup import mark_exact_duplicates, normalize_whitespace
from staycast.llm.html_text import extract_main_text
from staycast.llm.language import fit_languages
from staycast.llm.licenses import scan_licenses
from staycast.llm.repeats import remove_repeats
from staycast.llm.simhash import mark_near_duplicates
from staycast.llm.suffix_tree import score_with_suffix_tree
from staycast.llm.support.frames import bytes_or_empty
from staycast.llm.tokenization import PieceTokenizer
from staycast.llm.toxicity import fit_toxicity
from staycast.sources.tables import load

PIECE_MODEL = "piece_bpe_32k.model"


def default_piece_model() -> str:
    """Return the default SentencePiece model path, using the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a path, or name the folder of {PIECE_MODEL} in TOKENIZER_DIR"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination, with the item count, closest item and its word edit distance."""
    marked_df = mark_contamination(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )
    return marked_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "get(leaks, 0).item_id AS closest_item",
        "get(leaks, 0).distance AS distance",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of labels and texts from training.

    Non-toxic labels are used only to estimate the class prior (the toxic fraction of the corpus).
    """
    docs = load(spark, sf_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = load(spark, sf_dir, "labels").filter(~held_out & F.col("toxic").isin(0, 1))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = fit_toxicity(docs.filter(~held_out), labels.filter("toxic = 1"), prior)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        F.expr("int(toxicity >= 0.5) AS predicted"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences declared in each document by exact phrase and set-similarity matching."""
    labels_sql = "array_join(array_sort(array_distinct({})), ',')"
    return scan_licenses(load(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        labels_sql.format("phrases.label") + " AS base_labels",
        labels_sql.format("concat(phrases.label, notices.label)") + " AS labels",
        "coalesce(array_max(notices.containment), 0D) AS score",
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte substrings, and hash the remaining text."""
    n_bytes = F.length(bytes_or_empty("text")).cast("long")
    return remove_repeats(load(spark, sf_dir, "documents"), min_bytes=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("remainder")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remainder", 256).alias("kept_sha256"),
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 4.
    """
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    return mark_near_duplicates(docs, shingle_words=4, max_distance=4).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "keep_id AS component_id",
    )


def sentencepiece_round_trip(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as token ids, checking SentencePiece parity and round-trip decoding."""
    tokenizer = PieceTokenizer(spark, model_path or default_piece_model())
    return tokenizer.encode(load(spark, sf_dir, "documents"), verify=True).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "n_byte_ids",
        "parity",
        "round_trip",
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text from every page."""
    pages = extract_main_text(load(spark, sf_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the id retained from its exact duplicates, after normalising whitespace."""
    digest = F.sha2(normalize_whitespace("text"), 256).alias("text_sha256")
    docs = load(spark, sf_dir, "documents").select("doc_id", "text", digest)
    marked_df = mark_exact_duplicates(docs)
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree trained with a 10% holdout."""
    held_out = _in_fold(0, 10)
    scored_df = score_with_suffix_tree(load(spark, sf_dir, "documents"), ~held_out)
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored_df.select("doc_id", held_out.alias("held_out"), *metric_cols)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 25% holdout."""
    docs = load(spark, sf_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions_df = fit_languages(docs.filter(~held_out)).predict(docs)
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
