"""Test operators and stages on nulls, long texts, duplicates, column conflicts and empty input."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staycast.llm.decontamination import mark_contamination
from staycast.llm.exact_dedup import mark_exact_duplicates
from staycast.llm.html_text import extract_main_text
from staycast.llm.language import fit_languages
from staycast.llm.licenses import scan_licenses
from staycast.llm.queries import default_piece_model
from staycast.llm.repeats import remove_repeats
from staycast.llm.simhash import mark_near_duplicates
from staycast.llm.suffix_tree import score_with_suffix_tree
from staycast.llm.tokenization import PieceTokenizer
from staycast.llm.toxicity import fit_toxicity
from staycast.sources.tables import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

OPERATORS = {
    "leaks": lambda docs: mark_contamination(
        docs, docs, item_id_col="doc_id", min_words=10**6
    ),
    "toxicity": lambda docs: fit_toxicity(docs, docs.filter("doc_id = 8"), 0.1).score(
        docs
    ),
    "notices": scan_licenses,
    "remainder": lambda docs: remove_repeats(docs, min_bytes=25),
    "fingerprint": mark_near_duplicates,
    "ids": lambda docs: PieceTokenizer(docs.sparkSession, default_piece_model()).encode(
        docs
    ),
    "text": lambda docs: extract_main_text(docs, "text"),
    "kept": lambda docs: mark_exact_duplicates(docs, block_bytes=2**15),
    "score": score_with_suffix_tree,
    "lang_pred": lambda docs: fit_languages(docs).predict(docs),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "LEAKS toxicity notices removed remainder Fingerprint ids kept score lang_pred".split()
CONFLICTING_COLUMNS += (
    "row id key group keeper copies count start stop bytes a.b a`b column_3".split()
)


@pytest.fixture(scope="module")
def odd(spark):
    texts = [*EDGE_CASE_TEXTS, "ka ro mi tu", "ka ro mi tu", "sa ne", "lo pi", None]
    texts.append(generate_text(random.Random(21), 20_000))
    ids = [*range(8), 8, 8, 8, None, None, -(2**63)]
    docs = documents(spark, texts, doc_id=ids, lang=[None, "aa"] * 7)
    extra_cols = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return stage(
        docs.select("*", F.create_map(F.lit(1), F.lit(2)).alias("tags"), *extra_cols)
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_operators_populate_result_and_preserve_rows_and_other_columns(odd, result):
    result_df = OPERATORS[result](odd)
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in odd.collect()
    )
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert all(row[result] not in (None, result) for row in rows)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS[10:])

    empty_df = OPERATORS[result](stage(odd.limit(0)))
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])


@pytest.mark.parametrize(("name", "function"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, odd, tiny_dir, name, function):
    result_df = function(spark, odd, tiny_dir)
    counts = Counter(row.asDict().get("text") for row in result_df.collect())
    if name != "sentencepiece":
        assert result_df.dtypes == odd.dtypes
        assert counts["ka ro mi tu"] == (1 if "dedup" in name else 2)
        assert counts[None] + counts[""] == {
            "language_id": 0,
            "benchmark_decontamination": 3,
        }.get(name, 1)
    assert function(spark, odd.limit(0), tiny_dir).collect() == []
