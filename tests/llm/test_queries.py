"""Test the built-in queries and the pipeline against the sample corpus."""

from __future__ import annotations

import hashlib
import html
import re
import zlib

import duckdb
import pandas as pd
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from staycast.llm import queries, queries_sql
from staycast.llm.__main__ import main
from staycast.sources.tables import VersionedTable
from tests.llm import brute_force
from tests.llm.corpus import collect_sorted


def table(data_dir: str, name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def flag_contaminated_documents(data_dir: str) -> list[bool]:
    items, texts = (
        [
            " ".join(re.findall(r"\w+", text.lower()))
            for text in table(data_dir, name).text
        ]
        for name in ("benchmark", "documents")
    )
    return [any(item in text for item in items) for text in texts]


def test_exact_dedup_matches_reference_sql(spark, tiny_dir):
    connection = duckdb.connect().register("documents", table(tiny_dir, "documents"))
    expected = sorted(connection.sql(queries_sql.EXACT_DEDUP).fetchall())
    assert collect_sorted(queries.exact_dedup(spark, tiny_dir)) == expected


def test_suffix_array_dedup_matches_brute_force(spark, tiny_dir):
    texts = table(tiny_dir, "documents").text.tolist()
    rows = collect_sorted(queries.suffix_array_dedup(spark, tiny_dir))
    for row, text, spans in zip(
        rows, texts, brute_force.find_repeated_spans(texts, 200), strict=True
    ):
        size = len(text.encode())
        remainder = brute_force.without_spans(text, spans)
        assert row[1:] == (
            size,
            size - len(remainder),
            len(spans),
            hashlib.sha256(remainder).hexdigest(),
        )


def test_simhash_dedup_matches_brute_force(spark, tiny_dir):
    fingerprints = [
        brute_force.simhash(text) for text in table(tiny_dir, "documents").text
    ]
    roots = brute_force.find_connected_components(
        range(len(fingerprints)), brute_force.find_near_duplicate_pairs(fingerprints, 4)
    )
    rows = collect_sorted(queries.simhash_dedup(spark, tiny_dir))
    expected = [
        (f"{fingerprint:016x}", rows[roots[i]].doc_id)
        for i, fingerprint in enumerate(fingerprints)
    ]
    assert [row[1:] for row in rows] == expected


def test_decontamination_flags_only_documents_containing_benchmark_items(
    spark, small_dir
):
    rows = collect_sorted(queries.benchmark_decontamination(spark, small_dir))
    assert [row.contaminated for row in rows] == flag_contaminated_documents(small_dir)


def test_license_scan_reports_every_phrase(spark, small_dir):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2"}
    phrases["cc-by-nc"] = "cc by nc"
    rows = collect_sorted(queries.license_scan(spark, small_dir))
    for row, text in zip(rows, table(small_dir, "documents").text, strict=True):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            pos: label
            for label, phrase in phrases.items()
            for pos in range(len(words))
            if " ".join(words[pos : pos + phrase.count(" ") + 1]) == phrase
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row[1:6] == (
            len(words),
            *match_stats,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(","))
        assert ("gpl-3" in row.labels) == (
            "general public license version 3" in " ".join(words)
        )


def test_html_extraction_returns_article_text_blocks(spark, small_dir):
    rows = sorted(queries.html_extraction(spark, small_dir).collect())
    for row, page in zip(rows, table(small_dir, "pages").html, strict=True):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)


def test_language_id_is_accurate_on_held_out_documents(spark, small_dir):
    results = (
        queries.language_id(spark, small_dir)
        .toPandas()
        .merge(table(small_dir, "documents"))
    )
    assert results.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in results.doc_id
    ]
    assert (results.lang == results.lang_pred)[results.held_out].mean() > 0.98


def test_detects_held_out_toxic_documents(spark, small_dir):
    results = (
        queries.toxicity_scores(spark, small_dir)
        .toPandas()
        .merge(table(small_dir, "labels"))
    )
    positive_rates = results[results.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.6


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_text(spark, small_dir):
    held_out = queries.lm_scores(spark, small_dir).where("held_out").toPandas()
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_tokenization_matches_sentencepiece(spark, tiny_dir):
    rows = collect_sorted(queries.sentencepiece_round_trip(spark, tiny_dir))
    reference = SentencePieceProcessor(model_file=queries.default_piece_model())
    assert [row.ids for row in rows] == reference.encode(
        table(tiny_dir, "documents").text.tolist()
    )
    assert all(row.parity and row.round_trip for row in rows)


def test_pipeline_removes_duplicates_and_contaminated_documents(spark, tiny_dir):
    docs = table(tiny_dir, "documents")
    edges = brute_force.find_near_duplicate_pairs(
        [brute_force.simhash(text) for text in docs.text], 4
    )
    roots = brute_force.find_connected_components(docs.index, edges)
    is_contaminated = flag_contaminated_documents(tiny_dir)
    rows = collect_sorted(corpus_pipeline.run(spark, tiny_dir))
    expected = [
        docs.doc_id[i]
        for i, root in roots.items()
        if i == root and not is_contaminated[i]
    ]
    assert [row.doc_id for row in rows] == expected
    assert all(row.parity and row.n_tokens == len(row.ids) > 0 for row in rows)


def test_cli_writes_query_result_to_table(spark, tiny_dir, output, capsys):
    main(["html_extraction", "--data", tiny_dir, "--output", output.path])
    assert "n_chars" in capsys.readouterr().out
    assert VersionedTable(output).read().count() == len(table(tiny_dir, "pages"))
