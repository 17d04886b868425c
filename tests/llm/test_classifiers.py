from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from staycast.llm import language, toxicity
from staycast.llm.language import fit_languages
from staycast.llm.toxicity import fit_toxicity
from tests.llm.corpus import SYLLABLES, documents, collect_sorted, generate_text

# Synthetic placeholders for abusive words.
INSULTS = ["grumblewort", "snarfblat", "dunderplop"]


def test_toxicity_model_learns_with_a_third_of_positives_labeled(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "DOCS_PER_CLASSIFIER", 400)
    rng = random.Random(13)
    texts = [
        f"{generate_text(rng, 40)} {rng.choice(INSULTS) * (i < 150)}"
        for i in range(1000)
    ]
    positives_df = documents(spark, [""] * 53, doc_id=[*range(50), 0, None, -1])
    model = fit_toxicity(documents(spark, [*texts, None]), positives_df, prior=0.15)
    toxic = [
        f"{generate_text(rng, size)} {word.upper()}!"
        for word in INSULTS
        for size in (0, 30, 20_000)
    ]
    clean = [None, "", *(generate_text(rng, size) for size in range(1, 300, 3))]
    scores = [
        row.toxicity
        for row in collect_sorted(model.score(documents(spark, toxic + clean)))
    ]
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert 0 <= min(scores) == scores[len(toxic)] == scores[len(toxic) + 1]


def test_vocabulary_keeps_rare_toxic_word_among_frequent_words(spark):
    common_text = " ".join(f"w{i}" for i in range(200_000))
    texts = [f"{common_text} {i} {INSULTS[0] * (i < 2)}" for i in range(3)]
    docs = documents(spark, texts + [common_text] * 9 + ["harmless"] * 30)
    model = fit_toxicity(docs, docs.filter("doc_id < 3"), prior=3 / 42)
    (features,) = toxicity._extract_features(
        pa.array([INSULTS[0]]), model.words
    ).to_pylist()
    assert features == [0, 1]


def test_toxicity_defaults_to_prior_without_labeled_positives(spark):
    docs = documents(spark, ["a b", None])
    scored_df = fit_toxicity(docs, docs.limit(0), prior=0.2).score(docs)
    assert [row.toxicity for row in scored_df.collect()] == pytest.approx([0.2, 0.2])


def test_toxic_rate_gradient_matches_finite_differences():
    examples = toxicity.Examples(
        *map(np.array, ([0, 1, 1], [2, 0, 1], [0.2, 0.5, 0.3]))
    )
    weights = np.array([0.3, 1.2, -0.7])
    rate, gradient = examples.toxic_rate(weights)
    expected = [
        (examples.toxic_rate(weights + step)[0] - rate) / 1e-7
        for step in 1e-7 * np.eye(3)
    ]
    assert gradient == pytest.approx(expected, rel=1e-4)


def test_identifies_language_of_unseen_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 2_000)
    monkeypatch.setattr(language, "COLUMNS_AT_ONCE", 300)
    rng = random.Random(14)
    langs = ["aa"] * 200 + ["bb"] * 30 + ["cc"] * 5
    texts = [generate_text(rng, rng.randint(3, 80), lang) for lang in langs]
    docs = documents(
        spark, [*texts, None, "123", "kata"], lang=[*langs, "dd", "ee", None]
    )
    model = fit_languages(docs, max_rows=120, landmarks=30)
    assert model.languages == ("aa", "bb", "cc")

    unseen = [
        (generate_text(rng, n, lang).upper(), lang)
        for lang in SYLLABLES
        for n in (4, 40, 4000)
    ]
    unseen += [(None, "und"), ("", "und"), ("12 + 3 … 😀", "und")]
    rows = collect_sorted(
        model.predict(documents(spark, [*(text for text, _ in unseen), "ελληνικά"]))
    )
    assert [row.lang_pred for row in rows[:-1]] == [lang for _, lang in unseen]
    assert all(0.2 < row.lang_score <= 1 for row in rows[:9])
    assert [row.lang_score for row in rows[9:]] == [0, 0, 0, 0]


def test_supports_more_languages_than_landmarks(spark):
    # Each synthetic language has its own three-character alphabet.
    alphabets = [
        "".join(chr(0x4E00 + 3 * lang + i) for i in range(3)) for lang in range(300)
    ]
    langs = [f"lang{i}" for i in range(300)]
    docs = documents(spark, alphabets, lang=langs)
    unseen_df = documents(spark, [alphabet[::-1] for alphabet in alphabets])
    assert [
        row.lang_pred for row in collect_sorted(fit_languages(docs).predict(unseen_df))
    ] == langs
    with pytest.raises(ValueError, match="max_rows"):
        fit_languages(docs, max_rows=299)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rng = random.Random(15)
    langs = ["aa"] * 6 + ["bb"] * 5
    texts = [generate_text(rng, 6, lang) for lang in [*langs, "aa", "bb"]]
    ngrams = [
        {f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)}
        - {" "}
        for text in texts
    ]
    kernel = np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams[:11]] for a in ngrams]
    )
    targets = np.array([[lang == "aa", lang == "bb"] for lang in langs], float)
    outputs = kernel @ np.linalg.solve(kernel[:11] + 0.5 * np.eye(11), targets)
    docs = documents(spark, texts, lang=[*langs, None, None])
    rows = collect_sorted(fit_languages(docs, max_length=3, ridge=0.5).predict(docs))
    assert [row.lang_score for row in rows] == pytest.approx(outputs.max(1), abs=1e-5)
