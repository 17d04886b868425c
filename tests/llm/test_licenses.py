from __future__ import annotations

import random

import pytest

from staycast.llm.license_templates import Template
from staycast.llm.licenses import scan_licenses, stride_for
from tests.llm.corpus import documents, collect_sorted, generate_text


def test_detects_multiline_notices_and_distinguishes_similar_licenses(spark):
    filler = generate_text(random.Random(11), 45)
    cases = {
        f"{filler} UNDER the\nMIT-license {filler}": {"mit"},
        "the GNU General\n * Public License (version 3)": {"gpl-3"},
        "version 2 of the GNU General Public License": {"gpl-2"},
        "GNU Lesser General Public License, version 3": {"lgpl"},
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "Licensed under CC BY 4.0.": {"cc-by"},
        "Redistribution and use in source or binary forms, with or without changes, are permitted"
        " provided that the following conditions are met": {"bsd"},
        f"released under the {filler} mit {filler} license": set(),
    }
    rows = collect_sorted(scan_licenses(documents(spark, list(cases))))
    assert [{notice.label for notice in row.notices} for row in rows] == list(
        cases.values()
    )
    assert (rows[0].n_words, rows[0].phrases) == (94, [(45, "mit")])
    assert 0.9 <= rows[6].notices[0].containment < 1


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filters_keep_all_blocks_meeting_containment_threshold(spark, threshold):
    rng = random.Random(12)
    words = [f"w{rank}" for rank in range(30)]
    weights = [1 / rank for rank in range(1, 31)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randrange(90))) for _ in range(50)
    ]
    templates = [
        Template(
            f"t{size}",
            " ".join(rng.choices(words, weights, k=size)),
            "w29" * (size % 2),
        )
        for size in range(1, 22)
    ]
    scanned_df = scan_licenses(
        documents(spark, texts), "text", [], templates, threshold
    )
    for row in collect_sorted(scanned_df):
        expected, doc_words = [], row.text.split()
        for label, notice, excluded_word in templates:
            notice_words = set(notice.split())
            stride = stride_for(len(notice.split()))
            for start in range(0, len(doc_words), stride):
                block = set(doc_words[start : start + 2 * stride])
                if (
                    len(block & notice_words) / len(notice_words) >= threshold
                    and excluded_word not in block
                ):
                    expected.append(
                        (start, label, len(block & notice_words) / len(notice_words))
                    )
        assert sorted(row.notices) == sorted(expected)


def test_rejects_templates_without_words(spark):
    with pytest.raises(ValueError, match="without words"):
        scan_licenses(documents(spark, ["a"]), notices=[Template("none", "...")])
