from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm.html_text import main_text

# All test pages are synthetic.
ONE = ("The river rose overnight. " * 8).strip()
TWO = ("By noon it had fallen again. " * 7).strip()
MENU_HTML = (
    "<ul>" + '<li><a href="/">A long name of a section of the site</a>' * 9 + "</ul>"
)
HTML_FRAGMENTS = [*"<>&'\"= a\n", "<p>", "</div>", "<div>", "<article>", "<a href>"]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", []),
        ("plain &lt;text&gt; &amp;amp; 1 < 2", ["plain <text> &amp; 1 < 2"]),
        ("<p>a\n\t b&nbsp;c<b>d</b><p>e<br>f", ["a b cd", "e", "f"]),
        (
            '<P title="a>b">caf&#233;<!-- <p>no --><SCRIPT>"</p>"</script ></P>',
            ["café"],
        ),
        (f"<nav>{ONE}</nav><footer>{TWO}</footer><form>{ONE}</form>{MENU_HTML}", []),
        (
            f"<title>T</title><div>{ONE}</div><article><h1>A.</h1><p>B.</article>",
            ["A.", "B."],
        ),
        (
            f"<header><h1>Site</h1></header><article><header><h1>Flood</h1><p>By us</header>"
            f'<p>{ONE}<div class="ad-slot">{TWO}</div><aside>{TWO}</aside><p hidden>x<p>End.'
            f'{MENU_HTML}<section id="comments"><article>{TWO}</article></section></article>',
            ["Flood", ONE, "End."],
        ),
        (
            f'<body class="sidebar"><div class="has-sidebar"><h2 id="menu">Menu</h2><p>{ONE}</div>',
            ["Menu", ONE],
        ),
        (
            f"<div><div>Daily News</div>{MENU_HTML}</div><div>Buy now!</div>"
            f"<div><h1>Flood</h1><p>{ONE}<ul><li>Wet.</ul><p>{TWO}<p>End.</div>"
            "<div><p>Imprint<p>All ours since 1999</div>",
            ["Flood", ONE, "Wet.", TWO, "End."],
        ),
        (
            f"<div><div>{ONE}</div><div>Oh.</div><div>{TWO}</div></div><p>Top",
            [ONE, "Oh.", TWO],
        ),
        (
            f"<table><tr><td>{MENU_HTML}<td><p>{ONE}<p>{TWO}<td>Weather<br>Sun</table>",
            [ONE, TWO],
        ),
        (f"<form><main><p>{ONE}</main><p>{TWO}</form>", [ONE]),
        (
            f'<div class="cookieBar">{TWO}</div><div><div class="post-header"><h1>Flood</h1></div>'
            f"<div><p>{ONE}<div><p>Wet,<p>they said.</div><p>End.</div><div>To top</div></div>",
            ["Flood", ONE, "Wet,", "they said.", "End."],
        ),
        (
            f"<main><section><h2>A</h2><p>{ONE}</section><section><h2>B</h2><p>Dry.</section>",
            ["A", ONE, "B", "Dry."],
        ),
    ],
    ids=range(14),
)
def test_extracts_article_and_removes_boilerplate(page, expected):
    assert main_text(page) == "\n".join(expected)


def test_long_block_does_not_suppress_other_paragraphs():
    long, first, second = (" ".join([ONE] * n_repeats) for n_repeats in (24, 3, 2))
    page = f"<div><h1>Flood</h1><p>{long}</div><div><p>{first}<p>{second}</div><div>To top</div>"
    assert main_text(page) == "\n".join(["Flood", long, first, second])


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_nonempty_normalized_lines(fragments):
    lines = main_text("".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


@pytest.mark.parametrize(
    "part", ["<div>a", "<a ", "<!--", "<b>x</i>", "<p a='", "<script>", "&#9"]
)
def test_parses_large_malformed_pages_in_linear_time(part):
    start_time = time.process_time()
    main_text(part * 50_000 + "9" * 5_000)
    assert time.process_time() - start_time < 10
