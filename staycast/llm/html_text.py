"""Extract the main text from web pages using the line-block distribution function.

Based on Chen Xin, "General web content extraction based on the line-block distribution function"
(2010). With the markup stripped, an article is a run of long lines between empty ones. Text lengths
are summed over a sliding window of lines; the article starts where that sum rises sharply and ends
where it drops to zero.

Pages often have no line breaks, so lines are derived from the markup: each block element starts a
new line, and a change of enclosing container is treated like the empty lines of a formatted page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from staycast.llm.support.arrays import find_true_runs
from staycast.llm.support.frames import annotate

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)
      (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")

# HTML tags grouped by their role in a page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset("article body div main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
BOILERPLATE_BLOCK_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_TAGS = BOILERPLATE_BLOCK_TAGS | set(
    "audio button canvas object select svg template video".split()
)
BLOCK_TAGS = frozenset(
    "address blockquote br caption center details dl fieldset figcaption figure hr ol p pre summary"
    " table ul".split()
).union(CONTAINER_TAGS, HEADING_TAGS, SIBLING_CLOSED_TAGS, BOILERPLATE_BLOCK_TAGS)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(ad|advert|advertisement|advertising|alert|banner|breadcrumb|comment|complementary|consent"
    r"|contentinfo|cookie|copyright|dialog|footer|(?<!post-)(?<!entry-)header|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|reply|share"
    r"|sidebar|social|sponsor|sponsored|subscribe|widget)s?(?![a-z])"
)
MAX_LINK_SHARE = 0.8
MIN_ARTICLE_SHARE = 0.25


def extract_main_text(
    pages: DataFrame, html_col: str = "html", window: int = 3, min_chars: int = 160
) -> DataFrame:
    """Add a ``text`` column with the ``main_text`` of each page, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a
    best-effort basis, and run time is linear in page length. Duplicate rows get identical results,
    an existing ``text`` column is overwritten, and an empty input produces an empty output.
    """

    def extract_batch(sources) -> list[list[str]]:
        return [
            [main_text(source, window, min_chars) for source in sources.to_pylist()]
        ]

    return annotate(pages, html_col, extract_batch, "text string")


def main_text(source: str, window: int = 3, min_chars: int = 160) -> str:
    """Return the article's blocks in page order, one per line, with HTML entities decoded.

    Each run of nonzero sums over ``window`` lines is kept if its peak reaches ``min_chars``,
    regardless of the other runs. If none does, the page's peak is used as the threshold. A nested
    block, such as a quotation, does not end the text of its enclosing container.
    """
    lines = _filter_to_landmarks(_TextExtractor().lines_of(source))
    if not lines:
        return ""
    containers = [line.box() for line in lines]
    weights = np.array([line.weight() for line in lines])
    # A heading stays with the content that follows it, even across containers.
    is_boundary = [
        container is not next_container and line.within.block not in HEADING_TAGS
        for line, container, next_container in zip(lines, containers, containers[1:])
    ]
    positions = np.arange(len(lines)) + window * np.cumsum([0, *is_boundary])
    lengths = np.zeros(positions[-1] + 1, int)
    lengths[positions] = weights
    window_sums = np.convolve(lengths, np.ones(window, int))
    threshold = min(window_sums.max(), min_chars)
    is_dense = np.zeros(len(window_sums), bool)
    for start, end in zip(*find_true_runs(window_sums > 0)):
        is_dense[start:end] = window_sums[start:end].max() >= threshold
    keep_mask = _fill_container_gaps(
        is_dense[positions], containers, weights, threshold
    ) & (weights > 0)
    return "\n".join(line.text for line, keep in zip(lines, keep_mask) if keep)


def _fill_container_gaps(
    keep_mask: np.ndarray,
    containers: list[_Container],
    weights: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Extend the mask over each container whose own selected lines reach the weight threshold."""
    indices_by_container = defaultdict(list)
    for index, container in enumerate(containers):
        indices_by_container[container].append(index)
    filled_mask = keep_mask.copy()
    for container, indices in indices_by_container.items():
        if not container.is_page and weights[indices] @ keep_mask[indices] >= threshold:
            filled_mask[indices[0] : indices[-1] + 1] = True
    return filled_mask


@dataclass(eq=False)
class _Container:
    """A container element and its line count."""

    parent: _Container | None = field(default=None, repr=False)
    first_line: int = 0
    is_page: bool = True
    size: int = 2


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    block: str = ""
    box: _Container | None = None
    article: _Container | None = None
    in_main: bool = False
    in_link: bool = False
    furniture: str = ""


class _Line(NamedTuple):
    text: str
    linked: int
    within: _Element

    def box(self) -> _Container:
        """Return the enclosing article, or else the nearest container with more than one line."""
        container = self.within.box
        while container.size < 2:
            container = container.parent
        return self.within.article or container

    def weight(self) -> int:
        """Return the text length, or 0 for a line that is mostly links and not article prose."""
        if not self.linked or (
            self.within.article and self.within.block in ("p", *HEADING_TAGS)
        ):
            return len(self.text)
        is_link_heavy = self.linked > MAX_LINK_SHARE * sum(map(str.isalnum, self.text))
        return 0 if is_link_heavy else len(self.text)


class _TextExtractor:
    """Parser that converts HTML to lines of text, skipping boilerplate."""

    def __init__(self):
        self.stack = [_Element(box=_Container())]
        self.open = Counter()
        self.lines, self.parts, self.linked = [], [], 0

    def lines_of(self, source: str) -> list[_Line]:
        """Parse a page and return its lines of text."""
        position = int(source.startswith("\ufeff"))
        for match in MARKUP_PATTERN.finditer(source):
            self._add(source[position : match.start()])
            position = match.end()
            if tag := (match["tag"] or "").lower():
                if tag in BLOCK_TAGS:
                    self._end_line()
                if match["closing"]:
                    self._close(tag)
                elif tag not in VOID_TAGS:
                    self._enter(tag, match["attributes"])
        self._add(source[position:])
        self._end_line()
        return self.lines

    def _add(self, text: str) -> None:
        if text and not self.stack[-1].furniture:
            # No code point needs this many digits, and int() rejects strings with thousands of them.
            text = html.unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))
            self.parts.append(text)
            if self.stack[-1].in_link:
                self.linked += sum(map(str.isalnum, text))

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append(_Line(text, self.linked, self.stack[-1]))
        self.parts, self.linked = [], 0

    def _enter(self, tag: str, attributes: str) -> None:
        if tag == "svg" and attributes.endswith("/"):
            return
        if tag in BLOCK_TAGS:
            self._close("p")
        if tag == "a" or (tag in SIBLING_CLOSED_TAGS and self.stack[-1].block == tag):
            self._close(tag)
        parent = self.stack[-1]
        is_container = tag in CONTAINER_TAGS and not (
            tag == "section" and parent.in_main
        )
        container = (
            _Container(parent.box, len(self.lines), tag == "body")
            if is_container
            else parent.box
        )
        in_content = parent.article or parent.in_main
        is_title = tag in HEADING_TAGS and parent.furniture == "header" and in_content
        inherited_boilerplate = "" if is_title or tag == "main" else parent.furniture
        element = _Element(
            tag=tag,
            block=tag if tag in BLOCK_TAGS else parent.block,
            box=container,
            article=parent.article
            or (container if tag == "article" and not inherited_boilerplate else None),
            in_main=parent.in_main or tag == "main",
            in_link=parent.in_link or (tag == "a" and "href" in attributes.lower()),
            furniture=inherited_boilerplate or _classify_boilerplate(tag, attributes),
        )
        self.stack.append(element)
        self.open[tag] += 1

    def _close(self, tag: str) -> None:
        while self.open[tag]:
            closed = self.stack.pop()
            self.open[closed.tag] -= 1
            if closed.box is not self.stack[-1].box:
                closed.box.size = len(self.lines) - closed.box.first_line
            if closed.tag == tag:
                return


def _classify_boilerplate(tag: str, attributes: str) -> str:
    """Return the element's boilerplate category, or an empty string if it is not boilerplate."""
    if tag in BOILERPLATE_TAGS:
        return tag
    if tag in ("html", "body", "main"):
        return ""
    for name, value in ATTRIBUTE_PATTERN.findall(
        CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
    ):
        if name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            return "hidden"
        # Ignore heading ids: they are link anchors derived from the heading text.
        describes_role = name in ("class", "role") or (
            name == "id" and tag not in HEADING_TAGS
        )
        if describes_role and (match := BOILERPLATE_NAME_PATTERN.search(value)):
            return match[1]
    return ""


def _filter_to_landmarks(lines: list[_Line]) -> list[_Line]:
    """Filter to lines in ``<main>``, if any, then to ``<article>`` elements unless they are teasers."""
    lines = [line for line in lines if line.within.in_main] or lines
    article_weights = Counter()
    for line in lines:
        article_weights[line.within.article] += line.weight()
    total_weight = article_weights.total()
    article_weights.pop(None, None)
    max_weight = max(article_weights.values(), default=0)
    if max_weight and (
        len(article_weights) == 1 or max_weight >= MIN_ARTICLE_SHARE * total_weight
    ):
        return [line for line in lines if line.within.article]
    return lines
