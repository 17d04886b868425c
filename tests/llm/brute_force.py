"""Naive reference implementations of the operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

import xxhash


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = tokens(text)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(
    hashes: Sequence[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = ((a, b) for a in range(len(hashes)) for b in range(a))
    return [
        (a, b)
        for a, b in pairs
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    ]


def find_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [doc[i : i + length] for i in range(len(doc) - length + 1)] for doc in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans = [[] for _ in texts]
    for doc_windows, doc_spans in zip(windows, spans):
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            span_start = (
                doc_spans.pop()[0] if doc_spans and start <= doc_spans[-1][1] else start
            )
            doc_spans.append((span_start, start + length))
    return spans


def without_spans(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    remaining = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del remaining[start:stop]
    return bytes(remaining)


def closest_passage(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), -1)
    for end, symbol in enumerate(text):
        prev_column, column = column, [0]
        for i, expected in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (expected != symbol),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best
