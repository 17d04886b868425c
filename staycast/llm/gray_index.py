"""Hamming-distance search over 64-bit fingerprints using a Gray-order hierarchical index.

Based on Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce" (2015). In Gray order, neighbours share most of their leading bits. A tree over that
order stores each bit in the highest node whose fingerprints all share it, so a search counts each
differing bit once and prunes a subtree as soon as the distance exceeds the threshold.

To colocate neighbours in one task, the bits are split into blocks. Similar fingerprints match on
some combination of blocks, and each combination has its own sorted table (Manku et al., 2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.columns import collection_literal
from staycast.llm.support.arrays import to_list_array, run_start_mask
from staycast.llm.support.components import union_sets
from staycast.llm.support.frames import first_serial, materialize
from staycast.session import get_parallelism
from staycast.sources.folders import Folder

FANOUT = 4
PAGE_SIZE = 2**14
USUAL_BUCKET_SIZE = 256
MAX_KEY_BLOCKS = 4
FRONTIER_SIZE = 2**17
# Each rank bit is the prefix XOR of the fingerprint bits. Flipping the sign bit gives unsigned order.
GRAY_RANK = (
    "aggregate(array(1, 2, 4, 8, 16, 32), print, (x, n) -> x ^ shiftrightunsigned(x, n))"
    " ^ shiftleft(1L, 63)"
)


def link_fingerprints(
    prints: DataFrame, size: int, max_distance: int, temp_dir: Folder
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``prints`` has about ``size`` distinct longs in the ``print`` column. The sorted tables are split
    into pages of bounded size, and each page is searched against itself. When a bucket spans pages,
    each pair of its pages is also compared, unless their shared bits rule out a match.
    """
    masks = collection_literal(build_key_masks(size, max_distance), "array<long>")
    entries_df = prints.select(
        "print", F.explode(masks).alias("mask"), F.expr(f"{GRAY_RANK} AS rank")
    )
    sort_cols = ["mask", "bucket", "rank"]
    entries_df = entries_df.withColumn(
        "bucket", F.expr("print & mask")
    ).repartitionByRange(*sort_cols)
    schema = (
        "page long, mask long, bucket long, shared long, bits long, prints array<long>"
    )
    pages_df = materialize(
        entries_df.sortWithinPartitions(*sort_cols).mapInArrow(
            _split_into_pages, schema
        ),
        temp_dir,
    )

    headers_df = pages_df.drop("prints").filter("bucket IS NOT NULL")
    lower_bound_sql = "bit_count((one.bits ^ other.bits) & one.shared & other.shared)"
    pairs_df = headers_df.alias("one").join(
        headers_df.alias("other"), ["mask", "bucket"]
    )
    pairs_df = pairs_df.filter(
        f"one.page < other.page AND {lower_bound_sql} <= {max_distance}"
    )
    pairs_df = pairs_df.selectExpr("one.page AS page", "other.page AS visitor")
    query_pages_df = pages_df.selectExpr("page AS visitor", "prints AS queries").hint(
        "merge"
    )
    cross_page_df = pairs_df.join(pages_df.hint("merge"), "page").join(
        query_pages_df, "visitor"
    )
    searches_df = pages_df.unionByName(cross_page_df, allowMissingColumns=True)
    searches_df = searches_df.repartition(
        get_parallelism(prints.sparkSession), "page", "visitor"
    )

    def search_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask, page, queries in zip(
                batch["mask"], batch["prints"], batch["queries"]
            ):
                query_prints = queries.values.to_numpy() if queries.is_valid else None
                a, b = GrayTree(page.values.to_numpy()).link(
                    query_prints, mask.as_py(), max_distance
                )
                yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return searches_df.select("mask", "prints", "queries").mapInArrow(
        search_pages, "a long, b long"
    )


def build_key_masks(size: int, max_distance: int) -> list[int]:
    """Build bit masks such that any pair within ``max_distance`` bits is equal under at least one.

    Larger corpora use more and longer keys, which affects performance but not the result.
    """
    for n_key_blocks in range(1, MAX_KEY_BLOCKS + 1):
        n_blocks = max_distance + n_key_blocks
        if size <= USUAL_BUCKET_SIZE * 2 ** (64 * n_key_blocks / n_blocks):
            break
    bounds = [1 << (64 * block // n_blocks) for block in range(n_blocks + 1)]
    block_masks = [high - low for low, high in zip(bounds, bounds[1:])]
    key_masks = [sum(subset) for subset in combinations(block_masks, n_key_blocks)]
    return np.array(key_masks, np.uint64).view(np.int64).tolist()


class GrayTree:
    """Search tree for one page. ``levels`` stores each node's own mask and bits, from leaves to root."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.levels = []
        shared_mask = np.full_like(prints, -1)
        bits = prints
        while len(bits) > 1:
            diff_bits = _reduce_by_parent(np.bitwise_or, bits) ^ _reduce_by_parent(
                np.bitwise_and, bits
            )
            parent_mask = _reduce_by_parent(np.bitwise_and, shared_mask) & ~diff_bits
            self.levels.append(
                (shared_mask & ~np.repeat(parent_mask, FANOUT)[: len(bits)], bits)
            )
            shared_mask, bits = parent_mask, bits[::FANOUT]
        self.levels.append((shared_mask, bits))

    def link(
        self, query_prints: np.ndarray | None, key: int, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a spanning forest of the matches for ``query_prints``, or within the page if None.

        Matches must agree on the ``key`` bits. Subtrees already connected to the query are pruned,
        which avoids quadratic time and memory on dense clusters.
        """
        size = len(self.prints)
        prints = (
            self.prints
            if query_prints is None
            else np.concatenate([self.prints, query_prints])
        )
        roots = np.arange(len(prints))
        query = np.arange(0 if query_prints is None else size, len(prints))
        components = self._sets(roots[:size])
        stack = [
            (len(self.levels) - 1, query, np.zeros_like(query), np.zeros_like(query))
        ]
        while stack:
            level, query, node, distance = stack.pop()
            node_masks, bits = self.levels[level]
            diff_bits = (prints[query] ^ bits[node]) & node_masks[node]
            distance = distance + np.bitwise_count(diff_bits.view(np.uint64))
            is_candidate = (distance <= max_distance) & (diff_bits & key == 0)
            is_candidate &= components[level][node] != roots[query]
            query = query[is_candidate]
            node = node[is_candidate]
            distance = distance[is_candidate]
            if level:
                child = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                valid_idx = np.flatnonzero(child < len(components[level - 1]))
                for start in range(0, len(valid_idx), FRONTIER_SIZE):
                    chunk = valid_idx[start : start + FRONTIER_SIZE]
                    parent = chunk // FANOUT
                    stack.append(
                        (level - 1, query[parent], child[chunk], distance[parent])
                    )
            elif len(query):
                roots = union_sets(roots, query, node)
                components = self._sets(roots[:size])
        is_non_root = roots != np.arange(len(prints))
        return prints[is_non_root], prints[roots[is_non_root]]

    def _sets(self, roots: np.ndarray) -> list[np.ndarray]:
        """Return each node's component id, or -1 if its fingerprints span multiple components."""
        components = [roots]
        for _ in self.levels[1:]:
            min_root = _reduce_by_parent(np.minimum, components[-1])
            components.append(
                np.where(
                    min_root == _reduce_by_parent(np.maximum, components[-1]),
                    min_root,
                    -1,
                )
            )
        return components


def _reduce_by_parent(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    return ufunc.reduceat(values, np.arange(0, len(values), FANOUT))


def _split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted entries into pages. A bucket that may cross a chunk boundary gets its own page."""
    page_ids = count(first_serial())
    for batch in batches:
        for start in range(0, len(batch), PAGE_SIZE):
            chunk = batch.slice(start, PAGE_SIZE)
            prints, mask, bucket = (
                chunk[name].to_numpy() for name in ("print", "mask", "bucket")
            )
            run_ids = np.cumsum(run_start_mask(mask, bucket))
            boundary_run_ids = np.where(
                (run_ids == 1) | (run_ids == run_ids[-1]), run_ids, 0
            )
            page_starts = np.flatnonzero(run_start_mask(mask, boundary_run_ids))
            common_set_bits = np.bitwise_and.reduceat(prints, page_starts)
            yield pa.record_batch(
                {
                    "page": [next(page_ids) for _ in page_starts],
                    "mask": mask[page_starts],
                    "bucket": pa.array(
                        bucket[page_starts], mask=boundary_run_ids[page_starts] == 0
                    ),
                    "shared": ~(
                        common_set_bits ^ np.bitwise_or.reduceat(prints, page_starts)
                    ),
                    "bits": common_set_bits,
                    "prints": to_list_array(
                        np.diff(page_starts, append=len(prints)), prints
                    ),
                }
            )
