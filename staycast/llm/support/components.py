"""Connected components for graphs of any size, computed by contracting bounded-size partitions.

Based on Lattanzi et al., "Filtering: a method for solving graph problems in MapReduce" (2011).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.support.arrays import mix64
from staycast.llm.support.frames import materialize, materialize_and_aggregate
from staycast.operators.joins import salted_join
from staycast.sources.folders import Folder

LINKS_PER_PART = 250_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the edges. ``roots`` maps each element to its set's smallest member."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges: DataFrame, work_dir: Folder) -> DataFrame:
    """Return each ``node`` and its component's ``root``, given edges as longs ``a`` and ``b``.

    Edges are partitioned by a hash of both endpoints, so even a node with a third of all edges
    causes no skew. Each partition is contracted to stars. A node with several centers picks one
    and connects the others to it, leaving a smaller graph of centers for the next iteration.
    """
    levels = []
    edges, n_edges = materialize_and_aggregate(edges.distinct(), F.count("*"), work_dir)
    while n_edges or not levels:
        stars = materialize(
            _contract(edges, math.ceil(n_edges / LINKS_PER_PART) or 1, len(levels)),
            work_dir,
        )
        levels.append(stars.filter("centre = root").select("node", "root"))
        if n_edges <= LINKS_PER_PART:
            break
        remaining_edges = stars.filter("centre <> root").selectExpr(
            "centre AS a", "root AS b"
        )
        edges, n_edges = materialize_and_aggregate(
            remaining_edges.distinct(), F.count("*"), work_dir
        )
    roots = levels.pop()
    for level in reversed(levels):
        parent_roots = roots.selectExpr("node AS root", "root AS top")
        joined = salted_join(level, parent_roots, ["root"], "left")
        roots = materialize(
            joined.selectExpr("node", "coalesce(top, root) AS root"), work_dir
        )
    return roots


def _contract(edges: DataFrame, parts: int, seed: int) -> DataFrame:
    def contract_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["a"].to_numpy(), partition["b"].to_numpy()]
        )
        # Pick centers in a new random order each iteration so that long paths contract quickly.
        priorities = mix64(mix64(endpoints) + np.uint64(seed))
        _, first_indices, local_ids = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        centers = union_sets(np.arange(len(first_indices)), *local_ids.reshape(2, -1))
        return pa.table(
            {
                "node": endpoints[first_indices],
                "centre": endpoints[first_indices[centers]],
            }
        )

    partitioned = edges.withColumn(
        "part", F.pmod(F.xxhash64("a", "b", F.lit(seed)), F.lit(parts))
    )
    stars = partitioned.groupBy("part").applyInArrow(
        contract_partition, "node long, centre long"
    )
    root = F.min_by("centre", F.xxhash64("centre", F.lit(seed))).over(
        Window.partitionBy("node")
    )
    return stars.repartition("node").distinct().withColumn("root", root)
