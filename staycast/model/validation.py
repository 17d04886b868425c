"""Exact loss, AUC and F1 of a network on packed rows, cheap enough to run after every epoch.

Uses the same method as ``operators.metrics``: aggregate tied logits, range-partition them, and rank
each range in its own task. Because these logits are computed in NumPy, they are shuffled as one
array per block and range instead of one row each, which is many times faster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from staycast.model.blocks import Block, Blocks
from staycast.model.network import Network

SCORES_PER_RANGE = 250_000
MAX_RANGES = 2**15

_COUNTS = pa.list_(pa.int32())
_SLICES = pa.schema(
    {"variant": pa.int32(), "range": pa.int32(), "logits": pa.list_(pa.float64())}
    | {"pos": _COUNTS, "neg": _COUNTS}
)
_TOTALS = pa.schema(
    {"variant": pa.int32(), "range": pa.int32()}
    | dict.fromkeys(
        ("pos", "neg", "wins", "tp", "fp", "pos_loss", "neg_loss"), pa.float64()
    )
)

Scorer = Callable[[Block], Iterable[np.ndarray]]


class Evaluation(NamedTuple):
    """Evaluation metrics. AUC is None for a single class; loss, AUC and F1 are None with no rows.

    ``confusion`` holds the true positives, false positives, false negatives and true negatives.
    """

    loss: float | None = None
    auc: float | None = None
    f1: float | None = None
    confusion: tuple[int, int, int, int] = (0, 0, 0, 0)


def evaluate(rows: Blocks, network: Network, pos_weight: float) -> Evaluation:
    """Compute a network's class-weighted loss, AUC and F1 over all rows."""
    return evaluate_variants(
        rows, lambda block: [network.logits(block.inputs)], 1, pos_weight
    )[0]


def evaluate_variants(
    rows: Blocks, score: Scorer, n_variants: int, pos_weight: float = 1.0
) -> list[Evaluation]:
    """Evaluate all variants in one pass. ``score`` maps a block to one logit array per variant."""
    bounds = _compute_range_bounds(rows, score, n_variants)

    def score_and_slice(block: Block) -> Iterator[pa.RecordBatch]:
        for variant, logits in enumerate(score(block)):
            yield _slice_by_range(variant, logits, block.labels, bounds[variant])

    ranges = rows.to_rows(score_and_slice, _SLICES).groupBy("variant", "range")
    totals = ranges.applyInArrow(_range_totals, from_arrow_schema(_TOTALS)).collect()
    table = np.array(sorted(totals)).reshape(-1, len(_TOTALS))
    return [
        _combine_range_totals(table[table[:, 0] == i, 2:], pos_weight)
        for i in range(n_variants)
    ]


def _compute_range_bounds(rows: Blocks, score: Scorer, n_variants: int) -> np.ndarray:
    """Estimate range bounds per variant from the first block, as any block is representative."""
    n_ranges = min(math.ceil(rows.n_rows / SCORES_PER_RANGE), MAX_RANGES)
    if n_ranges <= 1:
        return np.empty((n_variants, 0))

    def compute_quantiles(block: Block) -> Iterator[pa.RecordBatch]:
        for logits in score(block):
            yield pa.record_batch(
                {"cut": np.quantile(logits, np.arange(1, n_ranges) / n_ranges)}
            )

    bounds = rows.to_rows(
        compute_quantiles, pa.schema({"cut": pa.float64()}), only_block=0
    ).toArrow()
    return bounds["cut"].to_numpy().reshape(n_variants, -1)


def _count_labels_by_logit(
    logits: np.ndarray, pos: np.ndarray, neg: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct logits in ascending order, with their positive and negative counts."""
    distinct, inverse = np.unique(logits, return_inverse=True)
    return distinct, np.bincount(inverse, pos), np.bincount(inverse, neg)


def _slice_by_range(
    variant: int, logits: np.ndarray, labels: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    if not np.isfinite(logits).all():
        raise ValueError("The network has diverged: its logits are not all finite")
    distinct, pos, neg = _count_labels_by_logit(logits, labels, 1 - labels)
    ranges, starts = np.unique(np.searchsorted(bounds, distinct), return_index=True)
    offsets = np.append(starts, len(distinct))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in (distinct, pos, neg)
    ]
    return pa.record_batch(
        [np.full(len(ranges), variant), ranges, *list_arrays], schema=_SLICES
    )


def _range_totals(slices: pa.Table) -> pa.Table:
    merged = (
        slices[name].combine_chunks().flatten().to_numpy() for name in _SLICES.names[2:]
    )
    logits, pos, neg = _count_labels_by_logit(*merged)
    predicted_positive = logits >= 0
    totals = {
        "variant": slices["variant"][0].as_py(),
        "range": slices["range"][0].as_py(),
        "pos": pos.sum(),
        "neg": neg.sum(),
        "wins": pos @ (neg.cumsum() - neg / 2),
        "tp": pos[predicted_positive].sum(),
        "fp": neg[predicted_positive].sum(),
        "pos_loss": pos @ np.logaddexp(0, -logits),
        "neg_loss": neg @ np.logaddexp(0, logits),
    }
    return pa.Table.from_pylist([totals], _TOTALS)


def _combine_range_totals(totals: np.ndarray, pos_weight: float) -> Evaluation:
    """Combine the totals of ascending ranges. Positives also outrank all lower-range negatives."""
    if not len(totals):
        return Evaluation()
    n_pos, n_neg, u_statistic, tp, fp, pos_loss, neg_loss = totals.sum(axis=0).tolist()
    pos, neg = totals[:, 0], totals[:, 1]
    u_statistic += float(pos @ (neg.cumsum() - neg))
    return Evaluation(
        loss=(pos_weight * pos_loss + neg_loss) / (n_pos + n_neg),
        auc=u_statistic / (n_pos * n_neg) if n_pos and n_neg else None,
        f1=2 * tp / (tp + fp + n_pos) if tp else 0.0,
        confusion=(int(tp), int(fp), int(n_pos - tp), int(n_neg - fp)),
    )
