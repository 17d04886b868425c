"""Distributed suffix sorting of byte strings with the DC3 (difference cover modulo 3) algorithm.

Based on Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction" (2006), and
Kulla and Sanders, "Scalable parallel suffix array construction" (2007):

1. Sort the triples at the sample positions (not divisible by 3) and assign lexicographic names.
2. Recursively rank the suffixes of the reduced string of names, which is two thirds as long.
3. Merge all suffixes. Any two can now be compared using at most two symbols and one sample rank.

Each recursion level triples the number of bytes a name represents. Once a few names cover the
required prefix length, suffixes are sorted directly by those names. Every sort is a sample sort:
splitters define range partitions of bounded size, Spark shuffles the records to their ranges, and
the results are sent back to their source strings. Ties are broken by position, which spreads
heavily duplicated records over many ranges to avoid skew.

A DataFrame of strings has the block id in ``target``, the symbols in ``cell``, and in ``wanted`` a
mask of the suffixes whose ranks the parent level needs. Records are stored as the columns of a
matrix whose rows are indexed by the constants below.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.llm.support.arrays import (
    factorize_rows,
    concat_ranges,
    run_start_mask,
    mix64,
    sliding_extreme,
    radix_argsort,
)
from staycast.llm.support.cells import (
    ShuffleBatch,
    pack,
    unpack_cells,
    exchange_cells,
    emit_cells,
    unpack,
)
from staycast.llm.support.frames import share, materialize
from staycast.sources.folders import Folder

BLOCK, INDEX, FIRST, SECOND, NEAR_RANK, FAR_RANK, PREFIX = range(7)
# Sort keys for comparing two suffixes, indexed by their positions modulo 3. NEAR_RANK and FAR_RANK
# are the ranks of the first two sample positions at or after the start of the suffix.
MERGE_KEYS = {
    (0, 1): ([FIRST, NEAR_RANK], [FIRST, FAR_RANK]),
    (1, 2): ([NEAR_RANK], [NEAR_RANK]),
    (2, 0): ([FIRST, SECOND, FAR_RANK], [FIRST, SECOND, FAR_RANK]),
}
STRINGS = "target long, cell binary, wanted binary"
DIRECT_DEPTH = 8
RECORDS_PER_RANGE = 600_000
SAMPLES_PER_RANGE = 32
MAX_RANGES = 2**17

# Selects the positions to build records for: either all of them or a random sample.
PositionSelector = Callable[[np.ndarray], np.ndarray]


def find_repeated_prefixes(
    blocks: DataFrame, size: int, length: int, work_dir: Folder
) -> DataFrame:
    """Return cells listing, per block, the positions whose next ``length`` bytes occur elsewhere.

    Each block's cell holds concatenated texts and their lengths; ``size`` is the total byte count
    across blocks. Adjacent suffixes in sort order are compared by a 64-bit prefix hash, so the
    false positive probability is 2^-64 per position, regardless of corpus size.
    """

    def name_byte_triples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, cell in zip(batch["target"].to_pylist(), batch["cell"]):
                data, lengths = unpack(cell.as_py())
                wanted = np.zeros(len(data), bool)
                wanted[window_starts(lengths, length)] = True
                names = _encode_byte_triples(data, _sample_positions(len(data)))
                yield from _build_reduced_string(block, names, wanted).to_batches()

    ranked = _with_ranks(
        blocks, blocks.mapInArrow(name_byte_triples, STRINGS), size, length, work_dir
    )

    def build_records(
        select_positions: PositionSelector, block: int, cell: bytes, ranks: bytes
    ) -> np.ndarray:
        data, lengths = unpack(cell)
        starts = select_positions(window_starts(lengths, length))
        suffixes = _build_suffix_records(block, starts, data, *unpack(ranks))
        # A three-byte first symbol preserves the order and avoids most ties when assigning ranges.
        suffixes[FIRST], suffixes[SECOND] = _encode_byte_triples(
            data, starts
        ), np.zeros_like(starts)
        return np.stack(
            [*suffixes, _prefix_hashes(data, length)[starts].view(np.int64)]
        )

    def find_adjacent_duplicates(
        range_id: int, records: np.ndarray, splitters: np.ndarray
    ):
        # A run of equal prefixes can cross a range boundary, but then a splitter shares the prefix.
        # Including two splitters from each side ensures that at least one is a different suffix.
        boundaries = splitters[:, max(0, range_id - 2) : range_id + 2]
        is_boundary = np.zeros(records.shape[1], bool)
        for block, index in boundaries[:FIRST].T:
            is_boundary |= (records[BLOCK] == block) & (records[INDEX] == index)
        records = np.hstack([records.compress(~is_boundary, axis=1), boundaries])
        order = merge_order(records)
        matches_previous = ~run_start_mask(records[PREFIX, order])
        repeated = np.sort(order[matches_previous | np.roll(matches_previous, -1)])
        yield ShuffleBatch(
            range_id, records[BLOCK, repeated], [records[INDEX, repeated]]
        )

    return _sample_sort(
        ranked, size, build_records, merge_order, find_adjacent_duplicates
    )


def window_starts(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return the offsets in concatenated texts where a ``width``-byte window fits in one text."""
    return concat_ranges(
        np.cumsum(lengths) - lengths, np.maximum(lengths - width + 1, 0)
    )


def pack_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Pack the next ``width`` bytes (at most eight) at each position into an integer."""
    padded = np.append(data.astype(np.uint8), np.zeros(8, np.uint8))
    words = np.ndarray(len(data), "<u8", padded, strides=1)
    return words if width >= 8 else words & np.uint64(256**width - 1)


def compute_merge_positions(records: np.ndarray, *ties: int) -> np.ndarray:
    """Compute each suffix record's sorted position by counting predecessors per residue class."""
    residues = _mod3(records[INDEX])
    positions = np.zeros(len(residues), np.int64)
    classes = [np.flatnonzero(residues == residue) for residue in range(3)]
    for (left_residue, right_residue), (left_key, right_key) in MERGE_KEYS.items():
        left, right = classes[left_residue], classes[right_residue]
        key_rows = zip([*left_key, *ties], [*right_key, *ties])
        order = radix_argsort(
            *(np.append(records[a][left], records[b][right]) for a, b in key_rows)
        )
        is_left = order < len(left)
        num_preceding = np.maximum(
            is_left * np.arange(len(order)), np.cumsum(is_left) - is_left
        )
        positions[np.append(left, right)[order]] += num_preceding
    return positions


def merge_order(records: np.ndarray, *ties: int) -> np.ndarray:
    """Return the indices that sort the suffix records."""
    return radix_argsort(compute_merge_positions(records, *ties))


def _with_ranks(
    strings: DataFrame, reduced: DataFrame, size: int, depth: int, work_dir: Folder
) -> DataFrame:
    """Add ``ranks`` for the sample positions by ranking the suffixes of the ``reduced`` strings."""

    def add_ranks(string: pa.Table, cells: pa.Table) -> pa.Table:
        return string.append_column(
            "ranks", [[pack(_reorder_by_index(*unpack_cells(cells)[1:]))]]
        )

    with Folder.temporary(strings.sparkSession, "suffixes") as level_dir:
        size, depth = math.ceil(size * 2 / 3), math.ceil(depth / 3)
        ranks = _rank_suffixes(materialize(reduced, level_dir), size, depth, level_dir)
        cogrouped = strings.groupBy("target").cogroup(ranks.groupBy("target"))
        schema = strings.selectExpr("*", "cell AS ranks").schema
        return materialize(cogrouped.applyInArrow(add_ranks, schema), work_dir)


def _rank_suffixes(
    strings: DataFrame, size: int, depth: int, work_dir: Folder
) -> DataFrame:
    """Return cells ranking the ``wanted`` suffixes by at least their first ``depth`` symbols."""
    if depth <= DIRECT_DEPTH:
        return _rank_tuples(strings, size, depth, of_sample=False)
    spacing = _range_spacing(size)

    def reduce_string(string: pa.Table, cells: pa.Table) -> pa.Table:
        block, wanted = (column[0].as_py() for column in string.columns)
        return _build_reduced_string(
            block, _reorder_by_index(*unpack_cells(cells)[1:]), unpack(wanted)[0] > 0
        )

    def build_records(
        select_positions: PositionSelector,
        block: int,
        cell: bytes,
        wanted: bytes,
        ranks: bytes,
    ) -> np.ndarray:
        index = select_positions(np.flatnonzero(unpack(wanted)[0] > 0))
        return np.stack(
            _build_suffix_records(block, index, *unpack(cell), *unpack(ranks))
        )

    def assign_ranks(
        range_id: int, records: np.ndarray, _: np.ndarray
    ) -> Iterator[ShuffleBatch]:
        ranks = range_id * spacing + 1 + compute_merge_positions(records)
        yield ShuffleBatch(range_id, records[BLOCK], [records[INDEX], ranks])

    names = _rank_tuples(strings, math.ceil(size * 2 / 3), 3, of_sample=True).groupBy(
        "target"
    )
    cogrouped = strings.select("target", "wanted").groupBy("target").cogroup(names)
    ranked = _with_ranks(
        strings, cogrouped.applyInArrow(reduce_string, STRINGS), size, depth, work_dir
    )
    return _sample_sort(ranked, size, build_records, merge_order, assign_ranks)


def _build_reduced_string(
    block: int, names: np.ndarray, wanted: np.ndarray
) -> pa.Table:
    """Build the reduced string from the lexicographic names of the sample positions.

    Each ``wanted`` suffix needs the ranks of the sample positions among its first three positions.
    """
    needs_rank = sliding_extreme(np.maximum, np.pad(wanted, (2, 5)), 3)[
        _sample_positions(len(wanted))
    ]
    return pa.table(
        {"target": [block], "cell": [pack(names)], "wanted": [pack(needs_rank)]}
    )


def _encode_byte_triples(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Encode byte triples as order-preserving integers.

    The alphabet is small enough to use these directly as lexicographic names, without sorting.
    """
    padded = np.pad(data.astype(np.int32) + 1, (0, 5))
    return ((padded[:-2] * 257 + padded[1:-1]) * 257 + padded[2:] + 1)[starts]


def _rank_tuples(
    strings: DataFrame, size: int, width: int, of_sample: bool
) -> DataFrame:
    """Return cells of lexicographic names for ``width``-tuples at sample or ``wanted`` positions.

    Equal tuples share a name. Tuples equal to a splitter can span ranges, so they use its name.
    """
    spacing = _range_spacing(size)

    def build_records(
        select_positions: PositionSelector, block: int, cell: bytes, wanted: bytes
    ) -> np.ndarray:
        (symbols,) = unpack(cell)
        sample = _sample_positions(len(symbols))
        padded = np.pad(symbols, (0, width + 2))
        index = select_positions(
            np.arange(len(sample)) if of_sample else np.flatnonzero(unpack(wanted)[0])
        )
        starts = sample[index] if of_sample else index
        columns = (padded[offset:][starts] for offset in range(width))
        return np.stack([np.full(len(index), block), index, *columns])

    def argsort_tuples(records: np.ndarray, *ties: int) -> np.ndarray:
        return radix_argsort(*records[FIRST:], *records[list(ties)])

    def assign_names(
        range_id: int, records: np.ndarray, splitters: np.ndarray
    ) -> Iterator[ShuffleBatch]:
        names = range_id * spacing + 1 + factorize_rows(*records[FIRST:])[0]
        for boundary in splitters[FIRST:, max(0, range_id - 1) : range_id + 1].T[
            :, :, None
        ]:
            last_match = np.flatnonzero((splitters[FIRST:] == boundary).all(0))[-1]
            names[(records[FIRST:] == boundary).all(0)] = (last_match + 1) * spacing
        yield ShuffleBatch(range_id, records[BLOCK], [records[INDEX], names])

    return _sample_sort(strings, size, build_records, argsort_tuples, assign_names)


def _sample_sort(
    strings: DataFrame,
    size: int,
    build_records: Callable[..., np.ndarray],
    argsort_records: Callable[..., np.ndarray],
    process_range: Callable[[int, np.ndarray, np.ndarray], Iterator[ShuffleBatch]],
) -> DataFrame:
    """Range-partition about ``size`` records using sampled splitters.

    Each range is passed to ``process_range(range_id, records, splitters)``.
    """
    num_ranges = _range_count(size)

    def sample_records(block: int, *cells: bytes) -> Iterator[ShuffleBatch]:
        def subsample(positions: np.ndarray) -> np.ndarray:
            rng = np.random.default_rng(block)
            sample_size = rng.binomial(
                len(positions), min(1, num_ranges * SAMPLES_PER_RANGE / size)
            )
            return rng.choice(positions, sample_size, replace=False)

        yield ShuffleBatch(block, 0, build_records(subsample, block, *cells)[INDEX:])

    splitters = np.zeros((PREFIX + DIRECT_DEPTH, 0), np.int64)
    if num_ranges > 1 and len(
        sampled_cells := emit_cells(strings, sample_records).toArrow()
    ):
        sample = np.stack(unpack_cells(sampled_cells))
        splitters = sample[
            :, argsort_records(sample, INDEX)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
        ]
    broadcast_splitters = share(strings.sparkSession, splitters)

    def partition_records(block: int, *cells: bytes) -> Iterator[ShuffleBatch]:
        records = build_records(lambda positions: positions, block, *cells)
        boundaries = broadcast_splitters.value[: len(records)]
        range_ids = np.searchsorted(boundaries[FIRST], records[FIRST])
        tied = np.flatnonzero(
            np.append(boundaries[FIRST], -1)[range_ids] == records[FIRST]
        )
        order = argsort_records(
            np.hstack([records.take(tied, axis=1), boundaries]), INDEX
        )
        range_ids[tied] = _reorder_by_index(order, np.cumsum(order >= len(tied)))[
            : len(tied)
        ]
        yield ShuffleBatch(block, range_ids, records[INDEX:])

    def sort_range(range_id: int, *columns: np.ndarray) -> Iterator[ShuffleBatch]:
        return process_range(
            range_id, np.stack(columns), broadcast_splitters.value[: len(columns)]
        )

    return exchange_cells(
        emit_cells(strings, partition_records, num_ranges), sort_range, num_ranges
    )


def _sample_positions(length: int) -> np.ndarray:
    """Return positions 1, 4, 7, ... then 2, 5, 8, ...; both halves extend past the string's end."""
    group_starts = 3 * np.arange(length // 3 + 1)
    return np.append(group_starts + 1, group_starts + 2)


def _build_suffix_records(
    block: int, index: np.ndarray, symbols: np.ndarray, sample_ranks: np.ndarray
) -> list[np.ndarray]:
    ranks = np.zeros(len(symbols) + 5, np.int64)
    ranks[_sample_positions(len(symbols))[: len(sample_ranks)]] = sample_ranks
    residues = _mod3(index)
    near_rank = ranks[index + (residues == 0)]
    far_rank = ranks[1:][index + (residues != 1)]
    second_symbol = np.append(symbols[1:], 0)[index] * (residues != 1)
    return [
        np.full(len(index), block),
        index,
        symbols[index],
        second_symbol,
        near_rank,
        far_rank,
    ]


def _prefix_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every full window of ``length`` bytes using prefix doubling."""
    hashes = mix64(pack_byte_windows(data, length))
    hashed_bytes = 8
    while hashed_bytes < length:
        step = min(hashed_bytes, length - hashed_bytes)
        hashes = mix64(hashes[:-step] * np.uint64(3) + hashes[step:])
        hashed_bytes = hashed_bytes + step
    return hashes


def _range_count(size: int) -> int:
    return min(math.ceil(size / RECORDS_PER_RANGE), MAX_RANGES)


def _range_spacing(size: int) -> int:
    """Return the number of rank values reserved for each range.

    Names and ranks must be ordered but may have gaps, so no range needs the others' sizes. With 32
    samples per range, the probability of one reaching eight times its expected size is below 10^-60.
    """
    return 1 << max(16, (size // _range_count(size)).bit_length() + 3)


def _mod3(index: np.ndarray) -> np.ndarray:
    """Compute ``index % 3`` by division, since NumPy uses SIMD for division but not for modulo."""
    return (index - index // 3 * 3).astype(np.int8)


def _reorder_by_index(index: np.ndarray, values: np.ndarray) -> np.ndarray:
    reordered = np.zeros(index.max(initial=-1) + 1, np.int64)
    reordered[index] = values
    return reordered
