"""NumPy helpers for the bounded, in-memory data of a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of 64-bit values that stay in a CPU core's cache across multiple passes.
CACHED_VALUES = 2**14
REUSED_BYTES = 31 * 2**20


def reuse_freed_memory() -> None:
    """Make the allocator reuse freed memory, avoiding page faults on large temporary arrays.

    glibc retains freed memory up to twice the size of the largest freed block of at most 32 MiB.
    The block allocated here is never accessed, so it costs nothing, even with other allocators.
    """
    np.empty(REUSED_BYTES, np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run ID, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def expand_runs(
    offsets: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the selected runs, returning each element's index into ``run_ids`` and own index."""
    lengths = offsets[run_ids + 1] - offsets[run_ids]
    return lengths_to_run_ids(lengths), concat_ranges(offsets[run_ids], lengths)


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of runs totaling at most ``limit`` elements. A longer run gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_first = np.ones(len(columns[0]), bool)
    np.not_equal(columns[0][1:], columns[0][:-1], out=is_first[1:])
    for column in columns[1:]:
        is_first[1:] |= column[1:] != column[:-1]
    return is_first


def is_ascending(values: np.ndarray) -> bool:
    """Return whether the values are non-decreasing."""
    return bool((values[1:] >= values[:-1]).all())


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each maximal run of true values."""
    changes = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return changes[::2], changes[1::2]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is much faster than ``np.unique``'s hashing."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def find(keys: np.ndarray | pa.Array, queries: np.ndarray | pa.Array) -> np.ndarray:
    """Return the index in ``keys`` of each query value, or -1 if it is missing."""
    return (
        pc.index_in(queries, pa.array(keys)).fill_null(-1).to_numpy().astype(np.int64)
    )


def radix_argsort(*keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by integer keys, most significant key first.

    Each key's range must be under 2^63. This radix sort packs each digit and the row index into
    one 64-bit integer, because NumPy's SIMD sort is several times faster than its argsort.
    """
    row_ids = np.arange(len(keys[0]))
    if not len(row_ids):
        return row_ids
    row_bits = len(row_ids).bit_length()
    digits, used_bits = [], 63
    for key in reversed(keys):
        remaining = key.astype(np.int64) - key.min()
        width = int(remaining.max()).bit_length()
        while width:
            if used_bits == 63:
                digits.append(np.zeros_like(row_ids))
                used_bits = row_bits
            n_bits = min(width, 63 - used_bits)
            digits[-1] |= (remaining & ((1 << n_bits) - 1)) << used_bits
            remaining >>= n_bits
            width = width - n_bits
            used_bits = used_bits + n_bits
    order = row_ids
    for digit in digits:
        packed = digit if order is row_ids else digit.take(order)
        packed |= row_ids
        packed.sort()
        packed &= (1 << row_bits) - 1
        order = packed if order is row_ids else order.take(packed)
    return order


def factorize_rows(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal rows in sorted order; return each row's group ID and each group's first row."""
    order = radix_argsort(*keys)
    is_first = run_start_mask(*(key[order] for key in keys))
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_first) - 1
    return group_ids, order[is_first]


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of the hashes and a mask of where each group starts in that order.

    The low bits of each hash are replaced with the row index, so one integer sort is enough. Full
    hashes are compared only for adjacent rows with the same prefix, and the rare prefix
    collisions are sorted again.
    """
    row_mask = (1 << len(hashes).bit_length()) - 1
    packed = hashes & ~row_mask
    packed |= np.arange(len(hashes), dtype=np.min_scalar_type(-row_mask))
    packed.sort()
    order = np.empty_like(packed)
    is_first = np.ones(len(hashes), bool)
    changed_bits = np.bitwise_xor(packed[1:], packed[:-1], out=order[1:])
    np.greater(changed_bits.view(np.uint64), row_mask, out=is_first[1:])
    np.bitwise_and(packed, row_mask, out=order)
    ties = np.flatnonzero(~is_first)
    collisions = ties[
        hashes.take(order.take(ties)) != hashes.take(order.take(ties - 1))
    ]
    for prefix in distinct(packed[collisions] & ~row_mask):
        run = slice(
            packed.searchsorted(prefix), packed.searchsorted(prefix | row_mask, "right")
        )
        order[run] = order[run][np.argsort(hashes[order[run]], kind="stable")]
        is_first[run] = run_start_mask(hashes[order[run]])
    return order, is_first


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order and the indices that stably sort them."""
    order = argsort_hashes(hashes)
    return hashes.take(order), order


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return stable sort indices, like ``radix_argsort``, for a single column of hashes."""
    return group_hashes(hashes)[0]


def find_hashes(sorted_hashes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Like ``find``, for sorted 63-bit hashes. A prefix table avoids most binary searches."""
    prefix_bits = len(sorted_hashes).bit_length() + 2
    bucket_offsets = lengths_to_offsets(
        np.bincount(sorted_hashes >> (63 - prefix_bits), minlength=1 << prefix_bits)
    )
    index = bucket_offsets.astype(np.min_scalar_type(-len(sorted_hashes) - 1)).take(
        queries >> (63 - prefix_bits)
    )
    padded = np.append(sorted_hashes, np.iinfo(np.int64).min)
    candidates = padded.take(index)
    unresolved = np.flatnonzero(candidates < queries)
    index[unresolved] = sorted_hashes.searchsorted(queries[unresolved])
    candidates[unresolved] = padded[index[unresolved]]
    return np.where(candidates == queries, index, -1)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    return runs_from_mask(run_start_mask(values))


def runs_from_mask(is_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    bounds = np.flatnonzero(np.append(is_first, True))
    return bounds[:-1], np.diff(bounds)


def run_sums(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each run of integers. For short runs this is faster than ``np.add.reduceat``."""
    prefix_sums = np.zeros(len(counts) + 1, np.int64)
    prefix_sums[1:] = counts
    np.cumsum(prefix_sums, out=prefix_sums)
    start_sums = prefix_sums.take(starts)
    total = prefix_sums[-1]
    sums = np.empty(len(starts), np.int64)
    np.subtract(start_sums[1:], start_sums[:-1], out=sums[:-1])
    sums[-1:] = total - start_sums[-1:]
    return sums


def sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute a sliding-window minimum or maximum by repeatedly doubling the window."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = ufunc(values[:-step], values[step:])
        span = span + step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    mixed = values.astype(np.uint64, order="C")
    flat = mixed.reshape(-1)
    for start in range(0, len(flat), CACHED_VALUES):
        block = flat[start : start + CACHED_VALUES]
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            block ^= block >> shift
            block *= factor
        block ^= block >> 31
    return flat.reshape(mixed.shape)


def to_signed_key(hashes: np.ndarray) -> np.ndarray:
    """Convert unsigned 64-bit hashes to non-negative signed integers by dropping the low bit."""
    return (hashes >> 1).view(np.int64)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per run of values."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
