"""Batched shuffles of integer records.

With one record per word or byte of a corpus, Spark's per-row overhead would exceed the payload.
All records from one ``source`` to one ``target`` are therefore packed into a single compressed
``cell``. Spark shuffles the cells, and callers scale the number of targets with the data size to
bound the input of each target.

With n sources and n targets, cells would shrink to single records as n grows. Above
``DIRECT_PARTIES``, the shuffle therefore runs in two stages, repacking records at one of n
intermediate hubs. This limits fan-out and fan-in to about sqrt(n) cells.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from staycast.llm.support.arrays import (
    to_signed_key,
    is_ascending,
    factorize_rows,
    run_start_mask,
    mix64,
    radix_argsort,
)

CELL_SCHEMA = "target long, source long, cell binary"
ARROW_CELL_SCHEMA = pa.schema(
    {"target": pa.int64(), "source": pa.int64(), "cell": pa.binary()}
)
# Column header: length, minimum value, bytes per value, whether the column is delta-encoded, and
# whether its low bytes are stored uncompressed.
HEADER_FORMAT = "<IqB??"
COMPRESSED_SIZE_FORMAT = "<I"
INCOMPRESSIBLE_HASH_BYTES = 5
RAW_BYTES = 255
DIRECT_PARTIES = 1024


class ShuffleBatch(NamedTuple):
    """Records stored as integer columns, with one target per record or a single shared target."""

    source: int | None
    targets: np.ndarray | int
    columns: Sequence[np.ndarray]


class Hashes(np.ndarray):
    """Marker view for distinct hashes, whose low bytes ``pack`` stores uncompressed."""


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer columns with delta encoding (if sorted), minimal widths and byte shuffle."""
    parts, raw_parts = [], []
    for column in columns:
        values = np.asarray(column)
        if values.dtype == np.uint8:
            parts += [
                struct.pack(HEADER_FORMAT, len(values), 0, RAW_BYTES, False, False),
                values,
            ]
            continue
        if values.dtype.kind != "i":
            values = values.astype(np.int64)
        min_value = int(values.min()) if len(values) else 0
        is_delta = is_ascending(values)
        encoded = values - min_value
        if is_delta:
            np.subtract(values[1:], values[:-1], out=encoded[1:])
        encoded = encoded.view(_min_unsigned_dtype(encoded.itemsize))
        width = (int(encoded.max(initial=0)).bit_length() + 7) // 8
        has_raw_bytes = (
            isinstance(column, Hashes) and width >= INCOMPRESSIBLE_HASH_BYTES
        )
        if has_raw_bytes:
            raw_parts += [encoded.astype(np.uint32), (encoded >> 32).astype(np.uint8)]
            encoded >>= 8 * INCOMPRESSIBLE_HASH_BYTES
            width -= INCOMPRESSIBLE_HASH_BYTES
        parts.append(
            struct.pack(
                HEADER_FORMAT, len(values), min_value, width, is_delta, has_raw_bytes
            )
        )
        encoded = encoded.astype(_min_unsigned_dtype(width), copy=False)
        for byte_index in range(width):
            if byte_index:
                encoded >>= 8
            parts.append(encoded.astype(np.uint8))
    compressed = zstandard.compress(b"".join(parts), 1)
    return b"".join(
        [struct.pack(COMPRESSED_SIZE_FORMAT, len(compressed)), compressed, *raw_parts]
    )


def unpack(cell: bytes) -> list[np.ndarray]:
    """Decode a cell's columns. ``uint8`` columns keep their dtype; all others become ``int64``."""
    return [values.astype(dtype, copy=False) for values, dtype in _decode_columns(cell)]


def unpack_cells(cells: pa.Table) -> list[np.ndarray]:
    """Decode one or more cells into ``[sources, *columns]``, stably sorted by source."""
    sources = cells["source"].to_pylist()
    packed = cells["cell"]
    parts = []
    for row in pc.sort_indices(cells["source"]).to_pylist():
        source, columns = sources[row], list(_decode_columns(packed[row].as_buffer()))
        # Cells from a hub have a null source and already store their sources as the first column.
        if source is not None:
            columns.insert(0, (np.broadcast_to(source, len(columns[0][0])), np.int64))
        parts.append(columns)
    columns = []
    for column_parts in zip(*parts):
        values, dtypes = zip(*column_parts)
        columns.append(np.concatenate(values, dtype=np.result_type(*set(dtypes))))
    order = radix_argsort(columns[0]) if cells["source"].null_count else slice(None)
    return [column[order] for column in columns]


def emit_cells(
    df: DataFrame, map_fn: Callable[..., Iterable[ShuffleBatch]], parties: int = 1
) -> DataFrame:
    """Apply ``map_fn`` to each row's values and pack the resulting batches into cells.

    ``parties`` is the approximate number of sources or targets, whichever is greater. All batches
    must have the same number of columns.
    """
    n_groups = _routing_group_count(parties)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield from _build_cells(
                    map_fn(*(value.as_py() for value in row)), n_groups
                ).to_batches()

    return _route_via_hubs(df.mapInArrow(map_partition, CELL_SCHEMA), n_groups)


def exchange_cells(
    cells: DataFrame, reduce_fn: Callable[..., Iterable[ShuffleBatch]], parties: int = 1
) -> DataFrame:
    """Group cells by target and pack the output of ``reduce_fn(target, sources, *columns)``."""
    n_groups = _routing_group_count(parties)

    def reduce_target(group: pa.Table) -> pa.Table:
        return _build_cells(
            reduce_fn(group["target"][0].as_py(), *unpack_cells(group)), n_groups
        )

    return _route_via_hubs(
        cells.groupBy("target").applyInArrow(reduce_target, CELL_SCHEMA), n_groups
    )


def emit_cogrouped_cells(
    left: DataFrame,
    right: DataFrame,
    cogroup_fn: Callable[..., Iterable[ShuffleBatch]],
    parties: int = 1,
) -> DataFrame:
    """Cogroup by ``target`` and pack the output of ``cogroup_fn`` for each pair of Arrow tables."""
    n_groups = _routing_group_count(parties)

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return _build_cells(cogroup_fn(left_table, right_table), n_groups)

    cogrouped = left.groupBy("target").cogroup(right.groupBy("target"))
    return _route_via_hubs(
        cogrouped.applyInArrow(process_cogroup, CELL_SCHEMA), n_groups
    )


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 63-bit hashes evenly across shards, preserving their order."""
    shard_ids = keys >> 32
    shard_ids *= n_shards
    shard_ids >>= 31
    return shard_ids


def totals_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total count for each record's key, and the index of each key's first record."""
    group_ids, first_indices = factorize_rows(keys)
    return np.bincount(group_ids, counts).astype(np.int64)[group_ids], first_indices


def _min_unsigned_dtype(width: int) -> np.dtype:
    """Return the smallest unsigned dtype with at least ``width`` bytes."""
    return np.min_scalar_type(256**width - 1)


def _decode_columns(cell: bytes | pa.Buffer) -> Iterator[tuple[np.ndarray, type]]:
    """Yield each column, upcast only as far as decoding requires, along with its output dtype."""
    start = struct.calcsize(COMPRESSED_SIZE_FORMAT)
    raw_offset = start + struct.unpack_from(COMPRESSED_SIZE_FORMAT, cell)[0]
    data = zstandard.decompress(memoryview(cell)[start:raw_offset])
    position = 0
    while position < len(data):
        length, min_value, width, is_delta, has_raw_bytes = struct.unpack_from(
            HEADER_FORMAT, data, position
        )
        position += struct.calcsize(HEADER_FORMAT)
        if width == RAW_BYTES:
            yield np.frombuffer(data, np.uint8, length, position), np.uint8
            position += length
            continue
        planes = np.frombuffer(data, np.uint8, width * length, position).reshape(
            width, length
        )
        position += planes.size
        if has_raw_bytes:
            fifth_plane = np.frombuffer(cell, np.uint8, length, raw_offset + 4 * length)
            values = np.left_shift(
                _from_byte_planes([fifth_plane, *planes]), 32, dtype=np.int64
            )
            values |= np.frombuffer(cell, np.uint32, length, raw_offset)
            raw_offset += INCOMPRESSIBLE_HASH_BYTES * length
        elif width:
            values = _from_byte_planes(planes)
        else:
            values = np.zeros(length, np.uint8)
            is_delta = False
        if is_delta:
            values = np.cumsum(values, dtype=np.int64)
        yield (
            np.add(values, min_value, dtype=np.int64) if min_value else values
        ), np.int64


def _from_byte_planes(planes: Sequence[np.ndarray]) -> np.ndarray:
    """Reassemble integers from their byte planes, given least significant first."""
    values = planes[-1].astype(_min_unsigned_dtype(len(planes)))
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values.view(np.int64) if values.itemsize == 8 else values


def _routing_group_count(parties: int) -> int:
    return math.ceil(math.sqrt(parties)) if parties > DIRECT_PARTIES else 0


def _build_cells(batches: Iterable[ShuffleBatch], n_groups: int) -> pa.Table:
    """Build one cell per source and target, or per source and hub if ``n_groups`` is nonzero.

    Sources and targets are each hashed into routing groups, with one hub per pair of groups.
    """
    cells = []
    for source, targets, columns in batches:
        targets = np.broadcast_to(targets, len(columns[0]))
        if n_groups:
            group_ids = assign_shards(
                to_signed_key(mix64(np.append(targets, source))), n_groups
            )
            targets, columns = group_ids[:-1] * n_groups + group_ids[-1], [
                targets,
                *columns,
            ]
        if not is_ascending(targets):
            order = radix_argsort(targets)
            targets, *columns = (column[order] for column in (targets, *columns))
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(targets)), len(targets)]
        ):
            cell = pack(*(column[start:stop] for column in columns))
            cells.append({"target": targets[start], "source": source, "cell": cell})
    return pa.Table.from_pylist(cells, ARROW_CELL_SCHEMA)


def _route_via_hubs(cells: DataFrame, n_groups: int) -> DataFrame:
    def forward(_: int, sources: np.ndarray, targets: np.ndarray, *columns: np.ndarray):
        yield ShuffleBatch(None, targets, [sources, *columns])

    return exchange_cells(cells, forward) if n_groups else cells
