"""Exact substring deduplication: remove long passages that occur more than once in the corpus.

Based on Lee et al., "Deduplicating training data makes language models better" (2022). A suffix
array makes equal substrings adjacent. Sorting suffixes shuffles dozens of bytes per byte of text,
so the input is first reduced in two ways that do not affect the result:

* Every minimum-length window selects a probe (a minimizer), a shorter substring chosen by content
  alone. If a probe is selected at only one position, its windows are unique and can be filtered
  out. The remaining text forms the candidate segments.
* Identical segments are full duplicates and enter the suffix array once. Long regions are split
  into segments by content-defined chunking, so this also collapses large sets of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.suffix_array import find_repeated_prefixes, pack_byte_windows
from staycast.llm.support.arrays import (
    to_signed_key,
    to_list_array,
    factorize_rows,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    sliding_extreme,
    find_true_runs,
)
from staycast.llm.support.cells import (
    ShuffleBatch,
    pack,
    unpack_cells,
    exchange_cells,
    emit_cells,
    assign_shards,
    totals_by_key,
    unpack,
)
from staycast.llm.support.frames import (
    join_results,
    bytes_or_empty,
    first_serial,
    row_key,
    materialize,
    materialize_and_aggregate,
)
from staycast.llm.support.words import from_utf8_buffers, chunk_slices, to_utf8_buffers
from staycast.operators.joins import salted_join
from staycast.sources.folders import Folder

# Per pass: (probe length as a fraction of the window, fraction of probes that start a new segment).
# Sparse, short probes filter the full corpus, then dense, long ones filter what remains. The last
# pass drops segments that match only their own duplicates.
PASSES = ((0.64, 0), (0.92, 1 / 12), (0.92, 0))
SLICE_BYTES = 2**16
PROBING_BLOCK_BYTES = 2**21
SORTING_BLOCK_BYTES = 2**20
CACHED_BYTES = 2**16
PROBES_PER_SHARD = 2**19
ODD_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 200,
) -> DataFrame:
    """Add ``removed``, the maximal spans of repeated bytes, and ``remainder``, all other bytes.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also
    occurs at another, possibly overlapping, position in any document. All occurrences are removed.
    Spans are zero-based, half-open byte ranges ``[start, stop)`` and may split a character.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are left intact. Duplicate
    rows count as separate occurrences. Existing columns with the output names are overwritten, and
    empty input gives empty output. Long texts are processed in parallel as overlapping slices.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    key = row_key(id_col, text_col)
    texts = docs.select(key.alias("row"), bytes_or_empty(text_col).alias("text"))
    slice_expr = f"struct(start, substring(text, start + 1, {SLICE_BYTES + min_bytes - 1}) AS bytes)"
    starts_expr = f"sequence(0, length(text) - {min_bytes}, {SLICE_BYTES})"
    slices = texts.filter(F.length("text") >= min_bytes)
    slices = slices.selectExpr(
        "row", f"inline(transform({starts_expr}, start -> {slice_expr}))"
    )
    slices = slices.selectExpr("struct(row, start) AS id", "bytes")
    with Folder.temporary(docs.sparkSession, "repeats") as work_dir:
        spans = _find_repeated_spans(slices, min_bytes, work_dir)
        spans = spans.selectExpr(
            "id.row", "id.start + start AS start", "id.start + stop AS stop"
        )
        removed = materialize(_merged(spans))

    annotated = join_results(docs, key, removed).withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    text = bytes_or_empty(text_col)
    # Concatenating as strings takes linear time and preserves the raw bytes.
    gaps = F.zip_with(
        F.array_prepend(F.col("removed.stop"), F.lit(0).cast("long")),
        F.array_append(F.col("removed.start"), F.length(text).cast("long")),
        lambda start, stop: F.substring(text, start + 1, stop - start).cast("string"),
    )
    return annotated.withColumn("remainder", F.array_join(gaps, "").cast("binary"))


def _find_repeated_spans(texts: DataFrame, length: int, work_dir: Folder) -> DataFrame:
    """Return spans (id, start, stop) covering the repeated windows in ``texts`` (id, bytes).

    A fully duplicated segment is passed on with a null id: it still counts as an occurrence, but
    its own spans no longer need to be computed.
    """
    spark, pass_results = texts.sparkSession, []
    with Folder.temporary(spark, "pieces") as segments_dir:
        for probe_fraction, cutting in PASSES:
            with Folder.temporary(spark, "probes") as probes_dir:
                segments = _find_candidate_segments(
                    texts,
                    length,
                    math.ceil(length * probe_fraction),
                    cutting,
                    probes_dir,
                )
                segments = materialize(
                    segments.withColumn("piece", F.unhex(F.sha2("bytes", 256))),
                    probes_dir,
                )
                occurrences = materialize(
                    segments.select("id", "start", "piece").dropna(), work_dir
                )
                segment_counts = materialize(
                    segments.groupBy("piece", "bytes").count(), segments_dir
                )
            duplicate_spans = segment_counts.filter("count > 1").selectExpr(
                "piece", "0L", "bigint(length(bytes))"
            )
            pass_results.append(
                (
                    occurrences,
                    materialize(duplicate_spans.toDF("id", "start", "stop"), work_dir),
                )
            )
            texts = segment_counts.selectExpr(
                "if(count = 1, piece, NULL) AS id", "bytes"
            )
        blocks, size = _pack_into_blocks(texts, SORTING_BLOCK_BYTES, work_dir)
    spans = (
        _find_spans_by_suffix_array(blocks, size, length, work_dir)
        if size
        else pass_results[-1][1].limit(0)
    )
    for occurrences, duplicate_spans in reversed(pass_results):
        joined = salted_join(
            occurrences,
            spans.union(duplicate_spans).toDF("piece", "first", "last"),
            ["piece"],
        )
        spans = joined.selectExpr(
            "id", "start + first AS start", "start + last AS stop"
        )
    return spans


def _find_spans_by_suffix_array(
    blocks: DataFrame, size: int, length: int, work_dir: Folder
) -> DataFrame:
    def build_spans(block: pa.Table, cells: pa.Table) -> pa.Table:
        is_repeated = np.zeros(block["size"][0].as_py(), bool)
        if len(cells):
            is_repeated[unpack_cells(cells)[1]] = True
        return _get_covered_spans(
            block, *find_true_runs(is_repeated), length
        ).drop_columns("bytes")

    matches = find_repeated_prefixes(
        blocks.select("target", "cell"), size, length, work_dir
    )
    cogrouped = blocks.groupBy("target").cogroup(matches.groupBy("target"))
    return cogrouped.applyInArrow(
        build_spans, "id binary, start long, stop long"
    ).dropna()


def _pack_into_blocks(
    texts: DataFrame,
    block_bytes: int,
    work_dir: Folder,
    build_probes: Callable | None = None,
) -> tuple[DataFrame, int]:
    """Pack texts into numbered blocks of about ``block_bytes``; return blocks and total bytes."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(first_serial())
        for batch in batches:
            for chunk in chunk_slices(batch["bytes"], block_bytes):
                data, offsets = to_utf8_buffers(batch["bytes"][chunk])
                probes, runs = (
                    build_probes(batch["bytes"][chunk]) if build_probes else (b"", b"")
                )
                yield pa.record_batch(
                    {
                        "target": [next(block_ids)],
                        "cell": [pack(data, np.diff(offsets))],
                        "ids": to_list_array([len(offsets) - 1], batch["id"][chunk]),
                        "size": [len(data)],
                        "probes": [probes],
                        "runs": [runs],
                    }
                )

    schema = f"target long, cell binary, ids array<{_id_type(texts)}>, size long"
    blocks = texts.mapInArrow(build_blocks, f"{schema}, probes binary, runs binary")
    return materialize_and_aggregate(blocks, F.sum("size"), work_dir)


def _find_candidate_segments(
    texts: DataFrame, length: int, probe: int, cutting: float, work_dir: Folder
) -> DataFrame:
    """Return the text segments whose windows select probes that are also selected elsewhere."""
    build_probes = partial(_build_block_probes, length, probe, cutting)
    blocks, size = _pack_into_blocks(texts, PROBING_BLOCK_BYTES, work_dir, build_probes)
    num_shards = math.ceil(2 * size / (length - probe + 2) / PROBES_PER_SHARD)

    def emit_probe_counts(block: int, probes: bytes) -> Iterator[ShuffleBatch]:
        keys, counts = unpack(probes)
        yield ShuffleBatch(block, assign_shards(keys, num_shards), [keys, counts])

    def flag_duplicate_probes(
        shard: int, sources, keys, counts
    ) -> Iterator[ShuffleBatch]:
        yield ShuffleBatch(shard, sources, [totals_by_key(keys, counts)[0] > 1])

    def extract_segments(block: pa.Table, duplicate_flags: pa.Table) -> pa.Table:
        probe_ids, run_lengths, is_boundary = unpack(block["runs"][0].as_py())
        is_duplicate = np.append(unpack_cells(duplicate_flags)[1] > 0, False)[probe_ids]
        first_runs = np.flatnonzero(run_start_mask(is_duplicate) | (is_boundary > 0))
        bounds = lengths_to_offsets(run_lengths)[
            np.append(first_runs, len(run_lengths))
        ]
        is_candidate = is_duplicate[first_runs]
        return _get_covered_spans(
            block, bounds[:-1][is_candidate], bounds[1:][is_candidate], length
        )

    num_targets = max(num_shards, size // PROBING_BLOCK_BYTES)
    flags = exchange_cells(
        emit_cells(blocks.select("target", "probes"), emit_probe_counts, num_targets),
        flag_duplicate_probes,
        num_targets,
    )
    cogrouped = blocks.drop("probes").groupBy("target").cogroup(flags.groupBy("target"))
    return cogrouped.applyInArrow(
        extract_segments, f"id {_id_type(texts)}, start long, stop long, bytes binary"
    )


def _build_block_probes(
    length: int, probe: int, cutting: float, texts: pa.Array
) -> tuple[bytes, bytes]:
    """Return a block's distinct probes with counts, and the runs of positions that select them.

    Each run has a probe id (-1 where no full window starts), a length, and a flag for whether it
    starts a new segment. Short runs, such as those in periodic text, are never flagged.
    """
    minimizers = (
        _select_minimizers(*to_utf8_buffers(texts[chunk]), length, probe)
        for chunk in chunk_slices(texts, CACHED_BYTES)
    )
    keys, run_lengths, is_window = map(np.concatenate, zip(*minimizers))
    probe_ids = np.full(len(keys), -1)
    probe_ids[is_window], first_indices = factorize_rows(keys[is_window])
    counts = np.bincount(probe_ids[is_window]).clip(0, 2)
    is_boundary = (keys < cutting * 2**63) & (run_lengths > (length - probe) // 8)
    return pack(keys[is_window][first_indices], counts), pack(
        probe_ids, run_lengths, is_boundary
    )


def _select_minimizers(
    data: np.ndarray, offsets: np.ndarray, length: int, probe: int
) -> tuple:
    """For each window, select the leftmost probe whose leading bytes have the minimum hash."""
    words = pack_byte_windows(data, probe)
    num_candidates = length - probe + 1
    priorities = (words * ODD_FACTOR).view(np.int64) >> 32 << 32 | np.arange(len(data))
    selected = np.pad(
        sliding_extreme(np.minimum, priorities, num_candidates).astype(np.int32),
        (0, num_candidates - 1),
    )
    selected[(offsets[1:, None] - np.arange(1, length)).ravel()] = -1
    run_starts = np.flatnonzero(run_start_mask(selected))
    # A collision only leaves more text to sort, so a cheap hash is sufficient.
    word_offsets = np.append(np.arange(0, probe - 8, 8), max(0, probe - 8))
    content = words[selected[run_starts].clip(0)[:, None] + word_offsets]
    hashes = (content ^ content >> 32) @ (mix64(word_offsets + 1) | 1)
    return (
        to_signed_key(mix64(hashes)),
        np.diff(run_starts, append=len(data)),
        selected[run_starts] >= 0,
    )


def _id_type(texts: DataFrame) -> str:
    return texts.schema["id"].dataType.simpleString()


def _get_covered_spans(
    block: pa.Table, starts: np.ndarray, stops: np.ndarray, length: int
) -> pa.Table:
    """Return the spans of a block's texts that are covered by the given runs of windows."""
    data, lengths = unpack(block["cell"][0].as_py())
    span_lengths = stops - starts + length - 1
    offsets = lengths_to_offsets(lengths)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    content = from_utf8_buffers(
        data[concat_ranges(starts, span_lengths)], lengths_to_offsets(span_lengths)
    )
    return pa.table(
        {
            "id": block["ids"][0].values.take(text_indices),
            "start": starts - offsets[text_indices],
            "stop": starts - offsets[text_indices] + span_lengths,
            "bytes": content.cast(pa.binary()),
        }
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent spans.

    With starts and stops sorted separately, a gap occurs where a start exceeds the previous stop.
    """
    endpoints = spans.groupBy("row").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("stop")).alias("stops"),
    )
    return endpoints.selectExpr(
        "row",
        "filter(starts, (start, k) -> k = 0 OR start > get(stops, k - 1)) AS start",
        "filter(stops, (stop, k) -> k = size(stops) - 1 OR get(starts, k + 1) > stop) AS stop",
    ).select("row", F.arrays_zip("start", "stop").alias("removed"))
