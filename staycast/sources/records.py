"""Helpers for reading raw CSV records verbatim and flagging header rows.

Spark's CSV source skips lines of control characters and treats the first remaining line as the
header, so files are read as text instead. Large files are still split across tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from staycast.sources.folders import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OPEN_QUOTE_PATTERN = '"(?:[^"]|"")*'
_ENDS_IN_QUOTES_PATTERN = (
    f'^(?:(?:{_OPEN_QUOTE_PATTERN}")?(?:[^",][^,]*)?,)*{_OPEN_QUOTE_PATTERN}$'
)

FileSplit = tuple[str, int]


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, folder: Folder
) -> DataFrame:
    """Read each ``line`` under a path, with its ``file`` and the ``start`` offset of its split."""
    _check_no_hidden_files(folder.require())
    lines_df = reader.text(folder.path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "value AS line",
    )


def with_header_flag(lines_df: DataFrame) -> DataFrame:
    """Add ``is_header``, true for each file's first line. The UDF receives only 8 bytes per row."""

    @F.arrow_udf("boolean")
    def is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = 0
        for batch in batches:
            file_hashes = np.append(previous_hash, batch.to_numpy())
            previous_hash = file_hashes[-1]
            yield pa.array(
                (file_hashes[1:] != file_hashes[:-1]) & (file_hashes[1:] != 0)
            )

    first_split_hash = F.expr("IF(start = 0, xxhash64(file) | 1, 0)")
    return lines_df.withColumn(
        "is_header", is_first_line.asNondeterministic()(first_split_hash)
    )


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines spanned by a quoted field into a single record.

    A first pass computes each split's final quote state for both initial states, outside and
    inside quotes. The result, one row per split, identifies the splits that start mid-record. Only
    records that cross a split boundary are shuffled; all others stay in their partitions.
    """
    end_states = lines_df.mapInArrow(
        _compute_split_end_states, "file string, start long, ends array<boolean>"
    ).collect()
    origin_by_split: dict[FileSplit, int] = {}
    for _, splits in groupby(sorted(end_states), lambda split: split.file):
        origin = None
        for file, start, (open_from_outside, open_from_inside, stays_open) in splits:
            if origin is None:
                origin = start if open_from_outside else None
            else:
                origin_by_split[file, start] = origin
                origin = origin if stays_open else start if open_from_inside else None
    origin_splits = {(file, origin) for (file, _), origin in origin_by_split.items()}

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), chunks in _group_by_split(batches):
            origin = origin_by_split.get((file, start))
            pending_lines = pa.array([], pa.string())
            for chunk in chunks:
                in_quotes = _compute_quote_states(
                    chunk, origin is not None or len(pending_lines) > 0
                )
                record_offsets = np.append(
                    0, len(pending_lines) + 1 + np.flatnonzero(~in_quotes)
                )
                pending_lines = pa.concat_arrays([pending_lines, chunk])
                records = pc.binary_join(
                    pa.ListArray.from_arrays(record_offsets, pending_lines), "\n"
                )
                pending_lines = pending_lines[record_offsets[-1] :]
                if origin is not None and len(records):
                    yield _build_record_batch(file, start, records[:1], origin)
                    records, origin = records[1:], None
                yield _build_record_batch(file, start, records, None)
            if len(pending_lines):
                origin = start if (file, start) in origin_splits else origin
                yield _build_record_batch(
                    file,
                    start,
                    pa.array(["\n".join(pending_lines.to_pylist())]),
                    origin,
                )

    merged_df = lines_df.mapInArrow(
        merge_lines, "file string, start long, line string, origin long"
    )
    records_df = with_header_flag(merged_df)
    if not origin_by_split:
        return records_df.drop("origin")
    cross_split_df = records_df.filter("origin IS NOT NULL").groupBy(
        "file", F.col("origin").alias("first")
    )
    cross_split_df = cross_split_df.agg(
        F.array_join(
            F.expr("sort_array(collect_list(struct(start, line))).line"), "\n"
        ),
        F.bool_or("is_header"),
    )
    return records_df.filter("origin IS NULL").drop("origin").union(cross_split_df)


def _check_no_hidden_files(folder: Folder) -> None:
    """Raise if a CSV file name starts with an underscore or a dot, as Spark silently skips it."""
    glob_prefix = ""
    base_name = folder.path.rstrip("/").rpartition("/")[2]
    hidden_files = (
        [base_name]
        if base_name.startswith(("_", ".")) and ".csv" in base_name.lower()
        else []
    )
    while not hidden_files and folder.matches(f"{glob_prefix}*"):
        hidden_files = folder.find(glob_prefix + "[_.]*.{csv,CSV,csv.gz}")
        glob_prefix = f"{glob_prefix}*/"
    if hidden_files:
        raise ValueError(
            f"Spark would not read {hidden_files[0]} in {folder.path}; rename it"
        )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[FileSplit, Iterator[pa.Array]]]:
    def iter_chunks() -> Iterator[tuple[FileSplit, pa.Array]]:
        for batch in batches:
            file, start, lines = batch.columns
            is_split_boundary = pc.or_(
                pc.not_equal(file[1:], file[:-1]), pc.not_equal(start[1:], start[:-1])
            )
            for first_row, end_row in pairwise(
                [0, *(np.flatnonzero(is_split_boundary) + 1), len(batch)]
            ):
                yield (file[first_row].as_py(), start[first_row].as_py()), lines[
                    first_row:end_row
                ]

    for split, chunks in groupby(iter_chunks(), lambda chunk: chunk[0]):
        yield split, (lines for _, lines in chunks)


def _compute_quote_states(lines: pa.Array, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. A line preserves, toggles or sets that state."""
    open_from_outside, open_from_inside = (
        np.append(
            starts_in_quotes, pc.match_substring_regex(text, _ENDS_IN_QUOTES_PATTERN)
        )
        for text in (lines, pc.binary_join_element_wise('"', lines, ""))
    )
    toggle_counts = np.cumsum(open_from_outside & ~open_from_inside)
    last_set_index = np.maximum.accumulate(
        np.where(
            open_from_outside == open_from_inside, np.arange(len(toggle_counts)), 0
        )
    )
    return (
        open_from_outside[last_set_index]
        ^ ((toggle_counts - toggle_counts[last_set_index]) % 2 == 1)
    )[1:]


def _compute_split_end_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (file, start), chunks in _group_by_split(batches):
        open_from_outside = False
        open_from_inside = True
        stays_open = True
        for lines in chunks:
            open_from_outside = bool(
                _compute_quote_states(lines, open_from_outside)[-1]
            )
            in_quotes = _compute_quote_states(lines, open_from_inside)
            open_from_inside = bool(in_quotes[-1])
            stays_open = stays_open and all(in_quotes)
        end_states = [open_from_outside, open_from_inside, stays_open]
        yield pa.record_batch({"file": [file], "start": [start], "ends": [end_states]})


def _build_record_batch(
    file: str, start: int, records: pa.Array, origin: int | None
) -> pa.RecordBatch:
    file, start, origin = (
        pa.repeat(value, len(records))
        for value in (file, start, pa.scalar(origin, pa.int64()))
    )
    return pa.record_batch(
        {"file": file, "start": start, "line": records, "origin": origin}
    )
