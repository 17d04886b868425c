"""CSV I/O: a permissive header-based reader, a strict positional parser, and a writer."""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from staycast.functions.columns import collection_literal, quoted
from staycast.functions.numbers import without_nan
from staycast.functions.text import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    strip,
    to_number,
    to_bigint,
)
from staycast.sources.folders import Folder
from staycast.sources.records import (
    with_header_flag,
    read_text_lines,
    merge_multiline_records,
)

# Null markers commonly written by spreadsheets, databases and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
MALFORMED = "malformed_record"

# Ordered from narrowest to widest. A column gets the widest type that any of its values requires.
INFERRED_TYPES = ["bigint", "double", "string"]

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_PARTITION_DIR_PREFIX = "file_name="


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files with headers, returning one row per non-blank record.

    Headers are matched to ``schema`` and across files ignoring case and punctuation, so
    ``StreamingTV`` matches ``streaming_tv``. A file with a mismatched header fails the job. Null
    markers and values that cannot be cast to their column's type become null. Without a schema,
    types are inferred from all values.

    A record with the wrong field count cannot be reliably mapped to columns, so all its values are
    null and ``malformed_record`` holds the raw text. With ``line_breaks``, quoted fields may span
    lines. This requires an extra pass, and an unclosed quote corrupts subsequent records.
    """
    lines_df = read_text_lines(spark.read, Folder(spark, path))
    is_non_blank = strip("line") != ""
    records_df = (
        merge_multiline_records(lines_df)
        if line_breaks
        else with_header_flag(lines_df.filter(is_non_blank))
    )
    records_df = records_df.withColumn("line", F.rtrim("line", F.lit("\r"))).filter(
        is_non_blank
    )
    header_row = records_df.filter("is_header").first()
    if header_row is None and schema is None:
        raise ValueError(f"There is no CSV header in {path}")
    header = next(csv.reader([header_row.line])) if header_row else schema.names
    canonical_names = {
        _normalize_column_name(name): name for name in (schema.names if schema else [])
    }
    column_names = [
        canonical_names.get(_normalize_column_name(name), name) for name in header
    ]

    normalized_line = F.lower(F.regexp_replace("line", r"[^\p{L}\p{N},]", ""))
    expected_header = ",".join(map(_normalize_column_name, ",".join(header).split(",")))
    error_message = F.concat(
        F.lit(f"Expected the columns {column_names}, but found others in "), "file"
    )
    header_check = F.when(
        normalized_line != expected_header, F.raise_error(error_message)
    )
    is_data = F.when(F.col("is_header"), header_check).otherwise(True)
    fields_df = records_df.filter(is_data).select(
        "line", split_fields(F.col("line")).alias("fields")
    )
    field_count_matches = f"size(fields) = {len(column_names)}"
    value_exprs = [
        f"IF({field_count_matches}, fields[{position}], NULL)"
        for position in range(len(column_names))
    ]
    untyped_df = fields_df.selectExpr(
        *value_exprs, f"IF({field_count_matches}, NULL, line)"
    ).toDF(*column_names, MALFORMED)
    target_schema = schema or _infer_schema(untyped_df.drop(MALFORMED))
    return untyped_df.withColumns(
        {
            field.name: _cast_field(field)
            for field in target_schema
            if field.name in column_names
        }
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers to a new folder, preserving string values exactly.

    Fields containing a comma, quote or line break are quoted. Null and NaN are written as empty
    fields. Spark's CSV writer would trim whitespace and leave a lone carriage return unquoted.
    """

    def format_record(values: list[Column]) -> Column:
        def quote_field(text: Column) -> Column:
            escaped = F.replace(text, F.lit('"'), F.lit('""'))
            quoted_text = F.concat(F.lit('"'), escaped, F.lit('"'))
            return F.when(text.rlike(r'[",\r\n]'), quoted_text).otherwise(text)

        string_values = F.array(*(value.cast("string") for value in values))
        return F.array_join(F.transform(string_values, quote_field), ",", "")

    header = format_record([F.lit(name) for name in df.columns])
    values = [
        without_nan(name) if sql_type in ("float", "double") else F.col(quoted(name))
        for name, sql_type in df.dtypes
    ]
    # The lower 33 bits of the ID are the row's index in its partition, and thus in its output file.
    is_first_row = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    lines_df = df.select(
        F.concat_ws("\n", F.when(is_first_row, header), format_record(values))
    )
    # The first task writes a file even if its partition is empty, so give it only a header.
    header_df = df.sparkSession.range(0, 1, 1, 1).select(header)
    header_df.union(lines_df).write.option("maxRecordsPerFile", 0).text(path)


def read_lines(reader: DataFrameReader | DataStreamReader, folder: Folder) -> DataFrame:
    """Read the non-header lines of a folder's CSV files as ``file_name`` and ``raw_line``.

    Lines are left unparsed so that they can be quarantined verbatim. A large export may arrive as
    a ``file_name=<name>`` partition directory of part files, each with a header.
    """
    lines_df = with_header_flag(read_text_lines(reader, folder)).filter("NOT is_header")
    parent_dir = F.substring_index(F.substring_index("file", "/", -2), "/", 1)
    # The name is escaped twice: once as a partition value, and once as part of a URI.
    partition_value = _unescape(
        _unescape(F.substr(parent_dir, F.lit(len(_PARTITION_DIR_PREFIX) + 1)))
    )
    base_name = _unescape(F.substring_index("file", "/", -1))
    return lines_df.select(
        F.when(parent_dir.startswith(_PARTITION_DIR_PREFIX), partition_value)
        .otherwise(base_name)
        .alias("file_name"),
        F.rtrim("line", F.lit("\r")).alias("raw_line"),
    )


def blank_headers(numbered_lines_df: DataFrame) -> DataFrame:
    """Blank out headers (``line_no`` 1), keeping their rows so header-only files still appear."""
    data_line = F.when(F.col("line_no") > 1, F.col("raw_line")).otherwise("")
    return numbered_lines_df.select("file_name", data_line.alias("raw_line"))


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse and validate each line against a schema, mapping fields to columns by position.

    ``status`` is skipped for blank lines, and rejected, with a ``reason``, for lines with the
    wrong field count or a value that cannot be cast to its type. Only rejected lines keep their
    ``raw_line``. String values are not trimmed.
    """
    non_string_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    untyped_df = lines_df.withColumn(
        "_fields", split_fields(F.col("raw_line"))
    ).withColumns(
        {
            name: F.expr(f"get(_fields, {position})")
            for position, name in enumerate(schema.names)
        }
    )
    parsed_df = untyped_df.withColumns(
        {f"_had_{field.name}": F.isnotnull(field.name) for field in non_string_fields}
        | {field.name: _cast_field(field) for field in non_string_fields}
    )
    n_fields = F.size("_fields")
    field_count_error = F.format_string(
        f"expected {len(schema)} fields, found %d", n_fields
    )
    reasons = [F.when(n_fields != len(schema), field_count_error)] + [
        F.when(
            F.col(f"_had_{field.name}") & F.isnull(field.name),
            f"{field.name} is not a {field.dataType.simpleString()}",
        )
        for field in non_string_fields
    ]
    is_non_blank = strip("raw_line") != ""
    status = (
        F.when(F.isnotnull("reason"), REJECTED)
        .when(is_non_blank, ACCEPTED)
        .otherwise(SKIPPED)
    )
    return parsed_df.withColumn(
        "reason", F.when(is_non_blank, F.coalesce(*reasons))
    ).select(
        "file_name",
        *schema.names,
        F.when(F.isnotnull("reason"), F.col("raw_line")).alias("raw_line"),
        "reason",
        status.alias("status"),
    )


def build_parsed_schema(schema: StructType) -> StructType:
    """Build the output schema of ``parse_lines``."""
    file_name_field, *validation_fields = (
        StructField(name, StringType())
        for name in ("file_name", "raw_line", "reason", "status")
    )
    return StructType([file_name_field, *schema, *validation_fields])


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted rows with their typed columns and source file name."""
    return parsed_df.filter(F.col("status") == ACCEPTED).drop(
        "raw_line", "reason", "status"
    )


def get_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected raw lines with their source file name and rejection reason."""
    return parsed_df.filter(F.col("status") == REJECTED).select(
        "file_name", "raw_line", "reason"
    )


def infer_types_by_file(lines_df: DataFrame, column_names: list[str]) -> DataFrame:
    """Infer column types per file from all lines that have the expected field count."""
    fields = F.col("_fields")
    values_df = (
        lines_df.withColumn("_fields", split_fields(F.col("raw_line")))
        .select(
            "file_name",
            F.posexplode(F.when(F.size(fields) == len(column_names), fields)),
        )
        .withColumnRenamed("col", "value")
    )
    column_stats_df = values_df.groupBy("file_name", "pos").agg(
        _infer_widest_type("value").alias("inferred_type"),
        F.count("value").alias("n_values"),
        F.count_if(F.isnull("value")).alias("n_null"),
    )
    name = F.get(collection_literal(column_names, "array<string>"), "pos").alias(
        "column_name"
    )
    return column_stats_df.select(
        "file_name", name, "inferred_type", "n_values", "n_null"
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of all its fields, replacing null markers with null.

    A field may be double-quoted, with inner quotes escaped by doubling. Backslashes and quotes
    inside an unquoted field are literal, and an unclosed quote extends to the end of the line.
    """

    def unquote(field: Column) -> Column:
        unquoted = F.regexp_replace(field, f'^"({_QUOTED_TEXT_PATTERN})"?', "$1")
        unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    pattern = F.lit(f',((?:"{_QUOTED_TEXT_PATTERN})?[^,]*+)')
    quote_aware_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), pattern), unquote
    )
    fields = F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, ",")
    )
    return F.transform(fields, _null_if_missing)


def _null_if_missing(field: Column) -> Column:
    return F.when(~field.isin(*MISSING_MARKERS), field)


def _cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return F.col(quoted(field.name))
    trimmed = strip(field.name)
    if isinstance(field.dataType, IntegralType):
        return to_bigint(trimmed).try_cast(field.dataType)
    if isinstance(field.dataType, NumericType):
        return to_number(trimmed).try_cast(field.dataType)
    return trimmed.try_cast(field.dataType)


def _infer_widest_type(name: str) -> Column:
    """Build an aggregate that infers a string column's type, or double if it has no values."""
    trimmed = strip(name)
    type_index = F.when(~trimmed.rlike(NUMBER_PATTERN), 2).otherwise(
        (~trimmed.rlike(INTEGER_PATTERN)).cast("int")
    )
    return F.get(
        collection_literal(INFERRED_TYPES, "array<string>"),
        F.coalesce(F.max(type_index), F.lit(1)),
    )


def _infer_schema(df: DataFrame) -> StructType:
    inferred_types = df.agg(*map(_infer_widest_type, df.columns)).first()
    ddl_fields = (
        f"{quoted(name)} {sql_type}"
        for name, sql_type in zip(df.columns, inferred_types)
    )
    return StructType.fromDDL(", ".join(ddl_fields))


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\W_]", "", name).lower()


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
