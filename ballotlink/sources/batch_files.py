"""Read a drop folder in which every file has its own separator and column order.

Spark's CSV reader applies one header to all files in a scan and provides no line numbers. Here each
file is loaded as a row (``file_name``, ``file_text``), so any number of layouts can be read in one
pass, in batch or streaming mode, and a malformed line can be traced to its file and position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    col,
    concat,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from ballotlink.election import FILE_EXCLUDE, FILE_INCLUDE
from ballotlink.functions.values import first_matching_case
from ballotlink.layouts import PROFILE_COLUMNS
from ballotlink.operators.columns import with_computed
from ballotlink.sources.csv_scan import NULL_TOKEN, unquoted
from ballotlink.sources.text_files import matches_file_filter

REQUIRED_COLUMNS = ("figure_name", "figure_id", "url")

_BOM_PATTERN = r"\A\x{FEFF}"
_LINE_END_PATTERN = r"\r?\n"
_FIRST_LINE_PATTERN = (
    rf"(?s){_BOM_PATTERN}?+(?:{_LINE_END_PATTERN})*+(.*?)(?:{_LINE_END_PATTERN}|\z)"
)


def _fields(line_col: str) -> Column:
    """Split a line into raw fields, stopping at the first that is only partly quoted."""

    def split_on(separator: str) -> Column:
        field_pattern = rf'\G("(?:[^"]++|"")*+"|[^"{separator}]*+){separator}'
        return regexp_extract_all(
            concat(line_col, lit(separator)), lit(field_pattern), 1
        )

    return when(col("separator") == ";", split_on(";")).otherwise(split_on(","))


def _is_fully_parsed(fields_col: str, line_col: str) -> Column:
    return expr(f"array_join({fields_col}, separator) = {line_col}")


def decode_binary_files(binary_files: DataFrame) -> DataFrame:
    """Decode ``binaryFile`` rows to ``path``, ``file_name``, ``modified_at`` and ``file_text``."""
    return binary_files.select(
        "path",
        substring_index("path", "/", -1).alias("file_name"),
        expr(
            "convert_timezone('UTC', cast(modificationTime AS timestamp_ntz)) AS modified_at"
        ),
        make_valid_utf8(col("content").cast("string")).alias("file_text"),
    )


def describe_files(
    files: DataFrame, include: str = FILE_INCLUDE, exclude: str | None = FILE_EXCLUDE
) -> DataFrame:
    """Add each file's ``separator``, ``header`` and ``status``.

    The status is ``excluded`` (by file name), ``empty``, ``bad_header`` or ``loaded``. A header is
    bad if it has malformed quoting or duplicate names, or lacks one of the ``REQUIRED_COLUMNS``.
    """
    with_first_line = with_computed(
        files, first_line=regexp_extract("file_text", _FIRST_LINE_PATTERN, 1)
    )
    separator = when(col("first_line").contains(";"), ";").otherwise(",")
    with_fields = with_computed(
        with_first_line.withColumn("separator", separator), fields=_fields("first_line")
    )
    is_valid_header = (
        _is_fully_parsed("fields", "first_line")
        & (size(array_distinct("header")) == size("header"))
        & (size(array_except(lit(list(REQUIRED_COLUMNS)), "header")) == 0)
    )
    status_conditions = {
        "excluded": ~matches_file_filter("file_name", include, exclude),
        "empty": col("first_line") == "",
        "bad_header": ~is_valid_header,
    }
    return (
        with_fields.withColumn("header", transform("fields", unquoted))
        .withColumn("status", first_matching_case(status_conditions, "loaded"))
        .drop("first_line", "fields")
    )


def parse_lines(
    described_files: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Parse each loaded file into one row per non-empty line after the header.

    Each row has the file's ``passthrough_cols``, ``record_no``, ``separator``, the profile columns
    resolved by header name, and ``rejected_line``. The last holds the raw text if the quoting is
    malformed or the field count differs from the header's, and is null for an accepted line.
    """
    text = regexp_replace("file_text", _BOM_PATTERN, "")
    lines = array_remove(split(text, _LINE_END_PATTERN), "")
    positions = [
        expr(f"int(array_position(header, '{name}')) - 1") for name in PROFILE_COLUMNS
    ]
    exploded = described_files.filter("status = 'loaded'").select(
        *passthrough_cols,
        "separator",
        size("header").alias("width"),
        array(*positions).alias("positions"),
        posexplode(lines).alias("record_no", "line"),
    )
    # Repartition before parsing to avoid skew: one file may hold a large share of all lines.
    repartitioned = exploded.filter("record_no > 0").repartition(
        *passthrough_cols, "record_no"
    )

    is_accepted = _is_fully_parsed("fields", "line") & (size("fields") == col("width"))
    parsed = with_computed(repartitioned, fields=_fields("line")).withColumn(
        "cells", when(is_accepted, transform("fields", unquoted))
    )
    value_exprs = [
        f"nullif(nullif(get(cells, positions[{i}]), ''), '{NULL_TOKEN}') AS {name}"
        for i, name in enumerate(PROFILE_COLUMNS)
    ]
    return parsed.selectExpr(
        *passthrough_cols,
        "record_no",
        "separator",
        *value_exprs,
        "if(cells IS NULL, line, NULL) AS rejected_line",
    )


def filter_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the accepted rows from :func:`parse_lines`."""
    return lines.filter("rejected_line IS NULL").drop("rejected_line")


def get_line_status() -> Column:
    """Return ``accepted`` or ``rejected``, for partitioning the output of :func:`parse_lines`."""
    return when(isnull("rejected_line"), "accepted").otherwise("rejected")
