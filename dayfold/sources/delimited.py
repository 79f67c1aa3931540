"""Parse pipe-delimited text files, each with its own header.

These functions operate on *lines*: a DataFrame with :data:`LINES_SCHEMA`, where ``columns`` holds the
column names from the file's header, or null if the file has no header. Because every line carries its
header, one job can read any number of files and feeds regardless of column order. ``line_no`` is 1-based
within the split that begins at byte offset ``split_start``.

Fields are split on every pipe, with no quoting or trimming, and empty fields are null. A file's records
are its non-empty lines after the header. A record is ragged if its field count differs from the header's.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_size,
    col,
    count,
    count_if,
    format_string,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    raise_error,
    regexp_replace,
    split,
    when,
    zeroifnull,
)

from dayfold.functions.column_types import ColumnTypes
from dayfold.functions.spelling import cast_sql
from dayfold.functions.sql_text import literal
from dayfold.operators.reshape import select_without_codegen

LINES_SCHEMA = (
    "file_path string, feed string, calc_dt date, columns array<string>, split_start bigint, line_no bigint, "
    "line_text string"
)

_SEPARATOR = r"\|"
_BYTE_ORDER_MARK = "\ufeff"


def contains_header(first_line: Column) -> Column:
    return ~first_line.isin("", _BYTE_ORDER_MARK)


def header_columns(first_line: Column) -> Column:
    """Parse a header into lowercase names, or null if the line is empty. Duplicates after the first become null."""
    names = split(
        lower(regexp_replace(first_line, f"^{_BYTE_ORDER_MARK}", "")), _SEPARATOR
    )
    deduplicated_names = aggregate(
        names,
        array().cast("array<string>"),
        lambda seen, name: array_append(
            seen, when(array_position(seen, name) == 0, name)
        ),
    )
    return when(contains_header(first_line), deduplicated_names)


def is_header() -> Column:
    return F.expr("columns IS NOT NULL AND split_start = 0 AND line_no = 1")


def is_record() -> Column:
    return F.expr(
        "columns IS NOT NULL AND (split_start > 0 OR line_no > 1) AND line_text != ''"
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array and a ``ragged`` flag to each record. Both are null for non-record lines."""
    fields_df = lines.withColumn(
        "fields", when(is_record(), split("line_text", _SEPARATOR))
    )
    return fields_df.withColumn(
        "ragged", F.expr("array_size(fields) != array_size(columns)")
    )


def headers(lines: DataFrame) -> DataFrame:
    """Return ``file_path, feed, calc_dt, columns`` for each file that has a header."""
    return lines.where(is_header()).select("file_path", "feed", "calc_dt", "columns")


def field_at(position: Column) -> Column:
    """Return the field at a 0-based position in the output of :func:`with_fields`.

    The result is null for empty fields, ragged records and non-record lines.
    """
    return when(~col("ragged"), nullif(get("fields", position), lit("")))


def explode_cells(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per header column, with ``position``, ``column_name`` and ``value``.

    Lines that are not well-formed records get null values, so a header-only file still reports its columns.
    The name is null where it duplicates an earlier name in the header.
    """
    exploded_df = with_fields(lines).select(
        "*", posexplode("columns").alias("position", "column_name")
    )
    return exploded_df.withColumn("value", field_at(col("position")))


def with_positions(df: DataFrame, column_names: Collection[str]) -> DataFrame:
    """Add ``positions``: the 0-based index of each of ``column_names`` in the row's ``columns``, or -1 if missing."""
    expr = f"transform(array({literal(list(column_names))}), name -> CAST(array_position(columns, name) AS int) - 1)"
    return df.withColumn("positions", F.expr(expr))


def parse_records_by_name(
    lines: DataFrame, types: ColumnTypes, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse records into typed rows. ``lines`` must have the ``positions`` of the columns in ``types``.

    Columns missing from a file are null. ``keep`` lists pass-through columns, such as ``calc_dt``, to select first.
    Check the delivery's profile beforehand: a ragged record fails the job, and values are assumed to fit their types.
    """
    ragged_error = raise_error(format_string("A record of %s is ragged.", "file_path"))
    fields = when(col("ragged"), ragged_error).otherwise(col("fields"))
    validated_df = with_fields(lines.where(is_record())).select(
        *keep, "positions", fields.alias("fields")
    )
    cast_exprs = {
        name: cast_sql(_field_expr(index), dtype)
        for index, (name, dtype) in enumerate(types.items())
    }
    return select_without_codegen(
        validated_df, {name: name for name in keep} | cast_exprs
    )


def _field_expr(index: int) -> str:
    """Build a SQL expression that extracts a field and converts an empty string to null.

    Avoids ``nullif``, whose argument the optimizer would move out of the ``select_without_codegen`` projection.
    """
    field = f"get(fields, positions[{index}])"
    return f"if({field} = '', NULL, {field})"


def renumber_lines_by_file(selected_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Convert ``line_no`` from split-relative to file-relative in ``selected_lines``, a subset of ``lines``."""
    keys = ["file_path", "split_start"]
    window = (
        Window.partitionBy("file_path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        lines.groupBy(keys)
        .count()
        .select(*keys, zeroifnull(F.sum("count").over(window)).alias("shift"))
    )
    renumbered_lines = selected_lines.join(offsets, keys).withColumn(
        "line_no", col("line_no") + col("shift")
    )
    return renumbered_lines.drop("split_start", "shift")


def inspect_files(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's ``column_count``, ``record_count``, ``ragged_count`` and ``status``.

    A file without a header is ``QUARANTINED``; the others are ``RAGGED``, ``HEADER_ONLY`` or ``VALID``.
    """
    counts = (
        with_fields(lines)
        .groupBy("file_path")
        .agg(
            F.max(array_size("columns")).alias("column_count"),
            count("ragged").alias("record_count"),
            count_if("ragged").alias("ragged_count"),
        )
    )
    status = (
        when(col("column_count") == 0, "QUARANTINED")
        .when(col("ragged_count") > 0, "RAGGED")
        .when(col("record_count") == 0, "HEADER_ONLY")
        .otherwise("VALID")
    )
    return (
        manifest.select("file_path")
        .join(counts, "file_path", "left")
        .fillna(0)
        .withColumn("status", status)
    )
