"""Column expressions for text and URLs, and helpers for adding columns without name collisions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    row_number,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def fingerprint(text: Column) -> Column:
    """Return a 16-byte hash of the text, for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it for each element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it does not collide with an existing column name."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def with_derived_columns(
    rows: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns derived from an expensive ``value``, evaluating it once per row even if they are filtered on."""
    temp_col = unique_column_name(rows, "_value")
    return (
        rows.withColumn(temp_col, explode(array(value)))
        .withColumns(derive_columns(col(temp_col)))
        .drop(temp_col)
    )


class Lookup:
    """A left join to a lookup table that has a unique ``key`` column.

    ``lookup[name]`` returns the table's value, or null for an unmatched key. Wrap the key in a struct for
    null-safe matching.
    """

    def __init__(self, rows: DataFrame, key: Column, table: DataFrame):
        self._key, table_key, self._found = (
            unique_column_name(rows, name) for name in ("_key", "_table_key", "_found")
        )
        lookup_df = table.select(
            col("key").alias(table_key),
            struct(*table.drop("key").columns).alias(self._found),
        )
        # Cast before joining: a cast in the join condition would cause a second shuffle in repeat_number.
        keyed_df = rows.withColumn(self._key, key.cast(table.schema["key"].dataType))
        self._joined = keyed_df.join(
            lookup_df, col(self._key) == col(table_key), "left"
        ).drop(table_key)

    def __getitem__(self, name: str) -> Column:
        return col(self._found)[name]

    def repeat_number(self, *order_by: Column) -> Column:
        """Return the zero-based row number among rows with the same key."""
        return (
            row_number().over(
                Window.partitionBy(self._key).orderBy(*order_by or [self._key])
            )
            - 1
        )

    def adding(self, **outputs: Column) -> DataFrame:
        """Return the input rows with the given columns added."""
        return self._joined.withColumns(outputs).drop(self._key, self._found)
