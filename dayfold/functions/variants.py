"""Helpers for reading VARIANT columns, which store documents and run variables."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    map_entries,
    map_filter,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from dayfold.functions.column_types import BOOLEAN, NUMBER, OTHER, ColumnType

_END_SENTINEL = "end of the JSON text"
_NUMERIC_TYPE_PATTERN = "^(BIGINT|DECIMAL|DOUBLE)"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to keep the last value of a duplicate JSON key instead of rejecting the input."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column) -> Column:
    """Parse a JSON string into a variant, returning null if it is malformed.

    Spark's parser stops after the first value and ignores the rest. Wrapping the input in an array,
    followed by a sentinel element, rejects such trailing content.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    is_fully_parsed = try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
    return when(is_fully_parsed, try_variant_get(wrapped, "$[0]", "variant"))


def variant_to_array(variant: Column) -> Column:
    """Cast an array variant to an array of variants. Return null for other variants."""
    return variant.try_cast("array<variant>")


def fields(variant: Column) -> Column:
    """Cast an object variant to a string map, keeping null-valued keys. Return null for other variants."""
    return variant.try_cast("map<string,string>")


def json_field(variant: Column, name: str, target: ColumnType) -> Column:
    """Extract a field from a parsed JSON object, returning null if its JSON type does not match ``target``.

    For example, ``"7"`` is not a number, ``7`` is not a string, and ``7.5`` is not an integer.
    """
    field = try_variant_get(variant, f'$["{name}"]', "variant")
    source_type = schema_of_variant(field)
    converted = field.try_cast(target.cast_name)
    if target.family == OTHER:
        return converted
    if target.family != NUMBER:
        return when(
            source_type == ("BOOLEAN" if target.family == BOOLEAN else "STRING"),
            converted,
        )
    is_valid_cast = lit(True) if target.scale else converted == field.try_cast("double")
    return when(source_type.rlike(_NUMERIC_TYPE_PATTERN) & is_valid_cast, converted)


def content(variant: Column) -> Column:
    """Return an object's non-null entries in key order, for comparison or hashing."""
    return map_entries(map_filter(fields(variant), lambda _, value: value.isNotNull()))
