"""Strict type inference and validation for raw string values.

Spark's casts are too lenient for an exact load: they trim spaces and accept ``1e3``, ``yes`` or
``2025-4``. Only these formats are accepted here:

* boolean: ``true`` or ``false``, case-insensitive
* number: ``7``, ``-7.50`` or ``.00``
* date: a valid ``YYYY-MM-DD``
* timestamp: a valid ``YYYY-MM-DD HH:MM:SS`` with up to six fractional digits

Precision and scale are measured on the string, so values of any length are checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract,
    substring,
    substring_index,
    when,
)

from dayfold.functions.column_types import (
    BOOLEAN,
    DATE,
    NUMBER,
    TEXT,
    TIMESTAMP,
    ZONED_TIMESTAMP,
    ColumnType,
)

_NUMBER_PATTERN = r"^-?(?:[0-9]++(?:\.[0-9]++)?|\.[0-9]++)\z"
_DATE_OR_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?\z"
_BOOLEAN_PATTERN = r"^(?i:true|false)\z"

LIMITS_TYPE = "struct<family:string,integer_digits:int,scale:int,length:int>"

UNREADABLE = "unreadable"
OVERFLOWING = "overflowing"
TRUNCATED = "truncated"


def infer_type_family(text: Column) -> Column:
    """Infer the type family of ``text`` from its format. Return null for null input.

    This runs on every input value, so cheap byte comparisons first select the only regex that could match.
    """
    byte_length = octet_length(text)
    temporal_family = when(
        text.rlike(_DATE_OR_TIMESTAMP_PATTERN)
        & text.try_cast("timestamp_ntz").isNotNull(),
        when(byte_length == 10, DATE).otherwise(TIMESTAMP),
    )
    return (
        when(
            ~text.between("-", ":"),
            when(
                byte_length.isin(4, 5) & text.rlike(_BOOLEAN_PATTERN), BOOLEAN
            ).otherwise(TEXT),
        )
        .when(
            (byte_length >= 10) & (substring(text, 5, 1) == "-"),
            temporal_family.otherwise(TEXT),
        )
        .when(text.rlike(_NUMBER_PATTERN), NUMBER)
        .when(text.isNotNull(), TEXT)
    )


def _integer_part(number: Column) -> Column:
    return substring_index(number, ".", 1)


def integer_digits(number: Column) -> Column:
    """Count the digits before the decimal point, excluding leading zeros."""
    return (
        when(number >= "1", octet_length(_integer_part(number)))
        .when(number.startswith("0."), 0)
        .otherwise(octet_length(regexp_extract(number, "^-?0*([0-9]*)", 1)))
    )


def decimals(number: Column) -> Column:
    """Count the digits after the decimal point, including trailing zeros."""
    return greatest(
        octet_length(number) - octet_length(_integer_part(number)) - 1, lit(0)
    )


def is_zero_padded(number: Column) -> Column:
    """Check whether a number is zero-padded, like ``007``, which indicates an identifier."""
    return number.between("00", "0:") | number.between("-00", "-0:")


def min_scale_without_carry(number: Column) -> Column:
    """Return the minimum scale at which rounding adds no integer digit: 2 for ``99.95``, 0 for ``98.95``."""
    cannot_carry = number.between("1", "9") | number.startswith("0.0")
    return when(cannot_carry, 0).otherwise(
        octet_length(regexp_extract(number, r"^-?0*9*\.(9*[5-8]?)", 1))
    )


def get_type_limits(target: ColumnType) -> dict:
    """Return a type's limits as a dict matching :data:`LIMITS_TYPE`."""
    return {
        name: getattr(target, name)
        for name in ("family", "integer_digits", "scale", "length")
    }


def classify_conversion_error(
    text: Column, source_family: Column, target: Column
) -> Column:
    """Classify the error from converting ``text`` of ``source_family`` to a type with the limits in ``target``.

    ``unreadable`` and ``overflowing`` values cannot be converted. ``truncated`` values can, but lose decimal
    places or the time of day. The result is null for all other values, including null.
    """
    target_family = target["family"]
    scale = target["scale"]
    max_digits = target["integer_digits"]
    required_digits = integer_digits(text) + (
        scale < min_scale_without_carry(text)
    ).cast("int")
    significant_decimals = octet_length(regexp_extract(text, r"\.([0-9]*[1-9])", 1))
    numeric_error = when(
        (octet_length(text) > max_digits) & (required_digits > max_digits), OVERFLOWING
    ).when((decimals(text) > scale) & (significant_decimals > scale), TRUNCATED)
    is_temporal_target = target_family.isin(DATE, TIMESTAMP, ZONED_TIMESTAMP)
    return (
        when(target_family == TEXT, when(length(text) > target["length"], OVERFLOWING))
        .when((target_family == NUMBER) & (source_family == NUMBER), numeric_error)
        .when(
            (target_family == DATE)
            & (source_family == TIMESTAMP)
            & text.rlike(" .*[1-9]"),
            TRUNCATED,
        )
        .when(
            (source_family != target_family)
            & ~(is_temporal_target & source_family.isin(DATE, TIMESTAMP)),
            UNREADABLE,
        )
    )


def cast_sql(expr: str, target: ColumnType) -> str:
    """Wrap the SQL ``expr`` in a cast to ``target``, which it must fit. Numbers are rounded half away from zero."""
    if target.is_integer:
        expr = f"CAST({expr} AS decimal(38,0))"
    return f"CAST({expr} AS {target.cast_name})"
