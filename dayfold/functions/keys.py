"""Column expressions for key normalization and row hashing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from zlib import crc32

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, upper, when

from dayfold.functions.sql_text import quoted

FINGERPRINT_COLUMNS = ("_fingerprint_high", "_fingerprint_low")

_DIGITS_PATTERN = r"^[0-9]+\z"


def key_number(text: Column, numeric_type: str = "decimal(38,0)") -> Column:
    """Cast a digits-only string key to a number, ignoring leading zeros. Return null for anything else.

    Spark would implicitly compare a string and a number as doubles, which conflates long IDs and fails on letters.
    """
    return when(text.rlike(_DIGITS_PATTERN), text.try_cast(numeric_type))


def register_key_number(spark: SparkSession) -> None:
    """Register :func:`key_number` as a SQL function. Catalyst inlines it, so it costs no more than a built-in."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION key_number(key_text STRING) RETURNS DECIMAL(38,0) "
        f"RETURN CASE WHEN key_text RLIKE r'{_DIGITS_PATTERN}' THEN try_cast(key_text AS DECIMAL(38,0)) END"
    )


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a code that source systems format inconsistently."""
    return upper(trim(text))


def content_hash(exprs: Iterable[str], seed: int = 0) -> str:
    """Build SQL for a 64-bit hash of columns or struct fields, given as SQL expressions.

    Each non-null value is hashed with a tag derived from its name. The hash therefore depends on which values
    are null, but not on column order or additional null columns. The struct keeps the generated methods small
    enough for the JVM to compile.
    """
    tagged_exprs = (
        f"if({expr} IS NULL, NULL, {crc32(expr.encode())}L), {expr}"
        for expr in sorted(exprs)
    )
    return f"xxhash64({seed}, struct({', '.join(tagged_exprs)}))"


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes of ``columns``, used in place of the values to avoid shuffling wide rows.

    With 128 bits, the chance of any collision among a trillion rows is below one in 10^14.
    """
    return [
        F.expr(content_hash(map(quoted, columns), seed)).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]
