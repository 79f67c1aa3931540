"""Column expressions for monetary amounts and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, log1p, signum, zeroifnull

MONEY_TYPE = "decimal(20,2)"


def total(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, treating nulls as 0."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TYPE)


def array_total(amounts: Column) -> Column:
    """Like :func:`total`, but sum the elements of an array."""
    return aggregate(
        amounts,
        lit(0).cast(MONEY_TYPE),
        lambda acc, x: (acc + zeroifnull(x)).cast(MONEY_TYPE),
    )


def sum_counts(count: Column | str) -> Column:
    """Sum a count column, treating nulls as 0."""
    return zeroifnull(F.sum(count))


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving ``log1p`` transform to compress long-tailed amounts. Zero maps to zero."""
    return signum(value) * log1p(F.abs(value.cast("double")))
