"""Null-safe, effective-dated and skew-aware joins for snapshot data."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from dayfold.functions.sql_text import column
from dayfold.operators.partitioning import clear_output_partitioning
from dayfold.session import checkpoint_and_count

MAX_BROADCAST_ROWS = 200_000

_INCOMPARABLE_TYPE_PATTERN = re.compile(r"\bvariant\b|\bmap<")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def has_complete_key(keys: Sequence[str]) -> Column:
    return all_of(column(key).isNotNull() for key in keys)


def broadcast_by_row_count(
    df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``max_rows``. Assumes that ``df`` has narrow rows."""
    return broadcast(df) if row_count <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint and count ``df``, then apply :func:`broadcast_by_row_count`."""
    return broadcast_by_row_count(*checkpoint_and_count(df), max_rows)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns.

    Also use this to join a per-key aggregate back to skewed data. A plain join would reuse the aggregate's
    partitioning, but adaptive query execution (AQE) only splits a skewed partition if both sides come
    directly from a shuffle, as they do here.
    """
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def missing_keys(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other_df``. Unlike ``NOT IN``, this is null-safe."""
    return join_null_safe(
        df, other_df.select(*map(column, keys)).distinct(), keys, "left_anti"
    )


def in_period(
    day: Column, start: str = "start_dt", end: str = "end_dt", open_ended: bool = False
) -> Column:
    """Check whether ``day`` is in an inclusive date range. A null end matches only if ``open_ended``."""
    on_or_before_end = day <= col(end)
    return (col(start) <= day) & (
        on_or_before_end | col(end).isNull() if open_ended else on_or_before_end
    )


def join_effective_dated(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    fact_key: str,
    lookup_key: str,
    value_columns: Sequence[str],
    open_ended: bool = False,
) -> DataFrame:
    """Add ``value_columns`` from each lookup row that matches a fact's key and is effective on its ``calc_dt``.

    Unmatched facts are dropped, and overlapping periods duplicate a fact. This is an equi-join on the key with
    the period as a residual condition; Spark broadcasts the lookup if its stored size allows.
    """
    periods_df = lookup_df.select(
        col(lookup_key).alias("_code"),
        col("start_dt").alias("_start"),
        col("end_dt").alias("_end"),
        *value_columns,
    )
    join_condition = (col(fact_key) == col("_code")) & in_period(
        col("calc_dt"), "_start", "_end", open_ended
    )
    return facts_df.join(periods_df, join_condition).drop("_code", "_start", "_end")


def join_aliased_table(
    left: DataFrame, table_df: DataFrame, alias: str, condition: str, how: str = "inner"
) -> DataFrame:
    """Add an aliased table to a join chain. The SQL ``condition`` may reference any alias in the chain so far.

    The join is planned so that AQE can split a hot key regardless of how ``table_df`` is partitioned. AQE cannot
    do this for a full outer join, so that case runs as a left join unioned with the unmatched right rows.
    """
    right = clear_output_partitioning(table_df).alias(alias)
    on = expr(condition)
    if how.replace("_", "") not in ("full", "outer", "fullouter"):
        return left.join(right, on, how)
    left_keys_df = left.drop(
        *(name for name in left.columns if name.lower() not in condition.lower())
    )
    if not any(
        _INCOMPARABLE_TYPE_PATTERN.search(dtype) for _, dtype in left_keys_df.dtypes
    ):
        left_keys_df = left_keys_df.distinct()
    unmatched_df = right.join(clear_output_partitioning(left_keys_df), on, "left_anti")
    return left.join(right, on, "left").union(
        unmatched_df.selectExpr(*["NULL"] * len(left.columns), "*")
    )
