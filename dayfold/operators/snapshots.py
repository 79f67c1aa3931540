"""Read daily snapshots and build them from delta feeds, which deliver only changed rows.

A history table holds a full snapshot for each business date, ``calc_dt``. When a delta feed delivers a key,
the new rows fully replace all earlier rows for that key. Keys are never deleted, and null is a valid key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    concat,
    count,
    datediff,
    explode,
    expr,
    isnull,
    lit,
)

from dayfold.functions.sql_text import column, literal
from dayfold.operators.joins import join_null_safe, missing_keys

ONE_DAY = timedelta(days=1)


def get_snapshot(history: DataFrame, calc_dt: date) -> DataFrame:
    """Return the rows for ``calc_dt``. The filter prunes partitions or is pushed down to the Parquet scan."""
    return history.where(col("calc_dt") == calc_dt)


def business_dates(history: DataFrame) -> list[date]:
    """Return the distinct business dates in ascending order. One row per day is small enough to collect."""
    return sorted(row.calc_dt for row in history.select("calc_dt").distinct().collect())


def with_business_date(df: DataFrame, calc_dt: date) -> DataFrame:
    """Add ``calc_dt`` as the first column, replacing any existing one."""
    return df.drop("calc_dt").select(lit(calc_dt).alias("calc_dt"), "*")


def carry_forward(
    previous_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], calc_dt: date
) -> DataFrame:
    """Build a day's snapshot from its changes plus the previous snapshot's rows for all other keys."""
    carried_df = missing_keys(previous_df, changes_df, keys)
    return with_business_date(
        changes_df.unionByName(carried_df, allowMissingColumns=True), calc_dt
    )


def replay_changes(
    changes_df: DataFrame,
    keys: Sequence[str],
    dates: Sequence[date],
    across_gaps: bool = False,
) -> DataFrame:
    """Build the snapshots for all ``dates`` in one job, equivalent to applying :func:`carry_forward` daily.

    ``changes_df`` holds the rows delivered on those dates; a stored snapshot may serve as the first delivery.
    Each row is carried forward from its delivery date until its key is next delivered. Unless ``across_gaps``
    is set, rows are not carried past a calendar day that is missing from ``dates``.
    """
    snapshot_dates = set(dates)
    restart_dates = (
        []
        if across_gaps
        else [day for day in snapshot_dates if day - ONE_DAY not in snapshot_dates]
    )
    snapshot_dates_array, restart_dates_array = (
        expr(f"CAST(array({literal(sorted(date_values))}) AS array<date>)")
        for date_values in (snapshot_dates, restart_dates)
    )
    delivery_dates_df = changes_df.groupBy(*map(column, keys)).agg(
        collect_set("calc_dt").alias("_delivered")
    )
    valid_from = col("calc_dt")
    valid_until = array_min(
        F.filter(
            concat("_delivered", restart_dates_array), lambda day: day > valid_from
        )
    )
    versions_df = join_null_safe(changes_df, delivery_dates_df, keys).withColumn(
        "_until", valid_until
    )
    valid_dates = F.filter(
        snapshot_dates_array,
        lambda day: (day >= valid_from) & ((day < col("_until")) | isnull("_until")),
    )
    return versions_df.select(
        explode(valid_dates).alias("calc_dt"),
        *map(column, changes_df.drop("calc_dt").columns),
    )


def count_carried_rows_by_age(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows in each snapshot of a delta feed by days since their last delivery.

    Keys are never deleted, so a growing share of old rows indicates retired or stale keys.
    """
    deliveries_df = changes_df.select(
        "calc_dt", *keys, col("calc_dt").alias("delivered_on")
    )
    per_key_df = deliveries_df.groupBy(deliveries_df.columns).agg(
        count("*").alias("key_rows")
    )
    snapshots_df = replay_changes(
        per_key_df, keys, business_dates(changes_df), across_gaps=True
    )
    age_counts_df = snapshots_df.groupBy(
        "calc_dt", datediff("calc_dt", "delivered_on").alias("age_days")
    ).agg(count("*").alias("key_count"), F.sum("key_rows").alias("row_count"))
    return age_counts_df.withColumn(
        "row_share",
        col("row_count") / F.sum("row_count").over(Window.partitionBy("calc_dt")),
    )
