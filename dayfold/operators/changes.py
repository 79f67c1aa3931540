"""Change detection between daily snapshots. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    collect_set,
    concat_ws,
    date_add,
    date_sub,
    explode,
    get,
    inline,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from dayfold.functions.amounts import total
from dayfold.functions.keys import row_fingerprint
from dayfold.operators.dedup import deduplicate_rows
from dayfold.operators.joins import broadcast_by_row_count, join_null_safe
from dayfold.operators.reshape import unpivot_columns
from dayfold.operators.snapshots import ONE_DAY, business_dates
from dayfold.session import checkpoint_and_count

OPEN_END_DATE = date(2099, 12, 31)


def get_comparable_dates(history: DataFrame) -> list[date]:
    """Return the snapshot dates whose previous calendar day also has rows."""
    days = set(business_dates(history))
    return sorted(day for day in days if day - ONE_DAY in days)


def stack_with_previous_day(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the current and previous day's rows for each of ``dates``, distinguished by ``is_current``.

    Grouping the result by key compares the two days without a self-join, so duplicate keys do not fan out.
    """
    stacked_df = history.withColumn("is_current", explode(array(lit(False), lit(True))))
    comparison_date = when(col("is_current"), col("calc_dt")).otherwise(
        date_add("calc_dt", 1)
    )
    return stacked_df.withColumn("calc_dt", comparison_date).where(
        col("calc_dt").isin(*dates)
    )


def presence() -> list[Column]:
    """Return aggregates flagging whether a group has previous-day (``before``) and current-day (``after``) rows."""
    return [
        bool_or(~col("is_current")).alias("before"),
        bool_or("is_current").alias("after"),
    ]


def change_kind(has_changed: Column) -> Column:
    """Classify a key as ``ADDED``, ``REMOVED``, ``CHANGED`` or null, using the flags from :func:`presence`."""
    return (
        when(~col("before"), "ADDED")
        .when(~col("after"), "REMOVED")
        .when(has_changed, "CHANGED")
    )


def diff_snapshots(
    history: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()
) -> DataFrame:
    """Build a change feed with one row per date and key whose distinct rows differ from the previous day.

    For a changed key, ``changed_columns`` lists the columns whose sets of values differ. Changed keys are
    detected by row fingerprint, so only their rows need to be unpivoted for the column-level comparison.
    """
    value_columns = [
        name for name in history.columns if name not in ("calc_dt", *keys, *ignore)
    ]
    dates = get_comparable_dates(history)
    snapshot_keys = ["calc_dt", *keys]
    in_one_snapshot = col("before") != col("after")

    fingerprints = history.select(*snapshot_keys, *row_fingerprint(value_columns))
    versions = (
        stack_with_previous_day(fingerprints, dates)
        .groupBy(fingerprints.columns)
        .agg(*presence())
    )
    key_flags = versions.groupBy(snapshot_keys).agg(
        bool_or("before").alias("before"),
        bool_or("after").alias("after"),
        bool_or(in_one_snapshot).alias("differs"),
    )
    classified_df = key_flags.select(
        *snapshot_keys, change_kind(col("differs")).alias("change_kind")
    )
    changes, change_count = checkpoint_and_count(
        classified_df.dropna(subset=["change_kind"])
    )

    is_changed = col("change_kind") == "CHANGED"
    changed_keys = broadcast_by_row_count(changes, change_count).where(is_changed)
    changed_rows = join_null_safe(
        stack_with_previous_day(history, dates),
        changed_keys,
        snapshot_keys,
        "left_semi",
    )
    changed_columns = (
        unpivot_columns(changed_rows, [*snapshot_keys, "is_current"], value_columns)
        .groupBy(*snapshot_keys, "column_name", "value")
        .agg(*presence())
        .where(in_one_snapshot)
        .groupBy(snapshot_keys)
        .agg(sort_array(collect_set("column_name")).alias("names"))
    )
    return join_null_safe(changes, changed_columns, snapshot_keys, "left").select(
        *snapshot_keys,
        "change_kind",
        when(is_changed, concat_ws(",", "names")).alias("changed_columns"),
    )


def build_state_intervals(
    history: DataFrame, state_columns: Sequence[str]
) -> DataFrame:
    """Return one validity interval per combination of ``state_columns`` values and run of consecutive days.

    An interval that reaches the latest snapshot date ends on 2099-12-31. Only the distinct dates are collected
    for each state, so the set is bounded by the date range and a single shuffle is enough.
    """
    days = col("days")
    start_dates = F.filter(
        days, lambda day, index: ~date_sub(day, 1).eqNullSafe(get(days, index - 1))
    )
    end_dates = F.filter(
        days, lambda day, index: ~date_add(day, 1).eqNullSafe(get(days, index + 1))
    )
    intervals = (
        history.groupBy(*state_columns)
        .agg(sort_array(collect_set("calc_dt")).alias("days"))
        .select(
            *state_columns,
            inline(arrays_zip(start_dates, end_dates)).alias("start_dt", "end_dt"),
        )
    )
    is_open = col("end_dt") == history.agg(F.max("calc_dt")).scalar()
    return intervals.withColumn(
        "end_dt", when(is_open, lit(OPEN_END_DATE)).otherwise(col("end_dt"))
    )


def rollforward(
    history: DataFrame, owner_key: str, item_key: str, amount: str
) -> DataFrame:
    """Break down each owner's daily change in ``amount``: opening + added - removed + revalued = closing.

    An item's value is the sum over its distinct rows for that day.
    """
    stacked_df = stack_with_previous_day(
        deduplicate_rows(history, ["calc_dt", owner_key, item_key, amount]),
        get_comparable_dates(history),
    )
    value = zeroifnull(col(amount))
    is_current = col("is_current")
    item_totals = stacked_df.groupBy("calc_dt", owner_key, item_key).agg(
        F.sum(when(~is_current, value)).alias("old"),
        F.sum(when(is_current, value)).alias("new"),
    )
    old, new = col("old"), col("new")
    movements = {
        "opening": old,
        "added": when(old.isNull(), new),
        "removed": when(new.isNull(), old),
        "revalued": new - old,
        "closing": new,
    }
    return item_totals.groupBy("calc_dt", owner_key).agg(
        *(total(expr).alias(name) for name, expr in movements.items())
    )
