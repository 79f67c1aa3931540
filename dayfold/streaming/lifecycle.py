"""Track the lifecycle of items, such as invoices, from a stream of daily open-item snapshots."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    collect_set,
    flatten,
    max_by,
    min_by,
    sort_array,
    struct,
)

from dayfold.functions.amounts import array_total, total
from dayfold.session import create_local_df
from dayfold.sources.warehouse import Warehouse
from dayfold.streaming.runner import run_available
from dayfold.streaming.state_table import MAX_VERSIONS, StateTable


def track_lifecycles(
    snapshots_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: str,
    amount_column: str,
    checkpoint_dir: str,
    max_versions: int = MAX_VERSIONS,
) -> DataFrame:
    """Maintain per-item state in ``table``, and return each item's first and last dates and open amounts.

    An item is ``cleared`` if it is missing from the latest snapshot. Rows may arrive in any order. An
    item's state holds its snapshot dates and the totals for the first and last of those dates.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        daily_df = (
            batch_df.dropna(subset=[key])
            .groupBy(key, "calc_dt")
            .agg(total(amount_column).alias("open"))
        )
        return daily_df.groupBy(key).agg(
            sort_array(collect_set("calc_dt")).alias("days"),
            min_by("open", "calc_dt").alias("first_open"),
            max_by("open", "calc_dt").alias("last_open"),
        )

    state = StateTable(
        warehouse, table, [key], partial(_merge_states, key=key), max_versions
    )
    state.create(
        aggregate_batch(create_local_df(warehouse.spark, [], snapshots_df.schema))
    )
    input_df = snapshots_df.select(key, "calc_dt", amount_column)
    run_available(
        input_df,
        checkpoint_dir,
        lambda batch_df, batch_id: state.fold(aggregate_batch(batch_df), batch_id),
    )
    items_df = state.read().select(
        key,
        array_min("days").alias("first_seen"),
        array_max("days").alias("last_seen"),
        array_size("days").alias("days_seen"),
        "first_open",
        "last_open",
    )
    return items_df.withColumn(
        "cleared", col("last_seen") < items_df.agg(F.max("last_seen")).scalar()
    )


def _merge_states(states: DataFrame, key: str) -> DataFrame:
    """Merge each item's stored and new state, summing the totals when they share a first or last date."""
    grouped_df = states.groupBy(key).agg(
        collect_list(struct("days", "first_open", "last_open")).alias("parts")
    )
    merged_df = grouped_df.withColumn(
        "days", sort_array(array_distinct(flatten("parts.days")))
    )

    def sum_at_boundary(boundary_fn: Callable[..., Column], name: str) -> Column:
        boundary_states = F.filter(
            "parts", lambda state: boundary_fn(state["days"]) == boundary_fn("days")
        )
        return array_total(boundary_states[name]).alias(name)

    return merged_df.select(
        key,
        "days",
        sum_at_boundary(array_min, "first_open"),
        sum_at_boundary(array_max, "last_open"),
    )
