"""Streaming aggregations over the load ledger and the schema audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when, window

from dayfold.functions.column_types import get_column_types
from dayfold.operators.joins import join_null_safe
from dayfold.operators.ordering import add_latest_marker_position
from dayfold.plans.ledger import has_failed
from dayfold.plans.table_changes import merge_into
from dayfold.session import checkpoint_df, create_local_df
from dayfold.sources.warehouse import Warehouse
from dayfold.streaming.runner import run_available
from dayfold.streaming.state_table import MAX_VERSIONS, StateTable

# A few partitions suffice: the state is one row per calendar day, and each task pre-aggregates before the shuffle.
_PERIOD_STATE_PARTITIONS = 4

_RUN_KEY = ("run_start_id", "target_table")
_RUN_COUNTS = ("columns_checked", "columns_added", "errors", "closings")


def track_load_activity(
    ledger_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    checkpoint_dir: str,
    days: int = 7,
) -> DataFrame:
    """Maintain load metrics in ``table`` over sliding windows of ``days`` days, starting at each midnight.

    There is no watermark, so late-arriving rows are always counted. A load is late if it ran more than a
    day after its business date.
    """
    loaded_at = col("last_load_dttm")
    windowed_df = ledger_df.groupBy(window(loaded_at, f"{days} days", "1 day")).agg(
        count("*").alias("loads"),
        count_if(has_failed()).alias("failed"),
        count_if(datediff(loaded_at.cast("date"), "calc_dt") > 1).alias("late_loads"),
        F.max(loaded_at).alias("last_load_time"),
    )
    totals_df = windowed_df.select(
        col("window.start").alias("period_start"), *windowed_df.columns[1:]
    )

    def upsert(updates_df: DataFrame, _batch_id: int) -> None:
        merge_into(warehouse, table, checkpoint_df(updates_df), ["period_start"])

    warehouse.create(table, get_column_types(totals_df.schema))
    run_available(totals_df, checkpoint_dir, upsert, "update", _PERIOD_STATE_PARTITIONS)
    return warehouse.read(table)


def track_schema_runs(
    log_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    checkpoint_dir: str,
    max_versions: int = MAX_VERSIONS,
) -> DataFrame:
    """Aggregate audit events, which must arrive in ``log_id`` order, into one row of ``table`` per schema check.

    A run spans a target table's events from one ``STARTED`` event up to the next. It is ``BLOCKED`` if it
    has any error, ``PASSED`` once it completes successfully, and ``UNFINISHED`` otherwise.
    """
    state = StateTable(warehouse, table, _RUN_KEY, _merge_runs, max_versions)
    events_df = log_df.select(
        "log_id", "target_table", "column_name", "log_action", "status"
    )
    state.create(
        _aggregate_runs(create_local_df(warehouse.spark, [], events_df.schema))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state.fold(
            _aggregate_runs(
                _get_open_runs(state.read(), batch_df).unionByName(
                    batch_df, allowMissingColumns=True
                )
            ),
            batch_id,
        )

    run_available(events_df, checkpoint_dir, process_batch)
    outcome = (
        when(col("errors") > 0, "BLOCKED")
        .when(col("closings") > 0, "PASSED")
        .otherwise("UNFINISHED")
    )
    return state.read().withColumn("outcome", outcome).drop("closings")


def _get_open_runs(runs_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Rebuild the ``STARTED`` event of each table's latest prior run, which this batch may continue."""
    first_ids_df = batch_df.groupBy("target_table").agg(
        F.min("log_id").alias("first_id")
    )
    prior_df = join_null_safe(runs_df, first_ids_df, ["target_table"]).where(
        col("run_start_id") < col("first_id")
    )
    return prior_df.groupBy("target_table").agg(
        F.max("run_start_id").alias("log_id"), lit("STARTED").alias("status")
    )


def _aggregate_runs(log_df: DataFrame) -> DataFrame:
    status = col("status")
    has_column = col("column_name").isNotNull()
    run_events_df = add_latest_marker_position(
        log_df, ["target_table"], "log_id", status == "STARTED", "run_start_id"
    )
    return (
        run_events_df.dropna(subset=["run_start_id"])
        .groupBy(*_RUN_KEY)
        .agg(
            F.max("log_id").alias("last_log_id"),
            count_if(has_column).alias("columns_checked"),
            count_if((col("log_action") == "ADD_COLUMN") & (status == "SUCCESS")).alias(
                "columns_added"
            ),
            count_if(status == "ERROR").alias("errors"),
            count_if(~has_column & (status == "SUCCESS")).alias("closings"),
        )
    )


def _merge_runs(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_RUN_KEY).agg(
        F.max("last_log_id").alias("last_log_id"),
        *(F.sum(name).alias(name) for name in _RUN_COUNTS),
    )
