"""The load ledger, which tracks the load status of each delivery.

There is one row per business date, stage path and feed. A delivery is finished once any of its rows has
both ``raw_loaded`` and ``hist_loaded`` true. A flag is set only after its table is written, and every load
step is idempotent, so the ledger may lag behind the tables but is never ahead of them.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, concat, count_if, lit

from dayfold.functions.column_types import parse_columns
from dayfold.functions.sql_text import timestamp_or_now
from dayfold.plans.table_changes import update_where
from dayfold.session import create_local_df
from dayfold.sources.stage import DELIVERY_COLUMNS, Delivery
from dayfold.sources.warehouse import DATE_PARTITION_COLUMNS, Warehouse

LEDGER = "load_ledger"

_ENTRY_COLUMNS = (
    "calc_dt date, stage_path string, file_names string, base_name string, raw_table string, "
    "raw_loaded boolean, hist_table string, hist_loaded boolean, enable_ind string"
)
_COLUMNS = (
    f"{_ENTRY_COLUMNS}, last_load_dttm timestamp_ntz, last_update_dttm timestamp_ntz"
)


class LedgerEntry(NamedTuple):
    """The state of one load attempt. ``enabled`` is false for a delivery that yields no columns."""

    delivery: Delivery
    stage_path: str
    file_names: Sequence[str]
    raw_loaded: bool = False
    hist_loaded: bool = False
    enabled: bool = True

    def as_row(self) -> tuple:
        return (
            self.delivery.calc_dt,
            self.stage_path,
            ", ".join(sorted(self.file_names)),
            self.delivery.feed,
            self.delivery.raw_table,
            self.raw_loaded,
            self.delivery.hist_table,
            self.hist_loaded,
            "Y" if self.enabled else "N",
        )


def is_finished() -> Column:
    return col("raw_loaded") & col("hist_loaded")


def has_failed() -> Column:
    """Return whether either load flag is false. A row with a null flag may be neither finished nor failed."""
    return ~col("raw_loaded") | ~col("hist_loaded")


def open_ledger(warehouse: Warehouse) -> DataFrame:
    """Read the ledger table, creating it if it does not exist."""
    warehouse.create(LEDGER, parse_columns(_COLUMNS), DATE_PARTITION_COLUMNS)
    return warehouse.read(LEDGER)


def get_finished_deliveries(ledger_df: DataFrame) -> DataFrame:
    """Return the ``feed`` and ``calc_dt`` of each finished delivery, one row per stage path it was loaded from."""
    return ledger_df.where(is_finished()).selectExpr("base_name AS feed", "calc_dt")


def filter_listed_deliveries(
    listed_df: DataFrame, deliveries: Collection[Delivery]
) -> set[Delivery]:
    """Return the ``deliveries`` that match ``listed_df`` on ``feed`` and ``calc_dt``, scanning only their dates."""
    if not deliveries:
        return set()
    pruned_df = listed_df.where(
        col("calc_dt").isin({delivery.calc_dt for delivery in deliveries})
    )
    keys_df = create_local_df(listed_df.sparkSession, deliveries, DELIVERY_COLUMNS)
    return {
        Delivery(row.feed, row.calc_dt)
        for row in pruned_df.join(keys_df, keys_df.columns, "semi").collect()
    }


def get_finished_days(warehouse: Warehouse, feed: str) -> list[date]:
    """Return the dates for which a feed has a finished load."""
    return _get_days_where(open_ledger(warehouse), feed, bool_or(is_finished()))


def get_blocked_days(warehouse: Warehouse, feed: str) -> list[date]:
    """Return the dates for which a feed's RAW table exists but has not been promoted to history."""
    is_blocked = bool_or("raw_loaded") & (count_if(is_finished()) == 0)
    days = _get_days_where(open_ledger(warehouse), feed, is_blocked)
    return [day for day in days if warehouse.exists(Delivery(feed, day).raw_table)]


def get_days_without_raw_table(
    warehouse: Warehouse, feed: str, days: Collection[date]
) -> list[date]:
    """Return the ``days`` for which a feed has ledger rows, but none with ``raw_loaded`` true."""
    return _get_days_where(
        open_ledger(warehouse).where(col("calc_dt").isin(*days)),
        feed,
        count_if("raw_loaded") == 0,
    )


def _get_days_where(
    ledger_df: DataFrame, feed: str, agg_condition: Column
) -> list[date]:
    days_df = (
        ledger_df.where(col("base_name") == feed)
        .groupBy("calc_dt")
        .agg(agg_condition.alias("holds"))
        .where("holds")
    )
    return sorted(row.calc_dt for row in days_df.collect())


def find_unrecorded_files(manifest_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the manifest files that are not listed in any ledger row for their delivery."""
    delimited_names = concat(lit(", "), ledger_df["file_names"], lit(", "))
    contains_file = delimited_names.contains(
        concat(lit(", "), manifest_df["file_name"], lit(", "))
    )
    same_delivery = (manifest_df["feed"] == ledger_df["base_name"]) & (
        manifest_df["calc_dt"] == ledger_df["calc_dt"]
    )
    return manifest_df.join(ledger_df, same_delivery & contains_file, "left_anti")


def with_pending_flag(files_df: DataFrame, finished_df: DataFrame) -> DataFrame:
    """Add a ``pending`` column that is true where ``feed`` and ``calc_dt`` have no match in ``finished_df``."""
    joined_df = files_df.join(
        finished_df.distinct().withColumn("pending", lit(False)),
        ["feed", "calc_dt"],
        "left",
    )
    return joined_df.select(
        *files_df.columns, coalesce("pending", lit(True)).alias("pending")
    )


def record(
    warehouse: Warehouse, entries: Sequence[LedgerEntry], now: datetime | None = None
) -> None:
    """Upsert entries in a single write to their date partitions, keeping the last entry for each key.

    An entry overwrites the flags and file names of earlier attempts, so a failed reload does not appear loaded
    and a repaired file is re-enabled.
    """
    latest_rows = {
        (entry.delivery, entry.stage_path): entry.as_row() for entry in entries
    }
    if not latest_rows:
        return
    updates_df = create_local_df(warehouse.spark, latest_rows.values(), _ENTRY_COLUMNS)
    existing_df = open_ledger(warehouse).where(
        col("calc_dt").isin({entry.delivery.calc_dt for entry in entries})
    )
    unchanged_df = existing_df.join(
        updates_df, ["calc_dt", "base_name", "stage_path"], "left_anti"
    )
    timestamped_df = updates_df.coalesce(1).withColumns(
        {
            "last_load_dttm": timestamp_or_now(now),
            "last_update_dttm": timestamp_or_now(now),
        }
    )
    warehouse.overwrite(
        LEDGER,
        unchanged_df.unionByName(timestamped_df, allowMissingColumns=True),
        DATE_PARTITION_COLUMNS,
    )


def set_history_loaded(
    warehouse: Warehouse, feed: str, days: Collection[date], now: datetime | None = None
) -> None:
    """Set ``hist_loaded`` on a feed's rows for ``days`` where ``raw_loaded`` is true, across all stage paths."""
    open_ledger(warehouse)
    condition = (
        col("calc_dt").isin(*days) & (col("base_name") == feed) & col("raw_loaded")
    )
    update_where(
        warehouse,
        LEDGER,
        condition,
        {"hist_loaded": lit(True), "last_update_dttm": timestamp_or_now(now)},
    )


def reopen_after_stuck_loads(warehouse: Warehouse, now: datetime | None = None) -> int:
    """Mark every day after a feed's latest stuck load for re-promotion, and return the number of rows updated.

    A load is stuck if it reached RAW but not the history table, so later snapshots were built without it.
    """
    stuck_df = open_ledger(warehouse).where(col("raw_loaded") & ~col("hist_loaded"))
    return update_where(
        warehouse,
        LEDGER,
        (col("calc_dt") > col("stuck_dt"))
        & col("hist_loaded")
        & (col("enable_ind") == "Y"),
        {"hist_loaded": lit(False), "last_update_dttm": timestamp_or_now(now)},
        using=stuck_df.groupBy("base_name").agg(F.max("calc_dt").alias("stuck_dt")),
        on=["base_name"],
    )
