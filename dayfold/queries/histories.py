"""Queries that build, repair, compare and export snapshot history tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from dayfold.concurrency import map_parallel
from dayfold.fleet.tables import (
    ASSET_KEY,
    ASSETS,
    CLIENTS,
    DELTA_KEYS,
    LEASES,
    SOURCE_DATE,
)
from dayfold.functions.sql_text import literal
from dayfold.operators import changes
from dayfold.operators.dedup import greatest_per_key
from dayfold.operators.joins import has_complete_key
from dayfold.operators.snapshots import (
    business_dates,
    count_carried_rows_by_age,
    get_snapshot,
    with_business_date,
)
from dayfold.plans.feeds import FEED_CONFIG, FEED_CONFIG_COLUMNS, FeedSettings
from dayfold.plans.history import (
    carry_forward_condition,
    promote_history,
    replay_history,
    get_undelivered_rows,
)
from dayfold.plans.ledger import LEDGER, LedgerEntry, record
from dayfold.plans.table_changes import merge_into
from dayfold.queries.sandbox import CLOSED_DATE, VEHICLE_CHANGES, Sandbox
from dayfold.session import create_local_df
from dayfold.sources.exports import export_history, read_export
from dayfold.sources.extract import Extract
from dayfold.sources.stage import Delivery, history_table
from dayfold.sources.warehouse import DATE_PARTITION_COLUMNS

_VEHICLES = history_table("VEHICLE")


def _link_vehicle_deliveries(sandbox: Sandbox) -> list[Delivery]:
    """Expose each date's vehicle delta as a RAW table and mark it as loaded in the ledger."""

    def link_delivery(delivery: Delivery) -> LedgerEntry:
        sandbox.link(
            VEHICLE_CHANGES,
            delivery.raw_table,
            f"calc_dt = {literal(delivery.calc_dt)}",
        )
        return LedgerEntry(
            delivery, sandbox.extract.path(VEHICLE_CHANGES), (), raw_loaded=True
        )

    deliveries = [
        Delivery("VEHICLE", day)
        for day in business_dates(sandbox.extract.read(VEHICLE_CHANGES))
    ]
    record(sandbox.warehouse, map_parallel(sandbox.spark, link_delivery, deliveries))
    return deliveries


def promote_history_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the daily vehicle deltas into full snapshots. Rows are not carried forward across a missing day."""
    sandbox = Sandbox(spark, data_dir, [LEDGER])
    days = [delivery.calc_dt for delivery in _link_vehicle_deliveries(sandbox)]
    promote_history(sandbox.warehouse, "VEHICLE", days, FeedSettings(DELTA_KEYS))
    return sandbox.read_back(
        _VEHICLES,
        "calc_dt date, asset_id string, loaded_at timestamp_ntz, vin string, interest_rate decimal(10,8), "
        "garagestate string, sold_dt string",
    )


def carry_forward_rule(
    spark: SparkSession,
    data_dir: str,
    rule: str = "sold_dt IS NULL OR sold_dt = 'pending'",
) -> DataFrame:
    """Build vehicle snapshots using a stored carry-forward rule, which by default keeps only unsold vehicles.

    The result also includes the rows dropped by the rule, flagged as ``retired``.
    """
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse
    deliveries = _link_vehicle_deliveries(sandbox)
    config_rows = [("VEHICLE", True, key, False, rule) for key in DELTA_KEYS["VEHICLE"]]
    warehouse.replace(
        FEED_CONFIG, create_local_df(spark, config_rows, FEED_CONFIG_COLUMNS)
    )
    settings = FeedSettings.stored_in(warehouse)
    promote_history(
        warehouse, "VEHICLE", [delivery.calc_dt for delivery in deliveries], settings
    )

    output_schema = "calc_dt date, asset_id string, loaded_at timestamp_ntz, vin string, sold_dt string"
    result_df = sandbox.read_back(_VEHICLES, output_schema).withColumn(
        "retired", lit(False)
    )
    carry_config = settings.carry("VEHICLE")
    for delivery in deliveries:
        retired_df = get_undelivered_rows(warehouse, delivery, carry_config).where(
            ~carry_forward_condition(carry_config, delivery.calc_dt)
        )
        result_df = result_df.union(
            with_business_date(retired_df, delivery.calc_dt)
            .withColumn("retired", lit(True))
            .select(result_df.columns)
        )
    return result_df


def delta_replay_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle history from on-time rows, then replay the affected dates to include late-arriving rows."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse
    changes_df = sandbox.extract.read(VEHICLE_CHANGES)
    keys = DELTA_KEYS["VEHICLE"]
    is_late = datediff(col("loaded_at").cast("date"), "calc_dt") > 1
    on_time_df = changes_df.where(~is_late)
    replay_history(
        warehouse,
        _VEHICLES,
        on_time_df,
        keys,
        business_dates(on_time_df),
        across_gaps=True,
    )
    if late_days := business_dates(changes_df.where(is_late)):
        affected_days = {
            day
            for day in (*late_days, *warehouse.days(_VEHICLES))
            if day >= late_days[0]
        }
        replay_history(
            warehouse, _VEHICLES, changes_df, keys, affected_days, across_gaps=True
        )
    return warehouse.read(_VEHICLES).select(
        "calc_dt", "asset_id", "loaded_at", "interest_rate", "garagestate"
    )


def keyed_upsert(
    spark: SparkSession,
    data_dir: str,
    opened_on: date = date(2025, 4, 23),
    calc_dt: date = CLOSED_DATE,
) -> DataFrame:
    """Upsert a newer snapshot into a lease register, updating the date, balance and status of existing leases."""
    sandbox = Sandbox(spark, data_dir)
    target_table = "lease_register"
    leases_df = sandbox.extract.read(LEASES)
    sandbox.warehouse.replace(
        target_table, get_snapshot(leases_df, opened_on), DATE_PARTITION_COLUMNS
    )
    valid_df = get_snapshot(leases_df, calc_dt).where(has_complete_key(ASSET_KEY))
    deduped_df = greatest_per_key(
        valid_df,
        ASSET_KEY,
        ["remainingbookvalue", "leasestatus", "contractnumber", SOURCE_DATE],
    )
    merge_into(
        sandbox.warehouse,
        target_table,
        deduped_df,
        ASSET_KEY,
        update=["calc_dt", "remainingbookvalue", "leasestatus"],
    )
    return sandbox.warehouse.read(target_table).select(
        *ASSET_KEY,
        "contractnumber",
        "remainingbookvalue",
        "leasestatus",
        "calc_dt",
        SOURCE_DATE,
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the lease snapshots into a change feed of added, removed and changed keys, listing the changed columns."""
    return changes.diff_snapshots(
        Extract(spark, data_dir).read(LEASES), ASSET_KEY, ignore=[SOURCE_DATE]
    )


def history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the asset snapshots into SCD Type 2 intervals of unchanged lender and status."""
    return changes.build_state_intervals(
        Extract(spark, data_dir).read(ASSETS),
        [*ASSET_KEY, "lendercode", "vehiclestatus"],
    )


def history_export_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the client history to CSV and restore the table from the exported files."""
    sandbox = Sandbox(spark, data_dir)
    clients_df = sandbox.extract.read(CLIENTS)
    export_dir = f"{sandbox.folder}/export"
    export_history(clients_df, export_dir)
    sandbox.warehouse.replace(
        CLIENTS,
        read_export(spark, export_dir, clients_df.schema),
        DATE_PARTITION_COLUMNS,
    )
    return sandbox.warehouse.read(CLIENTS).select(
        "calc_dt",
        "clientkey",
        "clientid",
        "clientname",
        "address2",
        "zip",
        "marketdescription",
        "creditexpirationdate",
        "lastupdate",
    )


def carried_row_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of carried-forward rows in each vehicle snapshot, grouped by age."""
    return count_carried_rows_by_age(
        Extract(spark, data_dir).read(VEHICLE_CHANGES), DELTA_KEYS["VEHICLE"]
    )
