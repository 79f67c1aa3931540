"""Load staged deliveries into RAW and history tables."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from dataclasses import replace
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from dayfold.concurrency import map_parallel
from dayfold.fleet import close
from dayfold.fleet.tables import ASSETS, FUNDING_LOOKUP, HISTORY_TABLES, INVOICES
from dayfold.functions.column_types import parse_columns
from dayfold.operators.conform import conform_to_schema
from dayfold.operators.reshape import union_with_label
from dayfold.operators.snapshots import ONE_DAY, get_snapshot
from dayfold.plans.feeds import FEED_CONFIG, TYPE_OVERRIDES, FeedSettings
from dayfold.plans.history import promote_history
from dayfold.plans.ingest import (
    LOADED,
    RAW_LOADED,
    Loader,
    LoadOutcome,
    build_outcome_report,
)
from dayfold.plans.inspection import get_history_column_types, store_rejects
from dayfold.plans.ledger import LEDGER
from dayfold.plans.widening import widen_history
from dayfold.queries.sandbox import (
    CLOSED_DATE,
    LOAD_DATE,
    Sandbox,
    build_staged_file_filter,
)
from dayfold.sources.archive import write_lines
from dayfold.sources.stage import Delivery, history_table


def create_loading_sandbox(
    spark: SparkSession,
    data_dir: str,
    files: Column | None,
    tables: Iterable[str] = (LEDGER, *HISTORY_TABLES.values()),
    calc_dt: date | None = None,
) -> tuple[Sandbox, Loader]:
    """Create a sandbox with the given extract ``tables`` and a loader using the extract's feed configuration.

    If ``calc_dt`` is set, limit the tables to that date and the previous day, which is all a single-day load reads.
    """
    sandbox = Sandbox(
        spark,
        data_dir,
        tables,
        stage=files,
        days=calc_dt and [calc_dt - ONE_DAY, calc_dt],
    )
    settings = FeedSettings.from_tables(
        *map_parallel(spark, sandbox.extract.read, (FEED_CONFIG, TYPE_OVERRIDES))
    )
    return sandbox, Loader(sandbox.warehouse, sandbox.stage, settings)


def ingest_day(
    spark: SparkSession, data_dir: str, calc_dt: date = LOAD_DATE
) -> DataFrame:
    """Load one date's files, skipping feeds already loaded, and report each feed's load status."""
    _, loader = create_loading_sandbox(
        spark, data_dir, build_staged_file_filter(calc_dt), calc_dt=calc_dt
    )
    return build_outcome_report(spark, loader.ingest_day(calc_dt)).drop(
        "calc_dt", "message"
    )


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all staged dates and report each delivery's load status."""
    _, loader = create_loading_sandbox(spark, data_dir, build_staged_file_filter())
    return build_outcome_report(spark, loader.backfill()).drop("file_count", "message")


def ingest_reload_day(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Reload a completed date from resent files and count history rows per feed and date, before and after."""
    sandbox, loader = create_loading_sandbox(
        spark, data_dir, build_staged_file_filter(calc_dt)
    )
    loader.ingest_day(calc_dt, reload=True)
    dfs_by_state = {
        state: union_with_label(
            {
                feed: source.read(table).select("calc_dt")
                for feed, table in HISTORY_TABLES.items()
            },
            "feed",
        )
        for state, source in {
            "rows_before": sandbox.extract,
            "rows_after": sandbox.warehouse,
        }.items()
    }
    count_exprs = (
        count_if(col("state") == state).alias(state) for state in dfs_by_state
    )
    return (
        union_with_label(dfs_by_state, "state")
        .groupBy("feed", "calc_dt")
        .agg(*count_exprs)
    )


def ingest_resume(
    spark: SparkSession, data_dir: str, calc_dt: date = LOAD_DATE
) -> DataFrame:
    """Simulate a failure between a feed's RAW and history writes, rerun the load and return that date's ledger rows."""
    sandbox, loader = create_loading_sandbox(
        spark, data_dir, build_staged_file_filter(calc_dt), calc_dt=calc_dt
    )
    raw_tables_written = count()

    def stop_after_first_raw_table(outcome: LoadOutcome) -> None:
        if outcome.status == RAW_LOADED and next(raw_tables_written) == 0:
            raise InterruptedError(
                f"Stopped before {outcome.delivery.hist_table} was written."
            )

    with suppress(InterruptedError):
        replace(loader, on_progress=stop_after_first_raw_table).ingest_day(calc_dt)
    loader.ingest_day(calc_dt)
    return get_snapshot(sandbox.warehouse.read(LEDGER), calc_dt).select(
        "stage_path",
        "base_name",
        "file_names",
        "raw_table",
        "hist_table",
        "raw_loaded",
        "hist_loaded",
        "enable_ind",
    )


def ingest_raw_templated(
    spark: SparkSession, data_dir: str, calc_dt: date = LOAD_DATE
) -> DataFrame:
    """Load invoice files with any column order into one RAW table, using the history table's column types."""
    sandbox = Sandbox(
        spark,
        data_dir,
        [LEDGER],
        [INVOICES],
        build_staged_file_filter(calc_dt, ["INVOICE"]),
    )
    Loader(sandbox.warehouse, sandbox.stage).ingest_raw("INVOICE", calc_dt)
    history_schema = sandbox.warehouse.read(INVOICES).drop("calc_dt").schema
    return sandbox.read_back(
        Delivery("INVOICE", calc_dt).raw_table, history_schema.toDDL()
    )


def ingest_raw_inferred(
    spark: SparkSession, data_dir: str, calc_dt: date = LOAD_DATE
) -> DataFrame:
    """Load asset values into a RAW table using schema inference and type overrides."""
    sandbox, loader = create_loading_sandbox(
        spark,
        data_dir,
        build_staged_file_filter(calc_dt, ["ASSET_VALUES"]),
        tables=[LEDGER],
    )
    loader.ingest_raw("ASSET_VALUES", calc_dt)
    return sandbox.read_back(
        Delivery("ASSET_VALUES", calc_dt).raw_table,
        "assetid string, fleetid string, assetstatus string, stipcostamt decimal(18,2), bookvalueamt decimal(20,4), "
        "chargeoffflag string, saleamt decimal(18,2), purchasedate date",
    )


def ingest_large_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load large single-file invoice deliveries and return all loaded records and rejected lines."""
    sandbox = Sandbox(spark, data_dir, link=[INVOICES])
    warehouse = sandbox.warehouse
    stage = sandbox.stage
    write_lines(sandbox.extract.read("bulk_lines"), stage.folder, order="line_order")
    outcomes = [
        Loader(warehouse, stage).ingest_raw(*delivery)
        for delivery in stage.files().deliveries()
    ]

    rejected_files = [
        file
        for outcome in outcomes
        if outcome.status != RAW_LOADED
        for file in outcome.files
    ]
    rejects_df = store_rejects(
        warehouse,
        stage.holding(rejected_files).lines(),
        get_history_column_types(warehouse),
    )
    output_ddl = (
        "file_path string, outcome string, line_no bigint, column_name string, bad_text string, invoicenumber bigint, "
        "clientnumber decimal(18,0), assetnumber decimal(18,0), assetinvoiceopenar decimal(10,2), remark string"
    )
    result_df = conform_to_schema(
        rejects_df.withColumnRenamed("reason", "outcome"), parse_columns(output_ddl)
    )
    for outcome in (outcome for outcome in outcomes if outcome.status == RAW_LOADED):
        metadata_columns = {
            "file_path": lit(outcome.files[0].file_path),
            "outcome": lit(LOADED),
        }
        result_df = result_df.union(
            sandbox.read_back(outcome.delivery.raw_table, output_ddl).withColumns(
                metadata_columns
            )
        )
    return result_df


def history_widen_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load asset values, widen the history's column types to recover blocked deliveries and return the full history."""
    feed = "ASSET_VALUES"
    sandbox, loader = create_loading_sandbox(
        spark, data_dir, build_staged_file_filter(feeds=[feed]), tables=()
    )
    loader.backfill()
    warehouse = sandbox.warehouse
    hist_table = history_table(feed)
    promotions = widen_history(warehouse, feed, loader.settings)
    recovered_dates = [
        promotion.delivery.calc_dt
        for promotion in promotions
        if not promotion.check.problems
    ]
    book_type = (
        warehouse.types(hist_table).get("bookvalueamt")
        if warehouse.exists(hist_table)
        else None
    )
    history_df = sandbox.read_back(
        hist_table,
        "calc_dt date, assetid string, bookvalueamt decimal(20,4), appraiser string",
    )
    return history_df.withColumns(
        {
            "book_type": lit(book_type and book_type.name).cast("string"),
            "recovered": col("calc_dt").isin(recovered_dates),
        }
    )


def promote_history_full(
    spark: SparkSession, data_dir: str, calc_dt: date = LOAD_DATE
) -> DataFrame:
    """Promote an asset delivery with schema drift (one new column, one missing) and return the full history."""
    sandbox = Sandbox(
        spark,
        data_dir,
        [LEDGER, ASSETS],
        stage=build_staged_file_filter(calc_dt, ["ASSET"]),
    )
    outcome = Loader(sandbox.warehouse, sandbox.stage).ingest_raw("ASSET", calc_dt)
    if outcome and outcome.status == RAW_LOADED:
        promote_history(sandbox.warehouse, "ASSET", calc_dt)
    return sandbox.read_back(
        ASSETS,
        "calc_dt date, calcdate date, clientnumber string, assetnumber string, vin string, vehicletrim string, "
        "upfitcost decimal(14,2), telematicsid string",
    )


def daily_close(
    spark: SparkSession, data_dir: str, calc_dt: date = LOAD_DATE
) -> DataFrame:
    """Run the daily close from staged files to stored documents and return totals by funding company."""
    sandbox, loader = create_loading_sandbox(
        spark, data_dir, build_staged_file_filter(calc_dt), calc_dt=calc_dt
    )
    sandbox.link(FUNDING_LOOKUP)
    return close.run_daily_close(loader, calc_dt)
