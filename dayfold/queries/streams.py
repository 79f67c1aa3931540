"""Streaming queries that replay an extract in batches, stopping the stream after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from dayfold.fleet import document_stream
from dayfold.fleet.document_reports import compute_control_totals
from dayfold.fleet.documents import DOCUMENTS_TABLE
from dayfold.fleet.tables import ASSETS, DELTA_KEYS, HISTORY_TABLES, INVOICES
from dayfold.operators.quality import compute_column_totals
from dayfold.operators.reshape import union_with_label
from dayfold.plans.audit import AUDIT_LOG
from dayfold.plans.ingest import Loader
from dayfold.plans.ledger import LEDGER
from dayfold.queries.loading import create_loading_sandbox
from dayfold.queries.sandbox import STAGE_ARCHIVE, VEHICLE_CHANGES, Sandbox
from dayfold.sources.archive import iter_arrival_batches, restore_stage
from dayfold.sources.stage import history_table
from dayfold.streaming.current_rows import maintain_current_rows
from dayfold.streaming.lifecycle import track_lifecycles
from dayfold.streaming.monitors import track_load_activity, track_schema_runs
from dayfold.streaming.stage_watcher import ingest_available


def _ingest_in_arrival_order(
    sandbox: Sandbox, loader: Loader, archive: DataFrame
) -> dict[str, DataFrame]:
    """Restore and ingest archived files in arrival order, and return each feed's final history table."""
    for batch_df in iter_arrival_batches(archive):
        restore_stage(batch_df, sandbox.stage.folder)
        ingest_available(loader, f"{sandbox.folder}/checkpoint")
    staged_feeds = {
        row.feed
        for row in sandbox.stage.files().manifest().select("feed").distinct().collect()
    }
    tables = {
        feed: history_table(feed) for feed in staged_feeds | HISTORY_TABLES.keys()
    }
    return {
        feed: sandbox.warehouse.read(table)
        for feed, table in tables.items()
        if sandbox.warehouse.exists(table)
    }


def stream_ingest_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files in arrival order, including late ones, and count history rows and columns by feed and date."""
    sandbox, loader = create_loading_sandbox(spark, data_dir, None)
    column_counts = {
        feed: history.select("calc_dt", lit(len(history.columns)).alias("column_count"))
        for feed, history in _ingest_in_arrival_order(
            sandbox, loader, sandbox.extract.read(STAGE_ARCHIVE)
        ).items()
    }
    return (
        union_with_label(column_counts, "feed")
        .groupBy("feed", "calc_dt")
        .agg(count("*").alias("hist_rows"), F.max("column_count").alias("column_count"))
    )


def stream_ingest_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily column totals after late files invalidate loaded deliveries or change their column types."""
    sandbox, loader = create_loading_sandbox(
        spark, data_dir, None, HISTORY_TABLES.values()
    )
    on_time = sandbox.extract.read(STAGE_ARCHIVE)
    late = sandbox.extract.read("late_lines").join(
        on_time.select("file_path").distinct(), "file_path", "left_anti"
    )
    histories = _ingest_in_arrival_order(sandbox, loader, on_time.unionByName(late))
    return union_with_label(
        {feed: compute_column_totals(history) for feed, history in histories.items()},
        "feed",
    )


def stream_delta_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current state of each vehicle by applying change records in load order."""
    sandbox = Sandbox(spark, data_dir)

    def run_stream(changes: DataFrame, checkpoint: str) -> DataFrame:
        return maintain_current_rows(
            changes,
            sandbox.warehouse,
            "current_vehicles",
            DELTA_KEYS["VEHICLE"],
            checkpoint,
        )

    current_df = sandbox.replay(VEHICLE_CHANGES, "loaded_at", run_stream)
    return current_df.select(
        "asset_id",
        "calc_dt",
        "loaded_at",
        "vin",
        "interest_rate",
        "garagestate",
        "sold_dt",
    )


def stream_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents from streamed asset snapshots and return control totals by date and funding company."""
    sandbox = Sandbox(spark, data_dir)

    def run_stream(assets: DataFrame, checkpoint: str) -> DataFrame:
        return document_stream.stream_documents(
            assets, sandbox.extract, sandbox.warehouse, DOCUMENTS_TABLE, checkpoint
        )

    group_cols = ["calc_dt", "fleetco_id"]
    totals = compute_control_totals(
        sandbox.replay(ASSETS, "calc_dt", run_stream), group_cols
    )
    return totals.select(
        *group_cols, "documents", "childless", "receivables_count", "open_total"
    )


def stream_invoice_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each invoice from its first snapshot until it is cleared."""
    sandbox = Sandbox(spark, data_dir)

    def run_stream(snapshots: DataFrame, checkpoint: str) -> DataFrame:
        return track_lifecycles(
            snapshots,
            sandbox.warehouse,
            "invoice_lifecycles",
            "invoicenumber",
            "assetinvoiceopenar",
            checkpoint,
        )

    return sandbox.replay(INVOICES, "calc_dt", run_stream)


def stream_load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loads over a sliding 7-day window. Rows arrive by business date, so load times are out of order."""
    sandbox = Sandbox(spark, data_dir)

    def run_stream(ledger: DataFrame, checkpoint: str) -> DataFrame:
        return track_load_activity(
            ledger, sandbox.warehouse, "load_activity", checkpoint
        )

    return sandbox.replay(LEDGER, "calc_dt", run_stream)


def stream_schema_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group interleaved audit rows into schema check runs, and flag blocked and unfinished runs."""
    sandbox = Sandbox(spark, data_dir)

    def run_stream(audit_log: DataFrame, checkpoint: str) -> DataFrame:
        return track_schema_runs(
            audit_log, sandbox.warehouse, "schema_runs", checkpoint
        )

    return sandbox.replay(AUDIT_LOG, "log_id", run_stream)
