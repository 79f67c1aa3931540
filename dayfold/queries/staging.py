"""Pre-load inspection of staged files: structure, data types and schema drift."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dayfold.fleet.tables import HISTORY_TABLES
from dayfold.operators import drift
from dayfold.operators.dedup import latest_rows
from dayfold.operators.inference import profile_columns, profile_deliveries
from dayfold.plans import inspection
from dayfold.plans.audit import AUDIT_LOG, last_log_id
from dayfold.plans.feeds import TYPE_OVERRIDES, FeedSettings
from dayfold.plans.ledger import LEDGER, get_finished_deliveries, with_pending_flag
from dayfold.plans.reconcile import reconcile_deliveries
from dayfold.queries.sandbox import STAGE_ARCHIVE, Sandbox, build_staged_file_filter
from dayfold.sources.archive import archived_headers, archived_lines
from dayfold.sources.extract import Extract


def read_feed_lines(extract: Extract, feeds: Collection[str]) -> DataFrame:
    """Read the archived file lines for the given feeds."""
    archive = extract.read(STAGE_ARCHIVE)
    return archived_lines(
        archive, archived_headers(archive).where(col("feed").isin(*feeds))
    )


def stage_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged files with their date, feed, RAW table and pending status according to the ledger."""
    sandbox = Sandbox(spark, data_dir, stage=build_staged_file_filter())
    manifest = sandbox.stage.files().manifest().drop("file_size")
    return with_pending_flag(
        manifest, get_finished_deliveries(sandbox.extract.read(LEDGER))
    )


def file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure of every staged file and quarantine those with no columns."""
    sandbox = Sandbox(spark, data_dir, stage=build_staged_file_filter())
    return inspection.quarantine_files(sandbox.warehouse, sandbox.stage.files())


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivery's schema: column names, column order and narrowest lossless types."""
    lines = (
        Sandbox(spark, data_dir, stage=build_staged_file_filter()).stage.files().lines()
    )
    return profile_columns(lines).select(
        "feed", "calc_dt", "column_name", "column_order", "data_type", "non_null"
    )


def type_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the active type overrides for each delivery and the number of values incompatible with them."""
    extract = Extract(spark, data_dir)
    settings = FeedSettings.from_tables(None, extract.read(TYPE_OVERRIDES))
    return inspection.build_override_report(
        read_feed_lines(extract, {override.feed for override in settings.overrides}),
        settings,
    )


def schema_drift_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered values that would fail to parse, overflow or be truncated when cast to the history types."""
    extract = Extract(spark, data_dir)
    return drift.count_conversion_errors(
        read_feed_lines(extract, HISTORY_TABLES),
        inspection.get_history_column_types(extract),
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all feeds' rejects for repair: lines with the wrong field count and values invalid for the history types."""
    sandbox = Sandbox(spark, data_dir)
    lines = archived_lines(sandbox.extract.read(STAGE_ARCHIVE))
    return inspection.store_rejects(
        sandbox.warehouse, lines, inspection.get_history_column_types(sandbox.extract)
    )


def schema_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when columns were added to or dropped from each feed."""
    return drift.build_schema_timeline(
        archived_headers(Extract(spark, data_dir).read(STAGE_ARCHIVE))
    )


def reconcile_schema_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery's columns as new, compatible or breaking, without altering the history tables."""
    sandbox = Sandbox(spark, data_dir, link=HISTORY_TABLES.values())
    profiles = profile_deliveries(read_feed_lines(sandbox.extract, HISTORY_TABLES))
    return reconcile_deliveries(sandbox.warehouse, profiles.values()).drop("problem")


def reconcile_schema_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new columns from each feed's latest delivery unless it has a breaking change. Return the new audit rows."""
    sandbox = Sandbox(spark, data_dir, [AUDIT_LOG, *HISTORY_TABLES.values()])
    warehouse = sandbox.warehouse
    archive = sandbox.extract.read(STAGE_ARCHIVE)
    latest_headers = latest_rows(
        archived_headers(archive).where(col("feed").isin(*HISTORY_TABLES)), ["feed"]
    )
    previous_log_id = last_log_id(warehouse.read(AUDIT_LOG))
    reconcile_deliveries(
        warehouse,
        profile_deliveries(archived_lines(archive, latest_headers)).values(),
        execute=True,
    )
    new_audit_rows = warehouse.read(AUDIT_LOG).where(col("log_id") > previous_log_id)
    return new_audit_rows.select(
        "log_id", "target_table", "column_name", "log_action", "status"
    )
