"""Monitoring and repair queries for the load ledger and the schema audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dayfold.plans import monitoring
from dayfold.plans.audit import AUDIT_LOG
from dayfold.plans.ledger import LEDGER, reopen_after_stuck_loads
from dayfold.queries.sandbox import Sandbox
from dayfold.sources.extract import Extract


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each business date's loads by status."""
    return monitoring.load_summary(Extract(spark, data_dir).read(LEDGER))


def recent_activity(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 5, 1, 3)
) -> DataFrame:
    """Count loads in the last seven days, per feed and in total."""
    return monitoring.recent_activity(Extract(spark, data_dir).read(LEDGER), now)


def ledger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each business date's loads, newest first."""
    return monitoring.build_ledger_report(Extract(spark, data_dir).read(LEDGER))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a feed has no completed load. These gaps break snapshot carry-forward."""
    return monitoring.find_feed_gaps(Extract(spark, data_dir).read(LEDGER))


def ledger_reset(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 5, 2)
) -> DataFrame:
    """Mark the dates after each feed's latest stuck load for reprocessing, and return the updated ledger."""
    warehouse = Sandbox(spark, data_dir, [LEDGER]).warehouse
    reopen_after_stuck_loads(warehouse, now)
    return warehouse.read(LEDGER).select(
        "calc_dt",
        "stage_path",
        "base_name",
        "raw_loaded",
        "hist_loaded",
        "enable_ind",
        "last_load_dttm",
        "last_update_dttm",
    )


def status_view(
    spark: SparkSession, data_dir: str, pattern: str = "%REPAIRS%"
) -> DataFrame:
    """Return labelled schema check results for tables matching a LIKE pattern, newest first."""
    return monitoring.status_view(Extract(spark, data_dir).read(AUDIT_LOG), pattern)


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's most recent schema check and whether it blocks loading."""
    return monitoring.get_latest_runs(Extract(spark, data_dir).read(AUDIT_LOG))
