"""Daily close pipeline: ingest staged files and build the documents for one business date."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from dayfold.fleet.document_reports import compute_control_totals
from dayfold.fleet.documents import rebuild_documents, open_documents
from dayfold.fleet.tables import HISTORY_TABLES
from dayfold.plans.checks import reconcile_loaded_feeds
from dayfold.plans.ingest import LOADED, SKIPPED, Loader

log = logging.getLogger(__name__)


class CountMismatchError(RuntimeError):
    """A history table's row count does not reconcile with its RAW table."""


def run_daily_close(loader: Loader, calc_dt: date) -> DataFrame:
    """Load the day's four feeds, verify their row counts, rebuild the documents and return control totals.

    A feed that fails to load adds no rows. Rerunning after an interruption skips the completed feeds.
    """
    warehouse = loader.warehouse
    loaded_feeds = [
        outcome.delivery.feed
        for outcome in loader.ingest_day(calc_dt, feeds=HISTORY_TABLES)
        if outcome.status in (LOADED, SKIPPED)
        and warehouse.exists(outcome.delivery.raw_table)
    ]
    checks_df = reconcile_loaded_feeds(
        warehouse,
        calc_dt,
        loader.settings,
        loader.across_gaps,
        loaded_feeds,
        loader.now,
    )
    for check in checks_df.collect():
        if (
            check.hist_rows is None
            or check.hist_rows != check.raw_rows + check.carried_rows
        ):
            raise CountMismatchError(
                f"Documents were not built, because {check.feed} is {check.status}: {check.message}"
            )
        if check.status != "PASS":
            log.warning("%s of %s is %s.", check.feed, calc_dt, check.status)
    rebuild_documents(warehouse, calc_dt, now=loader.now)
    totals_df = compute_control_totals(
        open_documents(warehouse).between(calc_dt, calc_dt), ["fleetco_id"]
    )
    return totals_df.drop("childless", "longest_list")
