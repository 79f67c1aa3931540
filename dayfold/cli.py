"""Run dayfold's jobs from a scheduler. The exit status is 1 if a job rejected data or a check failed."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dayfold.errors import Refusal
from dayfold.fleet.close import run_daily_close
from dayfold.fleet.documents import backfill_documents, rebuild_documents
from dayfold.fleet.mappings import register_functions
from dayfold.fleet.tables import FEED_KEYS, SOURCE_DATE
from dayfold.plans.checks import reconcile_loaded_feeds, run_quality_suite
from dayfold.plans.feeds import FeedSettings
from dayfold.plans.history import promote_history, replay_after
from dayfold.plans.ingest import LOADED, SKIPPED, Loader, build_outcome_report
from dayfold.plans.inspection import (
    get_history_column_types,
    quarantine_files,
    store_rejects,
)
from dayfold.plans.ledger import get_finished_days
from dayfold.plans.mappings.load import load_mapping
from dayfold.plans.mappings.store import StoredMapping, store_mapping
from dayfold.plans.reconcile import reconcile_schema
from dayfold.plans.widening import widen_history
from dayfold.queries.catalog import discover_queries
from dayfold.queries.sandbox import Sandbox
from dayfold.session import build_session
from dayfold.sources.exports import export_history, read_export
from dayfold.sources.stage import Delivery, Stage
from dayfold.sources.warehouse import DATE_PARTITION_COLUMNS, Warehouse
from dayfold.streaming.stage_watcher import ingest_available

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], bool]


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse.open(spark, options.database, options.location)


def _create_loader(spark: SparkSession, options: Namespace) -> Loader:
    warehouse = _warehouse(spark, options)
    settings = replace(FeedSettings.stored_in(warehouse), headroom=options.headroom)
    return Loader(
        warehouse,
        Stage(spark, options.stage, options.stage_name),
        settings,
        options.across_gaps,
    )


def _show(df: DataFrame, options: Namespace) -> bool:
    df.show(options.show, truncate=80)
    return True


def ingest(spark: SparkSession, options: Namespace) -> bool:
    """Load the staged files for a date or date range into RAW and history tables."""
    outcomes = _create_loader(spark, options).backfill(
        options.date, options.to or options.date, options.reload, options.feed
    )
    _show(build_outcome_report(spark, outcomes), options)
    return all(outcome.status in (LOADED, SKIPPED) for outcome in outcomes)


def watch(spark: SparkSession, options: Namespace) -> bool:
    """Load all staged files not yet recorded in the checkpoint, including late-arriving files."""
    ingest_available(_create_loader(spark, options), options.checkpoint)
    return True


def inspect(spark: SparkSession, options: Namespace) -> bool:
    """Record which files, lines and fields would be rejected for a date."""
    warehouse = _warehouse(spark, options)
    files = Stage(spark, options.stage).files(options.date, options.date)
    inspection_df = quarantine_files(warehouse, files)
    rejects_df = store_rejects(
        warehouse, files.lines(), get_history_column_types(warehouse)
    )
    _show(inspection_df, options)
    _show(rejects_df, options)
    return (
        rejects_df.isEmpty() and inspection_df.where("status = 'QUARANTINED'").isEmpty()
    )


def promote(spark: SparkSession, options: Namespace) -> bool:
    """Promote an existing RAW table to its feed's history table."""
    warehouse = _warehouse(spark, options)
    (promotion,) = promote_history(
        warehouse, options.feed, options.date, across_gaps=options.across_gaps
    )
    print("\n".join(promotion.check.problems) or f"Stored {promotion.hist_rows} rows.")
    return not promotion.check.problems


def replay(spark: SparkSession, options: Namespace) -> bool:
    """Rebuild a delta feed's snapshots after a date from their RAW tables. Required after reloading that date."""
    warehouse = _warehouse(spark, options)
    carry_forward = FeedSettings.stored_in(warehouse).carry(
        options.feed, options.across_gaps
    )
    days = replay_after(
        warehouse,
        Delivery(options.feed, options.date),
        get_finished_days(warehouse, options.feed),
        carry_forward,
    )
    print(f"Rebuilt {len(days)} dates.")
    return True


def widen(spark: SparkSession, options: Namespace) -> bool:
    """Widen the numeric types of a feed's history table and promote the deliveries blocked by the old types."""
    promotions = widen_history(
        _warehouse(spark, options), options.feed, across_gaps=options.across_gaps
    )
    for delivery, schema_check, hist_rows in promotions:
        print(
            delivery.calc_dt,
            "; ".join(schema_check.problems) or f"Stored {hist_rows} rows.",
        )
    return not any(promotion.check.problems for promotion in promotions)


def verify(spark: SparkSession, options: Namespace) -> bool:
    """Reconcile RAW and history row counts for every feed that the ledger shows as loaded on a date."""
    results_df = reconcile_loaded_feeds(
        _warehouse(spark, options), options.date, across_gaps=options.across_gaps
    )
    _show(results_df.drop("execution_time"), options)
    return results_df.where("status != 'PASS'").isEmpty()


def reconcile(spark: SparkSession, options: Namespace) -> bool:
    """Compare two table schemas and optionally add new columns to the target."""
    schema_check = reconcile_schema(
        _warehouse(spark, options), options.source, options.target, options.execute
    )
    for finding in schema_check.findings:
        print(
            finding.verdict, finding.column_name, finding.problem or finding.source_type
        )
    return not schema_check.problems


def store(spark: SparkSession, options: Namespace) -> bool:
    """Store a mapping file under the file's name."""
    text = options.file.read_text(encoding="utf-8")
    store_mapping(
        _warehouse(spark, options),
        StoredMapping.from_file_text(options.file.stem, text),
    )
    return True


def load(spark: SparkSession, options: Namespace) -> bool:
    """Run a stored mapping for a date."""
    register_functions(spark)
    print(
        load_mapping(
            _warehouse(spark, options), options.mapping, options.date, options.create
        )
    )
    return True


def documents(spark: SparkSession, options: Namespace) -> bool:
    """Rebuild and overwrite the asset documents for a date."""
    print(rebuild_documents(_warehouse(spark, options), options.date))
    return True


def rebuild(spark: SparkSession, options: Namespace) -> bool:
    """Backfill asset documents from a start date. Reuse the run name to resume."""
    rebuilt_days = backfill_documents(
        _warehouse(spark, options),
        options.run_name,
        options.date,
        options.to or date.max,
    )
    print(f"Rebuilt {len(rebuilt_days)} dates.")
    return True


def close(spark: SparkSession, options: Namespace) -> bool:
    """Run the daily close for a date, from staged files to stored documents, and show its control totals."""
    return _show(run_daily_close(_create_loader(spark, options), options.date), options)


def check(spark: SparkSession, options: Namespace) -> bool:
    """Run the post-load data quality checks for a date and store the results."""
    results_df = run_quality_suite(
        _warehouse(spark, options), options.date, FEED_KEYS, SOURCE_DATE
    )
    _show(results_df.drop("message"), options)
    return results_df.where("status = 'FAIL'").isEmpty()


def export(spark: SparkSession, options: Namespace) -> bool:
    """Export a history table to a new folder as CSV files."""
    export_history(_warehouse(spark, options).read(options.table), options.folder)
    return True


def restore(spark: SparkSession, options: Namespace) -> bool:
    """Restore a history table from exported files, overwriting the date partitions they cover."""
    warehouse = _warehouse(spark, options)
    export_df = read_export(spark, options.folder, warehouse.read(options.table).schema)
    print(
        f"Restored {warehouse.overwrite(options.table, export_df, DATE_PARTITION_COLUMNS)} rows."
    )
    return True


def query(spark: SparkSession, options: Namespace) -> bool:
    """Run a predefined query over a folder of Parquet tables."""
    try:
        return _show(discover_queries()[options.name](spark, options.data_dir), options)
    finally:
        Sandbox.discard_all()


_ARGUMENTS = {
    "date": {"type": date.fromisoformat, "help": "business date, as YYYY-MM-DD"},
    "stage": {"help": "stage folder"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "feed": {"type": str.upper},
    "file": {"type": Path},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--to": {"type": date.fromisoformat, "help": "last date of a range"},
    "--feed": {
        "type": str.upper,
        "action": "append",
        "help": "load only this feed; may be repeated",
    },
    "--reload": {
        "action": "store_true",
        "help": "also load deliveries that are finished",
    },
    "--stage-name": {"help": "what the ledger calls the stage; by default its folder"},
    "--across-gaps": {
        "action": "store_true",
        "help": "carry delta feeds over days without a snapshot",
    },
    "--headroom": {
        "type": int,
        "default": 0,
        "help": "integer digits to add to newly inferred decimals",
    },
    "--execute": {
        "action": "store_true",
        "help": "add the new columns unless any column is breaking",
    },
    "--create": {"action": "store_true", "help": "create or replace the target table"},
}

_LOAD_OPTIONS = "--stage-name --across-gaps --headroom"

_COMMANDS: dict[Command, str] = {
    ingest: f"stage date --to --feed --reload {_LOAD_OPTIONS}",
    watch: f"stage checkpoint {_LOAD_OPTIONS}",
    inspect: "stage date",
    promote: "feed date --across-gaps",
    replay: "feed date --across-gaps",
    widen: "feed --across-gaps",
    verify: "date --across-gaps",
    reconcile: "source target --execute",
    store: "file",
    load: "mapping date --create",
    documents: "date",
    rebuild: "run_name date --to",
    close: f"stage date {_LOAD_OPTIONS}",
    check: "date",
    export: "table folder",
    restore: "table folder",
    query: "name data_dir",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="dayfold", description=__doc__)
    parser.add_argument(
        "--database",
        default="landing",
        help="the warehouse's database (default: %(default)s)",
    )
    parser.add_argument(
        "--location", help="where to create that database if it does not exist"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        return 0 if options.command(spark or build_session(), options) else 1
    except Refusal as error:
        log.error("%s", error)
        return 1
