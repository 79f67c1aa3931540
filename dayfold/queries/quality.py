"""Data quality checks and profiling for the loaded history tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from dayfold.concurrency import map_parallel
from dayfold.fleet.tables import (
    ASSET_KEY,
    ASSETS,
    CLIENTS,
    DELTA_KEYS,
    FEED_KEYS,
    FUNDING_LOOKUP,
    HISTORY_TABLES,
    INVOICES,
    LEASES,
    SOURCE_DATE,
    asset_invoice_join_keys,
)
from dayfold.operators import profiling, quality, sketches
from dayfold.operators.reshape import union_with_label
from dayfold.operators.snapshots import business_dates, replay_changes
from dayfold.plans.checks import run_quality_suite
from dayfold.plans.ledger import LEDGER
from dayfold.queries.sandbox import CLOSED_DATE, STAGE_ARCHIVE, VEHICLE_CHANGES, Sandbox
from dayfold.sources.archive import count_archived_records
from dayfold.sources.extract import Extract

_REQUIRED_COLUMNS = {
    ASSETS: ["assetnumber", "clientnumber", "vin", "lendercode"],
    CLIENTS: ["clientid", "clientkey", "clientname"],
    LEASES: ["assetnumber", "clientnumber", "contractnumber", "remainingbookvalue"],
    INVOICES: ["invoicenumber", "clientnumber", "assetnumber", "assetinvoiceopenar"],
}


def _measure_tables(
    extract: Extract,
    tables: Iterable[str],
    metric_fn: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Compute metrics for several tables in one job, labeling each result in ``table_name``."""
    table_metrics = map_parallel(
        extract.spark,
        lambda table: (table.lower(), metric_fn(table, extract.read(table))),
        tables,
    )
    return union_with_label(dict(table_metrics), "table_name")


def quality_suite(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Run the post-load checks on every history table for one date and store the results."""
    sandbox = Sandbox(spark, data_dir, link=[LEDGER, *HISTORY_TABLES.values()])
    results = run_quality_suite(sandbox.warehouse, calc_dt, FEED_KEYS, SOURCE_DATE)
    return results.select("table_name", "check_name", "observed", "status")


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery's history row count equals the delivered rows plus those carried forward."""
    extract = Extract(spark, data_dir)
    keys = DELTA_KEYS["VEHICLE"]
    vehicles = extract.read(VEHICLE_CHANGES).select("calc_dt", *keys)
    staged_counts = count_archived_records(extract.read(STAGE_ARCHIVE)).where(
        col("feed").isin(*HISTORY_TABLES)
    )
    vehicle_counts = vehicles.groupBy(lit("VEHICLE").alias("feed"), "calc_dt").agg(
        count("*").alias("raw_rows")
    )
    history_counts = {
        feed: quality.count_history_rows(extract.read(table))
        for feed, table in HISTORY_TABLES.items()
    }
    history_counts["VEHICLE"] = quality.count_history_rows(
        replay_changes(vehicles, keys, business_dates(vehicles)), vehicles, keys
    )
    return quality.reconcile_counts(
        staged_counts.unionByName(vehicle_counts), history_counts, ["VEHICLE"]
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that occur more than once in a snapshot, with how many different versions they have."""
    keys_by_table = {HISTORY_TABLES[feed]: key for feed, key in FEED_KEYS.items()}

    def find_duplicates(table: str, history: DataFrame) -> DataFrame:
        duplicates = quality.find_duplicate_keys(
            history, keys_by_table[table]
        ).withColumnRenamed("clientid", "clientnumber")
        return duplicates.withColumns(
            {
                name: col(name).cast("string")
                for name in ASSET_KEY
                if name in duplicates.columns
            }
        )

    duplicates = _measure_tables(
        Extract(spark, data_dir), keys_by_table, find_duplicates
    )
    return duplicates.select(
        "table_name", "calc_dt", *ASSET_KEY, "invoicenumber", "row_count", "versions"
    )


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in the key and required columns of every snapshot."""
    return _measure_tables(
        Extract(spark, data_dir),
        _REQUIRED_COLUMNS,
        lambda table, history: quality.required_columns(
            history, _REQUIRED_COLUMNS[table]
        ),
    )


def history_row_counts(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Discover the history tables by name and report the row counts and date range of each."""
    extract = Extract(spark, data_dir)
    return _measure_tables(
        extract,
        extract.tables("*_hist"),
        lambda _, history: quality.summarize_history(history, calc_dt),
    )


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's rows that reference a client or asset missing from that day's snapshots."""
    tables = (ASSETS, CLIENTS, LEASES, INVOICES)
    assets, clients, leases, invoices = map_parallel(
        spark, Extract(spark, data_dir).read, tables
    )
    orphan_counts = {
        "ASSET_CLIENT": quality.count_orphans(
            assets, clients, {"clientnumber": col("clientid")}
        ),
        "LEASE_ASSET": quality.count_orphans(
            leases, assets, {name: col(name) for name in ASSET_KEY}
        ),
        "CLIENT_PARENT": quality.count_orphans(
            clients, clients, {"parentclientid": col("clientid")}
        ),
        "INVOICE_ASSET": quality.count_orphans(
            invoices, assets, asset_invoice_join_keys(invoices)
        ),
    }
    return union_with_label(orphan_counts, "link_name")


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, the lender codes whose rows the funding lookup join would silently drop or duplicate."""
    assets, lookup = map_parallel(
        spark, Extract(spark, data_dir).read, (ASSETS, FUNDING_LOOKUP)
    )
    coverage = quality.lookup_coverage(assets, lookup, "lendercode", "fleetco_id_input")
    return coverage.withColumnRenamed("fact_rows", "asset_rows")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each day's lease snapshot."""
    return profiling.column_profile(Extract(spark, data_dir).read(LEASES))


def key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the lease history's identifier columns, individually and in pairs, as candidate keys."""
    candidates = ["assetnumber", "assetsuffix", "clientnumber", "contractnumber", "vin"]
    return profiling.rank_candidate_keys(
        Extract(spark, data_dir).read(LEASES), candidates
    )


def type_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how close each history table's numeric columns are to an overflow that would fail a load."""
    return _measure_tables(
        Extract(spark, data_dir),
        HISTORY_TABLES.values(),
        lambda _, df: profiling.type_headroom(df),
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column of every history table."""
    return _measure_tables(
        Extract(spark, data_dir),
        HISTORY_TABLES.values(),
        lambda _, df: sketches.estimate_column_cardinality(df),
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of open invoice amounts to reveal distribution shifts between deliveries."""
    invoices = Extract(spark, data_dir).read(INVOICES)
    return sketches.estimate_daily_quantiles(
        invoices, "assetinvoiceopenar", [1, 25, 50, 75, 95, 99]
    )


def approx_heavy_clients(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the heavy hitters: clients that account for a large share of a history table's rows."""
    extract = Extract(spark, data_dir)
    tables = [ASSETS, LEASES, INVOICES]
    return _measure_tables(
        extract,
        tables,
        lambda _, df: sketches.find_heavy_hitters(df, "clientnumber", share),
    )
