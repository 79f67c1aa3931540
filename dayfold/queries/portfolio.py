"""Leasing portfolio analytics: receivables, book value, ownership and lineage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dayfold.concurrency import map_parallel
from dayfold.fleet import portfolio, relationships
from dayfold.fleet.second_source import reconcile_vehicles
from dayfold.fleet.tables import (
    ASSET_KEY,
    ASSETS,
    CLIENTS,
    DELTA_KEYS,
    FUNDING_LOOKUP,
    INVOICES,
    LEASES,
)
from dayfold.operators.changes import rollforward
from dayfold.operators.dedup import latest_rows
from dayfold.operators.snapshots import get_snapshot
from dayfold.queries.sandbox import CLOSED_DATE, VEHICLE_CHANGES
from dayfold.sources.extract import Extract


def _read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return map_parallel(spark, Extract(spark, data_dir).read, tables)


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's open receivables into aging buckets per funding company."""
    return portfolio.receivables_aging(
        *_read_tables(spark, data_dir, INVOICES, ASSETS, FUNDING_LOOKUP)
    )


def collect_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each asset's open invoices in due date order, as an array and as a single statement line."""
    return portfolio.build_asset_statements(Extract(spark, data_dir).read(INVOICES))


def statement_pages(
    spark: SparkSession, data_dir: str, lines_per_page: int = 40
) -> DataFrame:
    """Paginate each asset's statement so that row size stays bounded regardless of invoice count."""
    return portfolio.statement_pages(
        Extract(spark, data_dir).read(INVOICES), lines_per_page
    )


def invoice_allocation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the invoices whose per-asset amounts do not add up to their stated total."""
    return portfolio.find_unbalanced_invoices(Extract(spark, data_dir).read(INVOICES))


def portfolio_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each client's daily change in book value into additions, removals and revaluation."""
    return rollforward(
        Extract(spark, data_dir).read(LEASES), *ASSET_KEY, amount="remainingbookvalue"
    )


def client_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten clients by eligible book value per issuing trust and date."""
    return portfolio.client_concentration(
        *_read_tables(spark, data_dir, LEASES, ASSETS, FUNDING_LOOKUP)
    )


def cross_source_vehicles(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Reconcile vehicles between the two source systems by VIN."""
    assets_df, changes_df = _read_tables(spark, data_dir, ASSETS, VEHICLE_CHANGES)
    vehicles_df = latest_rows(
        changes_df.where(col("calc_dt") <= calc_dt), DELTA_KEYS["VEHICLE"]
    )
    return reconcile_vehicles(get_snapshot(assets_df, calc_dt), vehicles_df)


def client_hierarchy(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Resolve every client to its ultimate parent."""
    return relationships.build_client_hierarchy(
        get_snapshot(Extract(spark, data_dir).read(CLIENTS), calc_dt)
    )


def group_exposure(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Roll up open receivables through the client ownership hierarchy."""
    clients_df, invoices_df = _read_tables(spark, data_dir, CLIENTS, INVOICES)
    return relationships.compute_group_exposure(
        get_snapshot(clients_df, calc_dt), get_snapshot(invoices_df, calc_dt)
    )


def asset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the assets that are linked through transfers and replacements."""
    return relationships.asset_lineage(Extract(spark, data_dir).read(LEASES))
