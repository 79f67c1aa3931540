"""Queries that build asset documents and read them back from the documents table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, when

from dayfold.fleet import document_reports as reports
from dayfold.fleet import documents
from dayfold.fleet.second_source import VEHICLE_DOCUMENTS_TABLE, build_vehicle_documents
from dayfold.fleet.tables import DELTA_KEYS
from dayfold.functions.amounts import sum_counts
from dayfold.operators.documents import extract
from dayfold.operators.ordering import select_top_n
from dayfold.operators.quality import lookup_coverage
from dayfold.operators.snapshots import ONE_DAY, business_dates
from dayfold.queries.sandbox import CLOSED_DATE, Sandbox, build_staged_file_filter
from dayfold.sources.extract import Extract

_CLIENT_NAME = {"clientname": ("CLIENT_DATA.clientname", "string")}


def _build_and_read_documents(
    spark: SparkSession, data_dir: str, *days: date
) -> documents.Documents:
    sandbox = Sandbox(spark, data_dir)
    documents.rebuild_documents(
        sandbox.warehouse, days, documents.DocumentInputs.read(sandbox.extract)
    )
    return documents.open_documents(sandbox.warehouse)


def combine_documents(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Write each asset's document for ``calc_dt`` and return its client, lease and open receivables."""
    return reports.compute_document_totals(
        _build_and_read_documents(spark, data_dir, calc_dt),
        [
            "calc_dt",
            "asset_id",
            "fleetco_id",
            "ineligible_ind",
            "mapping_id",
            "clientnumber",
        ],
        _CLIENT_NAME | {"contractnumber": ("LEASE_DATA.contractnumber", "string")},
    )


def documents_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill documents for all dates in two runs, and reconcile asset row and document counts per date."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse
    inputs = documents.DocumentInputs.read(sandbox.extract)
    if days := business_dates(inputs.assets):
        documents.backfill_documents(
            warehouse, "rebuild", last=days[len(days) // 2], inputs=inputs
        )
    documents.backfill_documents(warehouse, "rebuild", inputs=inputs)

    coverage_df = lookup_coverage(
        inputs.assets, inputs.lookup, "lendercode", "fleetco_id_input"
    )
    asset_counts_df = coverage_df.groupBy("calc_dt").agg(
        F.sum("fact_rows").alias("asset_rows"),
        sum_counts(when(col("periods") == 0, col("fact_rows"))).alias("dropped_rows"),
    )
    control_totals_df = reports.compute_control_totals(
        documents.open_documents(warehouse), ["calc_dt"]
    )
    document_counts_df = control_totals_df.select(
        "calc_dt", "documents", "receivables_count", "longest_list"
    )
    return asset_counts_df.join(document_counts_df, "calc_dt", "left").fillna(0)


def document_extract(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Extract typed values from the stored documents by path. Missing keys return null."""
    paths = {
        "asset_number": ("ASSET_DATA.assetnumber", "string"),
        "delivery_date": ("ASSET_DATA.vehicledeliverydate", "date"),
        "telematics_id": ("ASSET_DATA.telematicsid", "string"),
        "client_name": ("CLIENT_DATA.clientname", "string"),
        "client_zip": ("CLIENT_DATA.zip", "string"),
        "client_updated": ("CLIENT_DATA.lastupdate", "timestamp_ntz"),
        "contract_number": ("LEASE_DATA.contractnumber", "string"),
        "lease_rate": ("LEASE_DATA.leaserate", "decimal(7,5)"),
    }
    return reports.extract_document_values(
        _build_and_read_documents(spark, data_dir, calc_dt),
        ["asset_id", "fleetco_id"],
        paths,
    )


def document_keys(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """List the keys in each section of the stored documents and how often they are populated."""
    return reports.profile_document_keys(
        _build_and_read_documents(spark, data_dir, calc_dt)
    )


def document_preview(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE, count: int = 5
) -> DataFrame:
    """Return the first ``count`` stored documents, ordered by asset, with their receivable counts."""
    sort_columns = ["asset_id", "clientnumber", "fleetco_id"]
    columns = ["calc_dt", *sort_columns, "receivables_count"]
    summary_df = (
        _build_and_read_documents(spark, data_dir, calc_dt).with_sums().select(columns)
    )
    return select_top_n(
        summary_df, [*map(asc_nulls_last, sort_columns)], count, "report_order"
    ).select("report_order", *columns)


def document_unnest(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Explode the receivables in the stored documents into rows, keeping the asset and client columns."""
    receivable_paths = {
        "invoicenumber": ("invoicenumber", "bigint"),
        "invoiceduedate": ("invoiceduedate", "date"),
        "assetinvoiceopenar": ("assetinvoiceopenar", "decimal(10,2)"),
        "assetinvoicepercentage": ("assetinvoicepercentage", "decimal(18,15)"),
    }
    stored_docs = _build_and_read_documents(spark, data_dir, calc_dt)
    return reports.explode_receivables(
        stored_docs,
        ["asset_id", "fleetco_id", "clientnumber"],
        _CLIENT_NAME,
        receivable_paths,
    )


def document_changes(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Return the assets whose documents changed since the previous day. Only these need to be sent downstream."""
    return reports.get_document_changes(
        _build_and_read_documents(spark, data_dir, calc_dt - ONE_DAY, calc_dt), calc_dt
    )


def document_reconciliation(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Reconcile the open receivables for ``calc_dt`` against the totals in the stored documents."""
    inputs = documents.DocumentInputs.read(Extract(spark, data_dir)).on([calc_dt])
    return reports.reconcile_receivables(
        _build_and_read_documents(spark, data_dir, calc_dt),
        inputs.assets,
        inputs.invoices,
    )


def vehicle_documents(
    spark: SparkSession, data_dir: str, calc_dt: date = date(2025, 5, 3)
) -> DataFrame:
    """Write vehicle documents from the second source system's staged files and return their main fields."""
    sandbox = Sandbox(
        spark,
        data_dir,
        stage=build_staged_file_filter(feeds=["ASSET_VALUES", *DELTA_KEYS]),
    )
    build_vehicle_documents(sandbox.warehouse, sandbox.stage, calc_dt)
    paths = {
        "assetid": ("ASSET_VALUES.assetid", "string"),
        "fleetid": ("ASSET_VALUES.fleetid", "string"),
        "bookvalueamt": ("ASSET_VALUES.bookvalueamt", "decimal(20,4)"),
        "vin": ("VEHICLE.vin", "string"),
        "interest_rate": ("VEHICLE.interest_rate", "decimal(10,8)"),
        "batterykwh": ("VEHICLE.batterykwh", "bigint"),
        "fleet_name": ("FLEET.fleet_name", "string"),
        "bankruptcy_type": ("FLEET.bankruptcy_type", "string"),
    }
    return sandbox.warehouse.read(VEHICLE_DOCUMENTS_TABLE).select(
        *extract("vehicle_json", paths)
    )
