"""Table loads driven by stored mappings. Each query stores one of the bundled mappings and runs it by name."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, size

from dayfold.fleet.mappings import register_functions, load_bundled_mapping
from dayfold.fleet.tables import (
    ASSET_KEY,
    ASSETS,
    CLIENTS,
    FUNDING_LOOKUP,
    HISTORY_TABLES,
    INVOICES,
    LEASES,
)
from dayfold.functions.amounts import total
from dayfold.functions.column_types import parse_columns
from dayfold.functions.variants import fields
from dayfold.operators.documents import extract
from dayfold.operators.snapshots import business_dates
from dayfold.plans.mappings.errors import VariableError
from dayfold.plans.mappings.load import load_mapping, run_mapping
from dayfold.plans.mappings.rows import RUN_TIME
from dayfold.plans.mappings.spec import parse_mapping
from dayfold.plans.mappings.store import StoredMapping, fetch_mapping, store_mapping
from dayfold.plans.mappings.variables import flatten_json, resolve_run_variables
from dayfold.queries.sandbox import CLOSED_DATE, Sandbox
from dayfold.sources.extract import Extract
from dayfold.sources.warehouse import DATE_PARTITION_COLUMNS

log = logging.getLogger(__name__)

_VARIABLES = "load_variables"


def _create_and_load(sandbox: Sandbox, name: str, calc_dt: date) -> DataFrame:
    """Run a bundled mapping that creates a target table with the same name, and return that table."""
    store_mapping(sandbox.warehouse, load_bundled_mapping(name))
    load_mapping(sandbox.warehouse, name, calc_dt, create_table=True)
    return sandbox.warehouse.read(name).drop(RUN_TIME)


def _load_with_variables(
    sandbox: Sandbox, name: str, calc_dt: date, columns: str
) -> DataFrame:
    """Run bundled mapping ``name`` to overwrite a date partition in a new table with the same name.

    Missing or invalid variables leave the table empty.
    """
    sandbox.warehouse.create(
        name,
        parse_columns(f"{columns}, {RUN_TIME} timestamp_ntz"),
        DATE_PARTITION_COLUMNS,
    )
    store_mapping(sandbox.warehouse, load_bundled_mapping(name))
    try:
        load_mapping(sandbox.warehouse, name, calc_dt)
    except VariableError as exc:
        log.warning("Mapping %s was refused. %s", name, exc)
    return sandbox.read_back(name, columns)


def load_mapping_documents(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Build flat asset documents with prefixed keys and a receivables array, and return their main fields."""
    sandbox = Sandbox(spark, data_dir, link=[*HISTORY_TABLES.values(), FUNDING_LOOKUP])
    paths = {
        "a_clientnumber": ("ASSET_JSON.A_CLIENTNUMBER", "string"),
        "a_vin": ("ASSET_JSON.A_VIN", "string"),
        "c_clientname": ("ASSET_JSON.C_CLIENTNAME", "string"),
        "l_remainingbookvalue": ("ASSET_JSON.L_REMAININGBOOKVALUE", "decimal(14,2)"),
    }
    columns = ["calc_dt", "asset_id", "fleetco_id", "ineligible_ind", "mapping_id"]
    documents_df = _create_and_load(sandbox, "flat_documents", calc_dt)
    return documents_df.select(
        *columns, *extract("asset_json", paths), "receivables_count"
    )


def load_mapping_create(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Create and populate a lease costs table with typed columns and two object columns, then read it back."""
    return _create_and_load(
        Sandbox(spark, data_dir, link=[LEASES]), "lease_costs", calc_dt
    ).select(
        "calc_dt",
        "asset_id",
        "client_id",
        "net_cost",
        *extract(
            "terms",
            {
                "contract": ("CONTRACT", "string"),
                "term_months": ("TERM_MONTHS", "bigint"),
            },
        ),
        *extract("rates", {"lease_rate": ("LEASE_RATE", "decimal(7,5)")}),
        size(fields(col("terms"))).alias("terms_keys"),
    )


def load_mapping_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's newly billed rows to a journal. The last day runs twice, so its rows are duplicated."""
    sandbox = Sandbox(spark, data_dir, link=[INVOICES])
    journal_name = "billing_journal"
    warehouse = sandbox.warehouse
    columns = (
        "calc_dt date, invoicenumber bigint, clientnumber decimal(18,0), assetnumber decimal(18,0), "
        f"billed_amount decimal(10,2), remark string, {RUN_TIME} timestamp_ntz"
    )
    warehouse.create(journal_name, parse_columns(columns))
    store_mapping(warehouse, load_bundled_mapping(journal_name))
    mapping = fetch_mapping(warehouse, journal_name)
    days = business_dates(warehouse.read(INVOICES))
    for day in days + days[-1:]:
        run_mapping(warehouse, mapping, day)
    return warehouse.read(journal_name).drop(RUN_TIME)


def load_mapping_delete(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Purge old snapshots and settled or stale rows from the invoice history, and count rows before and after."""
    sandbox = Sandbox(spark, data_dir, [INVOICES])
    store_mapping(sandbox.warehouse, load_bundled_mapping("invoice_purge"))
    load_mapping(sandbox.warehouse, "invoice_purge", calc_dt)
    before_df = (
        sandbox.extract.read(INVOICES)
        .groupBy("calc_dt")
        .agg(count("*").alias("rows_before"))
    )
    after_df = (
        sandbox.warehouse.read(INVOICES)
        .groupBy("calc_dt")
        .agg(
            count("*").alias("rows_after"),
            total("assetinvoiceopenar").alias("open_after"),
        )
    )
    return before_df.join(after_df, "calc_dt", "left").fillna(0)


def load_mapping_replace(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Restate a day's ineligible leases at their residual value, dropping those that have expired."""
    sandbox = Sandbox(spark, data_dir, link=[LEASES])
    _create_and_load(sandbox, "book_values", calc_dt)
    store_mapping(sandbox.warehouse, load_bundled_mapping("book_value_restatement"))
    load_mapping(sandbox.warehouse, "book_value_restatement", calc_dt)
    book_values_df = sandbox.warehouse.read("book_values")
    return book_values_df.select(
        "calc_dt", *ASSET_KEY, "leaseineligibleind", "book_value", "restated"
    )


def load_mapping_variables(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Load a past-due watch list whose thresholds and label come from the day's stored variables."""
    return _load_with_variables(
        Sandbox(spark, data_dir, link=[INVOICES, _VARIABLES]),
        "past_due_watch_list",
        calc_dt,
        "calc_dt date, invoicenumber bigint, clientnumber decimal(18,0), assetnumber decimal(18,0), "
        "assetinvoiceopenar decimal(10,2), days_past_due int, list_label string",
    )


def load_mapping_levels(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Compare each client's overdue amount with its credit limit, using that client's stored terms."""
    sandbox = Sandbox(spark, data_dir, link=[INVOICES, _VARIABLES])
    return _create_and_load(sandbox, "client_overdue", calc_dt).drop("calc_dt")


def load_mapping_grouped(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Aggregate assets by date, lender and vehicle type, with subtotals at each rollup level."""
    return _create_and_load(
        Sandbox(spark, data_dir, link=[ASSETS]), "asset_summary", calc_dt
    )


def load_mapping_join_chain(
    spark: SparkSession, data_dir: str, calc_dt: date = CLOSED_DATE
) -> DataFrame:
    """Full outer join assets to leases and flag lease terms that exceed the client's limit."""
    return _create_and_load(
        Sandbox(spark, data_dir, link=[ASSETS, LEASES, CLIENTS]),
        "lease_term_review",
        calc_dt,
    )


def load_mapping_custom(
    spark: SparkSession,
    data_dir: str,
    calc_dt: date = CLOSED_DATE,
    mapping: StoredMapping | None = None,
) -> DataFrame:
    """Store and run a custom ``mapping`` against the extract's tables, and return its target table.

    If the target is an extract table, a copy is modified; otherwise the target is created. The default mapping loads a
    collections worklist with its own joins, variables and registered function.
    """
    register_functions(spark)
    if mapping is None:
        return _load_with_variables(
            Sandbox(
                spark,
                data_dir,
                link=[*HISTORY_TABLES.values(), FUNDING_LOOKUP, _VARIABLES],
            ),
            "collections_worklist",
            calc_dt,
            "calc_dt date, fleetco_entity string, clientnumber string, clientname string, salesperson string, "
            "overdue_assets bigint, overdue_total decimal(20,2), book_value_at_risk decimal(20,2), next_step string",
        )
    sandbox = Sandbox(spark, data_dir, link=Extract(spark, data_dir).tables())
    warehouse = sandbox.warehouse
    target_table = parse_mapping(
        mapping, resolve_run_variables(warehouse, mapping, calc_dt)
    ).target_table
    if target_exists := warehouse.exists(target_table):
        sandbox.copy(target_table.lower())
    store_mapping(warehouse, mapping)
    load_mapping(warehouse, mapping.name, calc_dt, create_table=not target_exists)
    return warehouse.read(target_table).drop(RUN_TIME)


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored run variables' JSON arrays into one row per element and extract the client terms."""
    return flatten_json(
        Extract(spark, data_dir).read(_VARIABLES),
        "variable_json",
        ["variable_name", "calc_dt", "clientnumber"],
        parse_columns("grace_days int, credit_limit decimal(14,2), note string"),
    )
