"""Asset documents: one nested record per asset with its client, lease, funding company and receivables.

A document is always one row of the document table. Its ``asset_json`` has the sections ``ASSET_DATA``,
``CLIENT_DATA`` and ``LEASE_DATA``. Receivables are stored in a second table, once per asset and day, as
pages whose ``recv_json`` is an array of full invoice rows. This bounds the row size however many invoices an
asset has. Both columns are variants, so new feed columns appear without a table schema change.

``body_hash`` and ``recv_hash`` are content hashes that exclude snapshot dates, allowing change detection
without reading the full documents. ``recv_hash`` is a sum of per-receivable hashes, so it is independent of
order and pagination but sensitive to duplicate rows.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Collection
from datetime import date, datetime
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    size,
    struct,
    to_variant_object,
    zeroifnull,
)

from dayfold.concurrency import map_parallel, run_parallel
from dayfold.fleet.tables import (
    ASSET_KEY,
    ASSETS,
    CLIENTS,
    FUNDING_LOOKUP,
    INVOICES,
    LEASES,
    SOURCE_DATE,
    with_funding,
)
from dayfold.functions.column_types import parse_columns
from dayfold.functions.keys import content_hash, key_number
from dayfold.functions.sql_text import timestamp_or_now, column, quoted
from dayfold.functions.variants import variant_to_array
from dayfold.operators.nesting import (
    PAGE_SIZE,
    paginate_children,
    build_sections_struct,
)
from dayfold.operators.partitioning import spread, clear_output_partitioning
from dayfold.operators.snapshots import business_dates
from dayfold.session import create_local_df
from dayfold.sources.extract import TableSource
from dayfold.sources.warehouse import DATE_PARTITION_COLUMNS, Warehouse

log = logging.getLogger(__name__)

DOCUMENTS_TABLE = "asset_documents"
BACKFILL_PROGRESS_TABLE = "document_backfills"

# The layout version recorded on every document, and its section names.
MAPPING_ID = "Inputs_Combined_V1"
SECTIONS = ("ASSET_DATA", "CLIENT_DATA", "LEASE_DATA")

# Join key between a document and its receivables: the date, and the client and asset numbers as decimals.
RECEIVABLES_KEY = ["calc_dt", "client_key", "asset_key"]

_KEY_TYPE = "decimal(38,0)"
_RECEIVABLES_KEY_SCHEMA = f"calc_dt date, client_key {_KEY_TYPE}, asset_key {_KEY_TYPE}"
DOCUMENT_SCHEMA = (
    f"{_RECEIVABLES_KEY_SCHEMA}, asset_id string, clientnumber string, fleetco_id bigint, ineligible_ind boolean, "
    "asset_json variant, body_hash bigint, load_timestamp timestamp_ntz, mapping_id string"
)
PAGE_SCHEMA = f"{_RECEIVABLES_KEY_SCHEMA}, recv_page int, recv_json variant, recv_count bigint, recv_hash decimal(38,0)"
_PROGRESS_SCHEMA = "run_name string, calc_dt date"


class DocumentInputs(NamedTuple):
    assets: DataFrame
    clients: DataFrame
    leases: DataFrame
    invoices: DataFrame
    lookup: DataFrame

    @classmethod
    def read(cls, tables: TableSource) -> DocumentInputs:
        return cls(
            *map_parallel(
                tables.spark,
                tables.read,
                (ASSETS, CLIENTS, LEASES, INVOICES, FUNDING_LOOKUP),
            )
        )

    def on(self, days: Collection[date]) -> DocumentInputs:
        """Filter each history input to ``days`` so that partition pruning applies to every scan."""
        return DocumentInputs(
            *(history.where(col("calc_dt").isin(*days)) for history in self[:-1]),
            self.lookup,
        )


class BuildReport(NamedTuple):
    documents: int
    seconds: float


class Documents(NamedTuple):
    """The single read interface for documents: ``bodies`` has one row per document, and the methods join ``pages``."""

    bodies: DataFrame
    pages: DataFrame

    def between(self, first: date, last: date) -> Documents:
        return Documents(
            *(df.where(col("calc_dt").between(first, last)) for df in self)
        )

    def with_sums(self, **page_metrics: Column) -> DataFrame:
        """Return one row per document with ``receivables_count`` and each named metric summed over its pages."""
        metrics = {"receivables_count": col("recv_count"), **page_metrics}
        sums_df = self.pages.groupBy(RECEIVABLES_KEY).agg(
            *(F.sum(value).alias(name) for name, value in metrics.items())
        )
        joined_df = self.bodies.join(
            clear_output_partitioning(sums_df), RECEIVABLES_KEY, "left"
        )
        return joined_df.withColumns({name: zeroifnull(col(name)) for name in metrics})

    def with_pages(self) -> DataFrame:
        """Return one row per document and page. A document without receivables gets one row with null ``recv_json``."""
        return self.with_sums().join(
            self.pages.select(*RECEIVABLES_KEY, "recv_page", "recv_json"),
            RECEIVABLES_KEY,
            "left",
        )

    def whole(self) -> DataFrame:
        """Return one row per document with all receivables in ``recv_json``, for consumers that can handle large rows."""
        receivables_df = self.pages.groupBy(RECEIVABLES_KEY).agg(
            flatten(collect_list(variant_to_array(col("recv_json")))).alias("all")
        )
        joined_df = self.bodies.join(
            clear_output_partitioning(receivables_df), RECEIVABLES_KEY, "left"
        )
        return joined_df.withColumn(
            "recv_json", coalesce("all", array()).cast("variant")
        ).drop("all")


def build_document_bodies(
    inputs: DocumentInputs, now: datetime | None = None
) -> DataFrame:
    """Build one document per distinct combination of asset row, client row, lease row and funding company.

    Each input is deduplicated before the joins, so duplicates cause no fan-out and the wide joined
    rows need no extra shuffle. Values remain structs until the final projection.
    """
    asset_struct = struct(*map(column, inputs.assets.columns))
    assets_df = inputs.assets.select(
        "calc_dt", *ASSET_KEY, "lendercode", asset_struct.alias("asset")
    )
    funded_df = spread(
        with_funding(assets_df, inputs.lookup, "fleetco_id").distinct(),
        inputs.assets.select("calc_dt"),
    )
    leases_df = inputs.leases.repartition("calc_dt", *ASSET_KEY).distinct()
    client_join_condition = "a.calc_dt = c.calc_dt AND a.clientnumber = c.clientid"
    lease_join_condition = "a.calc_dt = l.calc_dt AND a.clientnumber = l.clientnumber AND a.assetnumber = l.assetnumber"
    bodies_df = (
        funded_df.alias("a")
        .join(inputs.clients.distinct().alias("c"), expr(client_join_condition), "left")
        .join(leases_df.alias("l"), expr(lease_join_condition), "left")
        .select(
            "a.*",
            build_sections_struct(dict(zip(SECTIONS, ("a.asset", "c", "l")))).alias(
                "body"
            ),
        )
    )
    hash_fields = [
        field
        for name, history in zip(SECTIONS, inputs)
        for field in _columns_without_snapshot_dates(f"body.{name}", history)
    ]
    return bodies_df.select(
        "calc_dt",
        *(
            key_number(col(source_column), _KEY_TYPE).alias(name)
            for name, source_column in zip(RECEIVABLES_KEY[1:], ASSET_KEY)
        ),
        col("assetnumber").alias("asset_id"),
        "clientnumber",
        "fleetco_id",
        lit(False).alias("ineligible_ind"),
        to_variant_object("body").alias("asset_json"),
        expr(content_hash(["fleetco_id", *hash_fields])).alias("body_hash"),
        timestamp_or_now(now).alias("load_timestamp"),
        lit(MAPPING_ID).alias("mapping_id"),
    )


def build_receivable_pages(
    invoices: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Group invoice rows by asset and date, and split each group into pages."""
    key_columns = [col("calc_dt"), *(col(name).cast(_KEY_TYPE) for name in ASSET_KEY)]
    invoice_hash_sql = content_hash(
        _columns_without_snapshot_dates("invoice", invoices)
    )
    page_hash_sql = f"aggregate(rows, CAST(0 AS decimal(38,0)), (so_far, invoice) -> so_far + {invoice_hash_sql})"
    return paginate_children(
        invoices, dict(zip(RECEIVABLES_KEY, key_columns)), page_size
    ).select(
        *RECEIVABLES_KEY,
        col("page").alias("recv_page"),
        to_variant_object("rows").alias("recv_json"),
        size("rows").cast("bigint").alias("recv_count"),
        expr(page_hash_sql).alias("recv_hash"),
    )


def _columns_without_snapshot_dates(struct_path: str, history: DataFrame) -> list[str]:
    return [
        f"{struct_path}.{quoted(name)}"
        for name in history.columns
        if name not in ("calc_dt", SOURCE_DATE)
    ]


def receivables_table_name(documents_table: str = DOCUMENTS_TABLE) -> str:
    return f"{documents_table}_receivables"


def open_documents(warehouse: Warehouse) -> Documents:
    """Return the warehouse's documents, creating empty tables on first use."""
    warehouse.create(
        DOCUMENTS_TABLE, parse_columns(DOCUMENT_SCHEMA), DATE_PARTITION_COLUMNS
    )
    warehouse.create(
        receivables_table_name(), parse_columns(PAGE_SCHEMA), DATE_PARTITION_COLUMNS
    )
    return Documents(
        warehouse.read(DOCUMENTS_TABLE), warehouse.read(receivables_table_name())
    )


def rebuild_documents(
    warehouse: Warehouse,
    days: date | Collection[date],
    inputs: DocumentInputs | None = None,
    now: datetime | None = None,
    page_size: int = PAGE_SIZE,
) -> BuildReport:
    """Overwrite the stored documents for one or more dates. The inputs default to the warehouse's own tables.

    If this fails after one of the two tables is written, run it again.
    """
    start_time, days = time.monotonic(), [days] if isinstance(days, date) else days
    inputs = (inputs or DocumentInputs.read(warehouse)).on(days)
    open_documents(warehouse)
    document_count, _ = run_parallel(
        warehouse.spark,
        lambda: warehouse.replace_days(
            DOCUMENTS_TABLE, build_document_bodies(inputs, now), days
        ),
        lambda: warehouse.replace_days(
            receivables_table_name(),
            build_receivable_pages(inputs.invoices, page_size),
            days,
        ),
    )
    report = BuildReport(document_count, time.monotonic() - start_time)
    log.info("Stored %d documents in %.1f seconds.", *report)
    return report


def backfill_documents(
    warehouse: Warehouse,
    run_name: str,
    first: date = date.min,
    last: date = date.max,
    inputs: DocumentInputs | None = None,
    days_per_batch: int = 7,
) -> list[date]:
    """Rebuild the documents for every date in a range that has assets, and return the dates built by this call.

    Progress is recorded under ``run_name`` after each batch. Calling again with that name resumes where the
    run stopped; a new name rebuilds everything.
    """
    inputs = inputs or DocumentInputs.read(warehouse)
    warehouse.create(BACKFILL_PROGRESS_TABLE, parse_columns(_PROGRESS_SCHEMA))
    completed_days = business_dates(
        warehouse.read(BACKFILL_PROGRESS_TABLE).where(col("run_name") == run_name)
    )
    pending_days = [
        day
        for day in business_dates(inputs.assets)
        if first <= day <= last and day not in completed_days
    ]
    for days in batched(pending_days, days_per_batch):
        rebuild_documents(warehouse, days, inputs)
        progress_df = create_local_df(
            warehouse.spark, [(run_name, day) for day in days], _PROGRESS_SCHEMA
        )
        warehouse.append(BACKFILL_PROGRESS_TABLE, progress_df.coalesce(1))
    return pending_days
