"""Build asset documents incrementally from a stream of asset snapshots."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_variant_object, variant_get

from dayfold.concurrency import run_parallel
from dayfold.fleet.documents import (
    DOCUMENT_SCHEMA,
    PAGE_SCHEMA,
    DocumentInputs,
    Documents,
    build_document_bodies,
    build_receivable_pages,
    receivables_table_name,
)
from dayfold.functions.column_types import parse_columns
from dayfold.functions.keys import FINGERPRINT_COLUMNS, row_fingerprint
from dayfold.functions.variants import content
from dayfold.operators.snapshots import business_dates
from dayfold.sources.extract import TableSource
from dayfold.sources.warehouse import DATE_PARTITION_COLUMNS, Warehouse
from dayfold.streaming.runner import run_available

_PARTITION_COLUMNS = ("calc_dt", "batch_id")


def stream_documents(
    assets: DataFrame,
    tables: TableSource,
    warehouse: Warehouse,
    table: str,
    checkpoint: str,
) -> Documents:
    """Write documents for asset rows not already in ``table``, and return all documents.

    The other inputs are reread from ``tables`` for each micro-batch. A batch writes its own partition under
    each date and deduplicates only against earlier batches, so a retry overwrites only its own rows.
    Receivables are written once per date, with the first batch that contains that date.
    """
    warehouse.create(
        table, parse_columns(f"{DOCUMENT_SCHEMA}, batch_id bigint"), _PARTITION_COLUMNS
    )
    warehouse.create(
        receivables_table_name(table),
        parse_columns(PAGE_SCHEMA),
        DATE_PARTITION_COLUMNS,
    )
    run_available(assets, checkpoint, partial(add_documents, tables, warehouse, table))
    return Documents(
        warehouse.read(table).drop("batch_id"),
        warehouse.read(receivables_table_name(table)),
    )


def add_documents(
    tables: TableSource,
    warehouse: Warehouse,
    table: str,
    assets: DataFrame,
    batch_id: int,
) -> None:
    """Write the documents for one micro-batch of asset rows. Rerun if only one of the two tables is written."""
    days, inputs = run_parallel(
        warehouse.spark,
        partial(business_dates, assets),
        partial(DocumentInputs.read, tables),
    )
    run_parallel(
        warehouse.spark,
        partial(
            _write_document_bodies,
            warehouse,
            table,
            inputs.on(days)._replace(assets=assets),
            days,
            batch_id,
        ),
        partial(
            _write_missing_receivables,
            warehouse,
            receivables_table_name(table),
            inputs,
            days,
        ),
    )


def _write_missing_receivables(
    warehouse: Warehouse, table: str, inputs: DocumentInputs, days: list[date]
) -> None:
    if new_days := set(days) - set(warehouse.days(table)):
        warehouse.replace_days(
            table, build_receivable_pages(inputs.on(new_days).invoices), new_days
        )


def _write_document_bodies(
    warehouse: Warehouse,
    table: str,
    inputs: DocumentInputs,
    days: list[date],
    batch_id: int,
) -> None:
    assets = inputs.assets
    if set(days) & set(warehouse.days(table)):
        previous_batches_df = warehouse.read(table).where(
            col("calc_dt").isin(days) & (col("batch_id") < batch_id)
        )
        existing_df = _with_fingerprint(
            previous_batches_df, variant_get("asset_json", "$.ASSET_DATA", "variant")
        ).select(*FINGERPRINT_COLUMNS)
        incoming_df = _with_fingerprint(assets, to_variant_object(struct("*")))
        assets = incoming_df.join(
            existing_df, list(FINGERPRINT_COLUMNS), "left_anti"
        ).drop(*FINGERPRINT_COLUMNS)
    bodies_df = build_document_bodies(inputs._replace(assets=assets))
    warehouse.overwrite(
        table, bodies_df.withColumn("batch_id", lit(batch_id)), _PARTITION_COLUMNS
    )


def _with_fingerprint(df: DataFrame, asset_variant: Column) -> DataFrame:
    return (
        df.withColumn("_asset", content(asset_variant))
        .select("*", *row_fingerprint(["_asset"]))
        .drop("_asset")
    )
