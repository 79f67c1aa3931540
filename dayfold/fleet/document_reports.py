"""Reports that read only the stored asset documents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from dayfold.fleet.documents import Documents
from dayfold.fleet.tables import asset_invoice_join_keys
from dayfold.functions.amounts import MONEY_TYPE, array_total, sum_counts, total
from dayfold.operators.changes import change_kind, stack_with_previous_day, presence
from dayfold.operators.documents import (
    PathSpecs,
    extract,
    profile_keys,
    explode_list,
    explode_sections,
    unnest,
)
from dayfold.operators.joins import has_complete_key
from dayfold.operators.reshape import union_with_label
from dayfold.operators.snapshots import ONE_DAY

_ASSET_KEY = ["clientnumber", "asset_id"]


def _page_open_total() -> Column:
    return array_total(
        col("recv_json").cast(f"array<struct<assetinvoiceopenar:{MONEY_TYPE}>>")[
            "assetinvoiceopenar"
        ]
    )


def extract_document_values(
    documents: Documents, columns: Sequence[str], paths: PathSpecs
) -> DataFrame:
    """Return one row per document with ``columns`` and the typed values extracted at ``paths``."""
    return documents.bodies.select(*columns, *extract("asset_json", paths))


def _project_documents(documents: Documents, paths: PathSpecs) -> Documents:
    """Replace ``asset_json`` with the values at ``paths`` to avoid shuffling the full sections."""
    return documents._replace(
        bodies=extract_document_values(documents, ["*"], paths).drop("asset_json")
    )


def compute_document_totals(
    documents: Documents, columns: Sequence[str], paths: PathSpecs
) -> DataFrame:
    """Return the columns of :func:`extract_document_values` plus ``receivables_count`` and ``open_total``."""
    totals_df = _project_documents(documents, paths).with_sums(
        open_total=_page_open_total()
    )
    return totals_df.select(
        *columns, *paths, "receivables_count", col("open_total").cast(MONEY_TYPE)
    )


def compute_control_totals(documents: Documents, group_by: Sequence[str]) -> DataFrame:
    """Aggregate counts and amounts per group. A lease or receivable counts once per document that contains it."""
    paths = {
        "client": ("CLIENT_DATA.clientid", "string"),
        "lease": ("LEASE_DATA.assetnumber", "string"),
        "book_value": ("LEASE_DATA.remainingbookvalue", MONEY_TYPE),
    }
    receivables_count = col("receivables_count")
    return (
        _project_documents(documents, paths)
        .with_sums(open_total=_page_open_total())
        .groupBy(*group_by)
        .agg(
            count("*").alias("documents"),
            count("client").alias("with_client"),
            count("lease").alias("with_lease"),
            count_if(receivables_count == 0).alias("childless"),
            sum_counts(receivables_count).alias("receivables_count"),
            F.max(receivables_count).alias("longest_list"),
            total("open_total").alias("open_total"),
            total("book_value").alias("book_value"),
        )
    )


def explode_receivables(
    documents: Documents,
    columns: Sequence[str],
    paths: PathSpecs,
    receivable_paths: PathSpecs,
) -> DataFrame:
    """Return one row per document and receivable. A document without any gets one row with null receivable values."""
    pages_df = _project_documents(documents, paths).with_pages()
    return unnest(
        pages_df, [*columns, *paths, "receivables_count"], "recv_json", receivable_paths
    )


def profile_document_keys(documents: Documents) -> DataFrame:
    """Report which keys occur in the sections and receivables, and how often they are populated."""
    sections_df = explode_sections(documents.bodies, "asset_json")
    return profile_keys(
        sections_df.unionByName(explode_list(documents.with_pages(), "recv_json"))
    )


def get_document_changes(documents: Documents, calc_dt: date) -> DataFrame:
    """Return assets whose documents on ``calc_dt`` differ from the previous day, ignoring snapshot dates and load time.

    Only the documents' keys and hashes are read.
    """
    hashes_df = documents.between(calc_dt - ONE_DAY, calc_dt).with_sums(
        recv_hash=col("recv_hash")
    )
    bodies_df = (
        stack_with_previous_day(hashes_df, [calc_dt])
        .groupBy(*_ASSET_KEY, "body_hash")
        .agg(
            *presence(),
            F.max(when(~col("is_current"), col("recv_hash"))).alias("old_list"),
            F.max(when(col("is_current"), col("recv_hash"))).alias("new_list"),
        )
    )
    diff_df = bodies_df.groupBy(_ASSET_KEY).agg(
        bool_or("before").alias("before"),
        bool_or("after").alias("after"),
        bool_or(col("before") != col("after")).alias("body_changed"),
        (F.max("old_list") != F.max("new_list")).alias("receivables_changed"),
    )
    return diff_df.select(
        *_ASSET_KEY,
        change_kind(col("body_changed") | col("receivables_changed")).alias(
            "change_kind"
        ),
        when(col("before") & col("after"), col("body_changed")).alias("body_changed"),
        "receivables_changed",
    ).dropna(subset=["change_kind"])


def reconcile_receivables(
    documents: Documents, assets: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Reconcile invoice rows with the documents, classifying them as included once, duplicated or missing (by reason).

    For each ``outcome``, ``open_total`` is the open balance in the invoice history and ``documented_total``
    is the balance summed over the documents. The three tables are counted by asset in one aggregation.
    """
    join_keys = asset_invoice_join_keys(invoices)
    key_columns = ["calc_dt", *(value.alias(name) for name, value in join_keys.items())]
    document_totals_df = documents.with_sums(
        documented=_page_open_total()
    ).withColumnRenamed("asset_id", "assetnumber")
    sources = {
        "invoice": invoices.select(
            "calc_dt", *join_keys, col("assetinvoiceopenar").alias("owed")
        ),
        "asset": assets.select(*key_columns),
        "document": document_totals_df.select(*key_columns, "documented"),
    }
    per_asset_df = (
        union_with_label(sources, "part")
        .groupBy("calc_dt", *join_keys)
        .agg(
            count_if(col("part") == "invoice").alias("invoice_rows"),
            count_if(col("part") == "asset").alias("asset_rows"),
            count_if(col("part") == "document").alias("documents"),
            F.sum("owed").alias("owed"),
            F.sum("documented").alias("documented"),
        )
    )
    outcome = (
        when(~has_complete_key(list(join_keys)), "NO_KEY")
        .when(col("asset_rows") == 0, "UNKNOWN_ASSET")
        .when(col("documents") == 0, "NOT_FUNDED")
        .when(col("documents") == 1, "ONCE")
        .otherwise("REPEATED")
    )
    return (
        per_asset_df.where(col("invoice_rows") > 0)
        .groupBy("calc_dt", outcome.alias("outcome"))
        .agg(
            F.sum("invoice_rows").alias("invoice_rows"),
            total("owed").alias("open_total"),
            total("documented").alias("documented_total"),
        )
    )
