"""Reports on the receivables and leases that back the funding companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from dayfold.fleet.tables import ASSET_KEY, asset_invoice_join_keys, with_funding
from dayfold.functions.amounts import MONEY_TYPE, total
from dayfold.operators.dedup import deduplicate_rows
from dayfold.operators.joins import has_complete_key
from dayfold.operators.nesting import PAGE_SIZE, collect_in_order
from dayfold.operators.ordering import add_row_numbers, select_top_n
from dayfold.session import checkpoint_df

_ASSET_DAY = ["calc_dt", *ASSET_KEY]
_STATEMENT_LINE = ["invoiceduedate", "invoicenumber", "assetinvoiceopenar"]

# Aging buckets, defined as SQL predicates on the number of days past due.
_AGING_BUCKETS = {
    "NOT_DUE": "days_past_due < 0",
    "0_60": "days_past_due BETWEEN 0 AND 60",
    "61_270": "days_past_due BETWEEN 61 AND 270",
    "270_PLUS": "days_past_due > 270",
    "UNKNOWN": "days_past_due IS NULL",
}


def receivables_aging(
    invoices: DataFrame, assets: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Aggregate open receivables by day, funding company and aging bucket.

    An invoice row is counted once for each company that funds its asset, or under null if there is none. Both
    sides are pre-aggregated to one row per asset and day, so the aggregation and the join share a shuffle.
    """
    bucket_aggs = [
        struct(
            lit(bucket).alias("band"),
            count_if(expr(condition)).alias("invoice_rows"),
            F.sum(when(expr(condition), col("assetinvoiceopenar"))).alias("open_total"),
        )
        for bucket, condition in _AGING_BUCKETS.items()
    ]
    aged_invoices = invoices.withColumn(
        "days_past_due", datediff("calc_dt", "invoiceduedate")
    )
    asset_totals = aged_invoices.groupBy(_ASSET_DAY).agg(
        array(*bucket_aggs).alias("bands")
    )
    funded_assets = with_funding(assets, lookup, "fleetco_id").withColumns(
        asset_invoice_join_keys(invoices)
    )
    asset_companies = funded_assets.groupBy(_ASSET_DAY).agg(
        collect_set("fleetco_id").alias("companies")
    )
    return (
        asset_totals.join(asset_companies, _ASSET_DAY, "left")
        .select(
            "calc_dt", explode_outer("companies").alias("fleetco_id"), inline("bands")
        )
        .where(col("invoice_rows") > 0)
        .groupBy("calc_dt", "fleetco_id", "band")
        .agg(
            F.sum("invoice_rows").alias("invoice_rows"),
            total("open_total").alias("open_total"),
        )
    )


def client_concentration(
    leases: DataFrame, assets: DataFrame, lookup: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` clients by eligible book value per issuing trust and day, with their pool share."""
    eligible_leases = leases.where(
        (col("remainingbookvalue") > 0) & ~col("leaseineligibleind").eqNullSafe(1)
    )
    asset_totals = (
        deduplicate_rows(eligible_leases, [*_ASSET_DAY, "remainingbookvalue"])
        .groupBy(_ASSET_DAY)
        .agg(F.sum("remainingbookvalue").alias("book_value"))
    )
    funded_assets = with_funding(assets, lookup, "fleetco_entity")
    asset_trusts = funded_assets.groupBy(_ASSET_DAY).agg(
        collect_set("fleetco_entity").alias("trusts")
    )
    pool_keys = ["calc_dt", "fleetco_entity"]
    client_totals = checkpoint_df(
        asset_totals.join(asset_trusts, _ASSET_DAY)
        .withColumn("fleetco_entity", explode("trusts"))
        .groupBy(*pool_keys, "clientnumber")
        .agg(total("book_value").alias("book_value"))
    )
    pool_totals = client_totals.groupBy(pool_keys).agg(
        F.sum("book_value").cast("double").alias("pool_value")
    )
    top_clients = select_top_n(
        client_totals,
        [desc("book_value"), "clientnumber"],
        top_n,
        "client_rank",
        within=pool_keys,
    )
    share = (col("book_value") / col("pool_value")).alias("pool_share")
    return top_clients.join(pool_totals, pool_keys).select(
        *pool_keys, "client_rank", "clientnumber", "book_value", share
    )


def find_unbalanced_invoices(invoices: DataFrame) -> DataFrame:
    """Return each day's invoices whose total is missing, inconsistent or not the sum of their asset amounts."""
    keyed_invoices = invoices.dropna(subset=["invoicenumber"])
    deduped_df = deduplicate_rows(
        keyed_invoices,
        ["calc_dt", "invoicenumber", "invoicetotal", "assetinvoicetotal"],
    )
    stated_total = F.max("invoicetotal")
    allocated_total = total("assetinvoicetotal")
    failure_reason = (
        when(stated_total.isNull(), "NO_TOTAL")
        .when(stated_total != F.min("invoicetotal"), "TOTALS_DIFFER")
        .when(stated_total != allocated_total, "NOT_BALANCED")
    )
    invoice_checks = deduped_df.groupBy("calc_dt", "invoicenumber").agg(
        count("*").alias("asset_rows"),
        stated_total.alias("stated"),
        allocated_total.alias("allocated"),
        (stated_total - allocated_total).cast(MONEY_TYPE).alias("difference"),
        failure_reason.alias("problem"),
    )
    return invoice_checks.dropna(subset=["problem"])


def build_asset_statements(
    invoices: DataFrame, lines_per_sort: int = PAGE_SIZE
) -> DataFrame:
    """Collect open invoices per asset and day into ``receivables`` and ``invoice_list``, earliest due first.

    Long lists are sorted as pages across many tasks; only the final concatenation runs in a single task.
    """
    sorted_pages = sort_array(collect_list(struct("page", "receivables")))
    grouped_pages = statement_pages(invoices, lines_per_sort).groupBy(_ASSET_DAY)
    return _with_summaries(
        grouped_pages.agg(flatten(sorted_pages["receivables"]).alias("receivables"))
    )


def statement_pages(invoices: DataFrame, lines_per_page: int) -> DataFrame:
    """Like :func:`build_asset_statements`, but paginated to bound row size for assets with many invoices."""
    lines = invoices.where(has_complete_key(ASSET_KEY)).select(
        *_ASSET_DAY, *_STATEMENT_LINE
    )
    # Duplicate lines are interchangeable. A unique tiebreaker lets the sort spread them across tasks to avoid skew.
    order_by = [*map(asc_nulls_last, _STATEMENT_LINE), "copy"]
    numbered_df = add_row_numbers(
        lines.withColumn("copy", monotonically_increasing_id()),
        order_by,
        "line",
        _ASSET_DAY,
    )
    paged_df = numbered_df.withColumn("page", ceil(col("line") / lines_per_page))
    return _with_summaries(
        collect_in_order(
            paged_df, [*_ASSET_DAY, "page"], _STATEMENT_LINE, "receivables"
        )
    )


def _with_summaries(statements: DataFrame) -> DataFrame:
    return statements.withColumns(
        {
            "receivables_count": array_size("receivables").cast("bigint"),
            "invoice_list": array_join(
                col("receivables.invoicenumber").cast("array<string>"), ", "
            ),
        }
    )
