"""Post-load data quality checks and row count reconciliation, with results stored in the warehouse."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, format_string, lit, when

from dayfold.concurrency import map_parallel
from dayfold.errors import JOB_ERRORS, summarize_error
from dayfold.functions.sql_text import timestamp_or_now
from dayfold.operators.quality import classify_row_counts, run_snapshot_checks, verdict
from dayfold.operators.reshape import union_with_label
from dayfold.operators.snapshots import get_snapshot
from dayfold.plans.feeds import CarryForwardPolicy, FeedSettings
from dayfold.plans.history import carry_forward_condition, get_undelivered_rows
from dayfold.plans.ledger import get_finished_deliveries, is_finished, open_ledger
from dayfold.session import checkpoint_df, create_local_df
from dayfold.sources.stage import Delivery, history_table
from dayfold.sources.warehouse import DATE_PARTITION_COLUMNS, Warehouse, catalog_name

QUALITY_RESULTS = "quality_results"
COUNT_RESULTS = "count_results"

_COUNT_COLUMNS = (
    "feed string, is_delta boolean, has_raw boolean, has_hist boolean, "
    "raw_rows bigint, carried_rows bigint, hist_rows bigint, error string"
)


def run_quality_suite(
    warehouse: Warehouse,
    calc_dt: date,
    keys: Mapping[str, Sequence[str]],
    source_date: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Run quality checks on each feed's ``calc_dt`` snapshot and append the results to ``QUALITY_RESULTS``.

    ``keys`` maps each feed to its key columns. In addition to the checks in
    :func:`~dayfold.operators.quality.run_snapshot_checks`, ``LOAD_FINISHED`` verifies the load against the
    ledger. A failed check does not stop the others. Returns this run's results, a few rows per feed.
    """
    history_tables = {feed: history_table(feed).lower() for feed in keys}
    checks_by_table = {
        table: run_snapshot_checks(
            get_snapshot(warehouse.read(table), calc_dt), keys[feed], source_date
        )
        for feed, table in history_tables.items()
    }
    ledger_checks_df = (
        get_snapshot(open_ledger(warehouse), calc_dt)
        .where(is_finished())
        .agg(
            *(
                count_if(col("base_name") == feed).alias(table)
                for feed, table in history_tables.items()
            )
        )
        .unpivot([], None, "table_name", "observed")
        .withColumns(
            {"check_name": lit("LOAD_FINISHED"), "status": verdict(col("observed") > 0)}
        )
    )
    checks_df = (
        union_with_label(checks_by_table, "table_name")
        .unionByName(ledger_checks_df)
        .withColumns(
            {
                "message": format_string(
                    "%s counted %d rows for %s.", "check_name", "observed", "table_name"
                ),
                "execution_time": timestamp_or_now(now),
                "calc_dt": lit(calc_dt),
            }
        )
    )
    results_df = create_local_df(warehouse.spark, checks_df.collect(), checks_df.schema)
    warehouse.append(QUALITY_RESULTS, results_df.coalesce(1), DATE_PARTITION_COLUMNS)
    return results_df


def reconcile_loaded_feeds(
    warehouse: Warehouse,
    calc_dt: date,
    settings: FeedSettings | None = None,
    across_gaps: bool = False,
    feeds: Collection[str] | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Reconcile row counts for feeds the ledger marks as loaded on ``calc_dt``, optionally limited to ``feeds``.

    A snapshot's row count must equal the RAW rows plus the carried-forward rows, so ``across_gaps`` must match
    the value used for the load. ``status`` is the first match among ``HIST_MISSING``, ``RAW_MISSING``,
    ``UNREADABLE``, ``RAW_EMPTY`` (except for delta feeds), ``HIST_EMPTY``, ``MISMATCH`` and ``PASS``.
    The results are appended to ``COUNT_RESULTS`` and returned.
    """
    settings = settings or FeedSettings.stored_in(warehouse)
    loaded_df = get_finished_deliveries(
        get_snapshot(open_ledger(warehouse), calc_dt)
    ).distinct()
    loaded_df = (
        loaded_df if feeds is None else loaded_df.where(col("feed").isin(*feeds))
    )

    def count_rows(delivery: Delivery) -> tuple:
        return _count_stored(
            warehouse, delivery, settings.carry(delivery.feed, across_gaps)
        )

    counts = map_parallel(
        warehouse.spark,
        count_rows,
        _filter_deliveries_with_tables(warehouse, loaded_df, calc_dt),
    )
    counts_df = loaded_df.join(
        create_local_df(warehouse.spark, counts, _COUNT_COLUMNS), "feed", "left"
    ).fillna(False)
    status = (
        when(~col("has_hist"), "HIST_MISSING")
        .when(~col("has_raw"), "RAW_MISSING")
        .when(col("error").isNotNull(), "UNREADABLE")
        .otherwise(classify_row_counts(col("is_delta")))
    )
    count_message = format_string(
        "RAW %s + carried %s against history %s.",
        "raw_rows",
        "carried_rows",
        "hist_rows",
    )
    results_df = counts_df.fillna({"carried_rows": 0}).select(
        *("feed", "calc_dt", "raw_rows", "carried_rows", "hist_rows"),
        status.alias("status"),
        coalesce("error", count_message).alias("message"),
        timestamp_or_now(now).alias("execution_time"),
    )
    results_df = checkpoint_df(results_df)
    warehouse.append(COUNT_RESULTS, results_df, DATE_PARTITION_COLUMNS)
    return results_df


def _filter_deliveries_with_tables(
    warehouse: Warehouse, loaded_df: DataFrame, calc_dt: date
) -> list[Delivery]:
    """Collect the loaded deliveries that have a RAW or history table. The result is bounded by the catalog size."""
    suffixes = Delivery("", calc_dt).raw_table.lower(), history_table("").lower()
    feeds = {
        table.removesuffix(suffix)
        for table in warehouse.tables()
        for suffix in suffixes
        if table.endswith(suffix)
    }
    return [
        Delivery(*row)
        for row in loaded_df.where(catalog_name(col("feed")).isin(feeds)).collect()
    ]


def _count_stored(
    warehouse: Warehouse, delivery: Delivery, policy: CarryForwardPolicy
) -> tuple:
    has_raw = warehouse.exists(delivery.raw_table)
    has_hist = warehouse.exists(delivery.hist_table)
    feed_metadata = (delivery.feed, bool(policy.keys), has_raw, has_hist)
    dfs = {}
    try:
        if has_raw:
            dfs["raw"] = warehouse.read(delivery.raw_table)
        if has_hist:
            dfs["hist"] = get_snapshot(
                warehouse.read(delivery.hist_table), delivery.calc_dt
            )
        if has_raw and has_hist:
            dfs["carried"] = get_undelivered_rows(warehouse, delivery, policy).where(
                carry_forward_condition(policy, delivery.calc_dt)
            )
        labelled_df = union_with_label(
            {name: df.select() for name, df in dfs.items()}, "part"
        )
        counts = dict(
            zip(
                dfs,
                labelled_df.agg(
                    *(count_if(col("part") == name) for name in dfs)
                ).first(),
            )
        )
    except JOB_ERRORS as error:
        return *feed_metadata, None, None, None, summarize_error(error)
    return (
        *feed_metadata,
        counts.get("raw"),
        counts.get("carried"),
        counts.get("hist"),
        None,
    )
