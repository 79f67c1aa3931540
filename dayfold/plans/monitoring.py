"""Reports on the load ledger and the schema audit log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    desc_nulls_first,
    lead,
    when,
)

from dayfold.functions.amounts import sum_counts
from dayfold.functions.sql_text import timestamp_or_now
from dayfold.operators.joins import join_null_safe
from dayfold.operators.ordering import add_row_numbers
from dayfold.plans.ledger import has_failed, is_finished


def load_summary(ledger_df: DataFrame) -> DataFrame:
    """Count the loads per business date that started, reached RAW, reached history, succeeded and failed."""
    return ledger_df.groupBy("calc_dt").agg(
        count("*").alias("total_loads"),
        count_if("raw_loaded").alias("raw_loaded"),
        count_if("hist_loaded").alias("hist_loaded"),
        count_if(is_finished()).alias("succeeded"),
        count_if(has_failed()).alias("failed"),
    )


def recent_activity(
    ledger_df: DataFrame, now: datetime, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return each feed's load count and latest load time since ``now - lookback``, plus a total with a null feed."""
    recent_load_time = when(
        col("last_load_dttm") >= timestamp_or_now(now - lookback), col("last_load_dttm")
    )
    per_feed_df = ledger_df.groupBy("base_name").agg(
        count(recent_load_time).alias("recent_loads"),
        F.max(recent_load_time).alias("last_load_time"),
    )
    total_df = per_feed_df.agg(
        sum_counts("recent_loads").alias("recent_loads"),
        F.max("last_load_time").alias("last_load_time"),
    )
    return per_feed_df.unionByName(total_df, allowMissingColumns=True)


def build_ledger_report(ledger_df: DataFrame) -> DataFrame:
    """Number each business date's loads in ``report_order``, by load time descending with nulls first."""
    report_columns = [
        "base_name",
        "stage_path",
        "raw_table",
        "hist_table",
        "raw_loaded",
        "hist_loaded",
        "last_load_dttm",
    ]
    order_by = [desc_nulls_first("last_load_dttm"), "base_name", "stage_path"]
    numbered_df = add_row_numbers(
        ledger_df.select("calc_dt", *report_columns),
        order_by,
        "report_order",
        within=["calc_dt"],
    )
    return numbered_df.select("calc_dt", "report_order", *report_columns)


def find_feed_gaps(ledger_df: DataFrame) -> DataFrame:
    """Return the date ranges with no finished load, from each feed's first date to the ledger's last date.

    The ledger is first aggregated to one row per feed and day, so the number of days bounds each window partition.
    """
    daily_df = ledger_df.groupBy("base_name", "calc_dt").agg(
        (count_if(is_finished()) > 0).alias("covered")
    )
    feed_window = Window.partitionBy("base_name").orderBy("calc_dt")
    day_after_last_finished = F.max(when(col("covered"), date_add("calc_dt", 1))).over(
        feed_window
    )
    intervals_df = daily_df.withColumns(
        {
            "gap_start": coalesce(
                day_after_last_finished, F.min("calc_dt").over(feed_window)
            ),
            "next_dt": lead("calc_dt").over(feed_window),
        }
    ).withColumn(
        "reaches",
        coalesce(date_sub("next_dt", 1), ledger_df.agg(F.max("calc_dt")).scalar()),
    )
    gaps_df = intervals_df.groupBy("base_name", "gap_start").agg(
        F.max("reaches").alias("gap_end"),
        (datediff(F.max("reaches"), "gap_start") + 1).alias("gap_days"),
        count_if(~col("covered")).cast("int").alias("attempted_days"),
    )
    return gaps_df.where(col("gap_days") > 0)


def status_view(audit_df: DataFrame, pattern: str) -> DataFrame:
    """Return the audit rows for tables matching a ``LIKE`` pattern, labelled by outcome and numbered newest first."""
    outcome = (
        when(col("status") == "SUCCESS", "PASS")
        .when(col("status") == "ERROR", "FAIL")
        .otherwise("NOTICE")
    )
    report_columns = [
        "target_table",
        "column_name",
        "outcome",
        "execution_timestamp",
        "error_message",
    ]
    matching_df = (
        audit_df.where(col("target_table").like(pattern))
        .withColumn("outcome", outcome)
        .select("log_id", *report_columns)
    )
    numbered_df = add_row_numbers(
        matching_df, [desc("execution_timestamp"), desc("log_id")], "report_order"
    )
    return numbered_df.select("log_id", "report_order", *report_columns)


def get_latest_runs(audit_df: DataFrame) -> DataFrame:
    """Return the audit rows of each table's latest schema check, and whether that check ``blocked`` loading."""

    def max_log_id(status: str) -> Column:
        return F.max(when(col("status") == status, col("log_id")))

    runs_df = audit_df.groupBy("target_table").agg(
        max_log_id("STARTED").alias("run_start_id"),
        (max_log_id("ERROR") >= max_log_id("STARTED"))
        .eqNullSafe(True)
        .alias("blocked"),
    )
    return (
        join_null_safe(audit_df, runs_df, ["target_table"])
        .where(col("log_id") >= col("run_start_id"))
        .select(
            "log_id",
            "target_table",
            "run_start_id",
            "column_name",
            "log_action",
            "status",
            "blocked",
        )
    )
