"""Data quality checks and metrics for history tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_add,
    inline,
    lit,
    struct,
    when,
)

from dayfold.functions.amounts import sum_counts
from dayfold.functions.column_types import NUMBER, get_column_types
from dayfold.functions.keys import row_fingerprint
from dayfold.functions.sql_text import column
from dayfold.operators.joins import has_complete_key, in_period, missing_keys
from dayfold.operators.reshape import aggregate_per_column, union_with_label


def verdict(passes: Column) -> Column:
    return when(passes, "PASS").otherwise("FAIL")


def summarize_history(history: DataFrame, calc_dt: date) -> DataFrame:
    """Summarize a history table's size and date range in one row. The check passes if ``calc_dt`` has rows."""
    summary_df = (
        history.groupBy("calc_dt")
        .count()
        .agg(
            sum_counts("count").alias("total_rows"),
            F.count("calc_dt").alias("day_count"),
            F.min("calc_dt").alias("first_dt"),
            F.max("calc_dt").alias("last_dt"),
            sum_counts(when(col("calc_dt") == calc_dt, col("count"))).alias("day_rows"),
        )
    )
    return summary_df.withColumn("status", verdict(col("day_rows") > 0))


def required_columns(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows and nulls per day and required column. The check passes if there are no nulls."""
    metrics_df = history.groupBy("calc_dt").agg(
        aggregate_per_column(
            columns, row_count="count(*)", null_count="count_if({0} IS NULL)"
        ).alias("columns")
    )
    return metrics_df.select("calc_dt", inline("columns")).withColumn(
        "status", verdict(col("null_count") == 0)
    )


def compute_column_totals(history: DataFrame) -> DataFrame:
    """Return ``data_type``, ``hist_rows``, ``non_null`` and, if numeric, ``value_total`` per day and column."""
    metric_exprs = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype.name).alias("data_type"),
            F.count("*").alias("hist_rows"),
            F.count(column(name)).alias("non_null"),
            F.sum(
                column(name).cast(f"decimal(38,{dtype.scale})")
                if dtype.family == NUMBER
                else lit(None)
            )
            .cast("double")
            .alias("value_total"),
        )
        for name, dtype in get_column_types(history.drop("calc_dt").schema).items()
    ]
    return (
        history.groupBy("calc_dt")
        .agg(array(*metric_exprs).alias("columns"))
        .select("calc_dt", inline("columns"))
    )


def find_duplicate_keys(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find non-null keys with multiple rows in a day. If ``versions`` is 1, the rows are exact duplicates."""
    group_keys = ["calc_dt", *keys]
    versions_df = (
        history.where(has_complete_key(keys))
        .groupBy(*group_keys, *row_fingerprint(history.columns))
        .count()
    )
    per_key_df = versions_df.groupBy(group_keys).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("versions")
    )
    return per_key_df.where(col("row_count") > 1)


def run_snapshot_checks(
    snapshot_df: DataFrame, keys: Sequence[str], source_date_col: str | None = None
) -> DataFrame:
    """Check one day's snapshot in a single pass, returning each check's ``observed`` count and ``status``.

    ``NOT_EMPTY`` counts all rows, ``KEY_FILLED`` rows with a null in the key, ``KEY_UNIQUE`` the extra rows
    of duplicate non-null keys, and ``SOURCE_DATE`` rows whose ``source_date_col`` is not the business date.
    """
    is_stale = ~col(source_date_col or "calc_dt").eqNullSafe(col("calc_dt"))
    per_key_df = snapshot_df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), count_if(is_stale).alias("_stale")
    )
    row_count = col("_rows")
    is_key_complete = has_complete_key(keys)
    checks = {
        "NOT_EMPTY": row_count,
        "KEY_FILLED": when(~is_key_complete, row_count),
        "KEY_UNIQUE": when(is_key_complete, row_count - 1),
    }
    if source_date_col:
        checks["SOURCE_DATE"] = col("_stale")
    counts_df = per_key_df.agg(
        *(sum_counts(count).alias(name) for name, count in checks.items())
    )
    passes = (col("observed") > 0) == (col("check_name") == "NOT_EMPTY")
    return counts_df.unpivot([], list(checks), "check_name", "observed").withColumn(
        "status", verdict(passes)
    )


def count_orphans(
    children_df: DataFrame, parents_df: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Count the child rows per day that have a null key, match a parent on that day, or are orphans.

    ``on`` maps each child key column to the parent expression it must equal. Both sides are unioned and
    aggregated by key instead of joined, which avoids skew from hot keys and fan-out from duplicate keys.
    """
    keys = list(on)
    child_keys_df = children_df.select("calc_dt", *keys, lit(True).alias("is_child"))
    parent_keys_df = parents_df.select(
        "calc_dt", *(value.alias(key) for key, value in on.items()), lit(False)
    )
    per_key_df = (
        child_keys_df.union(parent_keys_df)
        .groupBy("calc_dt", *keys)
        .agg(
            count_if("is_child").alias("rows"),
            bool_or(~col("is_child")).alias("has_parent"),
        )
    )
    row_count = col("rows")
    is_key_complete = has_complete_key(keys)
    return (
        per_key_df.where(row_count > 0)
        .groupBy("calc_dt")
        .agg(
            sum_counts(row_count).alias("child_rows"),
            sum_counts(when(~is_key_complete, row_count)).alias("null_key_rows"),
            sum_counts(when(is_key_complete & col("has_parent"), row_count)).alias(
                "matched_rows"
            ),
            sum_counts(when(is_key_complete & ~col("has_parent"), row_count)).alias(
                "orphan_rows"
            ),
        )
    )


def lookup_coverage(
    facts_df: DataFrame, lookup_df: DataFrame, fact_key: str, lookup_key: str
) -> DataFrame:
    """Count ``fact_rows`` per day and key, and report whether an effective-dated join drops or duplicates them."""
    day = col("calc_dt")
    key_counts_df = facts_df.groupBy("calc_dt", fact_key).agg(
        F.count("*").alias("fact_rows")
    )
    periods_df = lookup_df.select(col(lookup_key).alias("_code"), "start_dt", "end_dt")
    coverage_df = (
        key_counts_df.join(periods_df, col(fact_key) == col("_code"), "left")
        .groupBy(key_counts_df.columns)
        .agg(
            count_if(in_period(day)).alias("periods"),
            count_if(in_period(day, open_ended=True)).alias("open_ended_periods"),
            F.count("_code").alias("_known"),
        )
    )
    outcome = (
        when(col("_known") == 0, "UNKNOWN_CODE")
        .when(col("periods") == 0, "OUT_OF_PERIOD")
        .when(col("periods") == 1, "SINGLE")
        .otherwise("MULTIPLIED")
    )
    return coverage_df.withColumn("outcome", outcome).drop("_known")


def count_history_rows(
    history: DataFrame,
    changes_df: DataFrame | None = None,
    delta_keys: Sequence[str] = (),
) -> DataFrame:
    """Count each day's ``hist_rows`` and the ``carried_rows`` expected in addition to those in ``changes_df``.

    A full feed carries no rows forward, so it needs neither ``changes_df`` nor ``delta_keys``.
    """
    dfs_by_label = {"stored": history.select("calc_dt")}
    if changes_df is not None:
        next_day_df = history.select(
            date_add("calc_dt", 1).alias("calc_dt"), *delta_keys
        )
        dfs_by_label["carried"] = missing_keys(
            next_day_df, changes_df, ["calc_dt", *delta_keys]
        ).select("calc_dt")
    return (
        union_with_label(dfs_by_label, "part")
        .groupBy("calc_dt")
        .agg(
            count_if(col("part") == "carried").alias("carried_rows"),
            count_if(col("part") == "stored").alias("hist_rows"),
        )
    )


def reconcile_counts(
    raw_counts_df: DataFrame,
    history_counts: Mapping[str, DataFrame],
    delta_feeds: Sequence[str],
) -> DataFrame:
    """Check that each snapshot's row count equals the delivered rows plus those carried forward.

    ``raw_counts_df`` has ``feed, calc_dt, raw_rows``, and ``history_counts`` maps each feed to its
    :func:`count_history_rows` result. An empty delivery is valid for a delta feed and ``RAW_EMPTY`` otherwise.
    """
    counts_df = raw_counts_df.join(
        union_with_label(history_counts, "feed"), ["feed", "calc_dt"], "left"
    ).fillna(0)
    return counts_df.withColumn(
        "status", classify_row_counts(col("feed").isin(*delta_feeds))
    )


def classify_row_counts(is_delta: Column) -> Column:
    """Derive a load's reconciliation status from ``raw_rows``, ``carried_rows`` and ``hist_rows``."""
    return (
        when((col("raw_rows") == 0) & ~is_delta, "RAW_EMPTY")
        .when(col("hist_rows") == 0, "HIST_EMPTY")
        .when(col("hist_rows") != col("raw_rows") + col("carried_rows"), "MISMATCH")
        .otherwise("PASS")
    )
