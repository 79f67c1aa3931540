"""Partitioning helpers for parallelism, output file sizing and skew handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, spark_partition_id

_MAX_PARTITIONS = 100_000_000
_MIN_ROWS_PER_FILE = 10_000


def spread(df: DataFrame, scan_df: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` across all cores if its source ``scan_df`` (default: ``df``) has fewer splits than cores.

    Use this before expensive per-row work. A large scan already has enough splits and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (df if scan_df is None else scan_df).rdd.getNumPartitions()
    return df.repartition(num_cores) if num_splits < num_cores else df


def cluster_by_day(scan_df: DataFrame) -> DataFrame:
    """Partition a scan so that writing it by day produces few, well-sized files.

    If the splits average enough rows per day, they are written without a shuffle. Otherwise a rebalance hint
    splits large days across tasks by size. Rebalancing would coalesce a small scan into a single task that
    writes each day's file sequentially, so small scans are repartitioned by day across the cores instead.
    """
    if scan_df.rdd.getNumPartitions() <= 2:
        return scan_df.repartition(
            scan_df.sparkSession.sparkContext.defaultParallelism, "calc_dt"
        )
    file_row_counts_df = (
        scan_df.select(spark_partition_id().alias("split"), "calc_dt")
        .groupBy("split", "calc_dt")
        .count()
    )
    rows_per_file = file_row_counts_df.agg(avg("count")).first()[0] or 0
    return (
        scan_df
        if rows_per_file >= _MIN_ROWS_PER_FILE
        else scan_df.hint("rebalance", "calc_dt")
    )


def clear_output_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning of ``df`` from the planner without moving any data.

    Adaptive query execution only splits a skewed join partition if both sides come directly from a shuffle. A
    side that was just grouped by the join key skips that shuffle, which would leave a hot key in one task.
    """
    return df.coalesce(_MAX_PARTITIONS)
