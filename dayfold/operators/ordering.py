"""Ranking and window operations that scale to large groups without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from dayfold.operators.joins import broadcast_if_small, join_null_safe
from dayfold.session import checkpoint_df

BLOCK_SIZE = 1_000_000


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers ordered by ``order_by``, per ``within`` group or globally, like ``row_number``.

    After a range-partitioned sort, each partition's numbers are offset by the row count of the preceding
    partitions. The sorted data is checkpointed first because its range bounds come from a random sample.
    """
    position_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = checkpoint_df(
        df.orderBy(*within, *order_by).withColumns(position_columns)
    )
    partition_stats_df = sorted_df.groupBy(*within, "_slice").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy("_slice")
    )
    offsets_df = partition_stats_df.select(
        *within, "_slice", (cumulative_count - col("_last")).alias("_shift")
    )
    joined_df = join_null_safe(
        sorted_df, broadcast_if_small(offsets_df), [*within, "_slice"]
    )
    return joined_df.withColumn(output_col, col("_place") + col("_shift")).drop(
        *position_columns, "_shift"
    )


def select_top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, per ``within`` group or globally, ranked from 1.

    Each task keeps only its local top rows per group before the shuffle.
    """
    candidates_df = df if within else df.orderBy(*order_by).limit(n)
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return candidates_df.withColumn(rank_col, rank).where(col(rank_col) <= n)


def add_latest_marker_position(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    is_marker: Column,
    output_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the position of the latest marker at or before each row within its key, or null if there is none.

    ``position_col`` must hold unique integers. Rows are sorted only within blocks of ``block_size`` positions;
    markers from earlier blocks are forward-filled from a summary with one row per block.
    """
    block_key = [*keys, "_block"]
    marked_df = df.withColumns(
        {
            "_block": expr(f"{position_col} DIV {block_size}"),
            "_marker": when(is_marker, col(position_col)),
        }
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_markers_df = marked_df.groupBy(block_key).agg(
        F.max("_marker").alias("_marker")
    )
    prior_markers_df = block_markers_df.select(
        *block_key, F.max("_marker").over(preceding_blocks_window).alias("_inherited")
    )
    latest_in_block = F.max("_marker").over(
        Window.partitionBy(block_key).orderBy(position_col)
    )
    joined_df = marked_df.withColumn(output_col, latest_in_block).join(
        prior_markers_df, block_key, "left"
    )
    return joined_df.withColumn(output_col, coalesce(output_col, "_inherited")).select(
        *df.columns, output_col
    )
