"""Prefix sums over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, zeroifnull

from dayfold.operators.joins import join_null_safe
from dayfold.session import Store


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    store: Store,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` for each ``within`` group.

    ``order_by`` must define a total order. Rows are range-partitioned into partitions of roughly equal size,
    so a large group spans many of them. Each partition is summed independently, then offset by the group's
    total from earlier partitions. Only one group can cross each partition boundary, so there are fewer
    offsets than partitions.
    """
    partitioned, _ = store(
        df.repartitionByRange(*within, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy(*within)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy(*within, "slice").agg(F.sum(value_col).alias("total"))
    offsets = totals.select(
        *within, "slice", F.sum("total").over(preceding_partitions).alias("carried")
    )
    preceding_rows = (
        Window.partitionBy(*within, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = zeroifnull(col("carried")) + zeroifnull(
        F.sum(value_col).over(preceding_rows)
    )
    with_offsets = join_null_safe(
        partitioned,
        broadcast(offsets.dropna(subset=["carried"])),
        [*within, "slice"],
        "left",
    )
    return with_offsets.withColumn("before", prefix_sum).drop("slice", "carried")
