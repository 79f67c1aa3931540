"""Approximate statistics from mergeable sketches. Each takes one scan and shuffles only the sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
)

from dayfold.functions.sql_text import quoted
from dayfold.operators.reshape import aggregate_per_column


def estimate_column_cardinality(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return each column's exact ``non_null`` count and a HyperLogLog ``distinct_estimate``.

    The standard error is about 1.04 / 2^(precision / 2), so 0.8% by default.
    """
    quoted_names = map(quoted, df.columns)
    hashed_df = df.selectExpr(
        *(
            f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in quoted_names
        )
    )
    estimate_template = f"hll_sketch_estimate(hll_sketch_agg({{0}}, {precision}))"
    metrics_df = hashed_df.agg(
        aggregate_per_column(
            df.columns, non_null="count({0})", distinct_estimate=estimate_template
        ).alias("columns")
    )
    return metrics_df.select(inline("columns"))


def estimate_daily_quantiles(
    history: DataFrame,
    amount_col: str,
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate daily percentiles of ``amount_col``. Each is an actual value with rank error at most 1/accuracy."""
    quantiles_df = (
        history.dropna(subset=[amount_col])
        .groupBy("calc_dt")
        .agg(
            count("*").alias("value_count"),
            percentile_approx(
                amount_col, [percentile / 100 for percentile in percentiles], accuracy
            ).alias("amounts"),
        )
    )
    exploded_quantiles = inline(arrays_zip(lit(list(percentiles)), "amounts")).alias(
        "pct", "amount"
    )
    return quantiles_df.select("calc_dt", "value_count", exploded_quantiles).select(
        "calc_dt", "pct", "value_count", "amount"
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find every key, as a string, with at least ``min_share`` of the non-null-key rows, and none below half that.

    A frequent-items sketch with n counters has an error of at most 3.5/n of the rows. It is sized to keep this
    under a tenth of ``min_share``, and the threshold is set midway, at three quarters of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(40 / min_share)
    top_k_df = df.dropna(subset=[key]).agg(
        count("*").alias("total_rows"),
        expr(f"approx_top_k(string({quoted(key)}), {top_k}, {num_counters})").alias(
            "frequent"
        ),
    )
    estimates_df = top_k_df.select(
        "total_rows", inline("frequent").alias(key, "row_estimate")
    )
    return estimates_df.where(
        col("row_estimate") >= 0.75 * min_share * col("total_rows")
    ).select(key, "total_rows", "row_estimate")
