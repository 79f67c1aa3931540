"""Anomaly detection for day-over-day row changes in a snapshot history.

A change is scored on two signals: which columns change together, and the size of numeric deltas. The first
is based on how often that combination occurred in training. The second is measured on a log scale against
the median and quartiles of the column's deltas, which are robust to outliers in the training data.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from dayfold.functions.amounts import signed_log
from dayfold.functions.column_types import NUMBER, get_column_types
from dayfold.functions.sql_text import column, literal, quoted
from dayfold.operators.changes import (
    get_comparable_dates,
    stack_with_previous_day,
    presence,
)
from dayfold.operators.joins import broadcast_if_small, join_null_safe

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349

# Lower bound on the spread, to avoid dividing by zero for a column whose delta was constant in training.
_MIN_SPREAD = 0.05


class ChangeModel(NamedTuple):
    """Counts per combination of changed columns, total change count, and log-delta median and spread per column."""

    patterns: DataFrame
    change_count: int
    usual_moves: dict[str, tuple[float, float]]


def get_row_changes(
    history: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()
) -> DataFrame:
    """Return one row per date and distinct new row version, for keys that also existed the previous day.

    ``moves`` lists each changed ``column_name`` with its delta, ``move``, which is null unless both values are
    numbers. If the key had several rows the previous day, the baseline is the greatest removed row, or the
    greatest row overall if none was removed.
    """
    column_types = get_column_types(history.drop("calc_dt", *keys, *ignore).schema)
    row_struct = struct(*map(column, column_types))
    snapshot_keys = ["calc_dt", *keys]
    versions = (
        stack_with_previous_day(history, get_comparable_dates(history))
        .groupBy(*snapshot_keys, row_struct.alias("new"))
        .agg(*presence())
    )
    previous_df = (
        versions.where("before")
        .groupBy(snapshot_keys)
        .agg(F.max(struct(~col("after"), "new"))["new"].alias("old"))
    )
    joined_df = join_null_safe(versions.where("NOT before"), previous_df, snapshot_keys)
    change_exprs = []
    for name, column_type in column_types.items():
        old = f"old.{quoted(name)}"
        new = f"new.{quoted(name)}"
        delta_sql = (
            f"double({new}) - double({old})"
            if column_type.family == NUMBER
            else "double(NULL)"
        )
        change_exprs.append(
            f"if({old} <=> {new}, NULL, struct({literal(name)} AS column_name, {delta_sql} AS move))"
        )
    changes_sql = f"array_compact(array({', '.join(change_exprs)})) AS moves"
    changes = joined_df.selectExpr(*snapshot_keys, changes_sql)
    return changes.withColumn(
        "changed_columns", concat_ws(",", sort_array("moves.column_name"))
    )


def fit_change_model(changes: DataFrame) -> ChangeModel:
    """Fit a model to the output of :func:`get_row_changes`."""
    deltas = changes.select(inline("moves")).dropna()
    quartiles = deltas.groupBy("column_name").agg(
        percentile_approx(signed_log(col("move")), [0.25, 0.5, 0.75])
    )
    delta_stats = {
        name: (median, max((upper - lower) / _NORMAL_IQR, _MIN_SPREAD))
        for name, (lower, median, upper) in quartiles.collect()
    }
    patterns = changes.groupBy("changed_columns").agg(count("*").alias("times_seen"))
    return ChangeModel(broadcast_if_small(patterns), changes.count(), delta_stats)


def score_changes(
    changes: DataFrame,
    model: ChangeModel,
    rare_share: float = 0.002,
    max_deviation: float = 4.0,
) -> DataFrame:
    """Score the output of :func:`get_row_changes`, setting ``flagged`` where ``anomaly_score`` is at least 1.

    The score reaches 1 when the combination of changed columns has a ``pattern_share`` of ``rare_share`` or
    less, or when the delta of ``deviating_column`` is ``max_deviation`` robust standard deviations from its
    median. A numeric column that never changed in training has an expected delta of zero.
    """
    map_args = (
        lit(arg)
        for name, stats in model.usual_moves.items()
        for arg in (name, list(stats))
    )
    delta_stats = create_map(*map_args).cast("map<string,array<double>>")

    def compute_deviation(change: Column) -> Column:
        stats = coalesce(
            try_element_at(delta_stats, change["column_name"]), lit([0.0, _MIN_SPREAD])
        )
        z_score = F.abs(signed_log(change["move"]) - stats[0]) / stats[1]
        return when(
            z_score.isNotNull(),
            struct(z_score.alias("size"), change["column_name"].alias("column_name")),
        )

    features = join_null_safe(
        changes, model.patterns, ["changed_columns"], "left"
    ).withColumns(
        {
            "pattern_share": (zeroifnull(col("times_seen")) + 1)
            / (model.change_count + 1),
            "furthest": array_max(transform("moves", compute_deviation)),
        }
    )
    score = greatest(
        F.abs(log(rare_share, "pattern_share")), col("furthest.size") / max_deviation
    )
    return features.select(
        *changes.drop("moves").columns,
        "pattern_share",
        col("furthest.column_name").alias("deviating_column"),
        col("furthest.size").alias("deviation"),
        score.alias("anomaly_score"),
        (score >= 1).alias("flagged"),
    )
