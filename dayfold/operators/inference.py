"""Exact type inference over entire deliveries.

Spark's built-in inference reads monetary amounts as doubles and ``00123`` as a number. This module profiles
every value of every delivery in a single scan. The statistics determine both the narrowest type and whether
the values fit a given target type. Only one row per file and column is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    length,
    row_number,
    shiftleft,
    struct,
    when,
)

from dayfold.functions import spelling
from dayfold.functions.column_types import (
    BOOLEAN,
    DATE,
    MAX_PRECISION,
    NUMBER,
    TEXT,
    TIMESTAMP,
    ZONED_TIMESTAMP,
    ColumnType,
    ColumnTypes,
)
from dayfold.sources.delimited import explode_cells, is_header
from dayfold.sources.stage import Delivery

# A number's integer digit count and minimum scale without a rounding carry are packed into one bigint, so a
# plain max finds the number that overflows first at any scale and the aggregation stays hash-based.
_CARRY_BITS = 32

_PRECISION = f"greatest(shiftright(widest, {_CARRY_BITS}), 1) + decimals"
_NARROWEST_TYPE_SQL = f"""CASE
    WHEN non_null = 0 THEN 'string'
    WHEN booleans = non_null THEN 'boolean'
    WHEN numbers = non_null AND padded = 0 AND {_PRECISION} <= {MAX_PRECISION}
        THEN format_string('decimal(%d,%d)', {_PRECISION}, decimals)
    WHEN dates = non_null THEN 'date'
    WHEN dates + timestamps = non_null THEN 'timestamp_ntz'
    ELSE 'string'
END"""


def profile_columns(lines: DataFrame) -> DataFrame:
    """Return one row per delivery and column, with its ``column_order``, narrowest ``data_type`` and statistics.

    Columns are ordered by first appearance, with files sorted by path. Ragged records are counted but not profiled.
    """
    column_order = row_number().over(
        Window.partitionBy("feed", "calc_dt").orderBy("first_seen")
    )
    return (
        _compute_column_stats(lines)
        .withColumn("column_order", column_order)
        .drop("first_seen")
    )


def _compute_column_stats(lines: DataFrame) -> DataFrame:
    """Compute column statistics. Only header cells retain their file and position, to keep grouping keys short."""
    value, family = col("value"), col("family")
    packed_width = shiftleft(
        spelling.integer_digits(value).cast("bigint"), _CARRY_BITS
    ) + spelling.min_scale_without_carry(value)
    count_conditions = {
        "ragged": col("ragged"),
        "non_null": family.isNotNull(),
        "booleans": family == BOOLEAN,
        "numbers": family == NUMBER,
        "dates": family == DATE,
        "timestamps": family == TIMESTAMP,
        "padded": (family == NUMBER) & spelling.is_zero_padded(value),
    }
    max_exprs = {
        "widest": when(family == NUMBER, packed_width),
        "decimals": when(family == NUMBER, spelling.decimals(value)),
        "longest": length(value),
    }
    location_defaults = {"file_path": "", "position": 0}
    partial_stats = (
        explode_cells(lines)
        .withColumns(
            {
                name: when(is_header(), col(name)).otherwise(default)
                for name, default in location_defaults.items()
            }
        )
        .withColumn("family", spelling.infer_type_family(value))
        .groupBy("feed", "calc_dt", "column_name", *location_defaults)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            *(F.max(expr).alias(name) for name, expr in max_exprs.items()),
        )
    )
    column_stats = (
        partial_stats.where(col("column_name").isNotNull())
        .groupBy("feed", "calc_dt", "column_name")
        .agg(
            F.min(when(col("file_path") != "", struct(*location_defaults))).alias(
                "first_seen"
            ),
            *(F.sum(name).alias(name) for name in count_conditions),
            *(F.max(name).alias(name) for name in max_exprs),
        )
    )
    return column_stats.withColumn("data_type", F.expr(_NARROWEST_TYPE_SQL))


@dataclass(frozen=True)
class DeliveryProfile:
    """The :func:`profile_columns` statistics for one delivery, keyed by column name in column order."""

    delivery: Delivery
    columns: dict[str, Row]

    @property
    def types(self) -> ColumnTypes:
        """The narrowest inferred type of each column."""
        return {
            name: ColumnType.parse(stats.data_type)
            for name, stats in self.columns.items()
        }

    @property
    def has_ragged_records(self) -> bool:
        return any(stats.ragged for stats in self.columns.values())

    def misfit_columns(self, targets: ColumnTypes) -> list[str]:
        """Return the delivered columns that contain values incompatible with their type in ``targets``."""
        return [
            name
            for name, stats in self.columns.items()
            if name in targets and not _all_values_fit(stats, targets[name])
        ]


def _all_values_fit(stats: Row, target: ColumnType) -> bool:
    if stats.non_null == 0:
        return True
    if target.family == TEXT:
        return target.length is None or stats.longest <= target.length
    if target.family in (DATE, TIMESTAMP, ZONED_TIMESTAMP):
        return stats.dates + stats.timestamps == stats.non_null
    if target.family == NUMBER and stats.numbers == stats.non_null:
        integer_digits, min_scale_without_carry = divmod(stats.widest, 1 << _CARRY_BITS)
        return (
            integer_digits + (target.scale < min_scale_without_carry)
            <= target.integer_digits
        )
    return target.family == BOOLEAN and stats.booleans == stats.non_null


def profile_deliveries(lines: DataFrame) -> dict[Delivery, DeliveryProfile]:
    """Profile every delivery that has a header. Only one row per delivery and column is collected to the driver."""
    stats_by_delivery: dict[Delivery, dict[str, Row]] = {}
    for stats in sorted(
        _compute_column_stats(lines).collect(), key=lambda row: row.first_seen
    ):
        stats_by_delivery.setdefault(Delivery(stats.feed, stats.calc_dt), {})[
            stats.column_name
        ] = stats
    return {
        delivery: DeliveryProfile(delivery, column_stats)
        for delivery, column_stats in stats_by_delivery.items()
    }
