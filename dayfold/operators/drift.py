"""Schema drift detection: checks source columns and values against their target types."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    lag,
    lit,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from dayfold.functions import spelling
from dayfold.functions.column_types import (
    NUMBER,
    OTHER,
    STRING,
    TEXT,
    ColumnType,
    ColumnTypes,
    get_column_types,
)
from dayfold.functions.sql_text import column
from dayfold.operators.reshape import filter_without_pushdown
from dayfold.session import create_local_df
from dayfold.sources.delimited import field_at, renumber_lines_by_file, with_fields

NEW = "NEW"
COMPATIBLE = "COMPATIBLE"
BREAKING = "BREAKING"


class ColumnCheckResult(NamedTuple):
    """Compatibility result for one source column. ``problem`` gives the reason if the change is breaking."""

    column_name: str
    source_type: ColumnType
    target_type: ColumnType | None
    problem: str | None

    @property
    def verdict(self) -> str:
        if self.target_type is None:
            return NEW
        return BREAKING if self.problem else COMPATIBLE

    @property
    def warning(self) -> str | None:
        """Warning for typed values cast to text, which Spark may reformat, e.g. from ``1.5`` to ``1.50``."""
        if (
            self.verdict == COMPATIBLE
            and self.target_type.family == TEXT != self.source_type.family
        ):
            return f"values were read as {self.source_type} and may be stored in another spelling than delivered"
        return None


def compare_columns(
    source: ColumnTypes,
    target: ColumnTypes,
    find_incompatible_columns: Callable[[ColumnTypes], Collection[str]],
) -> list[ColumnCheckResult]:
    """Check every source column against the target schema. Target-only columns are ignored.

    Types are compared first. ``find_incompatible_columns`` then checks the values of the columns that passed.
    """
    common_columns = {name: target[name] for name in source if name in target}
    errors = {}
    for name, column_type in common_columns.items():
        if loss := source[name].loss_into(column_type):
            errors[name] = f"{source[name]} would lose {loss} in {column_type}"
    columns_to_check = {
        name: column_type
        for name, column_type in common_columns.items()
        if name not in errors
    }
    for name in find_incompatible_columns(columns_to_check):
        errors[name] = f"some values do not fit {target[name]}"
    return [
        ColumnCheckResult(name, column_type, target.get(name), errors.get(name))
        for name, column_type in source.items()
    ]


def misfit_columns(rows: DataFrame, targets: ColumnTypes) -> list[str]:
    """Return the columns of typed ``rows`` that contain values incompatible with their type in ``targets``.

    A single scan reads only the columns whose types do not guarantee compatibility. Usually there are none
    and the scan is skipped.
    """
    source_types = get_column_types(rows.schema)
    columns_to_check = [
        name
        for name, target in targets.items()
        if not _always_fits(source_types[name], target)
    ]
    if not columns_to_check:
        return []
    checks = (
        bool_or(_is_incompatible_value(name, source_types[name], targets[name]))
        for name in columns_to_check
    )
    return [
        name
        for name, is_incompatible in zip(columns_to_check, rows.agg(*checks).first())
        if is_incompatible
    ]


def _always_fits(source: ColumnType, target: ColumnType) -> bool:
    if target in (source, STRING):
        return True
    is_bounded = source.length is not None or (
        source.family == NUMBER and not source.is_integer
    )
    return (
        is_bounded
        and source.family == target.family
        and source.loss_into(target) is None
    )


def _is_incompatible_value(name: str, source: ColumnType, target: ColumnType) -> Column:
    value = column(name)
    if target.name == "variant":
        return lit(False)
    if source.is_nested or target.is_nested:
        return value.isNotNull()
    if OTHER in (source.family, target.family) and target.length is None:
        cast_type = (
            f"decimal({target.integer_digits},0)"
            if target.is_integer
            else target.cast_name
        )
        return value.isNotNull() & value.cast("string").try_cast(cast_type).isNull()
    text = value.cast("string")
    limits = struct(*map(lit, spelling.get_type_limits(target).values()))
    error_type = spelling.classify_conversion_error(
        text, spelling.infer_type_family(text), limits.cast(spelling.LIMITS_TYPE)
    )
    return error_type != spelling.TRUNCATED


def build_feed_targets(
    spark: SparkSession, types_by_feed: Mapping[str, ColumnTypes]
) -> DataFrame:
    """Build a ``feed, column_name, target`` lookup table of target types to join with source values."""
    rows = [
        (feed, name, spelling.get_type_limits(column_type))
        for feed, columns in types_by_feed.items()
        for name, column_type in columns.items()
    ]
    return create_local_df(
        spark, rows, f"feed string, column_name string, target {spelling.LIMITS_TYPE}"
    )


def _validate_values(lines: DataFrame, targets: DataFrame, how: str) -> DataFrame:
    """Return one row per line and target column of its feed, with the ``value``, if any, and its ``problem``.

    ``targets`` lists the configured columns and does not grow with the data, so it is broadcast. Unbounded
    text columns accept any value and are skipped.
    """
    join_keys = [name for name in ("feed", "calc_dt") if name in targets.columns]
    constrained_targets = targets.where(
        (col("target.family") != TEXT) | col("target.length").isNotNull()
    )
    checks_by_feed = constrained_targets.groupBy(join_keys).agg(
        collect_list(struct("column_name", "target")).alias("checks")
    )
    value = col("value")
    return (
        with_fields(lines.join(broadcast(checks_by_feed), join_keys, how))
        .select("*", posexplode_outer("checks").alias("check_no", "check"))
        .select("*", "check.*")
        .withColumn(
            "position", array_position("columns", col("column_name")).cast("int") - 1
        )
        .withColumn("value", field_at(col("position")))
        .withColumn("spelled", spelling.infer_type_family(value))
        .withColumn(
            "problem",
            spelling.classify_conversion_error(value, col("spelled"), col("target")),
        )
    )


def count_conversion_errors(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Count unparseable, overflowing and truncated values per delivery and target column.

    ``targets`` has the schema returned by :func:`build_feed_targets`, optionally with ``calc_dt``. Columns
    that are missing from the delivery, or whose target is unbounded text, are omitted.
    """
    error_types = (spelling.UNREADABLE, spelling.OVERFLOWING, spelling.TRUNCATED)
    error_counts = (
        _validate_values(lines, targets, "inner")
        .groupBy("feed", "calc_dt", "column_name")
        .agg(
            count("value").alias("non_null"),
            *(
                count_if(col("problem") == error_type).alias(error_type)
                for error_type in error_types
            ),
            bool_or(col("position") >= 0).alias("delivered"),
        )
    )
    return error_counts.where("delivered").drop("delivered")


def find_rejected_fields(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the rejects the sender must fix: one row per ``RAGGED`` record and per ``MISFIT`` field in other records."""
    is_ragged = col("ragged")
    is_first_check = zeroifnull(col("check_no")) == 0
    is_rejected = when(is_ragged, is_first_check).otherwise(
        col("problem") != spelling.TRUNCATED
    )
    rejected_df = filter_without_pushdown(
        _validate_values(lines, targets, "left"), is_rejected
    ).select(
        "file_path",
        "split_start",
        "line_no",
        when(~is_ragged, col("column_name")).alias("column_name"),
        when(is_ragged, "RAGGED").otherwise("MISFIT").alias("reason"),
        when(is_ragged, col("line_text")).otherwise(col("value")).alias("bad_text"),
    )
    return renumber_lines_by_file(rejected_df, lines)


def build_schema_timeline(headers: DataFrame) -> DataFrame:
    """Report when each feed's columns were first delivered (``INITIAL``), ``ADDED`` or ``DROPPED``.

    Each delivery is compared with the feed's previous one, regardless of any date gap between them.
    """
    column_names = headers.select("feed", "calc_dt", explode("columns").alias("name"))
    deliveries = column_names.groupBy("feed", "calc_dt").agg(
        collect_set("name").alias("now")
    )
    feed_window = Window.partitionBy("feed").orderBy("calc_dt")
    lagged_df = deliveries.withColumns(
        {
            "previous_dt": lag("calc_dt").over(feed_window),
            "before": lag("now").over(feed_window),
        }
    )
    changed_columns = coalesce(
        concat(array_except("now", "before"), array_except("before", "now")), "now"
    )
    change_kind = (
        when(col("before").isNull(), "INITIAL")
        .when(array_contains("now", col("column_name")), "ADDED")
        .otherwise("DROPPED")
    )
    return lagged_df.withColumn("column_name", explode(changed_columns)).select(
        "feed",
        "calc_dt",
        "column_name",
        "previous_dt",
        change_kind.alias("change_kind"),
    )
