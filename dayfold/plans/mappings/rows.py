"""Build a mapping's output as a single lazy DataFrame."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_variant_object

from dayfold.functions.column_types import ColumnTypes, get_column_types
from dayfold.functions.sql_text import timestamp_or_now, quoted
from dayfold.operators.joins import join_aliased_table
from dayfold.operators.nesting import nest_children, prefixed_struct_sql
from dayfold.plans.mappings.spec import (
    EXPOSED,
    NEST,
    MappedColumn,
    MappedJoin,
    MappingSpec,
)
from dayfold.sources.warehouse import Warehouse

RUN_TIME = "run_dttm"


def build_mapped_rows(
    warehouse: Warehouse,
    spec: MappingSpec,
    overrides: Mapping[str, DataFrame],
    now: datetime | None = None,
) -> DataFrame:
    """Join, filter, group and project. DataFrames in ``overrides`` replace stored tables of the same name.

    The result has the exposed columns by ordinal, then one variant object per group, then ``run_dttm``.
    """

    def resolve_table(name: str) -> DataFrame:
        if name.startswith("("):
            return warehouse.spark.sql(name)
        return (
            overrides[name.lower()]
            if name.lower() in overrides
            else warehouse.read(name)
        )

    with warehouse.as_current():
        joined_df = resolve_table(spec.source_table).alias(spec.source_alias)
        for join in spec.joins:
            joined_df = _joined(joined_df, resolve_table(join.table), join)
        joined_df = joined_df.where(spec.load_filter or "true")
        expressions = [
            column.expression or prefixed_struct_sql(joined_df, column.prefixes)
            for column in spec.columns
        ]
        if spec.group_by:
            projected_df = apply_group_by_clause(
                joined_df, spec.visible_aliases, expressions, spec.group_by
            )
        else:
            projected_df = joined_df.selectExpr(*expressions)
    return pack_groups(projected_df, spec.columns).withColumn(
        RUN_TIME, timestamp_or_now(now)
    )


def _joined(left_df: DataFrame, right_df: DataFrame, join: MappedJoin) -> DataFrame:
    if join.how != NEST:
        return join_aliased_table(left_df, right_df, join.alias, join.on, join.how)
    types = get_column_types(right_df.schema)
    join_keys = {
        name: F.expr(expr).try_cast(types[name.lower()].cast_name)
        for name, expr in join.keys.items()
    }
    return nest_children(left_df, right_df, join_keys, join.alias, join.page_size)


def apply_group_by_clause(
    df: DataFrame, aliases: Sequence[str], expressions: Sequence[str], clause: str
) -> DataFrame:
    """Aggregate by any ``GROUP BY`` clause, including ``ALL``, ``ROLLUP``, ``CUBE`` and ``GROUPING SETS``.

    Only SQL accepts such a clause, and a DataFrame loses its table aliases when passed to SQL. Each table is
    therefore packed into a struct and unpacked under its alias; the optimizer removes both steps.
    """
    packed_df = df.selectExpr(
        *(f"struct({quoted(alias)}.*) AS _table_{n}" for n, alias in enumerate(aliases))
    )
    unpack_sql = "".join(
        f", LATERAL (SELECT _table_{n}.*) {quoted(alias)}"
        for n, alias in enumerate(aliases)
    )
    sql_prefix, sql_suffix = (
        text.replace("{", "{{").replace("}", "}}")
        for text in (
            "SELECT " + "\n, ".join(expressions),
            f"{unpack_sql} GROUP BY {clause}",
        )
    )
    return df.sparkSession.sql(
        sql_prefix + "\nFROM {packed}" + sql_suffix, packed=packed_df
    )


def pack_groups(df: DataFrame, columns: Sequence[MappedColumn]) -> DataFrame:
    """Rename the columns of ``df`` by position to their targets, and pack each group into a variant object."""
    columns_by_alias = {
        f"_value_{index}": column for index, column in enumerate(columns)
    }
    exposed, groups = [], {}
    for name, column in sorted(
        columns_by_alias.items(), key=lambda item: _ordinal(item[1])
    ):
        if column.group == EXPOSED:
            exposed.append(col(name).alias(column.target.lower()))
        else:
            groups.setdefault(column.group, []).append(col(name).alias(column.target))
    variant_columns = (
        to_variant_object(struct(*fields)).alias(group)
        for group, fields in groups.items()
    )
    return df.toDF(*columns_by_alias).select(*exposed, *variant_columns)


def get_target_types(df: DataFrame, columns: Sequence[MappedColumn]) -> ColumnTypes:
    """Return the column types for a new target: those of ``df``, overridden by exposed columns' declared types."""
    declared_types = {
        c.target.lower(): c.data_type
        for c in columns
        if c.group == EXPOSED and c.data_type
    }
    return get_column_types(df.schema) | declared_types


def _ordinal(column: MappedColumn) -> float:
    return (
        column.ordinal
        if column.group == EXPOSED and column.ordinal is not None
        else math.inf
    )
