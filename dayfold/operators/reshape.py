"""Union and unpivot helpers for processing many tables or columns in a single job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, when

from dayfold.functions.sql_text import column, literal, quoted


def union_with_label(
    dfs_by_label: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames by column name, prepending a ``label_col`` that identifies each row's source."""
    labelled_dfs = (
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def unpivot_columns(
    df: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``value_columns`` into rows of ``column_name`` and string ``value``, keeping nulls."""
    cast_exprs = (
        f"CAST({name} AS string) AS {name}" for name in map(quoted, value_columns)
    )
    return df.selectExpr(*map(quoted, id_columns), *cast_exprs).unpivot(
        [*map(column, id_columns)], None, "column_name", "value"
    )


def aggregate_per_column(columns: Sequence[str], **aggregates: str) -> Column:
    """Build an array with one struct per column, holding its ``column_name`` and the given ``aggregates``.

    Each aggregate is a SQL template with ``{0}`` as the column placeholder. Pass the result to ``agg`` and
    ``inline`` it to compute metrics for all columns in one pass without exploding the input.
    """
    metrics_template = "".join(
        f", {aggregate} AS {name}" for name, aggregate in aggregates.items()
    )
    structs = (
        f"struct({literal(name.lower())} AS column_name{metrics_template.format(quoted(name))})"
        for name in columns
    )
    return F.expr(f"array({', '.join(structs)})")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Predicate pushdown moves a plain filter below the projections it depends on, duplicating their expressions
    for every reference. Exploding each row into zero or one rows is equivalent and is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def select_without_codegen(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Select SQL expressions, keyed by output column name, without whole-stage code generation.

    Whole-stage codegen puts all expressions in one method. From about thirty conversions, that method is too
    large to JIT-compile and runs eight times slower. A projection containing a higher-order function is
    generated separately, in small methods, so the first expression is wrapped in an identity ``transform``.
    """
    sql_exprs = list(expressions.values())
    sql_exprs[0] = f"transform(array({sql_exprs[0]}), unchanged -> unchanged)[0]"
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in zip(expressions, sql_exprs))
    )
