"""Schema alignment for target tables whose columns are matched by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dayfold.functions.column_types import ColumnType, ColumnTypes, get_column_types
from dayfold.functions.spelling import cast_sql
from dayfold.functions.sql_text import literal, quoted


def conform_to_schema(df: DataFrame, target_types: ColumnTypes) -> DataFrame:
    """Select and cast the columns of ``target_types`` in order, filling missing ones with their default or null."""
    source_types = get_column_types(df.schema)
    if df.columns == list(target_types) and source_types == target_types:
        return df
    return df.selectExpr(
        *(
            f"{_cast_column_sql(name, source_types.get(name), target)} AS {quoted(name)}"
            for name, target in target_types.items()
        )
    )


def _cast_column_sql(name: str, source: ColumnType | None, target: ColumnType) -> str:
    if source is None:
        return f"CAST({target.default or 'NULL'} AS {target.cast_name})"
    if source == target:
        return quoted(name)
    if source.is_nested and target.name == "variant":
        return f"to_variant_object({quoted(name)})"
    cast_expr = cast_sql(quoted(name), target)
    if target.length is None:
        return cast_expr
    error_message = literal(f"A value of {name} is too long for {target}.")
    return f"CASE WHEN length({cast_expr}) > {target.length} THEN raise_error({error_message}) ELSE {cast_expr} END"
