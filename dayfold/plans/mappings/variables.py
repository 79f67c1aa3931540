"""Resolve run variables, stored as JSON keyed by name, business date and, optionally, load level.

The JSON is an array whose first element is an object of variables. Identical JSON strings are deduplicated;
conflicting strings for the same run are rejected.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, get, map_keys, posexplode, when

from dayfold.functions.column_types import ColumnTypes
from dayfold.functions.variants import (
    allow_duplicate_json_keys,
    variant_to_array,
    fields,
    json_field,
    parse_json_strict,
)
from dayfold.operators.partitioning import spread
from dayfold.plans.mappings.errors import VariableError
from dayfold.plans.mappings.placeholders import RUN_DATE
from dayfold.plans.mappings.store import StoredMapping
from dayfold.sources.warehouse import Warehouse


def flatten_json(
    df: DataFrame, json_column: str, keep_columns: Sequence[str], types: ColumnTypes
) -> DataFrame:
    """Explode the JSON arrays in ``json_column`` into one row per element. Other values are silently dropped.

    The result has ``keep_columns``, a zero-based ``element_no``, each object's ``field_count``, and the fields
    named in ``types``. For duplicate keys, the last value is used.
    """
    allow_duplicate_json_keys(df.sparkSession)
    elements = variant_to_array(parse_json_strict(col(json_column)))
    exploded_df = spread(df.select(*keep_columns, json_column)).select(
        *keep_columns, posexplode(elements).alias("element_no", "element")
    )
    element = col("element")
    return exploded_df.select(
        *keep_columns,
        "element_no",
        array_size(map_keys(fields(element))).alias("field_count"),
        *(
            json_field(element, name, dtype).alias(name)
            for name, dtype in types.items()
        ),
    )


def resolve_run_variables(
    warehouse: Warehouse, mapping: StoredMapping, calc_dt: date
) -> dict[str, object]:
    """Return a mapping's placeholder values. The run date and level override stored variables of the same name."""
    if mapping.runs_for_all_levels:
        return {RUN_DATE: calc_dt}
    stored_variables = (
        _load_stored_variables(warehouse, mapping, calc_dt) if mapping.binding else {}
    )
    level_override = (
        {mapping.load_level: mapping.level_value} if mapping.load_level else {}
    )
    return stored_variables | level_override | {RUN_DATE: calc_dt}


def level_variables(
    warehouse: Warehouse, mapping: StoredMapping, calc_dt: date, types: ColumnTypes
) -> DataFrame:
    """Return one row per level with its typed variables and its rejection reason, if any, in ``refusal``."""
    if not mapping.binding:
        raise VariableError(
            f"Mapping {mapping.name} runs for all levels but has no variable binding."
        )
    allow_duplicate_json_keys(warehouse.spark)
    level_column = mapping.load_level
    json_df = _read_variable_json(warehouse, mapping, calc_dt).where(
        col(level_column).isNotNull()
    )
    per_level_df = json_df.groupBy(level_column).agg(
        F.min("_text").alias("_text"), F.max("_text").alias("_other")
    )
    parsed_df = per_level_df.withColumn(
        "_elements", variant_to_array(parse_json_strict(col("_text")))
    )
    typed_df = parsed_df.withColumns(
        {
            name: json_field(get("_elements", 0), name, dtype)
            for name, dtype in types.items()
        }
    )
    rejection_reason = (
        when(col("_text").isNull(), "no variables are stored")
        .when(col("_text") != col("_other"), "different variables are stored")
        .when(col("_elements").isNull(), "the variables are not a JSON array")
    )
    for name, dtype in types.items():
        rejection_reason = rejection_reason.when(
            col(name).isNull(), f"{name} is missing or not of type {dtype}"
        )
    return typed_df.select(level_column, *types, rejection_reason.alias("refusal"))


def _read_variable_json(
    warehouse: Warehouse, mapping: StoredMapping, calc_dt: date
) -> DataFrame:
    binding = mapping.binding
    run_filter = (col("variable_name") == binding.name) & (col("calc_dt") == calc_dt)
    return (
        warehouse.read(binding.table)
        .where(run_filter)
        .withColumn("_text", col(binding.column))
    )


def _load_stored_variables(
    warehouse: Warehouse, mapping: StoredMapping, calc_dt: date
) -> dict[str, object]:
    json_df = _read_variable_json(warehouse, mapping, calc_dt)
    if mapping.load_level:
        json_df = json_df.where(
            col(mapping.load_level).cast("string") == mapping.level_value
        )
    distinct_rows = json_df.select("_text").dropna().distinct().take(2)
    error_prefix = f"{mapping.binding.name} of {calc_dt}"
    if len(distinct_rows) != 1:
        raise VariableError(
            f"{error_prefix} has {'several different values' if distinct_rows else 'no value'}."
        )
    try:
        content = json.loads(
            distinct_rows[0][0],
            parse_float=Decimal,
            parse_constant=_reject_json_constant,
        )
    except ValueError as error:
        raise VariableError(f"{error_prefix} is not valid JSON: {error}") from error
    if not (isinstance(content, list) and content and isinstance(content[0], dict)):
        raise VariableError(
            f"{error_prefix} is not an array that starts with an object."
        )
    return content[0]


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")
