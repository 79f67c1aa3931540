"""Run mappings. A mapping's query is fully analysed before the target table is modified."""

from __future__ import annotations

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from dayfold.functions.column_types import get_column_types
from dayfold.functions.keys import register_key_number
from dayfold.plans.mappings.errors import MappingError
from dayfold.plans.mappings.rows import RUN_TIME, build_mapped_rows, get_target_types
from dayfold.plans.mappings.spec import DELETE, INSERT, MappingSpec, parse_mapping
from dayfold.plans.mappings.store import StoredMapping, fetch_mapping
from dayfold.plans.mappings.variables import level_variables, resolve_run_variables
from dayfold.plans.table_changes import delete_where, replace_where
from dayfold.session import checkpoint_df
from dayfold.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LEVELS = "levels"
REJECTED_LEVELS = "refused_levels"


class MappingResult(NamedTuple):
    deleted: int = 0
    inserted: int = 0
    refused_levels: int = 0


def load_mapping(
    warehouse: Warehouse,
    name: str,
    calc_dt: date,
    create_table: bool = False,
    now: datetime | None = None,
) -> MappingResult:
    """Run a stored mapping for a business date. With ``create_table``, create or replace its target table."""
    return run_mapping(
        warehouse, fetch_mapping(warehouse, name), calc_dt, create_table, now
    )


def run_mapping(
    warehouse: Warehouse,
    mapping: StoredMapping,
    calc_dt: date,
    create_table: bool = False,
    now: datetime | None = None,
) -> MappingResult:
    """Run the given mapping for a business date.

    A mapping for all levels runs as a single job rather than one per level: it joins the ``levels`` table,
    which has one row per level with the declared ``level_variables``. Levels with invalid variables are
    skipped and recorded in ``refused_levels``.
    """
    register_key_number(warehouse.spark)
    spec = parse_mapping(mapping, resolve_run_variables(warehouse, mapping, calc_dt))
    should_create = create_table and spec.load_type != DELETE
    if not should_create and not warehouse.exists(spec.target_table):
        raise MappingError(
            f"The target of mapping {mapping.name}, {spec.target_table}, does not exist."
        )
    if spec.load_type == DELETE:
        with warehouse.as_current():
            return MappingResult(
                delete_where(
                    warehouse, spec.target_table, expr(spec.delete_filter or "true")
                )
            )
    if not mapping.runs_for_all_levels:
        return _write(
            warehouse, spec, build_mapped_rows(warehouse, spec, {}, now), should_create
        )
    levels_df = checkpoint_df(
        level_variables(warehouse, mapping, calc_dt, spec.level_variables)
    )
    valid_levels_df = levels_df.where(col("refusal").isNull()).drop("refusal")
    result = _write(
        warehouse,
        spec,
        build_mapped_rows(warehouse, spec, {LEVELS: valid_levels_df}, now),
        should_create,
    )
    return result._replace(
        refused_levels=_report_rejected_levels(warehouse, mapping, calc_dt, levels_df)
    )


def _write(
    warehouse: Warehouse, spec: MappingSpec, df: DataFrame, create_table: bool
) -> MappingResult:
    target = spec.target_table
    if create_table:
        types = get_target_types(df, spec.columns)
        return MappingResult(
            inserted=warehouse.replace(target, df, spec.partition_by, types)
        )
    if RUN_TIME not in warehouse.types(target):
        df = df.drop(RUN_TIME)
    if spec.load_type == INSERT:
        return MappingResult(inserted=warehouse.append(target, df))
    with warehouse.as_current():
        return MappingResult(
            *replace_where(warehouse, target, expr(spec.delete_filter), df)
        )


def _report_rejected_levels(
    warehouse: Warehouse, mapping: StoredMapping, calc_dt: date, levels_df: DataFrame
) -> int:
    partition_spec = {"calc_dt": calc_dt, "config_name": mapping.name}
    rejected_df = levels_df.where(col("refusal").isNotNull()).select(
        col(mapping.load_level).cast("string").alias("level_value"),
        "refusal",
        *(lit(value).alias(name) for name, value in partition_spec.items()),
    )
    warehouse.create(
        REJECTED_LEVELS, get_column_types(rejected_df.schema), list(partition_spec)
    )
    count = warehouse.overwrite(
        REJECTED_LEVELS,
        rejected_df,
        list(partition_spec),
        [tuple(partition_spec.values())],
    )
    if count:
        log.warning(
            "Mapping %s refused %d levels on %s; see %s.",
            mapping.name,
            count,
            calc_dt,
            REJECTED_LEVELS,
        )
    return count
