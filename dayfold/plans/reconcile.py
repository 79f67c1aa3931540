"""Reconcile a target table's schema with a source: report schema drift and optionally add new columns.

Schema evolution is additive only. Columns are never dropped, renamed or retyped, and none are added if the
source has any breaking change.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from dayfold.errors import JOB_ERRORS, summarize_error
from dayfold.operators.drift import compare_columns, misfit_columns
from dayfold.operators.inference import DeliveryProfile
from dayfold.plans.audit import AuditLog, SchemaCheck
from dayfold.session import create_local_df
from dayfold.sources.warehouse import Warehouse

Source = str | DeliveryProfile


def compare_schemas(
    warehouse: Warehouse, source: Source, target: str, ignore: Iterable[str] = ()
) -> SchemaCheck:
    """Compare source and target schemas as :func:`reconcile_schema` does, without modifying any table."""
    if isinstance(source, str):
        source_name, source_types, find_misfits = (
            source,
            warehouse.types(source),
            partial(misfit_columns, warehouse.read(source)),
        )
    else:
        source_name, source_types, find_misfits = (
            source.delivery.raw_table,
            source.types,
            source.misfit_columns,
        )
    types_to_compare = {
        column: col_type
        for column, col_type in source_types.items()
        if column not in ignore
    }
    return SchemaCheck(
        source_name,
        target,
        compare_columns(types_to_compare, warehouse.types(target), find_misfits),
    )


def add_new_columns(
    warehouse: Warehouse, check: SchemaCheck, comment: str | None = None
) -> SchemaCheck:
    """Add a schema check's new columns to its target. A failure is recorded in the result's ``alter_error``."""
    check = replace(check, execute=True)
    try:
        new_columns = {
            name: replace(col_type, comment=comment)
            for name, col_type in check.added_columns.items()
        }
        warehouse.add_columns(check.target, new_columns)
    except JOB_ERRORS as error:
        return replace(check, alter_error=summarize_error(error))
    return check


def reconcile_schemas(
    warehouse: Warehouse,
    pairs: Iterable[tuple[Source, str]],
    execute: bool = False,
    now: datetime | None = None,
) -> list[SchemaCheck]:
    """Reconcile each (source, target) pair in order and append all results to the audit log in one write."""
    checks = []
    try:
        for source, target in pairs:
            check = compare_schemas(warehouse, source, target)
            checks.append(add_new_columns(warehouse, check) if execute else check)
    finally:
        AuditLog(warehouse, now).append(checks)
    return checks


def reconcile_schema(
    warehouse: Warehouse,
    source: Source,
    target: str,
    execute: bool = False,
    now: datetime | None = None,
) -> SchemaCheck:
    """Classify each column of ``source`` as new, compatible or breaking for ``target``, and log the run.

    The source is a table name or the profile of a delivery that has not been loaded. The target is only
    altered when ``execute`` is set.
    """
    return reconcile_schemas(warehouse, [(source, target)], execute, now)[0]


def reconcile_deliveries(
    warehouse: Warehouse,
    profiles: Iterable[DeliveryProfile],
    execute: bool = False,
    now: datetime | None = None,
) -> DataFrame:
    """Reconcile deliveries with their history tables in feed and date order. Return one row per delivery and column."""
    sorted_profiles = sorted(profiles, key=lambda profile: profile.delivery)
    checks = reconcile_schemas(
        warehouse,
        [(profile, profile.delivery.hist_table) for profile in sorted_profiles],
        execute,
        now,
    )
    rows = []
    for profile, check in zip(sorted_profiles, checks):
        for finding in check.findings:
            type_names = (
                finding.source_type.name,
                finding.target_type and finding.target_type.name,
            )
            rows.append(
                (
                    *profile.delivery,
                    finding.column_name,
                    *type_names,
                    finding.verdict,
                    finding.problem,
                )
            )
    return create_local_df(
        warehouse.spark,
        rows,
        "feed string, calc_dt date, column_name string, source_type string, target_type string, "
        "verdict string, problem string",
    )
