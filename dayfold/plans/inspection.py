"""Validation reports on staged files for data providers and operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from dayfold.concurrency import map_parallel
from dayfold.functions import spelling
from dayfold.functions.column_types import get_column_types
from dayfold.operators.dedup import greatest_per_key
from dayfold.operators.drift import (
    count_conversion_errors,
    build_feed_targets,
    find_rejected_fields,
)
from dayfold.operators.inference import profile_columns
from dayfold.operators.joins import in_period
from dayfold.plans.feeds import FeedSettings
from dayfold.session import checkpoint_df, create_local_df
from dayfold.sources.delimited import inspect_files
from dayfold.sources.extract import TableSource
from dayfold.sources.stage import StagedFiles, history_table
from dayfold.sources.warehouse import Warehouse

FILE_INSPECTIONS = "file_inspections"
QUARANTINED_FILES = "quarantined_files"
REJECTED_RECORDS = "rejected_records"


def get_history_column_types(source: TableSource) -> DataFrame:
    """Return the column types of each feed's history table, for validating delivered values."""
    suffix = history_table("")
    history_tables = {
        table.upper().removesuffix(suffix): table
        for table in source.tables(f"*{suffix}")
    }
    types = map_parallel(
        source.spark,
        lambda table: get_column_types(source.read(table).schema),
        history_tables.values(),
    )
    return build_feed_targets(source.spark, dict(zip(history_tables, types)))


def quarantine_files(warehouse: Warehouse, files: StagedFiles) -> DataFrame:
    """Store and return a report of each file's structure, and record files without a header as quarantined."""
    warehouse.replace(FILE_INSPECTIONS, inspect_files(files.manifest(), files.lines()))
    inspections_df = warehouse.read(FILE_INSPECTIONS)
    warehouse.replace(
        QUARANTINED_FILES,
        inspections_df.where(col("status") == "QUARANTINED").select("file_path"),
    )
    return inspections_df


def store_rejects(
    warehouse: Warehouse, lines_df: DataFrame, target_types_df: DataFrame
) -> DataFrame:
    """Store and return the lines and fields that would cause a load with the target types to fail."""
    warehouse.replace(REJECTED_RECORDS, find_rejected_fields(lines_df, target_types_df))
    return warehouse.read(REJECTED_RECORDS)


def build_override_report(lines_df: DataFrame, settings: FeedSettings) -> DataFrame:
    """Return one row per delivered column with an active override.

    Each row includes the inferred type, the applied type and the number of conversion errors.
    """
    overrides_df = create_local_df(
        lines_df.sparkSession,
        [
            (
                *override._replace(data_type=override.data_type.name),
                spelling.get_type_limits(override.data_type),
            )
            for override in settings.overrides
        ],
        f"feed string, name string, applied_type string, start_dt date, end_dt date, target {spelling.LIMITS_TYPE}",
    )
    key_columns = ["feed", "calc_dt", "column_name"]
    profiles_df = profile_columns(lines_df).withColumn("name", upper("column_name"))
    active_overrides_df = (
        profiles_df.join(overrides_df, ["feed", "name"])
        .where(in_period(col("calc_dt")))
        .select(
            *key_columns,
            col("data_type").alias("inferred_type"),
            "applied_type",
            "start_dt",
            "non_null",
            "target",
        )
    )
    applied_overrides_df = checkpoint_df(
        greatest_per_key(active_overrides_df, key_columns, ["start_dt"])
    )
    error_counts_df = count_conversion_errors(lines_df, applied_overrides_df).select(
        *key_columns,
        (col(spelling.UNREADABLE) + col(spelling.OVERFLOWING)).alias("misfit_count"),
    )
    return (
        applied_overrides_df.drop("target")
        .join(error_counts_df, key_columns, "left")
        .fillna(0)
    )
