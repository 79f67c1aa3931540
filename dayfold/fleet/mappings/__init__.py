"""Bundled mappings for the fleet application, one file per table load."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import SparkSession

from dayfold.plans.mappings.store import StoredMapping


def load_bundled_mapping(name: str) -> StoredMapping:
    """Load ``<name>.json`` from this package as a mapping that can be stored in a warehouse."""
    return StoredMapping.from_file_text(
        name, files(__name__).joinpath(f"{name}.json").read_text(encoding="utf-8")
    )


def register_functions(spark: SparkSession) -> None:
    """Register the application's SQL UDFs so that mappings can call them like built-in functions."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION collection_step(days_past_due INT) RETURNS STRING "
        "RETURN CASE WHEN days_past_due > 270 THEN 'REPOSSESS' WHEN days_past_due > 120 THEN 'FINAL_NOTICE' "
        "ELSE 'REMINDER' END"
    )
