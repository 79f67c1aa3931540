"""Operators for reading semi-structured documents without a declared schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, explode_outer, lit, variant_get

from dayfold.functions.variants import variant_to_array, fields

PathSpecs = Mapping[str, tuple[str, str]]


def extract(document: Column | str, paths: PathSpecs) -> list[Column]:
    """Extract typed columns from a variant. ``paths`` maps each output name to a dotted path and data type.

    Paths are case-sensitive. A missing key or JSON null returns null; an incompatible value raises an error.
    """
    return [
        variant_get(document, f"$.{path}", data_type).alias(name)
        for name, (path, data_type) in paths.items()
    ]


def unnest(
    documents: DataFrame,
    keep_columns: Sequence[str],
    children_column: str,
    paths: PathSpecs,
) -> DataFrame:
    """Explode documents into one row per child. A document with no children gets one row with null child values."""
    exploded_df = documents.select(
        *keep_columns,
        explode_outer(variant_to_array(col(children_column))).alias("_child"),
    )
    return exploded_df.select(*keep_columns, *extract("_child", paths))


def explode_sections(documents: DataFrame, column_name: str) -> DataFrame:
    """Explode an object column into one row per section, with ``section_name`` and ``content``."""
    return documents.select(
        explode(col(column_name).cast("map<string,variant>")).alias(
            "section_name", "content"
        )
    )


def explode_list(documents: DataFrame, column_name: str) -> DataFrame:
    """Explode an array column into the :func:`explode_sections` schema, naming the section after the column."""
    elements = explode(variant_to_array(col(column_name)))
    return documents.select(
        lit(column_name.upper()).alias("section_name"), elements.alias("content")
    )


def profile_keys(objects: DataFrame) -> DataFrame:
    """Count, per section and key, the objects that contain the key and those where its value is non-null."""
    entries = objects.select(
        "section_name", explode(fields(col("content"))).alias("key_name", "value")
    )
    return entries.groupBy("section_name", "key_name").agg(
        count("*").alias("object_count"), count("value").alias("filled_count")
    )
