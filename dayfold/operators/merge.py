"""DataFrame equivalents of SQL ``UPDATE`` and ``MERGE``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, first, raise_error, struct, when

from dayfold.functions.sql_text import column
from dayfold.operators.joins import has_complete_key, join_null_safe, missing_keys


def apply_updates(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` where ``condition`` is true. All expressions are evaluated on the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(column(name))
            for name, value in assignments.items()
        }
    )


def upserted(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Overwrite ``update_columns`` of matched target rows, even with nulls, and insert unmatched source rows.

    Null keys never match, and a duplicate source key fails the job. Uses a left join and an anti join
    instead of a full outer join, which Spark could neither broadcast nor split on a hot key.
    """
    key_columns = [column(key) for key in keys]
    new_values = col("_new")
    duplicate_key_error = raise_error(
        "The source of a merge holds a key more than once."
    )
    unique_update = when(
        count("*") == 1, first(struct(*map(column, update_columns)))
    ).otherwise(duplicate_key_error)
    updates_df = (
        source_df.where(has_complete_key(keys))
        .groupBy(key_columns)
        .agg(unique_update.alias("_new"))
    )
    joined_df = join_null_safe(target_df, updates_df, keys, "left")
    updated_df = apply_updates(
        joined_df,
        new_values.isNotNull(),
        {name: new_values[name] for name in update_columns},
    ).drop("_new")
    inserts_df = missing_keys(source_df, target_df.where(has_complete_key(keys)), keys)
    return updated_df.unionByName(inserts_df, allowMissingColumns=True)
