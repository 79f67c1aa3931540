"""Row-level delete, replace, update and merge operations on Parquet tables.

Each operation rewrites only the affected partitions in a single write, so a failure leaves the existing
rows intact. As in SQL, a row does not match if the condition evaluates to null.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from dayfold.functions.sql_text import column, literal, quoted
from dayfold.operators.joins import join_null_safe
from dayfold.operators.merge import apply_updates, upserted
from dayfold.session import checkpoint_df
from dayfold.sources.warehouse import Warehouse


def delete_where(
    warehouse: Warehouse, table: str, condition: Column | None = None
) -> int:
    """Delete the matching rows, or all rows if no condition is given, and return the deleted row count."""
    return replace_where(
        warehouse, table, lit(True) if condition is None else condition, None
    )[0]


def replace_where(
    warehouse: Warehouse, table: str, condition: Column, source_df: DataFrame | None
) -> tuple[int, int]:
    """Delete the matching rows, insert ``source_df`` and return the (deleted, inserted) row counts.

    The inserted rows do not have to satisfy the condition.
    """
    target_df = warehouse.read(table)
    partition_by = warehouse.partition_columns(table)
    delete_counts = _count_rows_per_partition(target_df.where(condition), partition_by)
    if not delete_counts:
        return 0, 0 if source_df is None else warehouse.append(table, source_df)
    insert_df = (
        target_df.limit(0)
        if source_df is None
        else checkpoint_df(warehouse.shaped(table, source_df))
    )
    insert_counts = _count_rows_per_partition(insert_df, partition_by)
    affected_partitions = delete_counts.keys() | insert_counts.keys()
    retained_df = target_df.where(
        _build_partition_filter(partition_by, affected_partitions)
    ).where(~condition.eqNullSafe(True))
    warehouse.overwrite(
        table, retained_df.unionByName(insert_df), partition_by, affected_partitions
    )
    return sum(delete_counts.values()), sum(insert_counts.values())


def update_where(
    warehouse: Warehouse,
    table: str,
    condition: Column,
    assignments: Mapping[str, Column],
    using: DataFrame | None = None,
    on: Sequence[str] = (),
) -> int:
    """Apply ``assignments`` to the matching rows and return the updated row count.

    The condition and assignments may also reference columns of ``using``, which must be unique on the
    join keys in ``on``.
    """
    target_df = warehouse.read(table)
    partition_by = warehouse.partition_columns(table)
    input_df = (
        target_df
        if using is None
        else join_null_safe(target_df, checkpoint_df(using), on, "left")
    )
    update_counts = _count_rows_per_partition(input_df.where(condition), partition_by)
    if update_counts:
        updated_df = apply_updates(
            input_df.where(_build_partition_filter(partition_by, update_counts)),
            condition,
            assignments,
        )
        updated_df = updated_df.select(*map(column, target_df.columns))
        if assignments.keys() & set(partition_by):
            updated_df = checkpoint_df(updated_df)
            extra_partitions = (
                _count_rows_per_partition(updated_df, partition_by).keys()
                - update_counts.keys()
            )
            updated_df = updated_df.unionByName(
                target_df.where(_build_partition_filter(partition_by, extra_partitions))
            )
        warehouse.overwrite(table, updated_df, partition_by, update_counts)
    return sum(update_counts.values())


def merge_into(
    warehouse: Warehouse,
    table: str,
    source_df: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
) -> None:
    """Upsert ``source_df``, which must be unique on ``keys``. By default, a match updates all non-key source columns.

    If the keys include the partition columns, only the partitions present in the source are read.
    """
    target_df = warehouse.read(table)
    partition_by = warehouse.partition_columns(table)
    update = (
        [name for name in source_df.columns if name not in keys]
        if update is None
        else update
    )
    source_df = checkpoint_df(warehouse.shaped(table, source_df))
    affected_partitions = _count_rows_per_partition(source_df, partition_by)
    if not set(partition_by) <= set(keys):
        affected_partitions |= _count_rows_per_partition(
            target_df.join(source_df, list(keys), "left_semi"), partition_by
        )
    if affected_partitions:
        merged_df = upserted(
            target_df.where(_build_partition_filter(partition_by, affected_partitions)),
            source_df,
            keys,
            update,
        )
        warehouse.overwrite(table, merged_df, partition_by, affected_partitions)


def _count_rows_per_partition(
    df: DataFrame, partition_by: Sequence[str]
) -> dict[tuple, int]:
    """Return the row count of each non-empty partition. An unpartitioned table uses the key ``()``."""
    counts = df.groupBy(*map(column, partition_by)).count().collect()
    return {tuple(row[:-1]): row[-1] for row in counts if row[-1]}


def _build_partition_filter(
    partition_by: Sequence[str], partitions: Collection[tuple]
) -> Column:
    """Build a predicate on the partition columns only, so Spark can prune partitions using the catalog."""
    predicates = [
        " AND ".join(
            f"{quoted(name)} {'IS' if value is None else '='} {literal(value)}"
            for name, value in zip(partition_by, values)
        )
        for values in partitions
    ]
    return expr(
        " OR ".join(f"({predicate or 'TRUE'})" for predicate in predicates) or "FALSE"
    )
