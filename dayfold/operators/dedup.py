"""Row and key deduplication. All operators pre-aggregate before the shuffle, so they tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from dayfold.functions.keys import row_fingerprint
from dayfold.functions.sql_text import column
from dayfold.operators.joins import join_null_safe


def deduplicate_rows(rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns and return ``keep_columns``. The others are shuffled only as a fingerprint."""
    other_columns = [name for name in rows.columns if name not in keep_columns]
    output_columns = [column(name) for name in keep_columns]
    return (
        rows.select(
            *output_columns, *(row_fingerprint(other_columns) if other_columns else ())
        )
        .distinct()
        .select(*output_columns)
    )


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by ``order_by``. Nulls sort lowest and the remaining columns break ties."""
    sort_columns = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    max_rows = rows.groupBy(*map(column, keys)).agg(
        F.max(struct(*map(column, sort_columns))).alias("_row")
    )
    return max_rows.select(*map(column, keys), "_row.*").select(
        *map(column, rows.columns)
    )


def latest_rows(rows: DataFrame, keys: Sequence[str], by: str = "calc_dt") -> DataFrame:
    """Return all rows with the maximum ``by`` for their key, including duplicates. Key matching is null-safe."""
    latest_df = rows.groupBy(*map(column, keys)).agg(F.max(by).alias(by))
    return join_null_safe(rows, latest_df, [*keys, by], "left_semi")
