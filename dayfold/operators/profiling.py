"""Exact profiling of a history table's columns and candidate keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    trim,
    when,
)

from dayfold.functions.amounts import sum_counts
from dayfold.functions.column_types import (
    DATE,
    NUMBER,
    TEXT,
    TIMESTAMP,
    get_column_types,
)
from dayfold.functions.sql_text import column, literal, quoted
from dayfold.operators.dedup import deduplicate_rows
from dayfold.operators.joins import has_complete_key
from dayfold.operators.ordering import select_top_n
from dayfold.operators.partitioning import spread
from dayfold.operators.reshape import unpivot_columns
from dayfold.session import create_local_df

# Placeholder that source systems use for a missing date.
SENTINEL_DATE = "1900-01-01"


def column_profile(history: DataFrame, number_type: str = "decimal(24,5)") -> DataFrame:
    """Compute row, null, distinct and placeholder counts and the numeric range per day and column.

    Placeholders are blank strings and dates on 1900-01-01. Value counts are pre-aggregated before the shuffle,
    and everything else is evaluated once per distinct value.
    """
    types = get_column_types(history.drop("calc_dt").schema)

    def has_type_family(*families: str) -> Column:
        return col("column_name").isin(
            [name for name, dtype in types.items() if dtype.family in families]
        )

    value, row_count = col("value"), col("count")
    is_blank = has_type_family(TEXT) & (trim(value) == "")
    is_placeholder = is_blank | (
        has_type_family(DATE, TIMESTAMP) & value.startswith(SENTINEL_DATE)
    )
    numeric_value = when(has_type_family(NUMBER), value.cast(number_type))
    value_counts_df = (
        unpivot_columns(spread(history), ["calc_dt"], list(types))
        .groupBy("calc_dt", "column_name", "value")
        .count()
    )
    return value_counts_df.groupBy("calc_dt", "column_name").agg(
        sum_counts(row_count).alias("row_count"),
        sum_counts(when(value.isNull(), row_count)).alias("null_count"),
        count(value).alias("distinct_count"),
        sum_counts(when(is_placeholder, row_count)).alias("placeholder_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
    )


def rank_candidate_keys(
    history: DataFrame, columns: Sequence[str], max_width: int = 2
) -> DataFrame:
    """Rank combinations of up to ``max_width`` columns by how many distinct rows they uniquely identify in a day."""
    candidates = {
        ",".join(key): key
        for width in range(1, max_width + 1)
        for key in combinations(sorted(columns), width)
    }
    part_names = [f"part_{index}" for index in range(max_width)]

    def build_key_struct(name: str, key: Sequence[str]) -> Column:
        parts = [column(part).cast("string") for part in key] + [lit("")] * (
            max_width - len(key)
        )
        return struct(
            lit(name).alias("key_columns"),
            *(part.alias(part_name) for part, part_name in zip(parts, part_names)),
        )

    key_structs = array(
        *(build_key_struct(name, key) for name, key in candidates.items())
    )
    keyed_df = deduplicate_rows(history, ["calc_dt", *columns]).select(
        "calc_dt", inline(key_structs)
    )
    row_count = col("count")
    is_key_complete = has_complete_key(part_names)
    key_stats_df = (
        keyed_df.groupBy(keyed_df.columns)
        .count()
        .groupBy("key_columns")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(~is_key_complete, row_count)).alias("null_rows"),
            count_if(is_key_complete & (row_count == 1)).alias("unique_rows"),
            F.max(when(is_key_complete, row_count)).alias("largest_group"),
        )
    )
    widths = [(name, len(key)) for name, key in candidates.items()]
    candidates_df = create_local_df(
        history.sparkSession, widths, "key_columns string, width int"
    )
    order_by = [desc("unique_rows"), "width", "key_columns"]
    return select_top_n(
        candidates_df.join(key_stats_df, "key_columns", "left").fillna(0),
        order_by,
        len(widths),
        "key_rank",
    ).drop("width")


def type_headroom(history: DataFrame) -> DataFrame:
    """Report how close each numeric column is to overflowing its type, since loads never widen types.

    A column is ``FULL`` if its largest absolute value uses every integer digit, ``TIGHT`` if one digit is left,
    and otherwise ``OK``. ``rows_at_limit`` counts the values that use every integer digit.
    """
    types = {
        name: dtype
        for name, dtype in get_column_types(history.schema).items()
        if dtype.family == NUMBER
    }
    metric_exprs = (
        f"struct({literal(name)} AS column_name, {literal(dtype.name)} AS data_type, "
        f"{dtype.integer_digits} AS integer_digits, "
        f"zeroifnull(length(nullif(floor(max(abs({quoted(name)}))), 0))) AS digits_used, "
        f"count_if(abs({quoted(name)}) >= {10 ** max(dtype.integer_digits - 1, 0)}) AS rows_at_limit)"
        for name, dtype in types.items()
    )
    spare_digits = col("integer_digits") - col("digits_used")
    status = (
        when(spare_digits <= 0, "FULL").when(spare_digits == 1, "TIGHT").otherwise("OK")
    )
    metrics_df = history.selectExpr(f"array({', '.join(metric_exprs)}) AS columns")
    return metrics_df.select(inline("columns")).withColumn("status", status)
