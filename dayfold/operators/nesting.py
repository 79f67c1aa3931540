"""Build nested documents from structs of joined tables and arrays of child rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    zeroifnull,
)

from dayfold.functions.sql_text import column, literal, quoted
from dayfold.operators.joins import broadcast_if_small, has_complete_key
from dayfold.operators.partitioning import clear_output_partitioning

# Approximate maximum number of children per output row. A page of typical rows is a few megabytes.
PAGE_SIZE = 20_000


def build_sections_struct(aliases: Mapping[str, str]) -> Column:
    """Build a struct with one section per joined table. ``aliases`` maps section names to table aliases.

    Each section includes all columns of its table, so new columns are picked up automatically. If an outer
    join found no match, the section is a struct of nulls.
    """
    return struct(
        *(struct(f"{alias}.*").alias(name) for name, alias in aliases.items())
    )


def prefixed_struct_sql(joined_df: DataFrame, prefixes: Mapping[str, str]) -> str:
    """Build SQL for a flat struct of joined columns. ``prefixes`` maps field prefixes to table aliases."""
    pairs = (
        f"{literal(prefix + name.upper())}, {quoted(alias)}.{quoted(name)}"
        for prefix, alias in prefixes.items()
        for name in joined_df.selectExpr(f"{quoted(alias)}.*").columns
    )
    return f"named_struct({', '.join(pairs)})"


def collect_in_order(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], output_col: str
) -> DataFrame:
    """Collect ``fields`` into one array of structs per key, sorted ascending with nulls last.

    Each array is a single value. If a key's rows might not fit in memory, include a page number
    in the key.
    """
    sort_fields_sql = ", ".join(
        f"isnull({quoted(field)}), {quoted(field)}" for field in fields
    )
    output_fields_sql = ", ".join(
        f"item.{quoted(field)} AS {quoted(field)}" for field in fields
    )
    sorted_array = expr(
        f"transform(sort_array(collect_list(struct({sort_fields_sql}))), item -> struct({output_fields_sql}))"
    )
    return df.groupBy(*map(column, keys)).agg(sorted_array.alias(output_col))


def paginate_children(
    children_df: DataFrame, keys: Mapping[str, Column], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Collect child rows, including duplicates, into arrays of up to roughly ``page_size`` elements.

    Returns the named ``keys``, a zero-based ``page``, its ``rows``, and the key's ``total`` across all pages.
    Children with a null key have no parent and are dropped. A hot key's pages are built by different tasks.
    Pages are assigned by row hash, so task retries are deterministic. Duplicate rows are collapsed to a count,
    distributed round-robin across the pages and only then expanded again.
    """
    key_names = list(keys)
    num_pages = col("pages")
    copies = col("copies")
    salt = col("turn")
    keyed_df = children_df.select(
        *(value.alias(name) for name, value in keys.items()), struct("*").alias("child")
    )
    keyed_df = keyed_df.where(has_complete_key(key_names))
    hot_key_counts_df = (
        keyed_df.groupBy(key_names)
        .agg(count("*").alias("total"))
        .where(col("total") > page_size)
    )
    hot_keys_df = broadcast_if_small(
        hot_key_counts_df.withColumn(
            "pages", ceil(col("total") / page_size).cast("int")
        )
    )
    multi_page_df = (
        keyed_df.join(hot_keys_df, key_names)
        .groupBy(*key_names, "child", "total", "pages")
        .agg(count("*").alias("copies"))
        .withColumn("turn", explode(sequence(lit(0), least(copies, num_pages) - 1)))
        .select(
            *key_names,
            explode(
                array_repeat("child", ceil((copies - salt) / num_pages).cast("int"))
            ).alias("child"),
            pmod(F.hash("child") + salt, num_pages).cast("int").alias("page"),
            "total",
        )
    )
    single_page_df = keyed_df.join(hot_keys_df, key_names, "left_anti").withColumn(
        "page", lit(0)
    )
    return (
        single_page_df.unionByName(multi_page_df, allowMissingColumns=True)
        .groupBy(*key_names, "page")
        .agg(
            collect_list("child").alias("rows"),
            coalesce(F.max("total"), count("*")).alias("total"),
        )
    )


def nest_children(
    parents_df: DataFrame,
    children_df: DataFrame,
    on: Mapping[str, Column],
    output_col: str,
    page_size: int | None = None,
) -> DataFrame:
    """Nest each parent's child rows, including duplicates, in a struct ``output_col`` of ``rows, total, page``.

    ``on`` maps each child key column to the parent expression it must equal. Null keys never match, and a
    parent without children gets an empty array. Children are aggregated before the join to the wide parent rows.

    By default each parent remains one row, with all its children on page 0. If that could be too large, set
    ``page_size``: the parent is then repeated for each page produced by :func:`paginate_children`.
    """
    keys = [f"_parent_key_{index}" for index in range(len(on))]
    if page_size:
        pages_df = paginate_children(
            children_df, dict(zip(keys, map(column, on))), page_size
        )
    else:
        group_columns = (
            column(child_key).alias(key) for child_key, key in zip(on, keys)
        )
        pages_df = (
            children_df.where(has_complete_key(on))
            .groupBy(*group_columns)
            .agg(
                collect_list(struct("*")).alias("rows"),
                count("*").alias("total"),
                lit(0).alias("page"),
            )
        )
    pages_df = clear_output_partitioning(
        pages_df.select(*keys, struct("rows", "total", "page").alias("_list"))
    )
    children_struct = struct(
        coalesce("_list.rows", array()).alias("rows"),
        *(zeroifnull(col("_list")[field]).alias(field) for field in ("total", "page")),
    )
    joined_df = parents_df.withColumns(dict(zip(keys, on.values()))).join(
        pages_df, keys, "left"
    )
    return joined_df.select("*", children_struct.alias(output_col)).drop(*keys, "_list")
