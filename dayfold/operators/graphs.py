"""Graph algorithms for hierarchies and connected components of any depth.

Each algorithm takes a number of iterations logarithmic in the longest path, keeps one row per node or edge,
and never enumerates the pairs within a component. Each iteration is checkpointed to shared storage, so query
plans stay shallow and losing an executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from dayfold.operators.joins import broadcast_by_row_count, join_null_safe
from dayfold.session import Store, checkpoint_df, scratch_tables


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Resolve the ``root`` and ``depth`` of each node, given rows with a unique ``node`` and its ``parent``.

    A parent must be null or an existing node. Root and depth are null for nodes on or leading into a cycle.
    Pointer jumping doubles the distance covered by each unresolved node per iteration. If an iteration
    resolves no nodes, the remaining ones cannot reach a root.
    """
    is_root = col("parent").isNull()
    initial_state = nodes.select(
        "node",
        "parent",
        coalesce("parent", "node").alias("above"),
        (~is_root).cast("bigint").alias("steps"),
        is_root.alias("rooted"),
    )
    with scratch_tables(nodes.sparkSession) as store:
        state, metrics = store(initial_state, rooted=count_if("rooted"))
        completed_dfs = []
        while 0 < metrics["rooted"] < metrics["rows"]:
            completed_dfs.append(state.where("rooted"))
            unresolved_df = state.where("NOT rooted")
            ancestors = _union([*completed_dfs, unresolved_df]).select(
                col("node").alias("above"),
                struct("above", "steps", "rooted").alias("next"),
            )
            next_state = join_null_safe(unresolved_df, ancestors, ["above"]).select(
                "node",
                "parent",
                "next.above",
                (col("steps") + col("next.steps")).alias("steps"),
                "next.rooted",
            )
            state, metrics = store(next_state, rooted=count_if("rooted"))
        has_root = col("rooted")
        result_df = _union([*completed_dfs, state]).select(
            "node",
            "parent",
            when(has_root, col("above")).alias("root"),
            when(has_root, col("steps")).cast("int").alias("depth"),
        )
        return checkpoint_df(result_df)


def compute_subtree_totals(nodes: DataFrame) -> DataFrame:
    """Compute each subtree's size (``members``) and ``total`` from rows of ``node``, ``parent`` and ``value``.

    A subtree includes the node itself and all its descendants. In iteration k, each node sends its partial
    aggregates to the ancestor 2^k levels up, doubling the depth covered by each sum. Only nodes on cycles
    would keep receiving indefinitely; they get the total of all nodes that lead into their cycle instead.
    """
    total_type = nodes.agg(F.sum("value")).dtypes[0][1]
    initial_state = nodes.select(
        "node",
        "value",
        col("parent").alias("above"),
        col("node").alias("least_passed"),
        lit(1).cast("bigint").alias("members"),
        col("value").cast(total_type).alias("total"),
    )
    output_columns = ["node", "value", "members", "total"]
    with scratch_tables(nodes.sparkSession) as store:
        active_df, _ = store(initial_state)
        completed_dfs, previous_receiver_count = [], None
        while True:
            state, metrics = store(
                _propagate_to_ancestors(active_df, total_type),
                receivers=count_if("received"),
                lowered=count_if("lowered"),
            )
            if metrics["receivers"] == 0 or (
                metrics["receivers"] == previous_receiver_count
                and metrics["lowered"] == 0
            ):
                break
            previous_receiver_count, is_active = (
                metrics["receivers"],
                col("received") | col("above").isNotNull(),
            )
            completed_dfs.append(state.where(~is_active).select(output_columns))
            active_df = state.where(is_active).select(initial_state.columns)
        cycle_totals = state.groupBy("cycle").agg(
            count("*").alias("members"), F.sum("value").alias("total")
        )
        cycle_nodes = join_null_safe(
            state.where("received").drop("members", "total"), cycle_totals, ["cycle"]
        )
        return checkpoint_df(
            _union(
                [
                    *completed_dfs,
                    state.where("NOT received").select(output_columns),
                    cycle_nodes.select(output_columns),
                ]
            )
        )


def _propagate_to_ancestors(state: DataFrame, total_type: str) -> DataFrame:
    """Run one pointer-jumping iteration. Once ``least_passed`` converges, its value on a cycle is the cycle's ID."""
    contributions = (
        state.where(col("above").isNotNull())
        .groupBy(col("above").alias("node"))
        .agg(F.sum("members").alias("more_members"), F.sum("total").alias("more_total"))
    )
    ancestors = state.select(
        col("node").alias("above"),
        col("above").alias("next_above"),
        col("least_passed").alias("cycle"),
    )
    return join_null_safe(
        state.join(contributions, "node", "left"), ancestors, ["above"], "left"
    ).select(
        "node",
        "value",
        col("next_above").alias("above"),
        least("least_passed", "cycle").alias("least_passed"),
        (col("members") + zeroifnull(col("more_members"))).alias("members"),
        (col("total") + zeroifnull(col("more_total"))).cast(total_type).alias("total"),
        col("more_members").isNotNull().alias("received"),
        (col("cycle") < col("least_passed")).alias("lowered"),
        "cycle",
    )


def connected_components(
    links: DataFrame, keys: Sequence[str], token_column: str
) -> DataFrame:
    """Group keys that are transitively connected through shared tokens.

    ``links`` has a row for each key and token pair; null tokens create no edges. The result has one row per
    key, with the struct ``first`` (the smallest key in its component) and the component's ``size``.
    """
    keys = list(keys)
    with scratch_tables(links.sparkSession) as store:
        distinct_links, _ = store(links.select(*keys, token_column).distinct())
        nodes, _ = store(
            distinct_links.select(keys)
            .distinct()
            .withColumn("high", monotonically_increasing_id())
        )
        token_nodes = join_null_safe(
            distinct_links.dropna(subset=[token_column]), nodes, keys
        ).select(token_column, "high")
        min_node_per_token = token_nodes.groupBy(token_column).agg(
            F.min("high").alias("low")
        )
        edges = (
            join_null_safe(token_nodes, min_node_per_token, [token_column])
            .where("high != low")
            .select("high", "low")
            .distinct()
        )
        labeled_nodes = nodes.join(
            contract_to_stars(edges, store), "high", "left"
        ).select(*keys, coalesce("low", "high").alias("hub"))
        components = labeled_nodes.groupBy("hub").agg(
            F.min(struct(*keys)).alias("first"), count("*").alias("size")
        )
        return checkpoint_df(
            join_null_safe(labeled_nodes, components, ["hub"]).drop("hub")
        )


def contract_to_stars(edges: DataFrame, store: Store) -> DataFrame:
    """Rewrite ``high`` to ``low`` edges until each component is a star centered on its smallest node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step adds edges, so the edge count bounds the size of every join input.
    """
    edges, metrics = store(edges, moved=count("*"))
    while metrics["moved"]:
        min_neighbors = broadcast_by_row_count(
            _min_neighbors(edges).withColumnRenamed("high", "low"), metrics["rows"]
        )
        large_star_edges = join_null_safe(
            edges.select("high", "low"), min_neighbors, ["low"], "left"
        ).select(
            "high",
            coalesce("lowest", "low").alias("low"),
            col("lowest").isNotNull().alias("moved"),
        )
        joined_df = join_null_safe(
            large_star_edges,
            broadcast_by_row_count(_min_neighbors(large_star_edges), metrics["rows"]),
            ["high"],
        )
        is_sibling = col("low") != col("lowest")
        small_star_edges = joined_df.groupBy(
            when(is_sibling, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
        ).agg(bool_or(col("moved") | is_sibling).alias("moved"))
        edges, metrics = store(small_star_edges, moved=count_if("moved"))
    return broadcast_by_row_count(edges.select("high", "low"), metrics["rows"])


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
