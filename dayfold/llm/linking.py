"""Connected components from hash buckets of candidates, without enumerating the pairs within a component.

Two nodes are linked if they share a bucket and pass an exact check. Only a few of these links are needed to
connect a component (a ``group``), so each bucket's members are first compared with one pivot. This merges a cluster
of similar nodes at linear cost, regardless of its size. That leaves the members that share a bucket but are still in
different groups. All of those are compared, so the groups are exactly the components of the full link graph.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from dayfold.operators.graphs import contract_to_stars
from dayfold.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_by_row_count,
    join_null_safe,
)
from dayfold.session import Store

# Tuning parameters: these affect only the order of the work, never the result.
_HOT_BUCKET_PAIRS_PER_MEMBER = 4
_SHRINK_RATIO_THRESHOLD = 0.8
_MEMBERS_PER_SLICE = 256


@dataclass(frozen=True)
class PairMatcher:
    """A symmetric two-stage matcher: ``screen`` prefilters on small summaries, then ``confirm`` checks full contents.

    ``rebucket`` optionally assigns nodes left unresolved by the pivots to finer buckets. Any two linked nodes in
    different groups must still share a bucket. It takes their ``node``, ``group``, ``summary`` and ``content``, and
    returns ``bucket``, ``node``, ``group``, ``size`` and ``max_size``, the largest size the node can match there.

    ``suggest`` optionally pairs a ``node`` with an ``other`` that passes ``screen``, to be checked before any pivot.
    A confirmed pair is linked even if it shares no bucket. It takes the members of all non-singleton buckets.
    """

    screen: Callable[[Column, Column], Column]
    confirm: Callable[[Column, Column], Column]
    rebucket: Callable[[DataFrame, Store], DataFrame] | None = None
    suggest: Callable[[DataFrame], DataFrame] | None = None


def cluster_nodes(
    members: DataFrame,
    fetch_node_data: Callable[[DataFrame, int], DataFrame],
    matcher: PairMatcher,
    store: Store,
) -> DataFrame:
    """Map each linked ``node`` to its ``group``, the minimum node in its component. That root node has no row.

    ``members`` has one row per ``node`` and ``bucket``. ``fetch_node_data`` takes the nodes that share a
    bucket with another node, plus their count, and returns their ``node``, ``summary`` and ``content``.
    """
    buckets, stats = store(
        members.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    members, _ = store(
        members.join(
            broadcast_by_row_count(buckets, stats["rows"]), "bucket", "left_semi"
        )
    )
    node_ids = members.select("node")
    if matcher.suggest:
        suggested, _ = store(
            matcher.suggest(members).selectExpr(
                "node", "node AS group", "other", "other AS other_group"
            )
        )
        node_ids = node_ids.union(suggested.select(explode(array("node", "other"))))
    candidates, candidate_stats = store(node_ids.distinct())
    nodes, _ = store(fetch_node_data(candidates, candidate_stats["rows"]))

    initial_cols = {
        "size": lit(0),
        "max_size": lit(0),
        "outsider": lit(True),
        "crowded": lit(True),
    }
    unresolved = members.withColumns({"group": col("node")} | initial_cols)
    mappings, prev_pair_count = [], math.inf
    for iteration in itertools.count():
        pairs = _find_pivot_pairs(
            unresolved.where("crowded"), stats["rows"], nodes, matcher, iteration
        )
        if iteration == 0 and matcher.suggest:
            pairs = pairs.join(
                suggested.select("node"), "node", "left_anti"
            ).unionByName(suggested)
        mappings.append(_merge(pairs, nodes, matcher, store))
        unresolved, stats = _find_unresolved_members(
            _relabel_groups(unresolved, mappings[-1]), store
        )
        if iteration == 0 and matcher.rebucket and stats["rows"]:
            node_groups = unresolved.select("node", "group").distinct()
            members, _ = store(matcher.rebucket(node_groups.join(nodes, "node"), store))
            unresolved, stats = _find_unresolved_members(members, store)
        if (
            not stats["rows"]
            or not stats["members"]
            < stats["pairs"]
            < _SHRINK_RATIO_THRESHOLD * prev_pair_count
        ):
            break
        prev_pair_count = stats["pairs"]
    if stats["rows"]:
        mappings.append(
            _merge(
                _find_remaining_pairs(unresolved, nodes, matcher), nodes, matcher, store
            )
        )

    groups = mappings.pop()
    for prev_mapping in reversed(mappings):
        groups, stats = store(_relabel_groups(prev_mapping, groups).union(groups))
        groups = broadcast_by_row_count(groups, stats["rows"])
    return groups


def find_center_pairs(
    members: DataFrame,
    nodes: DataFrame,
    prefilter: Callable[[Column, Column], Column],
    store: Store,
) -> DataFrame:
    """Pair each ``node`` in hot buckets with ``other``, their highest-weight centre that passes ``prefilter``.

    A node's weight is the total size of its hot buckets, and a bucket's centre is its highest-weight node. In a
    cluster of near duplicates this tends to be the least edited copy, which most others match even when they do
    not match each other. Only members with a ``summary`` in ``nodes`` are paired.
    """
    hot_buckets, stats = store(
        members.groupBy("bucket")
        .count()
        .where(col("count") > 2 * _HOT_BUCKET_PAIRS_PER_MEMBER)
    )
    hot_members = members.join(
        broadcast_by_row_count(hot_buckets, stats["rows"]), "bucket"
    )
    weights = hot_members.groupBy("node").agg(
        F.sum("count").alias("weight"), collect_list("bucket").alias("buckets")
    )
    weighted_nodes, _ = store(weights.join(nodes.select("node", "summary"), "node"))
    exploded = weighted_nodes.withColumn("bucket", explode("buckets"))
    centers = exploded.groupBy("bucket").agg(
        F.max(struct("weight", "node", "summary")).alias("centre")
    )
    pairs = exploded.join(
        broadcast_by_row_count(centers, stats["rows"]), "bucket"
    ).where("node != centre.node")
    candidates = pairs.where(prefilter(col("summary"), col("centre.summary")))
    return candidates.groupBy("node").agg(F.max("centre")["node"].alias("other"))


def merge_groups(
    groups: DataFrame,
    pairs: DataFrame,
    nodes: DataFrame,
    matcher: PairMatcher,
    store: Store,
) -> DataFrame:
    """Return ``groups`` with each ``group`` relabelled after merging the groups linked by confirmed ``pairs``.

    ``pairs`` has ``node``, ``group``, ``other``, ``other_group`` and an ``evidence`` score that is higher for likelier
    matches; ``nodes`` provides ``content``. Groups with many pairs check their best pair first, which merges a cluster
    in about one comparison per member. Next, one pair is checked between any two groups, then the remaining pairs
    whose groups are still separate. ``evidence`` therefore never affects the result.
    """
    pair_count = pairs.count()

    def merge_batch(
        batch: DataFrame, batch_size: int
    ) -> tuple[DataFrame, DataFrame, int]:
        mapping = _merge(batch, nodes, matcher, store)
        unchecked = pairs.join(
            broadcast_by_row_count(batch, batch_size), ["node", "other"], "left_anti"
        )
        relabelled = _relabel_groups(
            _reverse_pairs(_relabel_groups(unchecked, mapping)), mapping
        )
        cross_group_pairs, stats = store(relabelled.where("group != other_group"))
        return _relabel_groups(groups, mapping), cross_group_pairs, stats["rows"]

    prev_pair_count = math.inf
    while 0 < pair_count < _SHRINK_RATIO_THRESHOLD * prev_pair_count:
        endpoints = pairs.withColumn("end", explode(array("group", "other_group")))
        hot_group_pairs = _best_pair_per_key(endpoints, "end").where(
            col("pairs") > 2 * _HOT_BUCKET_PAIRS_PER_MEMBER
        )
        batch, stats = store(hot_group_pairs, pairs=F.sum("pairs") / 2)
        if (
            not stats["rows"]
            or pair_count - stats["pairs"] > _SHRINK_RATIO_THRESHOLD * pair_count
        ):
            break
        prev_pair_count = pair_count
        groups, pairs, pair_count = merge_batch(batch, stats["rows"])
    if pair_count:
        batch, stats = store(_best_pair_per_key(pairs, "group", "other_group"))
        groups, pairs, pair_count = merge_batch(batch, stats["rows"])
    return (
        _relabel_groups(groups, _merge(pairs, nodes, matcher, store))
        if pair_count
        else groups
    )


def _best_pair_per_key(pairs: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and return the pair with the highest ``evidence``, with the pair count as ``pairs``."""
    best = F.max(struct("evidence", "node", "group", "other", "other_group"))
    return (
        pairs.groupBy(*keys)
        .agg(best.alias("best"), count("*").alias("pairs"))
        .select("best.*", "pairs")
    )


def _reverse_pairs(pairs: DataFrame) -> DataFrame:
    swapped_cols = (
        "other AS node",
        "other_group AS group",
        "node AS other",
        "group AS other_group",
    )
    return pairs.selectExpr(*swapped_cols, "evidence")


def _find_pivot_pairs(
    members: DataFrame,
    bucket_count: int,
    nodes: DataFrame,
    matcher: PairMatcher,
    iteration: int,
) -> DataFrame:
    """Pair each node with the lowest and highest pivot ids from other groups that pass the prefilter.

    A bucket's pivots are sampled from its members with the largest ``max_size``, which allow the most matches.
    """
    sort_key = struct(-col("max_size"), xxhash64(lit(iteration), "bucket", "node"))
    pivots = members.groupBy("bucket", "outsider").agg(
        min_by("node", sort_key).alias("other"),
        min_by("group", sort_key).alias("other_group"),
    )
    joined = join_null_safe(
        members,
        broadcast_by_row_count(pivots.drop("outsider"), 2 * bucket_count),
        ["bucket"],
    )
    pairs = (
        joined.where(col("group") != col("other_group"))
        .select("node", "group", "other", "other_group")
        .distinct()
    )
    min_pivot = struct(
        F.min("other").alias("other"),
        min_by("other_group", "other").alias("other_group"),
    )
    max_pivot = struct(
        F.max("other").alias("other"),
        max_by("other_group", "other").alias("other_group"),
    )
    node_pivots = (
        _filter_pairs(pairs, nodes, "summary", matcher.screen)
        .groupBy("node", "group")
        .agg(array_distinct(array(min_pivot, max_pivot)).alias("others"))
    )
    return node_pivots.select("node", "group", inline("others"))


def _relabel_groups(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each ``group`` with its merged group from ``mapping``, leaving unmapped groups unchanged."""
    joined = join_null_safe(df, mapping.toDF("group", "new_group"), ["group"], "left")
    return joined.withColumn("group", coalesce("new_group", "group")).drop("new_group")


def _find_unresolved_members(
    members: DataFrame, store: Store
) -> tuple[DataFrame, dict]:
    """Return the members of multi-group buckets, flagging those outside a bucket's largest group as ``outsider``.
    Also return counts of those buckets, their ``members``, and the cross-group ``pairs`` in the hot ones.
    """
    labelled = members.select("bucket", "node", "group", "size", "max_size")
    group_size = col("count").cast("double")
    buckets = (
        labelled.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("members"),
            max_by("group", "count").alias("largest"),
            ((F.sum(group_size) ** 2 - F.sum(group_size**2)) / 2).alias("pairs"),
            count("*").alias("groups"),
        )
    )
    flagged = buckets.withColumn(
        "crowded", col("pairs") > _HOT_BUCKET_PAIRS_PER_MEMBER * col("members")
    )
    mixed_buckets, stats = store(
        flagged.where("groups > 1"),
        members=F.sum("members"),
        pairs=expr("sum(if(crowded, pairs, 0))"),
    )
    unresolved, _ = store(
        labelled.join(
            broadcast_by_row_count(
                mixed_buckets.drop("pairs", "groups"), stats["rows"]
            ),
            "bucket",
        )
    )
    return unresolved.withColumn("outsider", col("group") != col("largest")), stats


def _find_remaining_pairs(
    members: DataFrame, nodes: DataFrame, matcher: PairMatcher
) -> DataFrame:
    """Pair members outside a bucket's largest group with members of its other groups and apply the prefilter.
    The join is salted by ``slice`` to spread large buckets across tasks."""
    slice_count = ceil(col("members") / _MEMBERS_PER_SLICE)
    enriched = members.join(nodes.select("node", "summary"), "node")
    member = struct("node", "group", "outsider", "size", "max_size", "summary")
    probes = enriched.where("outsider").select(
        "bucket",
        explode(sequence(lit(0), slice_count - 1)).alias("slice"),
        member.alias("own"),
    )
    salted = enriched.select(
        "bucket",
        pmod(xxhash64("node"), slice_count).alias("slice"),
        member.alias("met"),
    )
    return (
        probes.join(salted, ["bucket", "slice"])
        .where(
            "(NOT met.outsider OR own.group < met.group) AND own.size <= met.max_size AND met.size <= own.max_size"
        )
        .where(matcher.screen(col("own.summary"), col("met.summary")))
        .selectExpr(
            "own.node", "own.group", "met.node AS other", "met.group AS other_group"
        )
    )


def _merge(
    pairs: DataFrame, nodes: DataFrame, matcher: PairMatcher, store: Store
) -> DataFrame:
    """Verify ``pairs`` on their contents and merge the groups of those that match.

    Return each absorbed group's minimum ``node`` and its new ``group``. Only edges between groups are contracted,
    so an iteration's cost is proportional to what it changes."""
    canonical_pairs = pairs.selectExpr(
        "greatest(node, other) AS node",
        "least(node, other) AS other",
        "greatest(group, other_group) AS high",
        "least(group, other_group) AS low",
    )
    pairs, stats = store(canonical_pairs.distinct())
    if 2 * stats["rows"] <= MAX_BROADCAST_ROWS:
        node_ids = pairs.select(explode(array("node", "other")).alias("node"))
        nodes = nodes.join(broadcast(node_ids), "node", "left_semi")
    edges = (
        _filter_pairs(pairs, nodes, "content", matcher.confirm)
        if stats["rows"]
        else pairs
    )
    return contract_to_stars(edges.select("high", "low"), store).toDF("node", "group")


def _filter_pairs(
    pairs: DataFrame,
    nodes: DataFrame,
    column: str,
    predicate: Callable[[Column, Column], Column],
) -> DataFrame:
    values = nodes.select("node", column)
    joined = pairs.join(values.toDF("node", "own"), "node").join(
        values.toDF("other", "others"), "other"
    )
    return joined.where(predicate(col("own"), col("others"))).select(pairs.columns)
