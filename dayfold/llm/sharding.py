"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

The method follows Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Each round proposes moving every linked document to the shard that holds most of its neighbours, and accepts as
many moves as the shard size bounds allow. Unlinked documents can go in any shard, so they are assigned last to
balance the load.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    log2,
    max_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from dayfold.llm.columns import Lookup, fingerprint, text_or_empty
from dayfold.llm.prefix_sums import with_prefix_sum
from dayfold.operators.joins import broadcast_by_row_count, join_null_safe
from dayfold.session import Store, checkpoint_df, create_local_df, scratch_tables

RECORD_OVERHEAD = 8

# Moves are accepted in batches: about this many per round, and at least one per gain class and shard pair.
_MOVE_BATCHES = 200_000
_GAIN_CLASSES = 4
_MOVE_BATCH_KEY = ["shard", "wish", "gain_class", "lot"]


def stored_size() -> Column:
    """Return a document's stored size in bytes: its UTF-8 text plus a length field."""
    return octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each document to the smallest ``other_id`` with the same text.

    Each duplicate group forms a star graph rather than all pairs. Documents with null text are not linked.
    """
    keyed = checkpoint_df(
        docs.where(col("text").isNotNull()).select(
            "doc_id", fingerprint(text_or_empty()).alias("key")
        )
    )
    canonical_ids = (
        keyed.groupBy("key")
        .agg(F.min("doc_id").alias("other_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return (
        join_null_safe(keyed, canonical_ids, ["key"])
        .where("doc_id != other_id")
        .select("doc_id", "other_id")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    size: Column | None = None,
    slack: float = 0.01,
    max_rounds: int = 10,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to rows with a ``doc_id``, co-locating linked documents.

    ``links`` holds undirected edges between ``doc_id`` and ``other_id``. ``size`` defaults to
    :func:`stored_size`. No shard exceeds the mean size by more than the fraction ``slack`` or two documents,
    whichever is larger, so a group too large for one shard is split. ``slot`` is a row's zero-based position
    within its shard, in pseudorandom order. The result is deterministic.

    The size of a null text is just the record overhead, and a text is never split. Rows with the same ID,
    including null, get consecutive slots in one shard. Self-loops and links with a null or unknown ID are
    ignored, and duplicate links count once. Ties are broken by hash. Empty input returns no rows.
    Input columns with the same names as the outputs are overwritten.
    """
    if num_shards < 1:
        raise ValueError("At least one shard is needed.")
    with_size = docs.withColumn(
        "size", stored_size() if size is None else zeroifnull(size).cast("bigint")
    )
    hash_order = [xxhash64("doc_id"), "doc_id"]
    with scratch_tables(docs.sparkSession) as store:
        both_directions = array(
            struct("doc_id", "other_id"),
            expr("struct(other_id AS doc_id, doc_id AS other_id)"),
        )
        edges, stats = store(
            links.where("doc_id != other_id").select(inline(both_directions)).distinct()
        )
        anchors = edges.groupBy("doc_id").agg(
            least("doc_id", F.min("other_id")).alias("anchor")
        )
        nodes = with_size.groupBy("doc_id").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        is_linked = col("anchor").isNotNull()
        nodes, stats = store(
            nodes.join(
                broadcast_by_row_count(anchors, stats["rows"]), "doc_id", "left"
            ),
            linked=F.sum(when(is_linked, col("size"))),
            loose=F.sum(when(~is_linked, col("size"))),
        )
        linked_size = stats["linked"] or 0
        unlinked_size = stats["loose"] or 0
        mean_load = (linked_size + unlinked_size) / num_shards

        anchor_order = [xxhash64("anchor"), "doc_id"]
        initial_assignments = _fill_shards(
            nodes.where(is_linked),
            anchor_order,
            [linked_size / num_shards] * num_shards,
            store,
        )
        load_bounds = (mean_load * (1 - slack) - unlinked_size, mean_load * (1 + slack))
        linked, loads = _propagate_labels(
            initial_assignments, edges, num_shards, load_bounds, max_rounds, store
        )
        unlinked = _fill_shards(
            nodes.where(~is_linked),
            hash_order,
            _allocate_to_lightest(loads, unlinked_size),
            store,
        )

        assignments, _ = store(linked.unionByName(unlinked))
        with_offsets = with_prefix_sum(
            assignments,
            "rows",
            [xxhash64("shard", "doc_id"), "doc_id"],
            store,
            within=["shard"],
        )
        positions = checkpoint_df(
            with_offsets.select(struct("doc_id").alias("key"), "shard", "before")
        )
    lookup = Lookup(with_size, struct("doc_id"), positions)
    return lookup.adding(
        shard=lookup["shard"], slot=lookup["before"] + lookup.repeat_number(col("size"))
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet to a new ``output_dir``, partitioned by shard.

    A large shard is written by several tasks. Reading its files in name order yields its rows in slot order.
    """
    ordered = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _fill_shards(
    nodes: DataFrame,
    order_by: Sequence[Column | str],
    capacities: Sequence[float],
    store: Store,
) -> DataFrame:
    """Fill shards to their ``capacities`` in sort order, assigning each node by the midpoint of its offset range."""
    midpoint = col("before") + col("size") / 2
    boundaries = lit([float(end) for end in accumulate(capacities)])
    shard = least(
        F.size(F.filter(boundaries, lambda end: end <= midpoint)),
        lit(len(capacities) - 1),
    )
    return with_prefix_sum(nodes, "size", order_by, store).select(
        "doc_id", "size", "rows", shard.alias("shard")
    )


def _allocate_to_lightest(loads: Sequence[int], amount: int) -> list[float]:
    """Split ``amount`` across shards so that the least loaded ones reach the same load (water-filling)."""
    target_load = min(
        (amount + total) / count
        for count, total in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(0.0, target_load - load) for load in loads]


def _propagate_labels(
    initial_assignments: DataFrame,
    edges: DataFrame,
    num_shards: int,
    load_bounds: tuple[float, float],
    max_rounds: int,
    store: Store,
) -> tuple[DataFrame, list[int]]:
    """Move nodes to their neighbours' shards until no move is accepted or ``max_rounds`` is reached.

    Returns the final assignments and each shard's load.
    """
    assignments, node_stats = store(initial_assignments)
    load_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
    loads = [load_by_shard.get(shard, 0) for shard in range(num_shards)]
    batches_per_class = max(1, _MOVE_BATCHES // (_GAIN_CLASSES * num_shards**2))
    for iteration in range(max_rounds):
        proposals, stats = store(
            _propose_moves(
                broadcast_by_row_count(assignments, node_stats["rows"]),
                edges,
                iteration,
            )
        )
        if not stats["rows"]:
            break
        batch_cols = {
            "gain_class": least(log2("gain").cast("int"), lit(_GAIN_CLASSES - 1)),
            "lot": pmod(
                xxhash64(lit(iteration), "doc_id"), lit(batches_per_class)
            ).cast("int"),
        }
        candidates, stats = store(
            _filter_conflicting_moves(
                proposals, stats["rows"], edges, iteration
            ).withColumns(batch_cols)
        )
        batches = candidates.groupBy(_MOVE_BATCH_KEY).agg(
            F.sum("size").alias("size"), F.sum("gain").alias("gain")
        )
        accepted, loads = select_balanced_moves(batches.collect(), loads, *load_bounds)
        if not accepted:
            break
        accepted_keys = create_local_df(
            assignments.sparkSession,
            (batch[: len(_MOVE_BATCH_KEY)] for batch in accepted),
            batches.select(_MOVE_BATCH_KEY).schema,
        )
        moves = candidates.join(
            broadcast_by_row_count(accepted_keys, len(accepted)), _MOVE_BATCH_KEY
        ).select("doc_id", "wish")
        with_moves = assignments.join(
            broadcast_by_row_count(moves, stats["rows"]), "doc_id", "left"
        )
        assignments, _ = store(
            with_moves.withColumn("shard", coalesce("wish", "shard")).drop("wish")
        )
    return assignments, loads


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, iteration: int
) -> DataFrame:
    """Propose a move for each node that has more neighbours in another shard than in its own.

    ``wish`` is the target shard and ``gain`` is the reduction in cut edges.
    """
    neighbours = assignments.select(
        col("doc_id").alias("other_id"), col("shard").alias("wish")
    )
    neighbour_counts = (
        edges.join(neighbours, "other_id")
        .groupBy("doc_id", "wish")
        .count()
        .join(assignments, "doc_id")
    )
    internal_degree = F.sum(
        when(col("wish") == col("shard"), col("count")).otherwise(0)
    )
    best_moves = neighbour_counts.groupBy("doc_id", "size", "shard").agg(
        max_by(
            "wish", struct("count", xxhash64(lit(iteration), "doc_id", "wish"))
        ).alias("wish"),
        (F.max("count") - internal_degree).alias("gain"),
    )
    return best_moves.where("gain > 0")


def _filter_conflicting_moves(
    proposals: DataFrame, num_proposals: int, edges: DataFrame, iteration: int
) -> DataFrame:
    """Keep the proposals whose gain stays positive if neighbours with higher gain move first.

    Without this filter, two nodes could swap shards indefinitely.
    """
    move = struct(
        "shard",
        "wish",
        struct("gain", xxhash64(lit(iteration), "doc_id").alias("draw")).alias("rank"),
    )
    moves = broadcast_by_row_count(proposals.select("doc_id", move), num_proposals)
    pairs = edges.join(moves.toDF("doc_id", "own"), "doc_id").join(
        moves.toDF("other_id", "other"), "other_id"
    )

    def compute_edge_gain(neighbour_shard: Column) -> Column:
        return (neighbour_shard == col("own.wish")).cast("int") - (
            neighbour_shard == col("own.shard")
        ).cast("int")

    gain_delta = F.sum(
        compute_edge_gain(col("other.wish")) - compute_edge_gain(col("other.shard"))
    )
    gain_deltas = (
        pairs.where("other.rank > own.rank")
        .groupBy("doc_id")
        .agg(gain_delta.alias("change"))
    )
    with_deltas = proposals.join(
        broadcast_by_row_count(gain_deltas, num_proposals), "doc_id", "left"
    )
    return (
        with_deltas.withColumn("gain", col("gain") + zeroifnull(col("change")))
        .where("gain > 0")
        .drop("change")
    )


def select_balanced_moves(
    batches: Sequence[Row], loads: Sequence[int], min_load: float, max_load: float
) -> tuple[list[Row], list[int]]:
    """Select the move batches that keep shards balanced, and return them with the resulting loads.

    Each batch moves ``size`` from ``shard`` to the target shard ``wish``. All batches are accepted initially, so
    full shards can still swap nodes. While a shard is outside the load bounds, and further out than it started,
    the contributing batch with the lowest ``gain`` per unit of size is reverted.
    """
    new_loads, accepted = list(loads), set(batches)
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for batch in sorted(batches, key=lambda batch: (batch.size / batch.gain, batch)):
        new_loads[batch.shard] -= batch.size
        new_loads[batch.wish] += batch.size
        outgoing[batch.shard].append(batch)
        incoming[batch.wish].append(batch)
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        while (
            not min(min_load, loads[shard])
            <= new_loads[shard]
            <= max(max_load, loads[shard])
        ):
            batch = (incoming if new_loads[shard] > loads[shard] else outgoing)[
                shard
            ].pop()
            if batch in accepted:
                accepted.remove(batch)
                new_loads[batch.shard] += batch.size
                new_loads[batch.wish] -= batch.size
                pending_shards += [batch.shard, batch.wish]
    return sorted(accepted), new_loads
