"""Mixing sources to target weights by systematic sampling.

A source's documents are assigned consecutive intervals, each as long as the document's expected copy count, starting
at a random offset in [0, 1). A document is sampled once per integer in its interval, so its copy count is the
expected value rounded up or down. Documents are ordered by size, so a source's sampled word count differs from its
target by at most the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from dayfold.llm.columns import Lookup, text_or_empty, words
from dayfold.llm.prefix_sums import with_prefix_sum
from dayfold.operators.joins import broadcast_by_row_count, join_null_safe
from dayfold.operators.ordering import add_row_numbers
from dayfold.session import checkpoint_df, scratch_tables

# Decimal sums are exact, so they do not depend on how rows are partitioned.
_DECIMAL_SCALE = 10
_POSITION_TYPE = f"decimal(24,{_DECIMAL_SCALE})"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to rows of ``doc_id``, ``text`` and ``source``.

    Sizes are word counts. The word ``budget``, by default the total across sources, is allocated according to
    ``weights``, which has ``source`` and ``weight`` columns. No document is sampled more than ``max_copies``
    times; any resulting shortfall is redistributed to the other sources by weight. The result is deterministic
    for the same rows and ``seed``, regardless of partitioning.

    Null texts have zero words, and long texts are not truncated. Null is a valid source and id. A source with
    no words or no positive weight gets no copies, and multiple weights for a source are summed. Ties in size
    are broken by hash, duplicate rows are sampled consecutively, and empty input returns no rows.
    Existing columns with the same names as the output columns are overwritten.
    """
    key = struct("doc_id", "source", xxhash64(text_or_empty()).alias("text"))
    with scratch_tables(docs.sparkSession) as store:
        doc_sizes = docs.select(
            key.alias("key"),
            "source",
            size(words(text_or_empty())).cast("bigint").alias("size"),
        )
        doc_counts, _ = store(doc_sizes.groupBy("key", "source", "size").count())
        source_sizes = doc_counts.groupBy("source").agg(
            F.sum(col("size") * col("count")).alias("source_size")
        )
        source_weights = (
            weights.where("weight > 0")
            .groupBy("source")
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        sources, stats = store(
            join_null_safe(source_sizes, source_weights, ["source"], "left"),
            size=F.sum("source_size"),
        )
        targets = _with_targets(
            sources, (stats["size"] or 0) if budget is None else budget, max_copies
        )

        rate = zeroifnull(try_divide("target", "source_size")).cast(_POSITION_TYPE)
        doc_rates = join_null_safe(
            doc_counts,
            broadcast_by_row_count(targets.withColumn("rate", rate), stats["rows"]),
            ["source"],
        )
        expected_copies = doc_rates.withColumn(
            "expected", _multiply_rate(col("rate"), col("count"))
        )
        sort_keys = ["size", xxhash64(lit(seed), "key"), "key"]
        prefix_sums = with_prefix_sum(
            expected_copies, "expected", sort_keys, store, within=["source"]
        )
        offset = (
            pmod(xxhash64(lit(seed), "source"), lit(10**_DECIMAL_SCALE))
            / 10**_DECIMAL_SCALE
        )
        start = col("before").cast(_POSITION_TYPE) + offset.cast(_POSITION_TYPE)
        plan = checkpoint_df(
            prefix_sums.select(
                "key", "size", "source_size", "target", "rate", start.alias("start")
            )
        )

    lookup = Lookup(docs, key, plan)
    start = lookup["start"] + _multiply_rate(lookup["rate"], lookup.repeat_number())
    copies = (floor(start + lookup["rate"]) - floor(start)).cast("int")
    return lookup.adding(
        size=lookup["size"],
        source_size=lookup["source_size"],
        target=lookup["target"],
        copies=copies,
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of :func:`plan_mix` ``copies`` times, adding a one-based ``copy`` index."""
    return plan.withColumn(
        "copy", explode(when(col("copies") > 0, sequence(lit(1), "copies")))
    )


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order with nulls last."""
    numbered = add_row_numbers(
        docs.select("source").distinct(), [col("source").asc_nulls_last()], "number"
    )
    weights = lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[(col("number") - 1) % len(cycle)].alias("weight")
    )


def _multiply_rate(rate: Column, count: Column) -> Column:
    return (rate * count.cast("decimal(13,0)")).cast(_POSITION_TYPE)


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` by water-filling, iterating until no more sources reach capacity."""
    capacity = col("source_size") * float(max_copies)
    weight = zeroifnull(col("weight"))
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = capacity <= weight * words_per_weight
        capped_count, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_capped_count = capped_count
