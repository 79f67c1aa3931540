import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import Row
from pyspark.sql.functions import lit

from dayfold.llm.sharding import (
    assign_shards,
    link_exact_duplicates,
    select_balanced_moves,
    write_shards,
)
from dayfold.session import create_local_df
from tests.helpers import row_multiset
from tests.llm.helpers import documents, collect_sorted

LINK_COLUMNS = "doc_id bigint, other_id bigint"


def get_shard_sizes(rows: list[Row]) -> list[int]:
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return [sum(row.size for row in shard_rows) for shard_rows in shards.values()]


def test_sharding_colocates_duplicates_and_is_deterministic(spark, configure):
    rng = random.Random(1)
    texts = [f"é{i % 60}" for i in range(200)]
    texts += [f"é{i}" * rng.randint(1, 9) for i in range(200, 900)]
    docs_df = documents(spark, [*texts, None, None])
    assignments = assign_shards(docs_df, link_exact_duplicates(docs_df), 6).collect()
    assert all(row.size == len((row.text or "").encode()) + 8 for row in assignments)
    assert max(get_shard_sizes(assignments)) - min(
        get_shard_sizes(assignments)
    ) <= 2 * max(row.size for row in assignments)
    assert len({(row.text, row.shard) for row in assignments if row.text}) == len(
        set(texts)
    )

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert row_multiset(
        assign_shards(docs_df.repartition(5), link_exact_duplicates(docs_df), 6)
    ) == row_multiset(assignments)


def test_splits_oversized_group_to_keep_shards_balanced(spark):
    docs_df = documents(
        spark, ["same" if i % 3 == 0 else f"{i:4}" for i in range(3000)]
    )
    shard_sizes = get_shard_sizes(
        assign_shards(docs_df, link_exact_duplicates(docs_df), 10).collect()
    )
    assert (
        len(shard_sizes) == 10
        and 0.99 * 3600 <= min(shard_sizes) <= max(shard_sizes) <= 1.01 * 3600
    )


def test_shard_is_written_in_slot_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(
        spark.range(600).selectExpr("id % 2 AS shard", "299 - id DIV 2 AS slot"),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(300))


def test_label_propagation_finds_planted_communities_within_size_limits(spark):
    rng, ids = random.Random(2), list(range(400))
    rng.shuffle(ids)
    edges = [
        (ids[i], ids[rng.randrange(i % 4, 400, 4)])
        for i in range(400)
        for _ in range(6)
    ]
    edges += [(rng.choice(ids), rng.choice(ids)) for _ in range(100)]
    docs_df = documents(spark, ["x"] * 400)
    links_df = create_local_df(spark, [*edges, (None, 1), (1, 999)], LINK_COLUMNS)

    def count_cut_edges(rounds: int) -> int:
        shard_ids = collect_sorted(
            assign_shards(docs_df, links_df, 4, lit(1), slack=0.05, max_rounds=rounds),
            "shard",
        )
        assert all(95 <= size <= 105 for size in Counter(shard_ids).values())
        return sum(shard_ids[src] != shard_ids[dst] for src, dst in edges)

    assert count_cut_edges(rounds=12) < count_cut_edges(rounds=0) / 3


def test_balanced_moves_allow_cycles_between_full_shards_and_drop_lowest_gain_first():
    Move = Row("shard", "wish", "size", "gain")
    cycle = [Move(0, 1, 5, 9), Move(1, 2, 5, 9), Move(2, 0, 5, 9)]
    assert select_balanced_moves([*cycle, Move(0, 2, 5, 1)], [10, 10, 10], 10, 10) == (
        cycle,
        [10, 10, 10],
    )
    assert select_balanced_moves(cycle[:2], [10, 10, 10], 6, 14) == ([], [10, 10, 10])
