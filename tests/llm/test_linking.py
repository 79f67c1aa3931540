import random
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, udf

from dayfold.llm.linking import PairMatcher, merge_groups, cluster_nodes
from dayfold.llm.prefix_sums import with_prefix_sum
from dayfold.session import create_local_df, scratch_tables
from tests.llm.helpers import collect_sorted, brute_force_components


def collect_linked_groups(
    members_df, values_df, matcher: PairMatcher
) -> dict[int, int]:
    features_df = values_df.selectExpr("node", "value AS summary", "value AS content")
    with scratch_tables(members_df.sparkSession) as materialize:
        return dict(
            cluster_nodes(
                members_df,
                lambda nodes_df, _: features_df.join(nodes_df, "node"),
                matcher,
                materialize,
            ).collect()
        )


def test_clustering_finds_all_links_when_pivot_matches_few_bucket_members(spark):
    rng = random.Random(4)
    values = [rng.randrange(3000) for _ in range(700)]
    buckets = [{rng.randrange(2), rng.randrange(2, 200)} for _ in values]
    memberships = [
        (node, bucket)
        for node, node_buckets in enumerate(buckets)
        for bucket in node_buckets
    ]
    members_df = create_local_df(spark, memberships, "node long, bucket long")
    matcher = PairMatcher(
        lambda left, right: F.abs(left - right) < 9,
        lambda left, right: F.abs(left - right) < 6,
    )
    group_by_node = collect_linked_groups(
        members_df,
        create_local_df(spark, enumerate(values), "node long, value int"),
        matcher,
    )
    expected = brute_force_components(
        700, lambda a, b: buckets[a] & buckets[b] and abs(values[a] - values[b]) < 6
    )
    assert [group_by_node.get(node, node) for node in range(700)] == expected


def test_large_cluster_needs_one_comparison_per_member(spark):
    comparisons = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def match_and_count(left, right):
        comparisons.add(1)
        return True

    nodes_df = spark.range(5000).selectExpr("id AS node", "id AS value")
    group_by_node = collect_linked_groups(
        nodes_df.selectExpr("node", "0 AS bucket"),
        nodes_df,
        PairMatcher(match_and_count, lambda *_: lit(True)),
    )
    assert group_by_node == dict.fromkeys(range(1, 5000), 0)
    assert comparisons.value < 5000


def joined(
    spark, values: list[int], pairs: dict[tuple[int, int], int], is_match
) -> list[int]:
    """Return each value's group after merging matching ``pairs``, a mapping of index pairs to evidence scores."""
    nodes_df = create_local_df(spark, enumerate(values), "node long, content int")
    rows = [
        (left, left, right, right, evidence)
        for (left, right), evidence in pairs.items()
    ]
    candidates_df = create_local_df(
        spark,
        rows,
        "node long, group long, other long, other_group long, evidence long",
    )
    singletons_df = nodes_df.selectExpr("node", "node AS group")
    with scratch_tables(spark) as materialize:
        return collect_sorted(
            merge_groups(
                singletons_df,
                candidates_df,
                nodes_df,
                PairMatcher(is_match, is_match),
                materialize,
            ),
            "group",
        )


def test_merging_fully_connected_candidates_needs_few_comparisons_per_member(spark):
    comparisons = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def match_and_count(left, right):
        comparisons.add(1)
        return True

    assert (
        joined(
            spark,
            list(range(120)),
            dict.fromkeys(combinations(range(120), 2), 1),
            match_and_count,
        )
        == [0] * 120
    )
    assert comparisons.value <= 2 * 120


def test_merging_finds_all_links_despite_misleading_evidence_scores(spark):
    values = random.Random(5).sample(range(400), 120)
    distances = {
        (left, right): abs(values[left] - values[right])
        for left, right in combinations(range(120), 2)
    }
    pairs = {
        pair: distance if sum(pair) % 40 else 100 - distance
        for pair, distance in distances.items()
        if distance < 40
    }
    actual = joined(spark, values, pairs, lambda left, right: F.abs(left - right) < 6)
    assert actual == brute_force_components(
        120, lambda left, right: distances[left, right] < 6
    )


def test_prefix_sums_accumulate_across_partitions_of_skewed_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "id", "id % 7 AS value", "if(id % 2 = 0, NULL, id % 40) AS team"
    )
    with scratch_tables(spark) as materialize:
        result_df = with_prefix_sum(df, "value", ["id"], materialize, ["team"])
        expected = expr("sum(value) OVER (PARTITION BY team ORDER BY id) - value")
        assert result_df.select(col("before") == expected).collect() == [(True,)] * 3000
