import math
import random

import pytest

from dayfold.llm.mixing import explode_copies, plan_mix, assign_round_robin_weights
from dayfold.session import create_local_df
from tests.helpers import row_multiset, executed_plan
from tests.llm.helpers import collect_sorted

COLUMNS = "doc_id bigint, text string, source string"
WEIGHT_COLUMNS = "source string, weight double"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a skewed corpus with half the documents in one source and long-tailed document sizes."""
    rng = random.Random(5)
    sources = ["hot"] * 600 + ["a"] * 400 + [None] * 190 + ["b"] * 10
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    return create_local_df(spark, rows, COLUMNS)


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = create_local_df(
        spark, zip(["é", None, "a", "Z", "a", "s10", "s2"]), "source string"
    )
    assert dict(assign_round_robin_weights(docs_df).collect()) == {
        "Z": 1,
        "a": 2,
        "s10": 3,
        "s2": 1,
        "é": 2,
        None: 3,
    }


def test_redistributes_shortfall_of_small_sources_until_all_targets_fit(spark):
    sizes = {
        "tiny": 1,
        "small": 10,
        "large": 50,
        "heavy": 30,
        "unweighted": 9,
        "empty": 0,
    }
    docs_df = create_local_df(
        spark,
        [(0, "w " * size or None, source) for source, size in sizes.items()],
        COLUMNS,
    )
    weights = [
        ("tiny", 3.0),
        ("small", 2.0),
        ("large", 1.0),
        ("heavy", 1.0),
        ("heavy", 1.0),
    ]
    weights += [("empty", 2.0), ("absent", 9.0)]
    targets = dict(
        plan_mix(docs_df, create_local_df(spark, weights, WEIGHT_COLUMNS))
        .select("source", "target")
        .collect()
    )
    assert [targets[source] for source in sizes] == pytest.approx(
        [3, 30, 67 / 3, 134 / 3, 0, 0]
    )


def test_each_source_is_within_one_document_of_its_target(corpus):
    plan_df = plan_mix(corpus, assign_round_robin_weights(corpus))
    rows = plan_df.collect()
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        } and rate <= 3
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
    expected = [(row.doc_id, copy + 1) for row in rows for copy in range(row.copies)]
    assert row_multiset(explode_copies(plan_df), "doc_id", "copy") == row_multiset(
        expected
    )


def test_sampling_depends_on_seed_but_not_partitioning(corpus, configure):
    def sample_copy_counts(docs_df, seed: int) -> list[int]:
        return collect_sorted(
            plan_mix(docs_df, assign_round_robin_weights(docs_df), seed=seed), "copies"
        )

    baseline = sample_copy_counts(corpus, 0)
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        sample_copy_counts(corpus.repartition(3), 0)
        == baseline
        != sample_copy_counts(corpus, 1)
    )


def test_texts_are_shuffled_once(corpus, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    post_join_plan, _ = executed_plan(
        plan_mix(corpus, assign_round_robin_weights(corpus))
    ).split("SortMergeJoin")
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan


def test_duplicate_rows_are_sampled_individually(spark):
    docs_df = create_local_df(spark, [(None, "one two", None)] * 10, COLUMNS)
    assert row_multiset(
        plan_mix(docs_df, assign_round_robin_weights(docs_df), budget=6), "copies"
    ) == {(0,): 7, (1,): 3}
