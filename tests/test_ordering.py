import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, row_number, when

from dayfold.operators.ordering import add_latest_marker_position, add_row_numbers
from dayfold.plans.monitoring import find_feed_gaps
from dayfold.session import create_local_df
from tests.helpers import FRI, MON, THU, TUE, WED, row_multiset


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with about half the rows in one group, and another group with a null key."""
    rng = random.Random(6)
    records = [
        (
            position,
            rng.choice(["hot", "hot", "hot", "a", "b", None]),
            rng.choice([None, *range(9)]),
        )
        for position in rng.sample(range(-200, 2000), 600)
    ]
    return create_local_df(spark, records, "place bigint, team string, score int")


@pytest.mark.parametrize("within", [[], ["team"]])
def test_distributed_row_numbers_match_window_row_number(rows, within, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order_by = [desc_nulls_first("score"), "place"]
    expected_df = rows.withColumn(
        "number", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert row_multiset(
        add_row_numbers(rows, order_by, "number", within)
    ) == row_multiset(expected_df)


def test_marker_positions_are_forward_filled_across_blocks(rows):
    non_null_df = rows.dropna(subset=["team"])
    is_marker = col("score") == 0
    latest_marker = F.max(when(is_marker, col("place"))).over(
        Window.partitionBy("team").orderBy("place")
    )
    result_df = add_latest_marker_position(
        non_null_df, ["team"], "place", is_marker, "marker", block_size=25
    )
    assert row_multiset(result_df) == row_multiset(
        non_null_df.withColumn("marker", latest_marker)
    )


def test_finds_gaps_between_first_feed_date_and_last_ledger_date(spark):
    loads_by_feed = {
        "steady": [(THU, True), (FRI, True), (FRI, False)],
        "slow_start": [(MON, None), (WED, True), (FRI, True)],
        "stopped": [(TUE, True), (THU, False), (THU, False)],
    }
    rows = [
        (feed, day, True, hist_loaded)
        for feed, loads in loads_by_feed.items()
        for day, hist_loaded in loads
    ]
    ledger_df = create_local_df(
        spark,
        rows,
        "base_name string, calc_dt date, raw_loaded boolean, hist_loaded boolean",
    )
    assert row_multiset(find_feed_gaps(ledger_df)) == row_multiset(
        [
            ("slow_start", MON, TUE, 2, 1),
            ("slow_start", THU, THU, 1, 0),
            ("stopped", WED, FRI, 3, 1),
        ]
    )
