"""Test snapshot and change operators against day-by-day reference implementations in plain Python."""

import random
from datetime import timedelta

import pytest

from dayfold.functions.keys import content_hash
from dayfold.operators.changes import (
    OPEN_END_DATE,
    rollforward,
    diff_snapshots,
    build_state_intervals,
)
from dayfold.operators.dedup import deduplicate_rows, greatest_per_key
from dayfold.operators.snapshots import replay_changes
from dayfold.plans.history import replay_history
from dayfold.session import create_local_df
from tests.helpers import FRI, MON, TUE, WED, row_multiset

COLUMNS = "calc_dt date, id string, value int"
DAYS = [MON + timedelta(days=offset) for offset in (0, 1, 2, 5, 6, 8)]


def random_changes(seed: int) -> list[tuple]:
    """Generate low-cardinality changes so null keys, duplicate keys and duplicate rows occur. One day has no rows."""
    choice = random.Random(seed).choice
    return [
        (choice(DAYS[:2] + DAYS[3:]), choice([None, *"abcdefgh"]), choice([None, 1, 2]))
        for _ in range(30)
    ]


def expected_carry_forward(changes: list[tuple], across_gaps: bool) -> list[tuple]:
    history, snapshot = [], []
    for day in DAYS:
        daily_changes = [row[1:] for row in changes if row[0] == day]
        previous_snapshot = (
            snapshot if across_gaps or day - timedelta(days=1) in DAYS else []
        )
        snapshot = daily_changes + [
            row
            for row in previous_snapshot
            if row[0] not in {key for key, _ in daily_changes}
        ]
        history += [(day, *row) for row in snapshot]
    return history


@pytest.mark.parametrize("across_gaps", [False, True])
def test_replay_changes_matches_daily_carry_forward(spark, across_gaps):
    changes = random_changes(1)
    replayed_df = replay_changes(
        create_local_df(spark, changes, COLUMNS), ["id"], DAYS, across_gaps
    )
    assert row_multiset(replayed_df) == row_multiset(
        expected_carry_forward(changes, across_gaps)
    )


def test_partial_replay_repairs_history_without_rewriting_earlier_partitions(
    spark, warehouse
):
    on_time_rows = random_changes(2)
    late_rows = [(WED, "a", 7), (WED, "new", 8)]
    replay_history(
        warehouse,
        "hist",
        create_local_df(spark, on_time_rows, COLUMNS),
        ["id"],
        DAYS,
        across_gaps=True,
    )
    files_before = set(warehouse.read("hist").inputFiles())
    replay_history(
        warehouse,
        "hist",
        create_local_df(spark, on_time_rows + late_rows, COLUMNS),
        ["id"],
        DAYS[2:],
        across_gaps=True,
    )

    assert row_multiset(
        warehouse.read("hist"), "calc_dt", "id", "value"
    ) == row_multiset(expected_carry_forward(on_time_rows + late_rows, True))
    assert files_before & set(warehouse.read("hist").inputFiles()) == {
        f for f in files_before if str(MON) in f or str(TUE) in f
    }


def test_diff_compares_row_sets_and_reports_changed_columns(spark):
    snapshots_by_key = {
        "repeated": ([(1, 1)], [(1, 1), (1, 1)]),
        "recombined": ([(1, 1), (2, 2)], [(1, 2), (2, 1)]),
        "moved_null": ([(None, 1)], [(1, None)]),
        None: ([(1, 1)], [(1, 1), (1, 5)]),
        "gone": ([(1, 1)], []),
        "new": ([], [(1, 1)]),
    }
    rows = [
        (day, key, *row)
        for key, snapshots in snapshots_by_key.items()
        for day, snapshot in zip((MON, TUE), snapshots)
        for row in snapshot
    ]
    history_df = create_local_df(
        spark,
        [*rows, (FRI, "after_a_gap", 1, 1)],
        "calc_dt date, id string, a int, b int",
    )
    assert row_multiset(
        diff_snapshots(history_df, ["id"]).drop("calc_dt")
    ) == row_multiset(
        [
            ("recombined", "CHANGED", ""),
            ("moved_null", "CHANGED", "a,b"),
            (None, "CHANGED", "b"),
            ("gone", "REMOVED", None),
            ("new", "ADDED", None),
        ]
    )


def test_state_intervals_expand_to_original_daily_states(spark):
    rows = random_changes(3)
    intervals = build_state_intervals(
        create_local_df(spark, rows, COLUMNS), ["id", "value"]
    ).collect()
    calendar = [MON + timedelta(days=offset) for offset in range(9)]
    expanded = [
        (day, key, value)
        for key, value, start, end in intervals
        for day in calendar
        if start <= day <= end
    ]
    assert row_multiset(expanded) == row_multiset(list(set(rows)))
    assert {
        interval[:2] for interval in intervals if interval.end_dt == OPEN_END_DATE
    } == {r[1:] for r in rows if r[0] == DAYS[-1]}


def test_rollforward_reconciles_opening_and_closing_balances(spark):
    rows = [
        (MON, None, "kept", 10),
        (MON, None, "kept", 10),
        (MON, None, "sold", 4),
        (TUE, None, "kept", None),
        (TUE, None, None, 7),
        (FRI, None, "after_a_gap", 1),
    ]
    history_df = create_local_df(
        spark, rows, "calc_dt date, owner string, item string, amount int"
    )
    assert row_multiset(
        rollforward(history_df, "owner", "item", "amount")
    ) == row_multiset([(TUE, None, 14, 7, 4, -10, 7)])


def test_deduplicate_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [
        (1, None, "a"),
        (1, "a", None),
        (1, "a", ""),
        (1, "", "a"),
        (1, None, None),
        (1, None, None),
    ]
    assert (
        deduplicate_rows(
            create_local_df(spark, rows, "id int, a string, b string"), ["id"]
        ).count()
        == 5
    )


def test_content_hash_ignores_column_order_and_added_null_column(spark):
    df = create_local_df(spark, [(1, "x", None)], "a int, b string, added date")
    (hashes,) = df.selectExpr(
        content_hash(["a", "b"]), content_hash(["b", "added", "a"])
    ).collect()
    assert hashes[0] == hashes[1]


def test_greatest_per_key_orders_nulls_last(spark):
    df = create_local_df(
        spark,
        [("k", None, 9), ("k", 1, None), ("k", 1, 2), (None, 0, 0)],
        "id string, a int, b int",
    )
    assert row_multiset(greatest_per_key(df, ["id"], ["a", "b"])) == row_multiset(
        [("k", 1, 2), (None, 0, 0)]
    )
