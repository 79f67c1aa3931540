"""End-to-end tests of daily ingestion on small files. The malformed files are synthetic test data."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from dayfold.errors import InvalidCarryRuleError, IncompleteRawLoadError
from dayfold.functions.column_types import parse_columns
from dayfold.plans.audit import AUDIT_LOG
from dayfold.plans.checks import COUNT_RESULTS, reconcile_loaded_feeds
from dayfold.plans.feeds import FeedSettings
from dayfold.plans.history import promote_history
from dayfold.plans.ingest import RAW_LOADED, LoadRun
from dayfold.plans.ledger import LEDGER, LedgerEntry, record
from dayfold.plans.widening import widen_history
from dayfold.session import create_local_df
from dayfold.sources.stage import Delivery
from dayfold.sources.warehouse import Warehouse
from tests.helpers import (
    FRI,
    MON,
    THU,
    TUE,
    WED,
    row_multiset,
    write_stage_file,
    type_names,
)


def summary(outcomes) -> list[tuple]:
    return [
        (outcome.delivery.feed, outcome.status, outcome.raw_rows, outcome.hist_rows)
        for outcome in outcomes
    ]


def flags(warehouse, day: date) -> dict[str, tuple]:
    rows = warehouse.read(LEDGER).where(f"calc_dt = '{day}'").collect()
    return {
        row.base_name: (row.raw_loaded, row.hist_loaded, row.enable_ind) for row in rows
    }


def collect_load_counts(*args, **kwargs):
    reconciliation_df = reconcile_loaded_feeds(*args, **kwargs)
    return row_multiset(
        reconciliation_df, "feed", "raw_rows", "carried_rows", "hist_rows", "status"
    )


def test_missing_date_directory_loads_nothing(loader):
    assert loader.ingest_day(MON) == []
    assert loader.ingest_raw("CARS", MON) is None


def test_multi_file_delivery_loads_once_by_column_name_and_reload_overwrites_only_target_date(
    loader, stage, warehouse
):
    write_stage_file(
        stage, MON, "Cars_20250602.csv", "\ufeffId|Price", "1|9.5", "1|9.5"
    )
    write_stage_file(stage, MON, "cars.2.txt", "PRICE|Odd.Name`|ID", "10.25|x|2")
    write_stage_file(stage, TUE, "Cars.csv", "id|price", "3|1")
    assert summary(loader.backfill()) == [
        ("CARS", "LOADED", 3, 3),
        ("CARS", "LOADED", 1, 1),
    ]
    monday_rows = [(1, Decimal("9.5"), None, MON)] * 2 + [
        (2, Decimal("10.25"), "x", MON)
    ]
    assert row_multiset(warehouse.read("cars_hist")) == row_multiset(
        [*monday_rows, (3, 1, None, TUE)]
    )
    assert row_multiset(
        warehouse.read(LEDGER).where(f"calc_dt = '{MON}'"),
        "stage_path",
        "file_names",
        "raw_table",
    ) == row_multiset(
        [
            (
                "@test/2025_06/2025_06_02",
                "Cars_20250602.csv, cars.2.txt",
                "CARS_20250602_RAW",
            )
        ]
    )

    write_stage_file(stage, TUE, "Cars.csv", "id|price")
    assert summary(loader.ingest_day(TUE)) == [("CARS", "SKIPPED", None, None)]
    assert summary(loader.ingest_day(TUE, reload=True)) == [("CARS", "LOADED", 0, 0)]
    assert row_multiset(warehouse.read("cars_hist")) == row_multiset(monday_rows)


def test_rejected_reloads_preserve_history_and_reset_ledger_until_fixed(
    loader, stage, warehouse
):
    loader = replace(loader, settings=FeedSettings(dynamic=frozenset({"WIDER"})))
    redelivered_files = {
        "blank": (),
        "ragged": ("id|amount", "2|2.5", "3"),
        "misfit": ("id|amount", "2|9.95"),
        "wider": ("id|amount|extra", "2|2.55|x"),
        "sound-feed": ("id|amount|extra", "2|2.55|x"),
    }
    for name in redelivered_files:
        write_stage_file(stage, MON, f"{name}.csv", "id|amount", "1|1.5")
    loader.ingest_day(MON)
    for name, lines in redelivered_files.items():
        write_stage_file(stage, MON, f"{name}.csv", *lines)

    statuses = [outcome.status for outcome in loader.ingest_day(MON, reload=True)]
    assert statuses == ["QUARANTINED", "FAILED", "FAILED", "LOADED", "BLOCKED"]
    assert flags(warehouse, MON) == {
        "BLANK": (False, False, "N"),
        "MISFIT": (False, False, "Y"),
        "RAGGED": (False, False, "Y"),
        "SOUND-FEED": (True, True, "Y"),
        "WIDER": (True, False, "Y"),
    }
    for name in ("blank", "ragged", "misfit", "wider"):
        assert row_multiset(warehouse.read(f"{name}_hist")) == row_multiset(
            [(1, Decimal("1.5"), MON)]
        )
    assert row_multiset(warehouse.read("sound-feed_hist")) == row_multiset(
        [(2, Decimal("2.6"), "x", MON)]
    )
    log_ids = [row.log_id for row in warehouse.read(AUDIT_LOG).collect()]
    assert sorted(log_ids) == list(range(1, len(log_ids) + 1))

    write_stage_file(stage, MON, "blank.csv", "id|amount", "4|4")
    loader.ingest_day(MON, feeds=["BLANK"])
    assert flags(warehouse, MON)["BLANK"] == (True, True, "Y")


def test_delta_feed_carries_forward_missing_keys_but_not_across_date_gaps(
    loader, stage, warehouse, caplog
):
    settings = FeedSettings({"CARS": ("fleet", "id")})
    write_stage_file(
        stage,
        MON,
        "cars.csv",
        "fleet|id|colour",
        "a|1|red",
        "a|2|red",
        "a|2|blue",
        "b|1|red",
        "a||grey",
    )
    write_stage_file(
        stage, TUE, "cars.csv", "fleet|id|colour|seats", "a|1||4", "a||black|2"
    )
    write_stage_file(stage, WED, "cars.csv", "fleet|id")
    write_stage_file(stage, FRI, "cars.csv", "fleet|id", "c|1")
    outcomes = replace(loader, settings=settings).backfill()

    assert [(outcome.raw_rows, outcome.hist_rows) for outcome in outcomes] == [
        (5, 5),
        (2, 5),
        (0, 5),
        (1, 1),
    ]
    updated_rows = [("a", 1, None, 4), ("a", None, "black", 2)]
    carried_rows = [
        ("a", 2, "red", None),
        ("a", 2, "blue", None),
        ("b", 1, "red", None),
    ]
    assert row_multiset(
        warehouse.read("cars_hist").where(f"calc_dt = '{WED}'").drop("calc_dt")
    ) == row_multiset(updated_rows + carried_rows)
    assert f"CARS_HIST has no snapshot for {THU}" in caplog.text
    assert collect_load_counts(warehouse, TUE, settings) == row_multiset(
        [("CARS", 2, 3, 5, "PASS")]
    )
    assert (
        promote_history(warehouse, "CARS", FRI, settings, across_gaps=True)[0].hist_rows
        == 6
    )
    assert collect_load_counts(
        warehouse, FRI, settings, across_gaps=True
    ) == row_multiset([("CARS", 1, 5, 6, "PASS")])


def test_feed_failure_is_isolated_and_restart_resumes_only_incomplete_loads(
    loader, stage, warehouse
):
    def fail_after_raw_load(outcome):
        if outcome.delivery.feed == "CARS" and outcome.status == RAW_LOADED:
            raise OSError("lost the connection")

    write_stage_file(stage, MON, "cars.csv", "id", "1")
    write_stage_file(stage, MON, "vans.csv", "id", "1")
    with pytest.raises(OSError, match="lost the connection"):
        replace(loader, on_progress=fail_after_raw_load).ingest_day(MON)
    assert flags(warehouse, MON) == {
        "CARS": (True, False, "Y"),
        "VANS": (True, True, "Y"),
    }
    assert not warehouse.exists("cars_hist")

    assert summary(loader.ingest_day(MON)) == [
        ("CARS", "LOADED", 1, 1),
        ("VANS", "SKIPPED", None, None),
    ]


def test_ledger_records_raw_load_before_history_is_modified(
    loader, stage, warehouse, monkeypatch
):
    original_create = Warehouse.create
    observed_flags = []

    def capture_flags_and_create(self, table, *args):
        if table == "CARS_HIST":
            observed_flags.append(flags(warehouse, MON))
        original_create(self, table, *args)

    monkeypatch.setattr(Warehouse, "create", capture_flags_and_create)
    write_stage_file(stage, MON, "cars.csv", "id", "1")
    loader.ingest_day(MON)
    assert observed_flags == [{"CARS": (True, False, "Y")}]


def test_unreadable_file_or_failed_add_column_does_not_affect_other_feeds(
    spark, loader, stage, warehouse
):
    spark.sql(
        f"CREATE VIEW {warehouse.identifier('bikes_hist')} AS SELECT 1 AS id, DATE'{MON}' AS calc_dt"
    )
    write_stage_file(stage, MON, "bikes.csv", "id|gears", "1|3")
    write_stage_file(stage, MON, "cars.csv.gz", "not compressed")
    write_stage_file(stage, MON, "_vans.csv", "id", "1")
    outcomes = loader.ingest_day(MON)
    assert [outcome.status for outcome in outcomes] == ["BLOCKED", "FAILED", "LOADED"]
    assert "cars.csv.gz cannot be read" in outcomes[1].message
    assert flags(warehouse, MON)["CARS"] == (False, False, "Y")
    audit_df = warehouse.read(AUDIT_LOG).where("status IN ('ERROR', 'WARNING')")
    assert row_multiset(
        audit_df,
        "column_name",
        "log_action",
        "status",
        "isnotnull(sql_statement || error_message)",
    ) == row_multiset(
        [("GEARS", "ADD_COLUMN", "ERROR", True), (None, "INFO", "WARNING", False)]
    )


def test_failed_raw_write_preserves_existing_table_and_blocks_promotion(
    loader, stage, warehouse, monkeypatch
):
    original_profile = LoadRun.profile

    def profile_then_corrupt_files(run, staged):
        profiles = original_profile(run, staged)
        for name in ("cars.csv", "vans.csv"):
            write_stage_file(stage, MON, name, "id", "1|2")
        return profiles

    write_stage_file(stage, MON, "cars.csv", "id", "1", "2")
    loader.ingest_day(MON)
    write_stage_file(stage, MON, "vans.csv", "id", "1")
    monkeypatch.setattr(LoadRun, "profile", profile_then_corrupt_files)
    assert [outcome.status for outcome in loader.ingest_day(MON, reload=True)] == [
        "FAILED",
        "FAILED",
    ]
    with pytest.raises(IncompleteRawLoadError):
        promote_history(warehouse, "CARS", MON)
    assert warehouse.tables("*_raw*") == ["cars_20250602_raw"]
    assert (
        warehouse.read("cars_20250602_raw").count()
        == warehouse.read("cars_hist").count()
        == 2
    )


def test_warns_when_cast_reformats_source_text(loader, stage, warehouse):
    write_stage_file(stage, MON, "cars.csv", "code", "x")
    write_stage_file(stage, TUE, "cars.csv", "code", "1.5", "7")
    replace(loader, settings=FeedSettings(dynamic=frozenset({"CARS"}))).backfill()
    assert (
        warehouse.read(AUDIT_LOG)
        .where("error_message LIKE 'CODE: %another spelling%'")
        .count()
        == 1
    )


def test_carry_rule_drops_expired_rows_and_invalid_rule_writes_nothing(
    loader, stage, warehouse
):
    def make_settings(rule: str) -> FeedSettings:
        return FeedSettings({"CARS": ("id",)}, carry_rules={"CARS": rule})

    write_stage_file(stage, MON, "cars.csv", "id|until", f"1|{MON}", f"2|{TUE}", "3|")
    write_stage_file(stage, TUE, "cars.csv", "id|until", f"4|{MON}")
    for day in (MON, TUE):
        loader.ingest_raw("CARS", day)
    for rule in (
        "untl > 1",
        "until >",
        "until",
        "count(*) > 0",
        "until > {{ unknown }}",
    ):
        with pytest.raises(InvalidCarryRuleError):
            promote_history(warehouse, "CARS", [MON, TUE], make_settings(rule))
    assert not warehouse.exists("cars_hist")

    promote_history(
        warehouse,
        "CARS",
        [MON, TUE],
        settings := make_settings("until >= {{ V_CALC_DT }}"),
    )
    assert row_multiset(
        warehouse.read("cars_hist").where(f"calc_dt = '{TUE}'"), "id"
    ) == row_multiset([(2,), (4,)])
    assert collect_load_counts(warehouse, TUE, settings) == row_multiset(
        [("CARS", 1, 1, 2, "PASS")]
    )


def test_reconciliation_counts_stored_rows_for_every_loaded_feed(
    loader, stage, warehouse
):
    for feed in ("sound", "doubled", "no_raw", "no_tables", "corrupt"):
        write_stage_file(stage, MON, f"{feed}.csv", "id", "1")
    write_stage_file(stage, MON, "bare.csv", "id")
    write_stage_file(stage, MON, "refused.csv")
    loader.ingest_day(MON)
    warehouse.append("doubled_hist", warehouse.read("sound_hist"))
    for table in ("no_raw_20250602_raw", "no_tables_20250602_raw", "no_tables_hist"):
        warehouse.drop(table)
    Path(
        warehouse.read("corrupt_hist").inputFiles()[0].removeprefix("file:")
    ).write_text("no Parquet")

    assert collect_load_counts(warehouse, MON) == row_multiset(
        [
            ("SOUND", 1, 0, 1, "PASS"),
            ("DOUBLED", 1, 0, 2, "MISMATCH"),
            ("NO_RAW", None, 0, 1, "RAW_MISSING"),
            ("NO_TABLES", None, 0, None, "HIST_MISSING"),
            ("CORRUPT", None, 0, None, "UNREADABLE"),
            ("BARE", 0, 0, 0, "RAW_EMPTY"),
        ]
    )
    assert warehouse.read(COUNT_RESULTS).count() == 6


def test_type_widening_preserves_values_and_promotes_compatible_dates(
    loader, stage, warehouse
):
    settings = FeedSettings({"CARS": ("id",)}, dynamic=frozenset({"CARS"}))
    for car_id, (day, price) in enumerate(
        {MON: "10.5", TUE: "1.255", WED: "2", THU: "n/a"}.items()
    ):
        write_stage_file(stage, day, "cars.csv", "id|price", f"{car_id}|{price}")
    replace(loader, settings=settings).backfill()

    for expected_counts in ([2, None], [None]):
        assert [
            promotion.hist_rows
            for promotion in widen_history(warehouse, "CARS", settings)
        ] == expected_counts
    assert type_names(warehouse.types("cars_hist"))["price"] == "decimal(5,3)"
    prices = row_multiset(warehouse.read("cars_hist"), "price")
    assert prices == {(Decimal("10.5"),): 3, (Decimal("1.255"),): 2, (2,): 1}
    assert row_multiset(
        warehouse.read(AUDIT_LOG).where("log_action = 'ALTER_COLUMN'"), "column_name"
    ) == row_multiset([("PRICE",)])


def test_load_types_use_history_schema_or_fall_back_to_active_overrides(spark):
    config_df = create_local_df(
        spark,
        [
            ("CARS", None, None, True),
            ("CARS", True, "ID", None),
            ("VANS", True, None, False),
            (None, True, "X", None),
        ],
        "base_name string, delta_ind boolean, delta_key string, dynamic_raw_ind boolean",
    )
    overrides_df = create_local_df(
        spark,
        [
            ("LANDING", "CARS", "ID", "VARCHAR(4)", "2025-01-01", "2025-12-31"),
            ("LANDING", "CARS", "ID", "VARCHAR(9)", "2025-06-02", "2025-06-02"),
            ("LANDING", "CARS", "ID", "BLOB", "2025-06-03", "2025-12-31"),
            ("LANDING", "CARS", "PRICE", "NUMBER(9,2)", "2025-01-01", None),
            ("LANDING", "CARS", "PRICE", "NUMBER(9,2)", "2025-02-30", "2025-12-31"),
            ("OTHER", "CARS", "PRICE", "NUMBER(9,2)", "2025-01-01", "2025-12-31"),
            ("LANDING", "VANS", "PRICE", "NUMBER(9,2)", "2025-01-01", "2025-12-31"),
        ],
        "schema_name string, table_name string, column_name string, data_type string, start_dt string, end_dt string",
    )
    settings = FeedSettings.from_tables(config_df, overrides_df)
    inferred_types = parse_columns("id decimal(2,0), price decimal(3,1)")
    history_types = parse_columns("id bigint, calc_dt date")

    def resolve_types(feed, day, stored_types, feed_settings=settings):
        return list(
            type_names(
                feed_settings.load_types(
                    Delivery(feed, day), inferred_types, stored_types
                )
            ).values()
        )

    assert settings.delta_keys["CARS"] == ("id",) and "VANS" not in settings.delta_keys
    assert resolve_types("CARS", MON, history_types) == ["varchar(9)", "decimal(3,1)"]
    assert resolve_types("CARS", TUE, history_types) == ["varchar(4)", "decimal(3,1)"]
    assert resolve_types("VANS", MON, None) == ["decimal(2,0)", "decimal(9,2)"]
    assert resolve_types("VANS", MON, history_types) == ["bigint", "decimal(3,1)"]
    assert resolve_types("VANS", MON, history_types, replace(settings, headroom=4)) == [
        "bigint",
        "decimal(7,1)",
    ]


def test_reports_missing_feed_tables_without_per_table_lookups(
    spark, warehouse, monkeypatch
):
    stored_feeds = ["CARS", "TOLL-É 𠀀"]
    missing_feeds = ["ABSENT", "ABSENT-2", "ABSENT.3"]
    record(
        warehouse,
        [
            LedgerEntry(Delivery(feed, MON), "@test", ["a.csv"], True, True)
            for feed in stored_feeds + missing_feeds
        ],
    )
    warehouse.replace(Delivery(stored_feeds[0], MON).raw_table, spark.range(2))
    snapshot_df = create_local_df(spark, [(1, MON)], "id int, calc_dt date")
    warehouse.replace_days(Delivery(stored_feeds[1], MON).hist_table, snapshot_df, [])
    original_identifier = Warehouse.identifier
    looked_up_tables = []
    monkeypatch.setattr(
        Warehouse,
        "identifier",
        lambda self, table: looked_up_tables.append(table)
        or original_identifier(self, table),
    )
    expected = [
        (stored_feeds[0], 2, 0, None, "HIST_MISSING"),
        (stored_feeds[1], None, 0, 1, "RAW_MISSING"),
    ]
    assert collect_load_counts(warehouse, MON) == row_multiset(
        expected + [(feed, None, 0, None, "HIST_MISSING") for feed in missing_feeds]
    )
    assert not [table for table in looked_up_tables if table.startswith("ABSENT")]
