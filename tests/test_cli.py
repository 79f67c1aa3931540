import json

import pytest

from dayfold.cli import main
from dayfold.plans.feeds import FEED_CONFIG
from dayfold.plans.inspection import REJECTED_RECORDS
from dayfold.plans.table_changes import delete_where
from dayfold.session import create_local_df
from tests.helpers import MON, TUE, row_multiset, write_stage_file


@pytest.fixture
def dayfold(spark, warehouse):
    return lambda *args: main(
        ["--database", warehouse.database, *map(str, args)], spark
    )


def test_cli_ingest_inspect_export_and_mapping_workflow(
    dayfold, warehouse, stage, tmp_path, capsys
):
    write_stage_file(stage, MON, "cars.csv", "id|price", "1|5")
    # The invalid price is synthetic test data.
    write_stage_file(stage, TUE, "cars.csv", "id|price", "20|50", "3|n/a")
    assert dayfold("ingest", stage.folder, MON, "--headroom", 1) == 0
    assert "LOADED" in capsys.readouterr().out
    assert dayfold("ingest", stage.folder, MON, "--to", TUE) == 1
    assert dayfold("ingest", f"{stage.folder}-mistyped", MON) == 1
    assert dayfold("promote", "cars", TUE) == 1
    assert dayfold("widen", "cars") == dayfold("verify", MON) == 0
    assert dayfold("inspect", stage.folder, TUE) == 1
    assert row_multiset(
        warehouse.read(REJECTED_RECORDS), "line_no", "column_name", "bad_text"
    ) == row_multiset([(3, "price", "n/a")])
    assert dayfold("reconcile", "cars_20250602_raw", "cars_hist") == 0

    assert dayfold("export", "cars_hist", tmp_path / "export") == 0
    delete_where(warehouse, "cars_hist")
    assert dayfold("verify", MON) == 1
    assert dayfold("restore", "cars_hist", tmp_path / "export") == 0

    config = {
        "source_table": "cars_hist",
        "target_table": "prices",
        "columns": [{"target": "P", "source": "price"}],
    }
    (tmp_path / "prices.json").write_text(
        json.dumps({"load_type": "INSERT", "config": config})
    )
    assert dayfold("load", "prices", MON, "--create") == 1
    assert dayfold("store", tmp_path / "prices.json") == 0
    assert dayfold("load", "prices", MON, "--create") == 0
    assert row_multiset(warehouse.read("prices"), "p") == row_multiset([(5,)])


def test_runs_query_by_name(dayfold, data_root, capsys):
    assert dayfold("query", "load_summary", data_root / "sf0.001") == 0
    assert "total_loads" in capsys.readouterr().out


def test_replay_propagates_reloaded_delta_to_later_snapshots(
    dayfold, spark, warehouse, stage
):
    config_schema = (
        "base_name string, delta_ind boolean, delta_key string, dynamic_raw_ind boolean"
    )
    warehouse.replace(
        FEED_CONFIG,
        create_local_df(spark, [("CARS", True, "ID", False)], config_schema),
    )
    write_stage_file(stage, MON, "cars.csv", "id|colour", "1|rde")
    write_stage_file(stage, TUE, "cars.csv", "id|colour", "2|blue")
    assert dayfold("ingest", stage.folder, MON, "--to", TUE) == 0
    write_stage_file(stage, MON, "cars.csv", "id|colour", "1|red")
    assert dayfold("ingest", stage.folder, MON, "--reload") == 0
    assert dayfold("replay", "cars", MON) == 0
    assert row_multiset(warehouse.read("cars_hist")) == row_multiset(
        [(1, "red", MON), (1, "red", TUE), (2, "blue", TUE)]
    )
