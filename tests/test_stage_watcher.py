"""Test that the stage watcher builds the same history tables as a daily backfill, regardless of file arrival order."""

from dayfold.plans.feeds import FeedSettings
from dayfold.plans.ingest import Loader
from dayfold.plans.ledger import LEDGER
from dayfold.session import create_local_df
from dayfold.sources.warehouse import DATE_PARTITION_COLUMNS
from dayfold.streaming.stage_watcher import ingest_available
from tests.helpers import MON, TUE, WED, row_multiset, write_stage_file, type_names

SETTINGS = FeedSettings(dict.fromkeys(["PART", "GAP", "SPOILED", "GIVEN"], ("id",)))

ON_TIME = [
    (MON, "part.csv", "id|v", "1|a", "2|a"),
    (TUE, "part.csv", "id|v", "1|b"),
    (WED, "part.csv", "id|v|extra", "3|c|x"),
    (MON, "gap.csv", "id|v", "1|a"),
    (WED, "gap.csv", "id|v"),
    (MON, "spoiled.csv", "id|v", "1|a"),
    (TUE, "spoiled.csv", "id|v", "2|b"),
    (WED, "spoiled.csv", "id|v", "3|c"),
    (MON, "first.csv", "amount", "1"),
    (TUE, "first.csv", "amount", "22.5"),
    (MON, "added.csv", "id", "1"),
    (TUE, "added.csv", "id|code", "2|5"),
    (TUE, "given.csv", "id|extra", "3|x"),
    (WED, "given.csv", "id", "5"),
    (MON, "_hidden.csv", "id", "1"),
]

# Late-arriving files that complete a partial day, fill a gap, invalidate a loaded day, widen a history table's
# initial types, change an added column's type, and invalidate a delivery that had overwritten pre-existing rows.
# The files with mismatched field counts are synthetic test data.
LATE = [
    (TUE, "part.2.csv", "v|id", "b|2"),
    (TUE, "gap.csv", "id|v", "2|b"),
    (TUE, "spoiled.2.csv", "id|v", "4"),
    (MON, "first.2.csv", "amount", "10.25"),
    (TUE, "added.2.csv", "id|code", "3|007"),
    (TUE, "blank.csv"),
    (TUE, "given.2.csv", "id", "4|4"),
    (MON, "_hidden.2.csv", "id", "2"),
]


def snapshot_warehouse(warehouse) -> dict:
    history_tables = {
        table: (type_names(warehouse.types(table)), row_multiset(warehouse.read(table)))
        for table in warehouse.tables("*_hist")
    }
    return history_tables | {
        LEDGER: row_multiset(
            warehouse.read(LEDGER).drop("last_load_dttm", "last_update_dttm")
        )
    }


def test_ingesting_late_arriving_files_matches_backfill(
    spark, new_warehouse, stage, tmp_path
):
    def stage_and_ingest(files: list[tuple]) -> None:
        for file in files:
            write_stage_file(stage, *file)
        ingest_available(streaming_loader, checkpoint)

    streaming_loader, backfill_loader = (
        Loader(new_warehouse(), stage, SETTINGS) for _ in range(2)
    )
    checkpoint = str(tmp_path / "checkpoint")
    seed_df = create_local_df(spark, [(1, TUE), (2, TUE)], "id int, calc_dt date")
    for loader in (streaming_loader, backfill_loader):
        loader.warehouse.replace("given_hist", seed_df, DATE_PARTITION_COLUMNS)
    stage_and_ingest([])
    stage_and_ingest(ON_TIME)
    (earlier_partition_file,) = (
        file
        for file in streaming_loader.warehouse.read("added_hist").inputFiles()
        if str(MON) in file
    )
    stage_and_ingest(LATE)
    assert (
        earlier_partition_file
        in streaming_loader.warehouse.read("added_hist").inputFiles()
    )
    backfill_loader.backfill()
    assert snapshot_warehouse(streaming_loader.warehouse) == snapshot_warehouse(
        backfill_loader.warehouse
    )

    def get_data_files() -> set[str]:
        return {
            file
            for table in streaming_loader.warehouse.tables()
            for file in streaming_loader.warehouse.read(table).inputFiles()
        }

    files_before = get_data_files()
    ingest_available(streaming_loader, checkpoint)
    assert get_data_files() == files_before
