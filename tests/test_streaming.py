"""Test that streaming output is independent of micro-batch boundaries and unchanged when a batch is replayed."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from dayfold.fleet.document_stream import add_documents, stream_documents
from dayfold.fleet.documents import (
    Documents,
    build_document_bodies,
    build_receivable_pages,
    receivables_table_name,
)
from dayfold.fleet.tables import ASSETS, CLIENTS, FUNDING_LOOKUP, INVOICES, LEASES
from dayfold.session import create_local_df
from dayfold.sources.warehouse import Warehouse
from dayfold.streaming.current_rows import maintain_current_rows
from dayfold.streaming.lifecycle import track_lifecycles
from dayfold.streaming.monitors import track_load_activity, track_schema_runs
from dayfold.streaming.state_table import StateTable
from tests.helpers import MON, TUE, WED, row_multiset
from tests.small_fleet import small_fleet


@contextmanager
def crash_after_the_write():
    """Fail a micro-batch after its table write but before it is committed to the checkpoint."""
    original_overwrite = Warehouse.overwrite

    def write_and_crash(*args, **kwargs):
        original_overwrite(*args, **kwargs)
        raise OSError("crashed")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(Warehouse, "overwrite", write_and_crash)
        yield


@pytest.fixture
def two_batches(spark, tmp_path):
    """Provide a runner that processes one batch, crashes on a second, and returns the job's result after a restart."""

    def run(job, schema, first_batch: list, second_batch: list):
        input_dir = str(tmp_path / "inbox")
        checkpoint = str(tmp_path / "checkpoint")
        create_local_df(spark, first_batch, schema).coalesce(1).write.parquet(input_dir)
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        job(stream_df, checkpoint)
        create_local_df(spark, second_batch, schema).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        with crash_after_the_write():
            job(stream_df, checkpoint)
        return job(stream_df, checkpoint)

    return run


def test_state_table_writes_only_batch_keys_and_is_idempotent(spark, warehouse):
    state = StateTable(
        warehouse,
        "sums",
        ["id"],
        lambda df: df.groupBy("id").sum("n").toDF("id", "n"),
        3,
    )
    source_df = spark.range(5000).selectExpr("id", "1L AS n")
    state.create(source_df)
    state.fold(source_df, 0)
    initial_files = set(warehouse.read("sums").inputFiles())
    for batch_id in (1, 1, 2):
        state.fold(source_df.where("id % 50 = 0"), batch_id)
    assert (
        initial_files < set(warehouse.read("sums").inputFiles())
        and warehouse.read("sums").count() == 5200
    )

    for batch_id in (3, 3):
        state.fold(source_df.where("id = 0"), batch_id)
    assert warehouse.read("sums").count() == 5001
    assert row_multiset(state.read(), "n") == {(1,): 4900, (3,): 99, (4,): 1}


def test_current_rows_use_business_date_not_arrival_order(warehouse, two_batches):
    current_df = two_batches(
        lambda stream_df, checkpoint: maintain_current_rows(
            stream_df, warehouse, "current", ["id"], checkpoint
        ),
        "id string, calc_dt date, value int",
        [
            ("late", TUE, 1),
            ("split", TUE, 1),
            ("newer", MON, 1),
            (None, MON, 1),
            ("quiet", MON, 1),
        ],
        [("late", MON, 2), ("split", TUE, 1), ("newer", TUE, None), (None, TUE, 2)],
    )
    assert row_multiset(current_df) == row_multiset(
        [
            ("late", TUE, 1),
            *[("split", TUE, 1)] * 2,
            ("newer", TUE, None),
            (None, TUE, 2),
            ("quiet", MON, 1),
        ]
    )


def test_lifecycles_aggregate_days_split_across_batches(warehouse, two_batches):
    lifecycles_df = two_batches(
        lambda stream_df, checkpoint: track_lifecycles(
            stream_df, warehouse, "items", "id", "amount", checkpoint
        ),
        "id bigint, calc_dt date, amount int",
        [(1, TUE, 5), (1, WED, 3), (2, MON, 1), (None, WED, 9)],
        [(1, MON, None), (1, WED, 3), (2, MON, 1), (2, TUE, 7)],
    )
    assert row_multiset(lifecycles_df) == row_multiset(
        [(1, MON, WED, 3, 0, Decimal(6), False), (2, MON, TUE, 2, 2, 7, True)]
    )


def test_load_activity_counts_arbitrarily_late_rows(spark, warehouse, two_batches):
    midnight = datetime(2025, 6, 4)
    activity_df = two_batches(
        lambda stream_df, checkpoint: track_load_activity(
            stream_df, warehouse, "activity", checkpoint, days=2
        ),
        "calc_dt date, raw_loaded boolean, hist_loaded boolean, last_load_dttm timestamp_ntz",
        [
            (TUE, True, None, midnight),
            (TUE, True, True, midnight + timedelta(days=300)),
        ],
        [(MON, None, False, midnight), (MON, True, True, None)],
    )
    assert row_multiset(activity_df.where("period_start < '2026'")) == row_multiset(
        [(midnight - timedelta(days=offset), 2, 1, 1, midnight) for offset in (0, 1)]
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_tracks_interleaved_schema_runs_across_batches(warehouse, two_batches):
    runs_df = two_batches(
        lambda stream_df, checkpoint: track_schema_runs(
            stream_df, warehouse, "runs", checkpoint
        ),
        "log_id bigint, target_table string, column_name string, log_action string, status string",
        [
            (1, "A", "X", "ERROR", "ERROR"),
            (2, "A", None, "INFO", "STARTED"),
            (3, "B", None, "INFO", "STARTED"),
            (4, "A", "X", "ADD_COLUMN", "SUCCESS"),
        ],
        [
            (5, "B", "X", "ERROR", "ERROR"),
            (6, "A", None, "INFO", "SUCCESS"),
            (9, "A", None, "INFO", "STARTED"),
        ],
    )
    assert row_multiset(runs_df) == row_multiset(
        [
            (2, "A", 6, 1, 1, 0, "PASSED"),
            (3, "B", 5, 1, 0, 1, "BLOCKED"),
            (9, "A", 9, 0, 0, 0, "UNFINISHED"),
        ]
    )


def test_streamed_documents_match_batch_build_despite_duplicate_asset_rows(
    spark, warehouse, two_batches
):
    fleet = small_fleet(spark)
    tables_by_name = dict(
        zip((ASSETS, CLIENTS, LEASES, INVOICES, FUNDING_LOOKUP), fleet)
    )
    source_tables = SimpleNamespace(spark=spark, read=tables_by_name.get)
    asset_rows = fleet.assets.collect()
    streamed_documents = two_batches(
        lambda stream_df, checkpoint: stream_documents(
            stream_df, source_tables, warehouse, "documents", checkpoint
        ),
        fleet.assets.schema,
        asset_rows[:6],
        asset_rows[1:],
    )
    batch_documents = Documents(
        build_document_bodies(fleet), build_receivable_pages(fleet.invoices)
    )
    compared_columns = (
        "calc_dt",
        "fleetco_id",
        "to_json(asset_json)",
        "receivables_count",
    )
    assert row_multiset(
        streamed_documents.with_sums(), *compared_columns
    ) == row_multiset(batch_documents.with_sums(), *compared_columns)


def test_batch_writes_documents_and_receivables_concurrently(
    spark, warehouse, monkeypatch
):
    fleet = small_fleet(spark)
    tables_by_name = dict(
        zip((ASSETS, CLIENTS, LEASES, INVOICES, FUNDING_LOOKUP), fleet)
    )
    write_barrier = Barrier(2, timeout=60)
    written_tables = []

    def wait_for_concurrent_write(_, table, *args):
        write_barrier.wait()
        written_tables.append(table)

    monkeypatch.setattr(Warehouse, "overwrite", wait_for_concurrent_write)
    add_documents(
        SimpleNamespace(spark=spark, read=tables_by_name.get),
        warehouse,
        "documents",
        fleet.assets,
        0,
    )
    assert sorted(written_tables) == ["documents", receivables_table_name("documents")]
