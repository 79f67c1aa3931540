"""Test that jobs return exact results under simulated executor loss (killed tasks and lost shuffle output)."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from dayfold.queries.catalog import discover_queries
from tests.helpers import row_multiset, connect_duckdb
from tests.test_queries import get_reference_sql


@contextmanager
def losing_executors(spark, times: int, every_seconds: float):
    """Simulate executor loss by periodically killing the latest tasks and unregistering all shuffle map output."""
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = Event()

    def inject_failures() -> None:
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            next_task_id = jvm_context.taskScheduler().nextTaskId()
            for task_id in range(max(next_task_id - 3, 0), next_task_id):
                jvm_context.killTaskAttempt(task_id, False, "lost for the test")
            jvm_context.env().mapOutputTracker().removeOutputsOnExecutor(
                jvm_context.env().executorId()
            )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


@pytest.mark.parametrize(
    "name",
    ["promote_history_full", "statement_pages", "asset_lineage", "stream_delta_state"],
)
def test_query_recovers_from_executor_loss(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    with losing_executors(spark, times=15, every_seconds=0.7):
        rows = row_multiset(discover_queries()[name](spark, str(data_dir)))
    assert rows == row_multiset(
        connect_duckdb(data_dir).sql(get_reference_sql(name)).fetchall()
    )
