"""Run a streaming query until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from dayfold.session import session_settings


def run_available(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Pass all unprocessed data to ``process_batch`` in micro-batches, then stop.

    The next run resumes from ``checkpoint_dir``. After a crash, the unfinished batch is replayed with the
    same ID, so ``process_batch`` must be idempotent. The number of state partitions is fixed when a query
    first starts; set ``state_partitions`` to override the session's shuffle partition count.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True).foreachBatch(process_batch)
    conf_overrides = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    # The query copies the session config on start, so the original values can be restored immediately.
    with session_settings(stream_df.sparkSession, conf_overrides):
        query = writer.start()
    query.awaitTermination()
