"""Maintain the latest rows per key from a feed's change stream."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from dayfold.operators.dedup import latest_rows
from dayfold.sources.warehouse import Warehouse
from dayfold.streaming.runner import run_available
from dayfold.streaming.state_table import MAX_VERSIONS, StateTable


def maintain_current_rows(
    changes_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    checkpoint_dir: str,
    max_versions: int = MAX_VERSIONS,
) -> DataFrame:
    """Update ``table`` with all rows for each key's latest ``calc_dt``, and return them.

    Rows are ranked by business date, not arrival order: a late-arriving row never replaces a newer one,
    and rows with the same date are all retained, even across batches.
    """
    state = StateTable(
        warehouse, table, keys, partial(latest_rows, keys=keys), max_versions
    )
    state.create(changes_df)
    run_available(changes_df, checkpoint_dir, state.fold)
    return state.read()
