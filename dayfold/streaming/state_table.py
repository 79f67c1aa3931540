"""Per-key streaming state stored in a warehouse table, updated exactly once per batch.

These streams must not drop late rows, so their state never expires. Storing it in a table lets it exceed
executor memory and be queried directly. Each batch writes only its changed keys to a new version partition,
and reads return the latest version of each key. A batch depends only on earlier versions, so replaying it is
idempotent. A state table and its stream's checkpoint must therefore be kept or reset together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dayfold.functions.column_types import get_column_types
from dayfold.operators.dedup import latest_rows
from dayfold.operators.joins import broadcast_by_row_count, join_null_safe
from dayfold.session import checkpoint_and_count
from dayfold.sources.warehouse import Warehouse

MAX_VERSIONS = 32

_VERSION = "state_version"


@dataclass(frozen=True)
class StateTable:
    """Versioned state. ``combine`` reduces a key's stored and new rows, which share a schema, to its new state.

    Once the table has ``max_versions`` versions, the next batch first compacts them into one.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    max_versions: int = MAX_VERSIONS

    def read(self) -> DataFrame:
        return self._current(self.warehouse.read(self.name))

    def create(self, template_df: DataFrame) -> None:
        """Create the table if it does not exist, with the schema of ``template_df`` plus a version column."""
        self.warehouse.create(
            self.name,
            get_column_types(_with_version(template_df, 0).schema),
            [_VERSION],
        )

    def fold(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the stored state. Batches write even versions; compactions write odd ones."""
        version = 2 * batch_id
        prior_versions = [
            v
            for v in map(int, self.warehouse.partitions(self.name, _VERSION))
            if v < version
        ]
        if len(prior_versions) >= self.max_versions:
            self._merge(prior_versions, version - 1)
        if prior_versions:
            changes_df, row_count = checkpoint_and_count(changes_df)
            changed_keys_df = broadcast_by_row_count(
                changes_df.select(*self.keys).distinct(), row_count
            )
            stored_df = join_null_safe(
                self._before(version), changed_keys_df, self.keys, "left_semi"
            )
            changes_df = self._current(stored_df).unionByName(changes_df)
        self._write(self.combine(changes_df), version)

    def _merge(self, versions: Sequence[int], target_version: int) -> None:
        if target_version not in versions:
            self._write(self._current(self._before(target_version)), target_version)
        self.warehouse.drop_partitions(
            self.name, [_VERSION], [(v,) for v in versions if v < target_version]
        )

    def _before(self, version: int) -> DataFrame:
        return self.warehouse.read(self.name).where(col(_VERSION) < version)

    def _current(self, versioned_df: DataFrame) -> DataFrame:
        return latest_rows(versioned_df, self.keys, _VERSION).drop(_VERSION)

    def _write(self, df: DataFrame, version: int) -> None:
        self.warehouse.overwrite(self.name, _with_version(df, version), [_VERSION])


def _with_version(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn(_VERSION, lit(version).cast("bigint"))
