"""Load late-arriving files so that history tables end up as if every file had arrived on time.

A late file can complete a stored day, fill a gap, or invalidate a loaded delivery. Its day is reloaded or rolled
back, and a delta feed's later snapshots are rebuilt. Existing history rows are backed up before a delivery
overwrites them, so that they can be restored on rollback.

If the late file also changes its delivery's columns or their types, the history table is rolled back to before
that day and the feed's later deliveries are revalidated. Earlier days are not touched in either case.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from itertools import groupby

from dayfold.concurrency import map_parallel
from dayfold.functions.column_types import parse_columns
from dayfold.operators.conform import conform_to_schema
from dayfold.operators.inference import DeliveryProfile
from dayfold.operators.snapshots import get_snapshot
from dayfold.plans.history import get_column_origin_dates, store_snapshot
from dayfold.plans.ingest import (
    LOADED,
    Loader,
    LoadRun,
    StagedDeliveries,
    get_validation_error,
)
from dayfold.plans.ledger import filter_listed_deliveries
from dayfold.session import create_local_df
from dayfold.sources.stage import DELIVERY_COLUMNS, Delivery
from dayfold.sources.warehouse import DATE_PARTITION_COLUMNS, Warehouse

# Tracks the deliveries seen so far. A tracked delivery owns its date partition and may overwrite or roll it back.
WATCHED = "watched_deliveries"


def load_and_repair(
    loader: Loader, staged: StagedDeliveries, arrived: Collection[Delivery]
) -> None:
    """Load the ``arrived`` deliveries, which have new files, and repair later deliveries of the same feeds.

    ``staged`` must include the arrived deliveries. Later deliveries missing from it are left unchanged.
    """
    start_dates = {
        delivery.feed: delivery.calc_dt for delivery in sorted(arrived, reverse=True)
    }
    affected = {
        d: files
        for d, files in staged.items()
        if d.feed in start_dates and d.calc_dt >= start_dates[d.feed]
    }
    _back_up_snapshots(loader.warehouse, affected)
    finished = loader.finished(affected)
    loader.reopen(
        {delivery: affected[delivery] for delivery in finished.intersection(arrived)}
    )
    with loader.run() as run:
        repair = _HistoryRepair(run, affected, finished.difference(arrived))
        for _, day_deliveries in groupby(
            sorted(affected, key=lambda d: d.calc_dt), key=lambda d: d.calc_dt
        ):
            repair.do_day(list(day_deliveries))


@dataclass(frozen=True)
class _HistoryRepair:
    """Repairs history day by day. ``standing`` holds the deliveries whose RAW tables and outcomes remain valid."""

    run: LoadRun
    staged: StagedDeliveries
    standing: set[Delivery]

    @property
    def warehouse(self) -> Warehouse:
        return self.run.loader.warehouse

    def do_day(self, deliveries: Collection[Delivery]) -> None:
        pending = {
            delivery: self.staged[delivery]
            for delivery in deliveries
            if delivery not in self.standing
        }
        profiles = self.run.profile(pending)
        for delivery in pending:
            if self._columns_since(delivery) and not self._brings_same_columns(
                delivery, profiles.get(delivery)
            ):
                self._rewind(delivery)
        for outcome in self.run.load(pending, profiles):
            if outcome.status != LOADED:
                self._rewind(outcome.delivery)
                _restore_snapshot(self.warehouse, outcome.delivery)
        map_parallel(
            self.warehouse.spark,
            self._carry_anew,
            self.standing.intersection(deliveries),
        )

    def _carry_anew(self, delivery: Delivery) -> None:
        carry_forward = self.run.settings.carry(
            delivery.feed, self.run.loader.across_gaps
        )
        if carry_forward.keys:
            store_snapshot(self.warehouse, delivery, carry_forward)

    def _columns_since(self, start: Delivery) -> dict[str, Delivery]:
        """Map each history column added by ``start`` or a later delivery to the delivery that added it."""
        hist_table = start.hist_table
        origin_dates = (
            get_column_origin_dates(self.warehouse.types(hist_table))
            if self.warehouse.exists(hist_table)
            else {}
        )
        return {
            name: Delivery(start.feed, day)
            for name, day in origin_dates.items()
            if day >= start.calc_dt
        }

    def _brings_same_columns(
        self, start: Delivery, profile: DeliveryProfile | Exception | None
    ) -> bool:
        """Return whether reloading ``start`` would add exactly the history columns added on or after its date."""
        added_columns = self._columns_since(start)
        stored_types = self.warehouse.types(start.hist_table)
        if not isinstance(profile, DeliveryProfile) or set(added_columns.values()) != {
            start
        }:
            return False
        prior_types = {
            name: dtype
            for name, dtype in stored_types.items()
            if name not in added_columns
        }
        types = self.run.settings.load_types(
            start,
            profile.types,
            prior_types if prior_types.keys() - DATE_PARTITION_COLUMNS else None,
        )
        new_columns = [
            (name, dtype) for name, dtype in types.items() if name not in prior_types
        ]
        return not get_validation_error(profile, types) and new_columns == [
            (name, stored_types[name]) for name in added_columns
        ]

    def _rewind(self, start: Delivery) -> None:
        """Roll back the history table: drop the columns added since ``start`` and the partitions containing them.

        Skipped if any of those days came from a delivery that is not staged, because it could not be reloaded.
        """
        warehouse = self.warehouse
        hist_table = start.hist_table
        added_columns = self._columns_since(start)
        stored = (
            Delivery(start.feed, day)
            for day in warehouse.days(hist_table)
            if day >= start.calc_dt
        )
        loaded = [
            *added_columns.values(),
            *(delivery for delivery in stored if warehouse.exists(delivery.raw_table)),
        ]
        if not added_columns or any(delivery not in self.staged for delivery in loaded):
            return
        to_reload = {
            d: files
            for d, files in self.staged.items()
            if d.feed == start.feed and d >= start
        }
        self.run.loader.reopen(
            {
                delivery: to_reload[delivery]
                for delivery in self.standing.intersection(to_reload)
            }
        )
        self.standing.difference_update(to_reload)
        if (
            not warehouse.types(hist_table).keys()
            - added_columns.keys()
            - set(DATE_PARTITION_COLUMNS)
        ):
            warehouse.drop(hist_table)
            return
        warehouse.drop_partitions(
            hist_table,
            DATE_PARTITION_COLUMNS,
            [(delivery.calc_dt,) for delivery in to_reload],
        )
        warehouse.drop_columns(hist_table, added_columns)


def _backup_table_name(delivery: Delivery) -> str:
    return f"{delivery.feed}_{delivery.calc_dt:%Y%m%d}_DISPLACED"


def _back_up_snapshots(warehouse: Warehouse, deliveries: Collection[Delivery]) -> None:
    """Back up the existing history snapshot for the date of each delivery seen for the first time."""

    def back_up_snapshot(delivery: Delivery) -> None:
        if delivery.calc_dt in warehouse.days(delivery.hist_table):
            snapshot_df = get_snapshot(
                warehouse.read(delivery.hist_table), delivery.calc_dt
            )
            warehouse.replace(_backup_table_name(delivery), snapshot_df)

    warehouse.create(WATCHED, parse_columns(DELIVERY_COLUMNS), DATE_PARTITION_COLUMNS)
    if untracked := set(deliveries) - filter_listed_deliveries(
        warehouse.read(WATCHED), deliveries
    ):
        map_parallel(warehouse.spark, back_up_snapshot, untracked)
        warehouse.append(
            WATCHED,
            create_local_df(warehouse.spark, untracked, DELIVERY_COLUMNS).coalesce(1),
        )


def _restore_snapshot(warehouse: Warehouse, delivery: Delivery) -> None:
    """Restore a rejected delivery's history partition from its backup, or drop it if there is no backup."""
    hist_table = delivery.hist_table
    backup_table = _backup_table_name(delivery)
    day = delivery.calc_dt
    if warehouse.exists(backup_table) and warehouse.exists(hist_table):
        warehouse.replace_days(
            hist_table,
            conform_to_schema(
                warehouse.read(backup_table), warehouse.types(hist_table)
            ),
            [day],
        )
    elif day in warehouse.days(hist_table):
        warehouse.drop_partitions(hist_table, DATE_PARTITION_COLUMNS, [(day,)])
