"""Daily ingestion: load staged files into a typed RAW table per delivery, then into each feed's history table.

Dates are loaded sequentially. The feeds for each date are loaded in parallel, in three phases:

1. Profile the deliveries in a single scan to infer their types and validate them.
2. Write valid deliveries to RAW tables and update the ledger.
3. Evolve the history schemas, write the snapshots, append the schema checks to the audit log and update the ledger.

A history table is therefore never modified before the ledger records the RAW load. A rejected or unreadable
delivery leaves its history table unchanged and does not block other deliveries.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dayfold.concurrency import Result, try_map_parallel, map_parallel, run_parallel
from dayfold.errors import JOB_ERRORS, summarize_error
from dayfold.functions.column_types import ColumnTypes
from dayfold.operators.inference import DeliveryProfile, profile_deliveries
from dayfold.plans import ledger
from dayfold.plans.audit import AuditLog, SchemaCheck
from dayfold.plans.feeds import FeedSettings
from dayfold.plans.history import evolve_history_schema, store_snapshot
from dayfold.session import create_local_df
from dayfold.sources.delimited import parse_records_by_name
from dayfold.sources.stage import Delivery, Stage, StagedFile
from dayfold.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SKIPPED = "SKIPPED"
QUARANTINED = "QUARANTINED"
FAILED = "FAILED"
RAW_LOADED = "RAW_LOADED"
BLOCKED = "BLOCKED"
LOADED = "LOADED"

StagedDeliveries = Mapping[Delivery, Sequence[StagedFile]]
Profiles = Mapping[Delivery, DeliveryProfile | Exception]


class LoadOutcome(NamedTuple):
    """The result of loading a delivery.

    ``status`` is ``SKIPPED`` (already loaded), ``QUARANTINED`` (no header), ``FAILED`` (unreadable file, wrong
    field count or a value that does not fit its type), ``RAW_LOADED`` (written to the RAW table only),
    ``BLOCKED`` (breaking schema change or failure to add a column to the history table), or ``LOADED``.
    """

    delivery: Delivery
    files: Sequence[StagedFile]
    status: str
    raw_rows: int | None = None
    hist_rows: int | None = None
    message: str | None = None


def build_outcome_report(
    spark: SparkSession, outcomes: Collection[LoadOutcome]
) -> DataFrame:
    """Return one row per delivery: ``feed, calc_dt, status, file_count, raw_rows, hist_rows, message``."""
    return create_local_df(
        spark,
        [
            (*o.delivery, o.status, len(o.files), o.raw_rows, o.hist_rows, o.message)
            for o in outcomes
        ],
        "feed string, calc_dt date, status string, file_count bigint, "
        "raw_rows bigint, hist_rows bigint, message string",
    )


@dataclass(frozen=True)
class Loader:
    """Loads deliveries from a stage into a warehouse.

    ``settings`` defaults to the warehouse's config tables. With ``across_gaps``, a delta feed carries rows forward
    from its latest earlier snapshot instead of the previous calendar day. ``now`` overrides the timestamp written
    to the ledger and audit log. ``on_progress`` is called after the ledger records each step of a delivery.
    """

    warehouse: Warehouse
    stage: Stage
    settings: FeedSettings | None = None
    across_gaps: bool = False
    now: datetime | None = None
    on_progress: Callable[[LoadOutcome], None] | None = None

    def ingest_day(
        self, calc_dt: date, reload: bool = False, feeds: Collection[str] | None = None
    ) -> list[LoadOutcome]:
        """Load one business date. Finished deliveries are skipped unless ``reload`` is set, so loads are resumable."""
        return self.backfill(calc_dt, calc_dt, reload, feeds)

    def backfill(
        self,
        start_date: date = date.min,
        end_date: date = date.max,
        reload: bool = False,
        feeds: Collection[str] | None = None,
    ) -> list[LoadOutcome]:
        """Load every staged date in the inclusive range. Only one date's file listing is in memory at a time."""
        outcomes = []
        with self.run() as run:
            for calc_dt in self.stage.dates(start_date, end_date):
                staged = self.stage.files(calc_dt, calc_dt, feeds).deliveries()
                finished = self.finished(staged)
                if reload:
                    self.reopen({delivery: staged[delivery] for delivery in finished})
                    finished = set()
                outcomes += [
                    LoadOutcome(delivery, staged[delivery], SKIPPED)
                    for delivery in finished
                ]
                outcomes += run.load(
                    {
                        delivery: staged[delivery]
                        for delivery in staged.keys() - finished
                    }
                )
        return sorted(outcomes, key=lambda outcome: outcome.delivery)

    def ingest_raw(self, feed: str, calc_dt: date) -> LoadOutcome | None:
        """Create or replace one delivery's RAW table without promoting it. Return None if no files are staged."""
        staged = self.stage.files(calc_dt, calc_dt, [feed]).deliveries()
        if not staged:
            return None
        if self.finished(staged):
            self.reopen(staged)
        with self.run() as run:
            outcomes = [
                run.announce(outcome) for outcome in run.load_raw(staged).values()
            ]
        return outcomes[0]

    def finished(self, deliveries: Collection[Delivery]) -> set[Delivery]:
        """Return the ``deliveries`` that the ledger marks as finished, regardless of their path."""
        return ledger.filter_listed_deliveries(
            ledger.get_finished_deliveries(ledger.open_ledger(self.warehouse)),
            deliveries,
        )

    def reopen(self, staged: StagedDeliveries) -> None:
        """Reset the deliveries' ledger flags before a reload, so that a crash leaves them marked as unfinished."""
        self.record(
            [LoadOutcome(delivery, files, FAILED) for delivery, files in staged.items()]
        )

    def record(self, outcomes: Collection[LoadOutcome]) -> None:
        """Write each delivery's load status to the ledger."""
        entries = [
            ledger.LedgerEntry(
                outcome.delivery,
                self.stage.ledger_path(outcome.delivery.calc_dt),
                [file.name for file in outcome.files],
                raw_loaded=outcome.status in (RAW_LOADED, BLOCKED, LOADED),
                hist_loaded=outcome.status == LOADED,
                enabled=outcome.status != QUARANTINED,
            )
            for outcome in outcomes
        ]
        ledger.record(self.warehouse, entries, self.now)

    @contextmanager
    def run(self) -> Iterator[LoadRun]:
        """Open a load run for any number of dates.

        An unexpected error stops only the affected feed. The first such error is re-raised on exit.
        """
        run = LoadRun(
            self,
            self.settings or FeedSettings.stored_in(self.warehouse),
            AuditLog(self.warehouse, self.now),
        )
        yield run
        if run.errors:
            raise next(iter(run.errors.values()))


@dataclass(frozen=True)
class LoadRun:
    """Runs the load phases. Each phase processes one date's deliveries, regardless of their ledger status."""

    loader: Loader
    settings: FeedSettings
    audit_log: AuditLog
    errors: dict[str, BaseException] = field(default_factory=dict)

    def load(
        self, staged: StagedDeliveries, profiles: Profiles | None = None
    ) -> list[LoadOutcome]:
        warehouse = self.loader.warehouse
        outcomes = self.load_raw(staged, profiles)
        policies = {
            delivery: self.settings.carry(delivery.feed, self.loader.across_gaps)
            for delivery in outcomes
        }

        def evolve_schema(delivery: Delivery) -> SchemaCheck | None:
            is_raw_loaded = self.announce(outcomes[delivery]).status == RAW_LOADED
            return (
                evolve_history_schema(warehouse, delivery, policies[delivery])
                if is_raw_loaded
                else None
            )

        def promote_delivery(delivery: Delivery) -> LoadOutcome:
            if problems := schema_checks[delivery].problems:
                return LoadOutcome(
                    delivery, staged[delivery], BLOCKED, message="; ".join(problems)
                )
            hist_rows = store_snapshot(warehouse, delivery, policies[delivery])
            return outcomes[delivery]._replace(status=LOADED, hist_rows=hist_rows)

        schema_checks = {
            delivery: check
            for delivery, check in self._each(evolve_schema, outcomes).items()
            if check
        }
        _, promotion_outcomes = run_parallel(
            warehouse.spark,
            lambda: self.audit_log.append(schema_checks.values()),
            lambda: self._each(promote_delivery, schema_checks),
        )
        self.loader.record(promotion_outcomes.values())
        self._each(
            lambda delivery: self.announce(promotion_outcomes[delivery]),
            promotion_outcomes,
        )
        return list((outcomes | promotion_outcomes).values())

    def load_raw(
        self, staged: StagedDeliveries, profiles: Profiles | None = None
    ) -> dict[Delivery, LoadOutcome]:
        profiles = self.profile(staged) if profiles is None else profiles
        outcomes = self._each(
            lambda delivery: self._store_raw(
                delivery, staged[delivery], profiles.get(delivery)
            ),
            staged,
        )
        self.loader.record(outcomes.values())
        return outcomes

    def profile(self, staged: StagedDeliveries) -> Profiles:
        """Profile the deliveries that have a header. If the combined scan fails, retry each delivery separately."""
        stage = self.loader.stage
        files = [file for delivery_files in staged.values() for file in delivery_files]
        try:
            return profile_deliveries(stage.holding(files).lines()) if files else {}
        except JOB_ERRORS as error:
            if len(staged) == 1:
                return dict.fromkeys(staged, error)
        retry_results = map_parallel(
            stage.spark,
            lambda delivery: self.profile({delivery: staged[delivery]}),
            staged,
        )
        return {
            delivery: profile
            for profiles in retry_results
            for delivery, profile in profiles.items()
        }

    def announce(self, outcome: LoadOutcome) -> LoadOutcome:
        if outcome.message:
            log.warning(
                "%s of %s is %s. %s", *outcome.delivery, outcome.status, outcome.message
            )
        if self.loader.on_progress:
            self.loader.on_progress(outcome)
        return outcome

    def _store_raw(
        self,
        delivery: Delivery,
        files: Sequence[StagedFile],
        profile: DeliveryProfile | Exception | None,
    ) -> LoadOutcome:
        warehouse = self.loader.warehouse
        if profile is None:
            return LoadOutcome(
                delivery, files, QUARANTINED, message="No file has a header."
            )
        if isinstance(profile, Exception):
            return LoadOutcome(
                delivery, files, FAILED, message=summarize_error(profile)
            )
        history_types = (
            warehouse.types(delivery.hist_table)
            if warehouse.exists(delivery.hist_table)
            else None
        )
        types = self.settings.load_types(delivery, profile.types, history_types)
        if validation_error := get_validation_error(profile, types):
            return LoadOutcome(delivery, files, FAILED, message=validation_error)
        records_df = parse_records_by_name(
            self.loader.stage.holding(files).lines(types), types
        )
        try:
            return LoadOutcome(
                delivery,
                files,
                RAW_LOADED,
                warehouse.replace(delivery.raw_table, records_df, types=types),
            )
        except JOB_ERRORS as error:
            return LoadOutcome(delivery, files, FAILED, message=summarize_error(error))

    def _each(
        self, func: Callable[[Delivery], Result], deliveries: Collection[Delivery]
    ) -> dict[Delivery, Result]:
        """Apply ``func`` to the deliveries in parallel, skipping feeds with earlier errors and recording new errors."""
        active_deliveries = sorted(
            delivery for delivery in deliveries if delivery.feed not in self.errors
        )
        futures = dict(
            zip(
                active_deliveries,
                try_map_parallel(self.loader.warehouse.spark, func, active_deliveries),
            )
        )
        self.errors.update(
            {
                delivery.feed: future.exception()
                for delivery, future in futures.items()
                if future.exception()
            }
        )
        return {
            delivery: future.result()
            for delivery, future in futures.items()
            if not future.exception()
        }


def get_validation_error(profile: DeliveryProfile, types: ColumnTypes) -> str:
    """Return the reason a delivery cannot be loaded with ``types``, or an empty string if it is valid."""
    if profile.has_ragged_records:
        return "Some records have more or fewer fields than their header."
    return "; ".join(
        f"{name}: some values do not fit {types[name]}"
        for name in profile.misfit_columns(types)
    )
