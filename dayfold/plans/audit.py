"""The schema audit log: an append-only record of every schema comparison between a source and a target table.

Each run logs a ``STARTED`` row, one row per source column, and a final ``SUCCESS`` or ``WARNING`` row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from dayfold.functions.column_types import ColumnTypes, to_column_ddl, parse_columns
from dayfold.functions.sql_text import timestamp_or_now, quoted
from dayfold.operators.drift import BREAKING, NEW, ColumnCheckResult
from dayfold.plans.feeds import LANDING
from dayfold.session import create_local_df
from dayfold.sources.warehouse import Warehouse

AUDIT_LOG = "schema_audit_log"

_DETAIL_COLUMNS = (
    "source_schema string, source_table string, target_schema string, target_table string, action_type string, "
    "column_name string, log_action string, sql_statement string, error_message string, status string"
)


@dataclass(frozen=True)
class SchemaCheck:
    """The result of comparing a source schema with a target schema.

    ``execute`` indicates whether new columns should be added. ``alter_error`` holds the error if adding them failed.
    """

    source: str
    target: str
    findings: Sequence[ColumnCheckResult]
    execute: bool = False
    alter_error: str | None = None

    @property
    def problems(self) -> list[str]:
        breaking_changes = [
            f"{finding.column_name}: {finding.problem}"
            for finding in self.findings
            if finding.verdict == BREAKING
        ]
        return breaking_changes + (
            [f"New columns were refused: {self.alter_error}"]
            if self.alter_error
            else []
        )

    @property
    def added_columns(self) -> ColumnTypes:
        """The columns added to the target: all new columns, or none if the check failed or is log-only."""
        if self.problems or not self.execute:
            return {}
        return {
            finding.column_name: finding.source_type
            for finding in self.findings
            if finding.verdict == NEW
        }

    def log_rows(self) -> Iterator[tuple]:
        column_rows = [
            (finding.column_name.upper(), *self._outcome(finding))
            for finding in self.findings
        ]
        return _build_audit_rows(
            self.source,
            self.target,
            self.execute,
            column_rows,
            passed=not self.problems,
        )

    def _outcome(self, finding: ColumnCheckResult) -> tuple:
        if finding.verdict == BREAKING:
            return (
                "ERROR",
                None,
                f"{finding.column_name.upper()}: {finding.problem}",
                "ERROR",
            )
        if finding.verdict == NEW:
            column_ddl = to_column_ddl({finding.column_name: finding.source_type})
            status = (
                "ERROR"
                if self.alter_error
                else "SUCCESS" if self.added_columns else "INFO"
            )
            return (
                "ADD_COLUMN",
                f"ALTER TABLE {self.target} ADD COLUMN {column_ddl}",
                self.alter_error,
                status,
            )
        return (
            "INFO",
            None,
            finding.warning and f"{finding.column_name.upper()}: {finding.warning}",
            "SUCCESS",
        )


@dataclass(frozen=True)
class TypeMigration:
    """A column type migration on a table. ``types`` maps each altered column to its new type."""

    table: str
    types: ColumnTypes

    def log_rows(self) -> Iterator[tuple]:
        alter_prefix = f"ALTER TABLE {self.table} ALTER COLUMN"
        column_rows = [
            (
                name.upper(),
                "ALTER_COLUMN",
                f"{alter_prefix} {quoted(name)} TYPE {data_type}",
                None,
                "SUCCESS",
            )
            for name, data_type in self.types.items()
        ]
        return _build_audit_rows(self.table, self.table, True, column_rows, passed=True)


def _build_audit_rows(
    source: str, target: str, execute: bool, column_rows: Sequence[tuple], passed: bool
) -> Iterator[tuple]:
    common_fields = (
        *_split_table_name(source),
        *_split_table_name(target),
        "EXECUTE" if execute else "LOG_ONLY",
    )
    start_row, end_row = (
        (None, "INFO", None, None, status)
        for status in ("STARTED", "SUCCESS" if passed else "WARNING")
    )
    return ((*common_fields, *row) for row in (start_row, *column_rows, end_row))


def _split_table_name(table: str) -> tuple[str, str]:
    schema, _, name = table.upper().rpartition(".")
    return schema or LANDING, name


def open_audit_log(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's audit log, creating an empty table if it does not exist."""
    warehouse.create(
        AUDIT_LOG,
        parse_columns(
            f"log_id bigint, execution_timestamp timestamp_ntz, {_DETAIL_COLUMNS}"
        ),
    )
    return warehouse.read(AUDIT_LOG)


def last_log_id(log_df: DataFrame) -> int:
    last_row = log_df.select("log_id").orderBy(desc("log_id")).first()
    return last_row.log_id if last_row else 0


class AuditLog:
    """Audit log writer for a single job. It reads the maximum ``log_id`` once and increments from there."""

    def __init__(self, warehouse: Warehouse, now: datetime | None = None):
        self._warehouse, self._now = warehouse, now

    @cached_property
    def _ids(self) -> Iterator[int]:
        return count(last_log_id(open_audit_log(self._warehouse)) + 1)

    def append(self, runs: Iterable[SchemaCheck | TypeMigration]) -> None:
        """Append the log rows of all runs in a single write."""
        if rows_with_ids := [
            (next(self._ids), *row) for run in runs for row in run.log_rows()
        ]:
            log_df = create_local_df(
                self._warehouse.spark,
                rows_with_ids,
                f"log_id bigint, {_DETAIL_COLUMNS}",
            )
            self._warehouse.append(
                AUDIT_LOG,
                log_df.withColumn(
                    "execution_timestamp", timestamp_or_now(self._now)
                ).coalesce(1),
            )
