"""Widen a history table's decimal types to unblock deliveries that do not fit its current schema."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from dayfold.functions.column_types import MAX_PRECISION, ColumnType
from dayfold.plans.audit import AuditLog, TypeMigration
from dayfold.plans.feeds import FeedSettings
from dayfold.plans.history import Promotion, promote_history, replay_after
from dayfold.plans.ledger import get_blocked_days, get_finished_days
from dayfold.sources.stage import Delivery, history_table
from dayfold.sources.warehouse import DATE_PARTITION_COLUMNS, Warehouse


def widen_history(
    warehouse: Warehouse,
    feed: str,
    settings: FeedSettings | None = None,
    across_gaps: bool = False,
    now: datetime | None = None,
) -> list[Promotion]:
    """Widen the decimal columns of a feed's history to fit its blocked RAW tables, then retry their promotion.

    Stored values are preserved. The history is rewritten to a separate location, and the original is dropped
    only after that write completes. Deliveries that still have breaking changes remain blocked. For a delta
    feed, snapshots after a recovered date are rebuilt. The migration is idempotent.
    """
    table = history_table(feed)
    blocked_days = get_blocked_days(warehouse, feed)
    if not (blocked_days and warehouse.exists(table)):
        return []
    old_schema = warehouse.types(table)
    raw_schemas = [
        warehouse.types(Delivery(feed, day).raw_table) for day in blocked_days
    ]
    new_schema = {
        name: _widen_decimal_type(
            col_type, [raw[name] for raw in raw_schemas if name in raw]
        )
        for name, col_type in old_schema.items()
    }
    if widened_columns := {
        name: col_type
        for name, col_type in new_schema.items()
        if col_type != old_schema[name]
    }:
        warehouse.replace(
            table, warehouse.read(table), DATE_PARTITION_COLUMNS, new_schema
        )
        AuditLog(warehouse, now).append([TypeMigration(table, widened_columns)])
    settings = settings or FeedSettings.stored_in(warehouse)
    promotions = promote_history(
        warehouse, feed, blocked_days, settings, across_gaps, now
    )
    if recovered := [
        promotion.delivery for promotion in promotions if not promotion.check.problems
    ]:
        replay_after(
            warehouse,
            recovered[0],
            get_finished_days(warehouse, feed),
            settings.carry(feed, across_gaps),
        )
    return promotions


def _widen_decimal_type(
    target_type: ColumnType, source_types: list[ColumnType]
) -> ColumnType:
    """Return the narrowest decimal type that fits the target and source decimals, or ``target_type`` if none does."""
    if not target_type.is_decimal:
        return target_type
    decimal_types = [
        target_type,
        *(col_type for col_type in source_types if col_type.is_decimal),
    ]
    scale = max(col_type.scale for col_type in decimal_types)
    precision = scale + max(col_type.integer_digits for col_type in decimal_types)
    if precision > MAX_PRECISION:
        return target_type
    return replace(
        ColumnType.decimal(precision, scale),
        default=target_type.default,
        comment=target_type.comment,
    )
