"""Promote deliveries from their RAW tables into a feed's history table of daily snapshots."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from dayfold.errors import (
    InvalidCarryRuleError,
    IncompleteRawLoadError,
    summarize_error,
)
from dayfold.functions.column_types import ColumnType, ColumnTypes
from dayfold.operators.drift import ColumnCheckResult
from dayfold.operators.joins import missing_keys
from dayfold.operators.snapshots import (
    ONE_DAY,
    carry_forward,
    replay_changes,
    get_snapshot,
    with_business_date,
)
from dayfold.plans.audit import AuditLog, SchemaCheck
from dayfold.plans.feeds import CarryForwardPolicy, FeedSettings
from dayfold.plans.ledger import get_days_without_raw_table, set_history_loaded
from dayfold.plans.mappings.errors import MappingError
from dayfold.plans.mappings.placeholders import RUN_DATE, render_sql
from dayfold.plans.reconcile import add_new_columns, compare_schemas
from dayfold.sources.stage import Delivery
from dayfold.sources.warehouse import DATE_PARTITION_COLUMNS, Warehouse

log = logging.getLogger(__name__)

# A column's comment records the delivery that introduced it. It is set by the same statement that adds the column.
_ORIGIN_COMMENT_PREFIX = "First delivered for "


class Promotion(NamedTuple):
    """The result of a promotion: its schema check and snapshot row count (None if the promotion was blocked)."""

    delivery: Delivery
    check: SchemaCheck
    hist_rows: int | None


def evolve_history_schema(
    warehouse: Warehouse,
    delivery: Delivery,
    policy: CarryForwardPolicy = CarryForwardPolicy(),
) -> SchemaCheck:
    """Create the history table from the RAW table's schema, or add any new RAW columns if it already exists."""
    raw_table = delivery.raw_table
    hist_table = delivery.hist_table
    origin_comment = f"{_ORIGIN_COMMENT_PREFIX}{delivery.calc_dt}"
    if policy.rule:
        _validate_carry_rule(warehouse, delivery, policy)
    if warehouse.exists(hist_table):
        return add_new_columns(
            warehouse,
            compare_schemas(
                warehouse, raw_table, hist_table, ignore=DATE_PARTITION_COLUMNS
            ),
            origin_comment,
        )
    types = {
        name: replace(data_type, comment=origin_comment)
        for name, data_type in warehouse.types(raw_table).items()
        if name not in DATE_PARTITION_COLUMNS
    }
    warehouse.create(
        hist_table,
        types | {"calc_dt": ColumnType.parse("date")},
        DATE_PARTITION_COLUMNS,
    )
    return SchemaCheck(
        raw_table,
        hist_table,
        [
            ColumnCheckResult(name, data_type, None, None)
            for name, data_type in types.items()
        ],
        execute=True,
    )


def get_column_origin_dates(types: ColumnTypes) -> dict[str, date]:
    """Return the first delivery date of each history column that has an origin comment."""
    comments = {
        name: data_type.comment
        for name, data_type in types.items()
        if (data_type.comment or "").startswith(_ORIGIN_COMMENT_PREFIX)
    }
    return {
        name: date.fromisoformat(comment.removeprefix(_ORIGIN_COMMENT_PREFIX))
        for name, comment in comments.items()
    }


def store_snapshot(
    warehouse: Warehouse,
    delivery: Delivery,
    policy: CarryForwardPolicy = CarryForwardPolicy(),
) -> int:
    """Overwrite the delivery's history partition with its RAW and carried-forward rows, and return the row count.

    The history table's schema must already have been evolved for this delivery.
    """
    hist_table = delivery.hist_table
    calc_dt = delivery.calc_dt
    snapshot_df = with_business_date(warehouse.read(delivery.raw_table), calc_dt)
    if policy.keys and (
        previous_date := _find_previous_snapshot_date(
            warehouse, hist_table, calc_dt, policy.across_gaps
        )
    ):
        previous_df = get_snapshot(warehouse.read(hist_table), previous_date).where(
            carry_forward_condition(policy, calc_dt)
        )
        keys = _get_existing_key_columns(warehouse, hist_table, policy.keys)
        snapshot_df = carry_forward(
            previous_df, warehouse.shaped(hist_table, snapshot_df), keys, calc_dt
        )
    return warehouse.overwrite(
        hist_table, snapshot_df, DATE_PARTITION_COLUMNS, [(calc_dt,)]
    )


def carry_forward_condition(policy: CarryForwardPolicy, calc_dt: date) -> Column:
    """Build the predicate for rows that may be carried forward to ``calc_dt``. Null is treated as false."""
    return expr(render_sql(policy.rule or "true", {RUN_DATE: calc_dt})).eqNullSafe(True)


def get_undelivered_rows(
    warehouse: Warehouse, delivery: Delivery, policy: CarryForwardPolicy
) -> DataFrame:
    """Return the previous snapshot's rows whose keys are not in the delivery's RAW table. Empty for a full feed."""
    hist_table = delivery.hist_table
    calc_dt = delivery.calc_dt
    if not (
        policy.keys
        and (
            previous_date := _find_previous_snapshot_date(
                warehouse, hist_table, calc_dt, policy.across_gaps
            )
        )
    ):
        return warehouse.read(hist_table).limit(0)
    raw_df = warehouse.read(delivery.raw_table)
    keys = _get_existing_key_columns(warehouse, hist_table, policy.keys)
    delivered_df = warehouse.shaped(
        hist_table, raw_df.drop(*(name for name in raw_df.columns if name not in keys))
    )
    return missing_keys(
        get_snapshot(warehouse.read(hist_table), previous_date), delivered_df, keys
    )


def promote_history(
    warehouse: Warehouse,
    feed: str,
    dates: date | Iterable[date],
    settings: FeedSettings | None = None,
    across_gaps: bool = False,
    now: datetime | None = None,
) -> list[Promotion]:
    """Load a feed's RAW tables for one or more dates into its history table, in date order.

    For each date, check for breaking schema changes, write the audit log, overwrite the partition and then update
    the ledger. A blocked date leaves the history table unchanged, and promotion is idempotent. Nothing is promoted
    if the ledger shows that any of the RAW loads failed.
    """
    dates = [dates] if isinstance(dates, date) else sorted(dates)
    if incomplete_dates := get_days_without_raw_table(warehouse, feed, dates):
        raise IncompleteRawLoadError(
            f"The last load of {Delivery(feed, incomplete_dates[0]).raw_table} did not succeed."
        )
    policy = (settings or FeedSettings.stored_in(warehouse)).carry(feed, across_gaps)
    audit_log = AuditLog(warehouse, now)
    promotions = []
    try:
        for delivery in (Delivery(feed, calc_dt) for calc_dt in dates):
            check = evolve_history_schema(warehouse, delivery, policy)
            audit_log.append([check])
            hist_rows = (
                None if check.problems else store_snapshot(warehouse, delivery, policy)
            )
            promotions.append(Promotion(delivery, check, hist_rows))
    finally:
        if promoted_dates := [
            promotion.delivery.calc_dt
            for promotion in promotions
            if not promotion.check.problems
        ]:
            set_history_loaded(warehouse, feed, promoted_dates, now)
    return promotions


def replay_history(
    warehouse: Warehouse,
    hist_table: str,
    changes_df: DataFrame,
    delta_keys: Sequence[str],
    dates: Collection[date],
    across_gaps: bool = False,
) -> int:
    """Build or repair the snapshots for ``dates`` from a delta feed's dated changes, in a single write.

    The replay starts from the stored snapshot preceding the earliest date and leaves earlier partitions
    unchanged. To handle late-arriving data, pass the earliest affected date and every later date.
    """
    input_df = changes_df.where(col("calc_dt").isin(*dates))
    replay_dates = sorted(dates)
    if dates and (
        previous_date := _find_previous_snapshot_date(
            warehouse, hist_table, min(dates), across_gaps
        )
    ):
        previous_df = get_snapshot(warehouse.read(hist_table), previous_date)
        input_df = previous_df.unionByName(input_df, allowMissingColumns=True)
        replay_dates = [previous_date, *replay_dates]
    snapshots_df = replay_changes(
        input_df, delta_keys, replay_dates, across_gaps
    ).where(col("calc_dt").isin(*dates))
    return warehouse.replace_days(
        hist_table, snapshots_df.hint("rebalance", "calc_dt"), dates
    )


def replay_after(
    warehouse: Warehouse,
    reloaded_delivery: Delivery,
    promoted_dates: Collection[date],
    policy: CarryForwardPolicy,
) -> list[date]:
    """Rebuild the snapshots after a reloaded delivery from their RAW tables, and return their dates.

    Only ``promoted_dates`` can be rebuilt. The replay stops at any other stored date, since later snapshots
    depend on it. Full feeds need no rebuild. With a carry rule, dates are rebuilt one at a time; otherwise a
    single job rebuilds them all.
    """
    hist_table = reloaded_delivery.hist_table
    later_dates = sorted(
        calc_dt
        for calc_dt in {*promoted_dates, *warehouse.days(hist_table)}
        if calc_dt > reloaded_delivery.calc_dt
    )
    replay_dates = (
        list(takewhile(lambda calc_dt: calc_dt in promoted_dates, later_dates))
        if policy.keys
        else []
    )
    deliveries = [Delivery(reloaded_delivery.feed, calc_dt) for calc_dt in replay_dates]
    if policy.rule:
        for delivery in deliveries:
            store_snapshot(warehouse, delivery, policy)
    elif replay_dates:
        dated_dfs = (
            with_business_date(warehouse.read(delivery.raw_table), delivery.calc_dt)
            for delivery in deliveries
        )
        changes_df = reduce(
            DataFrame.unionByName,
            (warehouse.shaped(hist_table, df) for df in dated_dfs),
        )
        keys = _get_existing_key_columns(warehouse, hist_table, policy.keys)
        replay_history(
            warehouse, hist_table, changes_df, keys, replay_dates, policy.across_gaps
        )
    return replay_dates


def _validate_carry_rule(
    warehouse: Warehouse, delivery: Delivery, policy: CarryForwardPolicy
) -> None:
    """Validate the carry rule with Spark's analyzer against the schema the history table will have after evolution."""
    tables = [
        table
        for table in (delivery.raw_table, delivery.hist_table)
        if warehouse.exists(table)
    ]
    types = {
        name: data_type
        for table in tables
        for name, data_type in warehouse.types(table).items()
    }
    dummy_df = warehouse.spark.range(1).select(
        *(
            lit(None).cast(data_type.cast_name).alias(name)
            for name, data_type in types.items()
        )
    )
    try:
        with_business_date(dummy_df, delivery.calc_dt).where(
            render_sql(policy.rule, {RUN_DATE: delivery.calc_dt})
        )
    except (AnalysisException, MappingError) as error:
        raise InvalidCarryRuleError(
            f"The carry rule of {delivery.feed} is invalid: {summarize_error(error)}"
        ) from error


def _get_existing_key_columns(
    warehouse: Warehouse, hist_table: str, delta_keys: Sequence[str]
) -> list[str]:
    """Return the key columns present in the history table, and warn about missing ones.

    A key column that was never delivered is null in every row, so omitting it does not affect key matching.
    """
    columns = warehouse.types(hist_table)
    if missing_columns := [key for key in delta_keys if key not in columns]:
        log.warning(
            "%s lacks the configured key column %s.",
            hist_table,
            ", ".join(missing_columns),
        )
    return [key for key in delta_keys if key in columns]


def _find_previous_snapshot_date(
    warehouse: Warehouse, hist_table: str, calc_dt: date, across_gaps: bool
) -> date | None:
    """Return the date of the stored snapshot to carry forward to ``calc_dt``, or None if there is none."""
    latest_date = max(
        (
            snapshot_date
            for snapshot_date in warehouse.days(hist_table)
            if snapshot_date < calc_dt
        ),
        default=None,
    )
    if latest_date == calc_dt - ONE_DAY or (latest_date and across_gaps):
        return latest_date
    log.warning(
        "%s has no snapshot for %s, so %s holds only its own delivery.",
        hist_table,
        calc_dt - ONE_DAY,
        calc_dt,
    )
    return None
