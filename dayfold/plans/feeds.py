"""Feed load configuration: full or delta loads, carry-forward rules and column type overrides."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from dayfold.functions.column_types import ColumnType, ColumnTypes
from dayfold.sources.stage import Delivery
from dayfold.sources.warehouse import Warehouse

FEED_CONFIG = "feed_config"
TYPE_OVERRIDES = "type_overrides"

# The carry_rule column is optional.
FEED_CONFIG_COLUMNS = "base_name string, delta_ind boolean, delta_key string, dynamic_raw_ind boolean, carry_rule string"

# Name of the landing schema, as referenced by type overrides and the audit log.
LANDING = "LANDING"

# Data types supported in overrides.
_OVERRIDE_TYPES = re.compile(
    r"NUMBER\(\d+, ?\d+\)|VARCHAR(\(\d+\))?|BOOLEAN|DATE|TIMESTAMP_NTZ"
)
_ISO_DATE = re.compile(r"\d{4}-\d\d-\d\d")


class TypeOverride(NamedTuple):
    """A type override for a feed's column over an inclusive date range. ``column_name`` is uppercase."""

    feed: str
    column_name: str
    data_type: ColumnType
    start_dt: date
    end_dt: date


class CarryForwardPolicy(NamedTuple):
    """Controls which rows are carried forward from the previous snapshot. ``keys`` is empty for a full feed.

    A row is carried forward if its key is not in the delivery and it satisfies ``rule``, an optional SQL predicate.
    Rows come from the previous calendar day, or from the latest earlier snapshot if ``across_gaps`` is set.
    """

    keys: tuple[str, ...] = ()
    rule: str | None = None
    across_gaps: bool = False


@dataclass(frozen=True)
class FeedSettings:
    """Load settings for all feeds. An unconfigured feed defaults to a full load with its history table's schema.

    ``delta_keys`` maps each delta feed to its key columns. Feeds in ``dynamic`` have their types inferred on
    every load. Loads never widen a history table's types, so ``headroom`` adds that many integer digits to each
    inferred decimal column before it is added to the table. ``carry_rules`` let delta feeds expire rows; they
    may reference the history table's columns and ``{{ V_CALC_DT }}``, the run date.
    """

    delta_keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    dynamic: frozenset[str] = frozenset()
    overrides: tuple[TypeOverride, ...] = ()
    headroom: int = 0
    carry_rules: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_tables(
        cls, config_df: DataFrame | None, overrides_df: DataFrame | None
    ) -> FeedSettings:
        """Collect settings from the two config tables, which are manually maintained and do not grow with the data."""
        rows = config_df.collect() if config_df is not None else []
        keys_by_feed: dict[str, set[str]] = {}
        rules_by_feed: dict[str, set[str]] = {}
        for row in rows:
            if row.delta_ind and row.delta_key:
                keys_by_feed.setdefault(row.base_name, set()).add(row.delta_key.lower())
            if rule := row.asDict().get("carry_rule"):
                rules_by_feed.setdefault(row.base_name, set()).add(f"({rule}\n)")
        return cls(
            {feed: tuple(sorted(keys)) for feed, keys in keys_by_feed.items()},
            frozenset(row.base_name for row in rows if row.dynamic_raw_ind),
            tuple(
                _parse_valid_overrides(
                    overrides_df.collect() if overrides_df is not None else []
                )
            ),
            carry_rules={
                feed: " AND ".join(sorted(conditions))
                for feed, conditions in rules_by_feed.items()
            },
        )

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> FeedSettings:
        """Load settings from the warehouse's config tables. Both tables are optional."""
        tables = (FEED_CONFIG, TYPE_OVERRIDES)
        return cls.from_tables(
            *(
                warehouse.read(table) if warehouse.exists(table) else None
                for table in tables
            )
        )

    def carry(self, feed: str, across_gaps: bool = False) -> CarryForwardPolicy:
        keys = self.delta_keys.get(feed, ())
        return CarryForwardPolicy(
            keys, self.carry_rules.get(feed) if keys else None, across_gaps
        )

    def overrides_in_force(
        self, delivery: Delivery, columns: Iterable[str]
    ) -> dict[str, TypeOverride]:
        """Return the overrides active on the delivery date, by column. The latest ``start_dt`` takes precedence."""
        active_overrides = {
            override.column_name: override
            for override in sorted(
                self.overrides, key=lambda override: override.start_dt
            )
            if override.feed == delivery.feed
            and override.start_dt <= delivery.calc_dt <= override.end_dt
        }
        return {
            name: active_overrides[name.upper()]
            for name in columns
            if name.upper() in active_overrides
        }

    def load_types(
        self,
        delivery: Delivery,
        inferred_types: ColumnTypes,
        history_types: ColumnTypes | None,
    ) -> ColumnTypes:
        """Resolve the column types of a delivery's RAW table.

        A feed with a history table uses that table's types, followed by any new columns with their inferred types.
        A dynamic feed, or one without a history table, uses the inferred types with active overrides applied.
        """
        new_columns = {
            name: data_type.widened(self.headroom)
            for name, data_type in inferred_types.items()
            if name not in (history_types or ())
        }
        if history_types is None or delivery.feed in self.dynamic:
            active_overrides = self.overrides_in_force(delivery, inferred_types)
            return (
                inferred_types
                | new_columns
                | {
                    name: override.data_type
                    for name, override in active_overrides.items()
                }
            )
        return {
            name: data_type
            for name, data_type in history_types.items()
            if name != "calc_dt"
        } | new_columns


def _parse_valid_overrides(rows: Iterable[Row]) -> Iterable[TypeOverride]:
    """Parse override rows, skipping those with a non-landing schema, unsupported type, or missing or invalid date."""
    for row in rows:
        date_bounds = (str(row.start_dt), str(row.end_dt))
        is_well_formed = _OVERRIDE_TYPES.fullmatch(row.data_type or "") and all(
            map(_ISO_DATE.fullmatch, date_bounds)
        )
        if row.schema_name != LANDING or not is_well_formed:
            continue
        try:
            data_type, (start_dt, end_dt) = ColumnType.declared(row.data_type), map(
                date.fromisoformat, date_bounds
            )
        except ValueError:
            continue
        yield TypeOverride(row.table_name, row.column_name, data_type, start_dt, end_dt)
