"""Vehicle and fleet delta feeds from the second source system, which shares no join key with the first."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    to_variant_object,
    when,
)

from dayfold.fleet.tables import DELTA_KEYS, VIN_LENGTH
from dayfold.functions.column_types import STRING, parse_columns
from dayfold.functions.keys import normalize_code
from dayfold.operators.dedup import latest_rows
from dayfold.operators.inference import DeliveryProfile, profile_deliveries
from dayfold.operators.joins import join_aliased_table
from dayfold.operators.matching import MIN_TYPO_LENGTH, find_best_matches
from dayfold.operators.nesting import build_sections_struct
from dayfold.operators.snapshots import with_business_date
from dayfold.sources.delimited import parse_records_by_name, with_positions
from dayfold.sources.stage import Delivery, Stage
from dayfold.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VEHICLE_DOCUMENTS_TABLE = "vehicle_documents"

# Columns that downstream consumers of the documents depend on. All other columns pass through as strings.
_FEED_SCHEMAS = {
    "ASSET_VALUES": "assetid string, fleetid string, bookvalueamt decimal(20,4)",
    "VEHICLE": "asset_id string, vin string, interest_rate decimal(10,8), batterykwh bigint",
    "FLEET": "fleet_id string, fleet_name string, bankruptcy_type string",
}


def build_vehicle_documents(warehouse: Warehouse, stage: Stage, calc_dt: date) -> int:
    """Overwrite a date's documents from staged files, one per asset value record joined to its vehicle and fleet.

    ``vehicle_json`` has one section per feed. The two delta feeds are carried forward across missing days.
    """
    is_needed = col("feed").isin(*DELTA_KEYS) | (col("calc_dt") == calc_dt)
    files = stage.files(last=calc_dt, feeds=_FEED_SCHEMAS).where(is_needed)
    profiles = profile_deliveries(files.lines())
    asset_values, vehicles, fleets = (
        _build_snapshot(
            feed,
            profiles,
            lambda predicate, cols: files.where(predicate).lines(cols),
            calc_dt,
        )
        for feed in _FEED_SCHEMAS
    )
    joined_df = asset_values.alias("asset_values")
    joined_df = join_aliased_table(
        joined_df,
        vehicles,
        "vehicle",
        "vehicle.asset_id = asset_values.assetid",
        "left",
    )
    documents = join_aliased_table(
        joined_df, fleets, "fleet", "fleet.fleet_id = asset_values.fleetid", "left"
    ).select(
        "asset_values.calc_dt",
        col("asset_values.assetid").alias("asset_id"),
        to_variant_object(
            build_sections_struct({feed: feed.lower() for feed in _FEED_SCHEMAS})
        ).alias("vehicle_json"),
    )
    return warehouse.replace_days(VEHICLE_DOCUMENTS_TABLE, documents, [calc_dt])


def get_current_fleets(lines: DataFrame) -> DataFrame:
    """Return the latest fleet snapshot, built from all valid FLEET deliveries in the staged ``lines``."""
    profiles = profile_deliveries(lines)
    latest_dt = max((delivery.calc_dt for delivery in profiles), default=date.today())
    return _build_snapshot(
        "FLEET",
        profiles,
        lambda predicate, cols: with_positions(lines.where(predicate), cols),
        latest_dt,
    )


def _build_snapshot(
    feed: str,
    profiles: Mapping[Delivery, DeliveryProfile],
    read_lines: Callable[[Column, Collection[str]], DataFrame],
    calc_dt: date,
) -> DataFrame:
    """Build a feed's snapshot as of ``calc_dt``, skipping deliveries with ragged records or type violations."""
    declared_types = parse_columns(_FEED_SCHEMAS[feed])
    valid_deliveries = []
    for delivery in sorted(delivery for delivery in profiles if delivery.feed == feed):
        if profiles[delivery].has_ragged_records or profiles[delivery].misfit_columns(
            declared_types
        ):
            log.warning("%s of %s is unsound and was left out.", *delivery)
        else:
            valid_deliveries.append(delivery)
    raw_types = {
        name: STRING
        for delivery in valid_deliveries
        for name in profiles[delivery].columns
        if name != "calc_dt"
    }
    is_valid = (col("feed") == feed) & col("calc_dt").isin(
        [delivery.calc_dt for delivery in valid_deliveries]
    )
    df = parse_records_by_name(
        read_lines(is_valid, raw_types | declared_types),
        raw_types | declared_types,
        keep=["calc_dt"],
    )
    return with_business_date(
        latest_rows(df, DELTA_KEYS[feed]) if feed in DELTA_KEYS else df, calc_dt
    )


def match_fleets(
    fleets: DataFrame, clients: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Fuzzy-match each fleet by name to the closest client in the first system. Unmatched fleets get nulls."""
    fleet_names = fleets.select("fleet_id", "fleet_name").distinct()
    return find_best_matches(
        fleet_names, "fleet_name", clients, "clientid", "clientname", min_typo_length
    )


def reconcile_vehicles(assets: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count the assets and vehicles for each VIN and check whether the two systems agree on a make.

    Each row is unpivoted into two facts about its VIN: the record key and the make. Facts are aggregated
    rather than joined, so a placeholder VIN shared by many rows cannot cause a join explosion.
    """

    def extract_facts(df: DataFrame, key_cols: list[str], is_asset: bool) -> DataFrame:
        facts = array(
            struct(lit(False).alias("is_make"), array(*key_cols).alias("fact")),
            struct(
                lit(True).alias("is_make"), array(normalize_code("make")).alias("fact")
            ),
        )
        return df.select(
            normalize_code("vin").alias("vin"),
            lit(is_asset).alias("is_asset"),
            inline(facts),
        )

    is_make = col("is_make")
    in_assets = col("of_asset")
    in_vehicles = col("of_vehicle")
    distinct_facts = (
        extract_facts(assets, ["clientnumber", "assetnumber"], True)
        .unionByName(extract_facts(vehicles, ["asset_id"], False))
        .where((length("vin") == VIN_LENGTH) & ~(is_make & col("fact")[0].isNull()))
        .groupBy("vin", "is_make", "fact")
        .agg(
            bool_or("is_asset").alias("of_asset"),
            bool_or(~col("is_asset")).alias("of_vehicle"),
        )
    )
    both_have_makes = bool_or(is_make & in_assets) & bool_or(is_make & in_vehicles)
    return distinct_facts.groupBy("vin").agg(
        count_if(~is_make & in_assets).alias("asset_count"),
        count_if(~is_make & in_vehicles).alias("vehicle_count"),
        when(~bool_or(in_vehicles), "ASSET_ONLY")
        .when(~bool_or(in_assets), "VEHICLE_ONLY")
        .otherwise("BOTH")
        .alias("presence"),
        when(both_have_makes, bool_or(is_make & in_assets & in_vehicles)).alias(
            "make_agrees"
        ),
    )
