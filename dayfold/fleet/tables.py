"""Table names, keys and join helpers for the fleet-leasing feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from dayfold.functions.keys import key_number
from dayfold.operators.joins import join_effective_dated

ASSETS = "asset_hist"
CLIENTS = "client_hist"
LEASES = "lease_hist"
INVOICES = "invoice_hist"
FUNDING_LOOKUP = "fleetco_lookup"

# The first source system's feeds and their history tables.
HISTORY_TABLES = {
    "ASSET": ASSETS,
    "CLIENT": CLIENTS,
    "INVOICE": INVOICES,
    "LEASE": LEASES,
}

# An asset number is unique only within a client.
ASSET_KEY = ("clientnumber", "assetnumber")

FEED_KEYS = {
    "ASSET": ASSET_KEY,
    "CLIENT": ("clientid",),
    "INVOICE": (*ASSET_KEY, "invoicenumber"),
    "LEASE": ASSET_KEY,
}

# The second source system's delta feeds and their keys.
DELTA_KEYS = {"VEHICLE": ("asset_id",), "FLEET": ("fleet_id",)}

# The date column set by the source system. It changes daily and is sometimes stale.
SOURCE_DATE = "calcdate"

VIN_LENGTH = 17


def asset_invoice_join_keys(invoices: DataFrame) -> dict[str, Column]:
    """Return expressions that cast an asset's string join keys to the numeric types used in ``invoices``."""
    invoice_types = dict(invoices.dtypes)
    return {name: key_number(col(name), invoice_types[name]) for name in ASSET_KEY}


def with_funding(assets: DataFrame, lookup: DataFrame, value_col: str) -> DataFrame:
    """Add ``value_col`` from each funding company in effect for an asset's lender, dropping unmatched assets."""
    return join_effective_dated(
        assets, lookup, "lendercode", "fleetco_id_input", [value_col]
    )
