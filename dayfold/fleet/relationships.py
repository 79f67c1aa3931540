"""Client ownership hierarchies and asset lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    when,
    zeroifnull,
)

from dayfold.fleet.tables import ASSET_KEY, VIN_LENGTH
from dayfold.functions.amounts import MONEY_TYPE, total
from dayfold.functions.keys import normalize_code, key_number
from dayfold.operators.graphs import (
    connected_components,
    resolve_roots,
    compute_subtree_totals,
)
from dayfold.operators.joins import has_complete_key, join_null_safe


def resolve_client_parents(clients: DataFrame) -> DataFrame:
    """Map each client (``node``) in a snapshot to its lowest ``parent`` ID, ignoring unknown IDs and self-references."""
    edges = (
        clients.select("clientid", "parentclientid")
        .toDF("node", "parent")
        .dropna(subset=["node"])
    )
    known_clients = edges.select(
        col("node").alias("parent"), lit(True).alias("is_known")
    ).distinct()
    is_valid_parent = col("is_known") & (col("parent") != col("node"))
    return (
        join_null_safe(edges, known_clients, ["parent"], "left")
        .groupBy("node")
        .agg(F.min(when(is_valid_parent, col("parent"))).alias("parent"))
    )


def build_client_hierarchy(clients: DataFrame) -> DataFrame:
    """Return each client's parent, root and depth. Clients that never reach a root are flagged ``cyclic``."""
    hierarchy = resolve_roots(resolve_client_parents(clients)).toDF(
        "clientid", "parent_id", "root_id", "depth"
    )
    return hierarchy.withColumn("cyclic", col("root_id").isNull())


def compute_group_exposure(clients: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute each client's own open receivables and the group total for the client and all its descendants."""
    balances = invoices.groupBy("clientnumber").agg(
        total("assetinvoiceopenar").alias("value")
    )
    join_key = key_number(col("node"), dict(invoices.dtypes)["clientnumber"])
    keyed_clients = resolve_client_parents(clients).withColumn("clientnumber", join_key)
    joined_df = join_null_safe(
        keyed_clients,
        balances.dropna(subset=["clientnumber"]),
        ["clientnumber"],
        "left",
    )
    group_totals = compute_subtree_totals(
        joined_df.select("node", "parent", zeroifnull(col("value")).alias("value"))
    )
    exposure = group_totals.toDF("clientid", "own_open", "member_count", "group_open")
    return exposure.withColumn("group_open", col("group_open").cast(MONEY_TYPE))


def asset_lineage(leases: DataFrame) -> DataFrame:
    """Assign each asset to a lineage, identified by the lineage's first asset.

    A transfer keeps the VIN and a replacement keeps the contract number, so a lineage is a
    connected component of assets linked by either.
    """
    vin = normalize_code("vin")
    contract_number = normalize_code("contractnumber")
    link_keys = array(
        when(length(vin) == VIN_LENGTH, concat(lit("V"), vin)),
        when(contract_number != "", concat(lit("C"), contract_number)),
    )
    edges = leases.where(has_complete_key(ASSET_KEY)).select(
        *ASSET_KEY, explode(link_keys).alias("token")
    )
    return connected_components(edges, ASSET_KEY, "token").select(
        *ASSET_KEY,
        col("first.clientnumber").alias("lineage_client"),
        col("first.assetnumber").alias("lineage_asset"),
        col("size").alias("lineage_size"),
    )
