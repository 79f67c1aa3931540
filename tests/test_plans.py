"""Test the physical plan properties that jobs need to scale to large, skewed datasets."""

import re

import pytest
from pyspark.sql.functions import col, expr, lit

from dayfold.fleet.documents import (
    DocumentInputs,
    build_document_bodies,
    build_receivable_pages,
)
from dayfold.fleet.mappings import load_bundled_mapping
from dayfold.fleet.tables import FUNDING_LOOKUP, HISTORY_TABLES
from dayfold.functions.keys import register_key_number
from dayfold.operators.dedup import latest_rows
from dayfold.operators.joins import broadcast_if_small, join_aliased_table, missing_keys
from dayfold.operators.merge import upserted
from dayfold.operators.nesting import nest_children
from dayfold.operators.ordering import select_top_n
from dayfold.operators.partitioning import cluster_by_day
from dayfold.operators.snapshots import replay_changes, get_snapshot
from dayfold.plans.mappings.rows import apply_group_by_clause, build_mapped_rows
from dayfold.plans.mappings.spec import parse_mapping
from dayfold.queries import portfolio
from dayfold.queries.sandbox import CLOSED_DATE, Sandbox
from dayfold.session import create_local_df
from dayfold.sources.extract import Extract
from tests.helpers import MON, TUE, executed_plan

# Lower the adaptive query execution (AQE) thresholds so a few thousand rows behave like a table too large to broadcast.
LARGE_DATA = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}

DATE_PUSHDOWN_PATTERN = r"PushedFilters: \[[^\]]*EqualTo\(calc_dt,2025-04-29\)"


def deduplicate_by_key(df):
    return df.where("id < 100").dropDuplicates(["key"])


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: latest_rows(df, ["key"]),
        lambda df: missing_keys(df, deduplicate_by_key(df), ["key"]),
        lambda df: replay_changes(df, ["key"], [MON]),
        lambda df: upserted(df, deduplicate_by_key(df), ["key"], ["payload"]),
        lambda df: join_aliased_table(
            df.alias("a"), deduplicate_by_key(df), "b", "a.key = b.key", "full"
        ),
        lambda df: nest_children(
            df, deduplicate_by_key(df), {"key": col("key")}, "listed"
        ),
    ],
    ids=[
        "latest_rows",
        "missing_keys",
        "replay_changes",
        "upserted",
        "full_join",
        "nest_children",
    ],
)
def test_skewed_key_is_split_across_tasks(spark, configure, operator):
    configure(LARGE_DATA)
    skewed_df = spark.range(30_000, numPartitions=8).select(
        "id",
        expr("if(id % 3 = 0, 0, id) AS key"),
        lit(MON).alias("calc_dt"),
        expr("md5(string(id)) AS payload"),
    )
    assert "skew=true" in executed_plan(operator(skewed_df))


def test_broadcast_if_small_respects_row_limit(spark, configure):
    configure(LARGE_DATA)
    plans = [
        executed_plan(
            spark.range(50).join(broadcast_if_small(spark.range(size), 10), "id")
        )
        for size in (10, 11)
    ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = executed_plan(
        select_top_n(
            spark.range(99).selectExpr("id", "id % 2 AS team"),
            ["id"],
            3,
            "rank",
            ["team"],
        )
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_snapshot_read_uses_partition_pruning(spark, warehouse):
    warehouse.replace_days(
        "history",
        create_local_df(spark, [(1, MON), (2, TUE)], "id int, calc_dt date"),
        [],
    )
    assert re.search(
        r"PartitionFilters: \[.*2025-06-03",
        executed_plan(get_snapshot(warehouse.read("history"), TUE)),
    )


def test_documents_push_down_date_filters_and_avoid_python_udfs(
    spark, data_root, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    inputs = DocumentInputs.read(Extract(spark, str(data_root / "sf0.001"))).on(
        [CLOSED_DATE]
    )
    plan = executed_plan(build_document_bodies(inputs)) + executed_plan(
        build_receivable_pages(inputs.invoices)
    )
    assert len(re.findall(DATE_PUSHDOWN_PATTERN, plan)) == 4
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_documents_shuffle_leases_and_invoices_once(spark, data_root, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "3k"})
    inputs = DocumentInputs.read(Extract(spark, str(data_root / "sf0.01"))).on(
        [CLOSED_DATE]
    )
    plans = executed_plan(build_document_bodies(inputs)), executed_plan(
        build_receivable_pages(inputs.invoices)
    )
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [6, 1]


def test_mapping_date_filter_is_pushed_down_to_all_joined_history_tables(
    spark, data_root, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    register_key_number(spark)
    sandbox = Sandbox(
        spark,
        str(data_root / "sf0.001"),
        link=[*HISTORY_TABLES.values(), FUNDING_LOOKUP],
    )
    spec = parse_mapping(
        load_bundled_mapping("flat_documents"), {"V_CALC_DT": CLOSED_DATE}
    )
    plan = executed_plan(build_mapped_rows(sandbox.warehouse, spec, {}))
    assert len(re.findall(DATE_PUSHDOWN_PATTERN, plan)) == 4
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_group_by_clause_prunes_columns_and_adds_no_join(spark, data_root):
    assets_df = Extract(spark, str(data_root / "sf0.001")).read("asset_hist").alias("a")
    plan = executed_plan(
        apply_group_by_clause(
            assets_df, ["a"], ["make", "count(a.vin)"], "ROLLUP (a.make)"
        )
    )
    assert "ReadSchema: struct<vin:string,make:string>" in plan
    assert not re.search("Join|Cartesian", plan)


def test_aging_reads_five_invoice_columns_and_shuffles_each_table_once(
    spark, data_root, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "3k",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    plan = executed_plan(portfolio.receivables_aging(spark, str(data_root / "sf0.01")))
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[([^\]]*)\].*invoice_hist", plan
    )
    assert len(scanned_columns.split(",")) == 5
    assert plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize(("days", "is_shuffled"), [(2, False), (200, True)])
def test_cluster_by_day_shuffles_only_to_avoid_small_files(spark, days, is_shuffled):
    history_df = spark.range(80_000, numPartitions=4).withColumn(
        "calc_dt", expr(f"DATE'{MON}' + int(id % {days})")
    )
    assert ("Exchange" in executed_plan(cluster_by_day(history_df))) == is_shuffled
