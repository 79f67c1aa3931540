"""Test that sketch estimates stay within their documented error bounds."""

import pytest

from dayfold.operators.sketches import estimate_column_cardinality, find_heavy_hitters
from dayfold.queries import quality
from dayfold.session import create_local_df
from tests.helpers import row_multiset, connect_duckdb


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def duck(data_dir):
    return connect_duckdb(data_dir)


def test_cardinality_estimates_are_within_five_percent(spark, data_dir, duck):
    estimates = quality.approx_column_cardinality(spark, str(data_dir)).collect()
    assert len({row.table_name for row in estimates}) == 4
    for table, column, non_null_count, estimate in estimates:
        ((exact_non_null, exact_distinct),) = duck.sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        ).fetchall()
        assert non_null_count == exact_non_null
        assert abs(estimate - exact_distinct) <= max(2, 0.05 * exact_distinct)


def test_cardinality_counts_empty_strings_and_ignores_nulls(spark):
    df = create_local_df(
        spark,
        [(text, None) for text in ("", " ", "a", "A", "a", None)],
        "Text string, nothing date",
    )
    assert row_multiset(estimate_column_cardinality(df)) == row_multiset(
        [("text", 5, 4), ("nothing", 0, 0)]
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir, duck):
    quantiles = quality.approx_amount_quantiles(spark, str(data_dir)).collect()
    assert len(quantiles) == 6 * len(
        duck.sql("SELECT DISTINCT calc_dt FROM invoice_hist").fetchall()
    )
    for day, percentile, value_count, amount in quantiles:
        ((count, count_below, count_at_or_below),) = duck.sql(
            f"SELECT count(x), count(*) FILTER (x < {amount}), count(*) FILTER (x <= {amount}) "
            f"FROM (SELECT assetinvoiceopenar AS x FROM invoice_hist WHERE calc_dt = '{day}')"
        ).fetchall()
        tolerance = count / 1000 + 1
        assert value_count == count and count_below < count_at_or_below
        assert (
            count_below + 1 - tolerance
            <= count * percentile / 100
            <= count_at_or_below + tolerance
        )


def test_heavy_hitters_include_all_frequent_clients_and_exclude_infrequent_ones(
    spark, data_dir, duck
):
    heavy_hitters = quality.approx_heavy_clients(spark, str(data_dir)).collect()
    for table in ("asset_hist", "lease_hist", "invoice_hist"):
        count_sql = f"SELECT clientnumber::VARCHAR, count(*) FROM {table} WHERE clientnumber IS NOT NULL GROUP BY ALL"
        exact_counts = dict(duck.sql(count_sql).fetchall())
        total, estimates = sum(exact_counts.values()), {
            row.clientnumber: row for row in heavy_hitters if row.table_name == table
        }
        assert {
            client for client, count in exact_counts.items() if count >= total / 100
        } <= estimates.keys()
        for client, row in estimates.items():
            assert row.total_rows == total and exact_counts[client] >= total / 200
            assert abs(row.row_estimate - exact_counts[client]) <= total / 200


def test_finds_heavy_hitter_at_threshold_when_keys_far_outnumber_counters(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 100 = 0, -1, if(id % 250 = 1, -2, id)) AS key"
    )
    assert row_multiset(find_heavy_hitters(df, "key", 0.01), "key") == row_multiset(
        [("-1",)]
    )
