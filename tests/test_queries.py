"""Check each built-in query's schema, and compare its rows with DuckDB where reference SQL exists."""

from concurrent.futures import ThreadPoolExecutor
from configparser import ConfigParser
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest

from dayfold.queries.catalog import discover_queries
from tests.helpers import row_multiset, dtypes, connect_duckdb

# These queries have no exact expected result. Their own test modules check error bounds or holdout accuracy.
APPROXIMATE_QUERIES = {
    "approx_amount_quantiles",
    "approx_column_cardinality",
    "approx_heavy_clients",
    "balance_anomaly_scores",
    "charge_off_risk_model",
    "client_name_matching",
    "resale_value_model",
    "snapshot_anomaly_scores",
}


def get_reference_sql(name: str) -> str | None:
    module_name = f"{discover_queries()[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently because a single one leaves most cores idle."""

    def run_query(name: str):
        result_df = discover_queries()[name](spark, str(data_dir))
        return result_df.dtypes, row_multiset(result_df)

    test_items = (
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in sorted({item.callspec.id for item in test_items}, reverse=True)
    }
    pool.shutdown(cancel_futures=True)


def test_only_approximate_queries_lack_reference_sql():
    assert {
        name for name in discover_queries() if get_reference_sql(name) is None
    } == APPROXIMATE_QUERIES


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name not in APPROXIMATE_QUERIES]
)
def test_query_matches_reference_sql(name, results, duck):
    expected = duck.sql(get_reference_sql(name))
    column_types, rows = results[name].result()
    assert [column for column, _ in column_types] == list(expected.columns)
    assert rows
    assert rows == row_multiset(expected.fetchall())


@pytest.mark.parametrize("name", discover_queries())
def test_query_matches_expected_schema(name, results):
    expected_schemas = ConfigParser(delimiters="=")
    expected_schemas.read(Path(__file__).with_name("result_columns.ini"))
    assert results[name].result()[0] == dtypes(expected_schemas["columns"][name])
