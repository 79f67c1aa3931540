"""End-to-end tests of the built-in corpus queries on full tables."""

import pytest
from dayfold.llm import queries, queries_sql
from dayfold.sources.extract import Extract
from tests.helpers import row_multiset, connect_duckdb
from tests.test_recovery import losing_executors


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.mark.parametrize(
    "name", ["url_verdicts", "quality_verdicts", "near_duplicates", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = connect_duckdb(data_dir).sql(getattr(queries_sql, name.upper()))
    assert row_multiset(
        getattr(queries, name)(spark, str(data_dir)), *expected.columns
    ) == row_multiset(expected.fetchall())


def test_quality_verdicts_match_labels(spark, data_dir):
    labeled_df = queries.quality_verdicts(spark, str(data_dir)).join(
        Extract(spark, str(data_dir)).read("labels"), "doc_id"
    )
    assert set(
        row_multiset(labeled_df.where("NOT base_failed"), "quality", "kept")
    ) == {(0, False), (1, True)}


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.shard_plan, queries.source_mix]
)
def test_results_are_unchanged_after_executor_loss(spark, data_dir, query):
    with losing_executors(spark, times=10, every_seconds=0.5):
        recovered_rows = row_multiset(query(spark, str(data_dir)))
    assert recovered_rows == row_multiset(query(spark, str(data_dir)))
