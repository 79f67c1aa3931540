"""Test every operator on nulls, empty and long texts, duplicates, column name collisions and empty input."""

import re

import pytest
from pyspark.sql.functions import concat, create_map, lit
from dayfold.functions.sql_text import column
from dayfold.llm.decontamination import mark_contamination
from dayfold.llm.licenses import scan_licenses
from dayfold.llm.line_dedup import dedup_lines
from dayfold.llm.mixing import plan_mix, assign_round_robin_weights
from dayfold.llm.near_dedup import mark_near_duplicates
from dayfold.llm.page_differencing import extract_main_text
from dayfold.llm.quality_rules import judge_quality
from dayfold.llm.sharding import assign_shards, link_exact_duplicates
from dayfold.llm.toxicity import score_toxicity
from dayfold.llm.url_filter import classify_urls
from dayfold.session import create_local_df
from tests.helpers import row_multiset, executed_plan
from tests.llm.helpers import DOCUMENT_COLUMNS, random_words

OPERATORS = {
    "urls": lambda df: classify_urls(
        df, df.sparkSession.sql("SELECT 'web.test' AS entry")
    ),
    "toxicity": score_toxicity,
    "main_text": extract_main_text,
    "shards": lambda df: assign_shards(df, link_exact_duplicates(df), 3),
    "licenses": scan_licenses,
    "quality": judge_quality,
    "lines": dedup_lines,
    "near_duplicates": mark_near_duplicates,
    "mix": lambda df: plan_mix(df, assign_round_robin_weights(df)),
    "contamination": lambda df: mark_contamination(
        df, df.selectExpr("1 AS item_id", "left(text, 99) AS text")
    ),
}
JVM_ONLY_OPERATORS = {"urls", "shards", "licenses", "quality", "lines", "mix"}

# Column names the operators use internally, plus one that needs quoting.
PASSTHROUGH_COLUMNS = "key _key __key _found _value _table_key node group row original before count line odd.`name".split()


@pytest.fixture(scope="module")
def odd(spark):
    text = " ".join(random_words(0, 80))
    long_text = " ".join(random_words(1, 30_000))
    rows = [(1, text, "en", "web")] * 2 + [
        (2, text, None, None),
        (None, text, "en", "web"),
        (3, long_text, "en", "books"),
    ]
    rows += [
        (4, "", "en", "web"),
        (5, " \n", "en", "web"),
        (6, None, "en", "web"),
        (None, None, None, None),
    ]
    url = concat(lit("http://"), "source", lit(".test/"), "doc_id")
    page_columns = {"url": url, "html": concat(lit("<p>"), "text")}
    return (
        create_local_df(spark, rows, DOCUMENT_COLUMNS)
        .coalesce(2)
        .withColumns(page_columns)
    )


def with_extra_columns(df, names):
    return df.select(
        "*", *(create_map(lit(name), lit(1)).alias(name) for name in names)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(odd, name):
    baseline_df = OPERATORS[name](odd)
    added_columns = [
        col_name for col_name in baseline_df.columns if col_name not in odd.columns
    ]
    wide_df = OPERATORS[name](
        with_extra_columns(odd, [*PASSTHROUGH_COLUMNS, *map(str.upper, added_columns)])
    )
    assert row_multiset(baseline_df, "doc_id", "url") == row_multiset(
        odd, "doc_id", "url"
    )
    assert sorted(wide_df.columns) == sorted(baseline_df.columns + PASSTHROUGH_COLUMNS)
    assert row_multiset(
        wide_df.select(*baseline_df.columns, *map(column, PASSTHROUGH_COLUMNS))
    ) == row_multiset(with_extra_columns(baseline_df, PASSTHROUGH_COLUMNS))
    python_node_pattern = "Python" if name in JVM_ONLY_OPERATORS else "BatchEvalPython"
    assert not re.search(
        f"Cartesian|NestedLoop|{python_node_pattern}", executed_plan(baseline_df)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(odd, name):
    assert OPERATORS[name](odd.limit(0)).collect() == []
