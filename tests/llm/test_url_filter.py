import re

import pytest
from pyspark.sql.functions import col

from dayfold.llm.bloom_cascade import BloomCascade
from dayfold.llm.url_filter import UrlRule, classify_urls
from dayfold.session import create_local_df
from tests.helpers import row_multiset, executed_plan
from tests.llm.helpers import collect_sorted

ENTRIES = ["Bets.test", "bets.test", "https://shop.test/pills/", " ", None]
RULES = [
    UrlRule("block", "test", "/de/"),
    UrlRule("allow", "bets.test", "/de/help"),
    UrlRule("allow", "news.test"),
]

# URL -> (host, path, listed, rule, verdict)
EXPECTED_VERDICTS = {
    "http://BETS.test": ("bets.test", "", True, None, "block"),
    "http://me@a.b.bets.test.:80/x?y=/z": (
        "me@a.b.bets.test.:80",
        "/x",
        True,
        None,
        "block",
    ),
    "http://nobets.test/#/de/": ("nobets.test", "/", False, None, "allow"),
    "http://bets.test.other/": ("bets.test.other", "/", False, None, "allow"),
    "http://bets.test/de/helpdesk": (
        "bets.test",
        "/de/helpdesk",
        True,
        "bets.test/de/help",
        "allow",
    ),
    "http://É.test/de/x": ("É.test", "/de/x", False, "test/de/", "block"),
    "http://news.test/de/x": ("news.test", "/de/x", False, "news.test/", "allow"),
    "http://shop.test/pills": ("shop.test", "/pills", True, None, "block"),
    "http://m.shop.test/pills/1/2": ("m.shop.test", "/pills/1/2", True, None, "block"),
    "http://shop.test/pillsbury": ("shop.test", "/pillsbury", False, None, "allow"),
    "http://ok.test?to=http://bets.test/": ("ok.test", "", False, None, "allow"),
    "bets.test/": ("", "", False, None, "allow"),
    None: ("", "", False, None, "allow"),
}


@pytest.mark.parametrize("max_entries", [100, 1], ids=["cascade", "joined"])
def test_longest_matching_rule_overrides_blocklist(spark, max_entries):
    pages_df = create_local_df(
        spark, enumerate(EXPECTED_VERDICTS), "page_id int, url string"
    )
    classified_df = classify_urls(
        pages_df,
        create_local_df(spark, zip(ENTRIES), "entry string"),
        RULES,
        max_entries,
    )
    assert collect_sorted(
        classified_df, "host", "path", "listed", "rule", "verdict"
    ) == list(EXPECTED_VERDICTS.values())


def test_empty_blocklist_allows_all_urls(spark):
    pages_df = create_local_df(spark, zip(EXPECTED_VERDICTS), "url string")
    assert set(
        row_multiset(
            classify_urls(pages_df, create_local_df(spark, [], "entry string")),
            "verdict",
        )
    ) == {("allow",)}


def test_classification_plan_has_no_joins_shuffles_or_python_udfs(spark):
    pages_df = spark.range(50).selectExpr("concat('http://site', id, '.test/') AS url")
    plan = executed_plan(
        classify_urls(
            pages_df, create_local_df(spark, zip(ENTRIES), "entry string"), RULES
        )
    )
    assert not re.search("Join|Exchange|Python|Arrow", plan)


def test_bloom_cascade_is_exact_over_universe_with_few_bits_per_key(spark):
    universe_df = spark.range(200_000).selectExpr("id", "string(id) AS key")
    cascade = BloomCascade.build(
        spark.range(0, 250_000, 50).selectExpr("string(id) AS key"), universe_df
    )
    assert universe_df.where(
        cascade.contains(col("key")) != (col("id") % 50 == 0)
    ).isEmpty()
    assert len(cascade.levels) > 2
    assert sum(64 * len(level.words) for level in cascade.levels) < 16 * 5000
