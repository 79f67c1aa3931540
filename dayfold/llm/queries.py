"""Predefined corpus queries over a directory of ``documents``, ``pages``, ``benchmark`` and ``labels`` tables.

Each query applies one operator to a whole table and returns one row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from dayfold.llm.columns import text_or_empty
from dayfold.llm.decontamination import mark_contamination
from dayfold.llm.lexicon_fitting import fit_lexicon
from dayfold.llm.licenses import scan_licenses
from dayfold.llm.line_dedup import dedup_lines
from dayfold.llm.mixing import plan_mix, assign_round_robin_weights
from dayfold.llm.near_dedup import SimilarityConfig, mark_near_duplicates
from dayfold.llm.page_differencing import extract_main_text
from dayfold.llm.quality_rules import judge_quality
from dayfold.llm.sharding import assign_shards, link_exact_duplicates
from dayfold.llm.toxicity import score_toxicity
from dayfold.llm.url_filter import UrlRule, classify_urls
from dayfold.sources.extract import Extract

SHARDS = 24

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# The crawl's known advertising, adult, gambling, pharmacy and spam sites.
BLOCKED_SITES = (
    "ads-track.example.com",
    "adult-x.example.net",
    "casino-win.example.com",
    "cheap-pills.example.com",
    "free-bets.example.com",
    "spam-farm.example.com",
)


def url_verdicts(
    spark: SparkSession, data_dir: str, blocked: Sequence[str] = BLOCKED_SITES
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by the matching rule or otherwise by the blocklist."""
    blocklist = spark.tvf.explode(lit(list(blocked))).toDF("entry")
    classified = classify_urls(
        Extract(spark, data_dir).read("pages"), blocklist, URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed")


def run_toxicity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted without the labels of a 25% ``held_out`` split."""
    tables = Extract(spark, data_dir)
    docs = tables.read("documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    scored = score_toxicity(
        docs, fit_lexicon(docs, tables.read("labels").where(~is_held_out))
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        size("terms").alias("n_terms"),
    )


def run_main_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    extracted = extract_main_text(Extract(spark, data_dir).read("pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "partner_path", "n_shared_lines"
    )


def shard_plan(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating exact duplicates.

    ``law`` names the balancing metric. Changing the shard count rebalances from scratch, so ``grown_shard``
    cannot be determined in advance and is always null.
    """
    docs = Extract(spark, data_dir).read("documents")
    with_checksum = docs.withColumn("text_crc32", crc32(text_or_empty()))
    return assign_shards(with_checksum, link_exact_duplicates(docs), shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def run_license_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the IDs of the matching sentences."""
    scanned = scan_licenses(Extract(spark, data_dir).read("documents"))
    list_cols = (
        array_join(name, ",").alias(name) for name in ("licenses", "sentence_ids")
    )
    return scanned.select("doc_id", "license_category", *list_cols)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules (``kept``)."""
    evaluated = judge_quality(Extract(spark, data_dir).read("documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_signals = array_join("failed_signals", ",").alias("failed_signals")
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_signals
    )


def run_line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence of each."""
    deduplicated = dedup_lines(Extract(spark, data_dir).read("documents"))
    return deduplicated.select(
        "doc_id",
        "text",
        "n_lines",
        size("removed_lines").cast("bigint").alias("n_removed"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster's representative (``kept``)."""
    marked = mark_near_duplicates(
        Extract(spark, data_dir).read("documents"), SimilarityConfig(shingle_words)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``taken`` from each document for a mix with round-robin source weights 1, 2 and 3."""
    docs = Extract(spark, data_dir).read("documents")
    mix_plan = plan_mix(docs, assign_round_robin_weights(docs))
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and add a digest of the matching item IDs."""
    tables = Extract(spark, data_dir)
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return mark_contamination(
        tables.read("documents"), tables.read("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )
