"""Detect and remove benchmark contamination in training documents.

The hashes of all benchmark n-grams are broadcast as a set. One scan hashes every document n-gram and keeps
those in the set; a join on the n-gram text then verifies these few candidates and identifies the benchmark items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so matching ignores
ASCII case, punctuation and spacing. An n-gram is ``window_words`` consecutive words of an item; a shorter
item forms a single n-gram.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    flatten,
    inline,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
    zip_with,
)

from dayfold.llm.columns import Lookup, fingerprint, text_or_empty
from dayfold.llm.hashing import window_hashes, hash_words
from dayfold.operators.joins import broadcast_if_small
from dayfold.session import Store, checkpoint_df, scratch_tables

WINDOW_WORDS = 10

# Maximum number of hashes per broadcast, at eight bytes each. Larger benchmarks require multiple scans.
MAX_HASHES = 16_000_000

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SPELLING = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SUSPECT = pa.struct(
    [
        ("words", pa.binary()),
        *((name, pa.int32()) for name in ("first", "width", "start", "end")),
    ]
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_hashes: int = MAX_HASHES,
) -> DataFrame:
    """Annotate each ``text`` with its overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Adds ``n_words``; ``n_hit``, the number of words covered by a matching n-gram; ``item_ids``, the sorted
    distinct ids of the matched items; ``spans``, the ``start`` and ``end`` of each run of matched words, as
    zero-based, end-exclusive character offsets; and ``contaminated``. Texts are never truncated.

    Null or wordless documents have no hits, and such items have no n-grams. An item with a null id still
    matches but is omitted from ``item_ids``. Duplicate documents get the same result and duplicate items count
    once. With an empty benchmark every document is clean, and empty input returns no rows.
    Input columns with the same names as the output columns are overwritten.
    """
    with scratch_tables(docs.sparkSession) as store:
        scanned, hits = _find_benchmark_hits(
            docs, benchmark, window_words, max_hashes, store
        )
        summary = checkpoint_df(
            scanned.select("key", "n_words")
            .distinct()
            .join(_summarize_hits(hits), "key", "left")
        )
    lookup = Lookup(docs, fingerprint(text_or_empty()), summary)
    return lookup.adding(
        n_words=lookup["n_words"],
        n_hit=zeroifnull(lookup["n_hit"]),
        item_ids=coalesce(lookup["item_ids"], array()),
        spans=coalesce(lookup["spans"], array()),
        contaminated=lookup["n_hit"].isNotNull(),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_hashes: int = MAX_HASHES,
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` would flag and return the rest unchanged."""
    with scratch_tables(docs.sparkSession) as store:
        _, hits = _find_benchmark_hits(docs, benchmark, window_words, max_hashes, store)
        contaminated = broadcast_if_small(hits.select("key").distinct())
    return docs.join(
        contaminated, fingerprint(text_or_empty()) == contaminated["key"], "left_anti"
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the ``spans`` found by :func:`mark_contamination` from ``text``. Null text stays null."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(text)))
    fragments = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return when(size(spans) > 0, array_join(fragments, "")).otherwise(text)


def _find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    max_hashes: int,
    store: Store,
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned texts (with ``key`` and ``n_words``) and their verified hits (with ``item_id``)."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    content = text_or_empty().cast("binary")
    item_ngrams = benchmark.select(
        "item_id", inline(_benchmark_ngrams(content, window_words))
    )
    ngrams, metrics = store(item_ngrams.distinct(), widths=collect_set("width"))
    num_scans = max(1, math.ceil(metrics["rows"] / max_hashes))
    scan_results = []
    for scan_index in range(num_scans):
        hashes = (
            ngrams.where(pmod("hash", lit(num_scans)) == scan_index)
            .select("hash")
            .toArrow()["hash"]
        )
        hashes_bc = docs.sparkSession.sparkContext.broadcast(
            np.unique(hashes.to_numpy())
        )
        candidates = docs.select(
            fingerprint(content),
            _find_candidate_ngrams(content, hashes_bc, metrics["widths"]),
        ).toDF("key", "found")
        scan_results.append(store(candidates.select("key", "found.*").distinct())[0])
        hashes_bc.unpersist()
    scanned = reduce(DataFrame.union, scan_results)
    return scanned, scanned.select("key", inline("suspects")).join(
        ngrams.select("words", "item_id"), "words"
    )


def _summarize_hits(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits and aggregate ``n_hit``, ``item_ids`` and ``spans`` per text."""
    window_spec = Window.partitionBy("key").orderBy("first")
    hit_end = col("first") + col("width")
    prev_max_end = F.max(hit_end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_hits = hits.withColumn("opens", col("first") > prev_max_end)
    runs = (
        flagged_hits.withColumn("run", count_if("opens").over(window_spec))
        .groupBy("key", "run")
        .agg(
            (F.max(hit_end) - F.min("first")).alias("n_hit"),
            collect_set("item_id").alias("item_ids"),
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            ),
        )
    )
    return runs.groupBy("key").agg(
        F.sum("n_hit").alias("n_hit"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
        sort_array(collect_list("span")).alias("spans"),
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_SPELLING).split()


def _benchmark_ngrams(content: Column, window_words: int) -> Column:
    def extract_ngrams(text: pa.Scalar) -> list[tuple]:
        words = _tokenize(text.as_py())
        width = min(window_words, len(words))
        hashes = window_hashes(hash_words(words), width).view(np.int64).tolist()
        return [
            (b" ".join(words[start : start + width]), width, value)
            for start, value in enumerate(hashes)
        ]

    @arrow_udf("array<struct<words binary, width int, hash bigint>>")
    def extract_ngrams_udf(texts: pa.Array) -> pa.Array:
        ngram_type = pa.struct(
            [("words", pa.binary()), ("width", pa.int32()), ("hash", pa.int64())]
        )
        return pa.array(map(extract_ngrams, texts), pa.list_(ngram_type))

    return extract_ngrams_udf(content)


def _find_candidate_ngrams(
    content: Column, hashes_bc: Broadcast, widths: Sequence[int]
) -> Column:
    """Return ``n_words`` and ``suspects``, the n-grams whose hash is in ``hashes_bc``, which must be sorted."""

    def iter_hash_matches(words: list[bytes]) -> Iterator[tuple[int, int]]:
        word_hashes = hash_words(words)
        for width in widths if len(hashes_bc.value) else ():
            ngram_hashes = window_hashes(word_hashes, width).view(np.int64)
            nearest = hashes_bc.value.take(
                hashes_bc.value.searchsorted(ngram_hashes), mode="clip"
            )
            yield from (
                (start, width)
                for start in np.flatnonzero(nearest == ngram_hashes).tolist()
            )

    def find_candidates(text: bytes) -> tuple[int, list[tuple]]:
        words = _tokenize(text)
        matches = list(iter_hash_matches(words))
        offsets = (
            [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
            if matches
            else []
        )
        return len(words), [
            (
                b" ".join(words[start : start + width]),
                start,
                width,
                offsets[start][0],
                offsets[start + width - 1][1],
            )
            for start, width in matches
        ]

    @arrow_udf(
        "n_words bigint, suspects array<struct<words binary, first int, width int, start int, end int>>"
    )
    def find_candidates_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            [("n_words", pa.int64()), ("suspects", pa.list_(_SUSPECT))]
        )
        return pa.array([find_candidates(text.as_py()) for text in texts], result_type)

    return find_candidates_udf(content)
