"""Near-duplicate document detection with fast similarity sketches, LSH banding and exact Jaccard similarity.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). As with MinHash, two
sketches match in a coordinate with probability equal to the sets' Jaccard similarity, and the fraction of matching
coordinates obeys Chernoff bounds. However, t coordinates over n shingles cost O(n + t log t) hashes instead of n * t.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from dayfold.llm.columns import WORD_PATTERN, Lookup, fingerprint, text_or_empty
from dayfold.llm.hashing import odd_constants, splitmix64, window_hashes, hash_words
from dayfold.llm.linking import PairMatcher, cluster_nodes
from dayfold.operators.joins import broadcast_by_row_count, join_null_safe
from dayfold.session import Store, checkpoint_df, scratch_tables

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 16
_BITMAP_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings for near-duplicate detection.

    A text's shingles are its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased; a shorter
    text is a single shingle. Sets with Jaccard similarity s share no band with a probability of about
    ``(1 - s ** band_rows) ** bands``: by default 8 in a million at 0.8, and 1 in a billion at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 64
    band_rows: int = 8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
            )
        if not 0 < 2 * self.bands * self.band_rows < 2**_ROUND_BITS:
            raise ValueError(
                f"A sketch has from 1 to {2 ** (_ROUND_BITS - 1) - 1} coordinates."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def is_reached(self, intersection_size, union_size):
        """Check whether ``intersection_size / union_size`` meets the threshold. Accepts integers or integer columns."""
        return (
            intersection_size * self.ratio.denominator
            >= union_size * self.ratio.numerator
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        word_hashes = hash_words(text.lower().split())
        hashes = np.sort(
            window_hashes(word_hashes, min(self.shingle_words, len(word_hashes)))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to rows of ``doc_id`` and ``text``.

    ``component_id`` is the minimum id in a document's connected component of near duplicates, and ``kept`` is
    true if that is the document's own id. Every link is verified on the full shingle sets. Identical texts are
    deduplicated before the search, so extra copies add no search cost. Long texts are not truncated.

    Null texts and texts without words have no shingles or links. Null ids sort last. Duplicate rows all
    get the same result, and empty input returns no rows.
    Existing columns with the same names as the output columns are overwritten.
    """
    lookup = Lookup(
        docs, fingerprint(text_or_empty()), _find_components(docs, similarity)
    )
    component_id = when(lookup["n_shingles"] > 0, lookup["component_id"]).otherwise(
        col("doc_id")
    )
    return lookup.adding(
        n_shingles=lookup["n_shingles"],
        component_id=component_id,
        kept=component_id.eqNullSafe(col("doc_id")),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component of :func:`mark_near_duplicates`, even with duplicate ids or rows.

    Documents without words are kept, deduplicated by id and text.
    """
    components = _find_components(docs, similarity)
    representatives = components.where("leads").selectExpr(
        "struct(key, component_id AS doc_id) AS identity", "leads"
    )
    join_key = struct(fingerprint(text_or_empty()).alias("key"), "doc_id")
    keyed_docs = docs.select(
        join_key, ~text_or_empty().rlike(WORD_PATTERN), struct("*")
    ).toDF("identity", "wordless", "row")
    retained_docs = keyed_docs.join(representatives, "identity", "left").where(
        "leads OR wordless"
    )
    return retained_docs.dropDuplicates(["identity"]).select("row.*")


def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and the representative flag ``leads`` per distinct text."""
    keyed_docs = docs.select(
        fingerprint(text_or_empty()).alias("key"),
        "doc_id",
        text_or_empty().cast("binary").alias("content"),
    )
    with scratch_tables(docs.sparkSession) as store:
        sketches = keyed_docs.select(
            "key",
            "doc_id",
            _compute_lsh_bands(col("content"), similarity).alias("sketch"),
        )
        deduped = sketches.groupBy("key", "sketch.n_shingles", "sketch.bands").agg(
            F.min("doc_id").alias("doc_id")
        )
        texts, _ = store(deduped.withColumn("node", monotonically_increasing_id()))

        def fetch_node_data(nodes: DataFrame, count: int) -> DataFrame:
            requested = texts.join(broadcast_by_row_count(nodes, count), "node").select(
                "key", "doc_id", "node", "n_shingles"
            )
            node_docs = join_null_safe(
                keyed_docs, broadcast_by_row_count(requested, count), ["key", "doc_id"]
            ).dropDuplicates(["node"])
            summary = struct(
                "n_shingles", _parity_bitmap(col("content"), similarity).alias("bitmap")
            )
            return node_docs.select("node", summary.alias("summary"), "content")

        members = texts.select("node", explode("bands").alias("bucket"))
        groups = cluster_nodes(
            members, fetch_node_data, _build_pair_matcher(similarity), store
        )
        clustered = texts.join(groups, "node", "left").withColumn(
            "group", coalesce("group", "node")
        )
        representatives = clustered.groupBy("group").agg(
            F.min(struct(isnull("doc_id"), "doc_id", "key")).alias("first")
        )
        return checkpoint_df(
            join_null_safe(clustered, representatives, ["group"]).select(
                "key",
                "n_shingles",
                col("first.doc_id").alias("component_id"),
                expr("first.key = key AS leads"),
            )
        )


def fast_sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """Compute a sketch with ``size`` coordinates from a non-empty set of shingle hashes.

    Each round hashes every shingle into one bin, and a bin keeps the minimum hash from the first round that
    hit it. The first ``size`` rounds choose bins at random; each later round targets one fixed bin, so every bin
    is filled. Rounds are processed in batches, and the first batch is almost always enough.
    """
    sketch = np.full(size, _EMPTY_BIN, np.uint64)
    batch_size = math.ceil(size * (math.log(size) + 2) / len(shingles))
    for start in range(0, 2 * size, batch_size):
        rounds = np.arange(start, min(start + batch_size, 2 * size), dtype=np.uint64)[
            :, None
        ]
        hashes = splitmix64(shingles ^ splitmix64(rounds))
        bins = np.where(
            rounds < size, ((hashes & 0xFFFFFFFF) * size) >> 32, rounds - size
        )
        values = (rounds << (64 - _ROUND_BITS)) | (hashes >> _ROUND_BITS)
        np.minimum.at(sketch, bins.ravel().view(np.int64), values.ravel())
        if sketch.max() < _EMPTY_BIN:
            break
    return sketch


def _compute_lsh_bands(content: Column, similarity: SimilarityConfig) -> Column:
    """Return a struct of the text's ``n_shingles`` and ``bands``, which holds one hash per band of its sketch."""
    size = similarity.bands * similarity.band_rows
    multipliers = odd_constants(size)

    def hash_bands(shingles: np.ndarray) -> np.ndarray:
        return (
            (fast_sketch(shingles, size) * multipliers)
            .reshape(similarity.bands, -1)
            .sum(axis=1)
        )

    @arrow_udf("n_shingles bigint, bands array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        counts, bands = [], []
        for text in texts:
            shingles = similarity.shingle_hashes(text.as_py())
            counts.append(len(shingles))
            bands.append(hash_bands(shingles).view(np.int64) if len(shingles) else [])
        columns = [pa.array(counts, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "bands"])

    return sketch(content)


def _parity_bitmap(content: Column, similarity: SimilarityConfig) -> Column:
    """Build a bitmap of power-of-two length in which each shingle toggles one bit.

    Shared shingles cancel out under XOR, so the Hamming distance between two bitmaps is a lower bound on the size
    of the sets' symmetric difference. It is tight enough to prune almost all non-matching pairs before the exact check.
    """

    def build_bitmap(shingles: np.ndarray) -> np.ndarray:
        n_words = 1 << (len(shingles) * _BITMAP_BITS_PER_SHINGLE // 64).bit_length()
        bitmap = np.zeros(n_words, np.uint64)
        hashes = splitmix64(shingles)
        np.bitwise_xor.at(
            bitmap,
            ((hashes >> 6) % n_words).view(np.int64),
            np.uint64(1) << (hashes & 63),
        )
        return bitmap.view(np.int64)

    @arrow_udf("array<bigint>")
    def parity_bitmap(texts: pa.Array) -> pa.Array:
        return pa.array(
            [build_bitmap(similarity.shingle_hashes(text.as_py())) for text in texts],
            pa.list_(pa.int64()),
        )

    return parity_bitmap(content)


def _fold_bitmap(bitmap: Column, n_words: Column) -> Column:
    """XOR-fold ``bitmap`` to ``n_words`` 64-bit words, equivalent to building it at that size."""

    def fold_word(start: Column) -> Column:
        indices = sequence(start, F.size(bitmap) - 1, n_words)
        return aggregate(
            indices,
            lit(0).cast("bigint"),
            lambda acc, index: acc.bitwiseXOR(bitmap[index]),
        )

    return when(F.size(bitmap) == n_words, bitmap).otherwise(
        transform(sequence(lit(0), n_words - 1), fold_word)
    )


def _bucket_by_rarest_shingles(
    similarity: SimilarityConfig, nodes: DataFrame, store: Store
) -> DataFrame:
    """Bucket texts by their rarest shingles, using the prefix and positional filters of Xiao et al., "PPJoin" (2008).

    A heavily edited copy shares bands with a whole cluster without matching any of its members. With each set
    sorted by ascending shingle frequency, two sets can overlap only from their first common shingle onwards.
    This immediately prunes texts with too many unique shingles, with no false negatives.
    """

    @arrow_udf("array<bigint>")
    def shingle_hashes(texts: pa.Array) -> pa.Array:
        hashes = [
            similarity.shingle_hashes(text.as_py()).view(np.int64) for text in texts
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    size = col("summary.n_shingles").alias("size")
    shingles, _ = store(
        nodes.select(
            "node", "group", size, explode(shingle_hashes("content")).alias("bucket")
        )
    )
    counts = shingles.groupBy("bucket").agg(
        F.count("*").alias("count"), expr("min(group) < max(group) AS mixed")
    )
    shared_shingles = join_null_safe(shingles, counts.where("mixed"), ["bucket"])
    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "bucket")
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    max_combined_size = floor(
        suffix_length.cast("bigint") * (numerator + denominator) / numerator
    )
    size_bounds = shared_shingles.withColumn(
        "max_size", max_combined_size - col("size")
    )
    prefixes, _ = store(
        size_bounds.where(similarity.is_reached(col("max_size"), col("size")))
    )
    min_sizes = prefixes.groupBy("bucket").agg(F.min("size").alias("smallest"))
    candidates = join_null_safe(prefixes, min_sizes, ["bucket"]).where(
        "max_size >= smallest"
    )
    return candidates.select("bucket", "node", "group", "size", "max_size")


def _build_pair_matcher(similarity: SimilarityConfig) -> PairMatcher:
    def may_be_similar(left: Column, right: Column) -> Column:
        sizes = left["n_shingles"], right["n_shingles"]
        n_words = least(F.size(left["bitmap"]), F.size(right["bitmap"]))
        bitmaps = _fold_bitmap(left["bitmap"], n_words), _fold_bitmap(
            right["bitmap"], n_words
        )
        xor_bit_counts = zip_with(*bitmaps, lambda x, y: bit_count(x.bitwiseXOR(y)))
        passes_bitmap_filter = aggregate(
            xor_bit_counts,
            lit(0),
            lambda acc, x: acc + x,
            lambda distance: similarity.is_reached(
                sum(sizes) - distance, sum(sizes) + distance
            ),
        )
        return (
            similarity.is_reached(least(*sizes), greatest(*sizes))
            & passes_bitmap_filter
        )

    def meets_jaccard_threshold(left_text: pa.Scalar, right_text: pa.Scalar) -> bool:
        left = similarity.shingles(left_text.as_py())
        right = similarity.shingles(right_text.as_py())
        intersection_size = len(left & right)
        return similarity.is_reached(
            intersection_size, len(left) + len(right) - intersection_size
        )

    @arrow_udf("boolean")
    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(meets_jaccard_threshold, left_texts, right_texts), pa.bool_()
        )

    return PairMatcher(
        may_be_similar, is_similar, partial(_bucket_by_rarest_shingles, similarity)
    )
