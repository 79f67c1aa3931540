"""Corpus-wide deduplication of exact and near-duplicate lines.

Each normalised line gets a 128-bit SimHash (Charikar, 2002) of its word bigrams, split into blocks. By the
pigeonhole principle, two fingerprints whose Hamming distance is less than the number of blocks share a block.
Lines that share a block are linked if their edit similarity meets the threshold, which cheaply clusters large sets
of close duplicates. More distant duplicates are first compared with their cluster centre, found through their leading
and trailing phrases. Many similar lines share neither a block nor a phrase, so a lossless search then finds all
remaining links between groups. Only the first occurrence in each connected component is kept.
"""

from __future__ import annotations

import string
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    reverse,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from dayfold.llm.columns import Lookup, bind, text_or_empty
from dayfold.llm.edit_candidates import edit_candidates
from dayfold.llm.linking import (
    PairMatcher,
    find_center_pairs,
    merge_groups,
    cluster_nodes,
)
from dayfold.llm.simhash import HASH_HALVES, compute_simhashes
from dayfold.operators.joins import broadcast_by_row_count, join_null_safe
from dayfold.session import checkpoint_df, scratch_tables, session_settings

MIN_SIMILARITY = 0.9
BLOCKS = 4

# Matches from the first non-space separator between two words up to the next word. The leading character class
# rejects most characters with a single table lookup, before any Unicode class is evaluated.
_PUNCTUATION = r"[[^ {0}]&&[^{1}]][^{1}]*".format(
    string.ascii_lowercase, r"\p{L}\p{M}\p{N}"
)

# Unrelated lines differ in 64 +/- 6 of the 128 bits. Beyond this limit, a shared block is a chance collision.
MAX_DIFFERING_BITS = 40

# A common substring of this length marks a likely alignment point between two lines. Affects performance only.
_ANCHOR_CHARACTERS = 12

# Words per phrase. Two phrases from each end of a line are used to guess its cluster. Affects performance only.
_PHRASE_WORDS = 4

_COMPACT_TEXT = {"spark.sql.parquet.compression.codec": "zstd"}


def dedup_lines(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY, blocks: int = BLOCKS
) -> DataFrame:
    """Remove duplicate lines from rows of ``doc_id`` and ``text``, and add ``n_lines`` and ``removed_lines``.

    Text is split on line feeds, and lines are compared in lower case, without punctuation or extra spaces.
    Similarity is ``1 - edit_distance / max_length``. The occurrence kept is the earliest one in the document
    with the lowest ``doc_id``. ``removed_lines`` holds the zero-based positions of the removed lines, and
    ``n_lines`` is the original line count.

    The groups match those of an all-pairs comparison, regardless of where the edits occur. ``blocks`` only
    controls which links are found early; values above 4 suit only corpora in the millions. Part of the search is
    quadratic in the number of distinct lines; see :mod:`.edit_candidates`.

    Lines without a letter or digit are always kept, so empty and null texts are unchanged. Long lines are not
    truncated. Null ids sort last, and texts with the same id are ordered by hash. Rows with the same id and
    text are treated as one document and get the same result. Empty input returns no rows.
    Existing columns with the same names as the output columns are overwritten.
    """
    if blocks not in (2, 4, 8, 16) or not 0 < min_similarity <= 1:
        raise ValueError(
            "Use 2, 4, 8 or 16 blocks, and a similarity above 0 and at most 1."
        )
    doc_key = struct(
        isnull("doc_id").alias("no_id"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text"),
    )
    lines = split(text_or_empty(), "\n")
    keyed_docs = docs.select(doc_key.alias("key"), "text")
    doc_lines = keyed_docs.select("key", posexplode(lines).alias("position", "line"))
    lookup = Lookup(
        docs, doc_key, _find_duplicate_positions(doc_lines, min_similarity, blocks)
    )
    removed_positions = coalesce(lookup["positions"], array())

    def rebuild_text(all_lines: Column) -> Column:
        positions = array_except(
            sequence(lit(0), size(all_lines) - 1), removed_positions
        )
        return array_join(
            transform(positions, lambda position: all_lines[position]), "\n"
        )

    return lookup.adding(
        text=when(size(removed_positions) > 0, bind(lines, rebuild_text)).otherwise(
            col("text")
        ),
        n_lines=when(text_or_empty() == "", 0).otherwise(size(lines)).cast("bigint"),
        removed_lines=removed_positions,
    )


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Normalise each ``line`` to lowercase alphanumeric tokens separated by single spaces."""
    line = col("line")
    cleaned = lines.withColumn(
        "line", trim(regexp_replace(lower(line), _PUNCTUATION, " "))
    )
    return cleaned.withColumn(
        "line",
        when(line.contains("  "), regexp_replace(line, "  +", " ")).otherwise(line),
    )


def _find_duplicate_positions(
    doc_lines: DataFrame, min_similarity: float, blocks: int
) -> DataFrame:
    """Return, per document ``key``, the ``positions`` of lines that are not the first occurrence in their group."""
    with scratch_tables(doc_lines.sparkSession) as store:
        line_cols = {
            "node": monotonically_increasing_id(),
            "exact": xxhash64("line"),
            "length": length("line"),
        }
        cleaned = normalize_lines(
            doc_lines.select("key.*", "position", "line")
        ).withColumns(line_cols)
        with session_settings(doc_lines.sparkSession, _COMPACT_TEXT):
            lines, _ = store(
                cleaned.withColumn(
                    "phrases", _phrase_keys(col("line"))
                ).sortWithinPartitions("length")
            )
        phrase_members = lines.where("length > 0").select(
            "node", explode("phrases").alias("bucket")
        )
        lines = lines.drop("phrases")
        location = struct(
            struct(*doc_lines.select("key.*").columns).alias("key"), "position"
        ).alias("place")
        summary = struct("exact", "length", *HASH_HALVES).alias("summary")
        occurrences, _ = store(
            compute_simhashes(lines.where("length > 0")).select(
                "node", location, summary
            )
        )
        line_counts = occurrences.groupBy("summary").agg(
            F.min("node").alias("node"), F.count("*").alias("count")
        )
        distinct_lines, _ = store(line_counts)

        def fetch_node_data(nodes: DataFrame, count: int) -> DataFrame:
            requested = broadcast_by_row_count(
                distinct_lines.join(broadcast_by_row_count(nodes, count), "node"), count
            )
            return lines.join(requested, "node").select(
                "node", "summary", col("line").alias("content")
            )

        def suggest_pairs(block_members: DataFrame) -> DataFrame:
            return find_center_pairs(
                block_members.unionByName(phrase_members),
                distinct_lines,
                matcher.screen,
                store,
            )

        members = distinct_lines.select(
            "node", explode(_block_keys(col("summary"), blocks)).alias("bucket")
        )
        matcher = PairMatcher(
            partial(_may_be_similar, min_similarity),
            partial(_is_similar, min_similarity),
            suggest=suggest_pairs,
        )
        clustered = distinct_lines.join(
            cluster_nodes(members, fetch_node_data, matcher, store), "node", "left"
        )
        clustered, _ = store(clustered.withColumn("group", coalesce("group", "node")))
        groups = clustered.select("node", "group", "summary.length")
        pairs = edit_candidates(
            lines, groups, partial(_allowed_edits, min_similarity), store
        )
        contents = lines.select("node", col("line").alias("content"))
        components, _ = store(
            merge_groups(clustered.drop("node"), pairs, contents, matcher, store)
        )
        dup_groups = (
            components.groupBy("group")
            .agg(F.sum("count").alias("count"))
            .where("count > 1")
            .select("group")
        )
        dup_groups, stats = store(
            join_null_safe(components.drop("count"), dup_groups, ["group"])
        )
        dup_lines, _ = store(
            occurrences.join(
                broadcast_by_row_count(dup_groups, stats["rows"]), "summary"
            ).drop("summary")
        )
        first_lines = broadcast_by_row_count(
            dup_lines.groupBy("group").agg(F.min("place").alias("first")), stats["rows"]
        )
        to_remove = (
            join_null_safe(dup_lines, first_lines, ["group"])
            .where("place != first")
            .select("place.*")
        )
        return checkpoint_df(
            to_remove.groupBy("key").agg(
                sort_array(collect_set("position")).alias("positions")
            )
        )


def _block_keys(summary: Column, blocks: int) -> Column:
    width = 128 // blocks
    offsets = [(half, offset) for half in HASH_HALVES for offset in range(0, 64, width)]
    values = (
        shiftrightunsigned(shiftleft(summary[half], offset), 64 - width)
        for half, offset in offsets
    )
    return array(*(xxhash64(lit(index), value) for index, value in enumerate(values)))


def _phrase_keys(line: Column) -> Column:
    spans = [
        (depth * words, -words)
        for words in (_PHRASE_WORDS, -_PHRASE_WORDS)
        for depth in (1, 2)
    ]
    phrases = (
        substring_index(substring_index(line, " ", outer), " ", inner)
        for outer, inner in spans
    )
    return array(*(F.hash(lit(index), phrase) for index, phrase in enumerate(phrases)))


def _allowed_edits(min_similarity: float, longer: Column) -> Column:
    return floor(longer * lit(1 - min_similarity).cast("decimal(7,6)")).cast("int")


def _may_be_similar(min_similarity: float, one: Column, other: Column) -> Column:
    hamming_distance = sum(
        bit_count(one[half].bitwiseXOR(other[half])) for half in HASH_HALVES
    )
    max_edits = _allowed_edits(min_similarity, greatest(one["length"], other["length"]))
    return (hamming_distance <= MAX_DIFFERING_BITS) & (
        F.abs(one["length"] - other["length"]) <= max_edits
    )


def _is_similar(min_similarity: float, one: Column, other: Column) -> Column:
    """Check whether two lines meet ``min_similarity``.

    Edit distance is quadratic in line length, so common leading and trailing words are stripped, which preserves
    the distance. Cheaper per-word and per-section upper bounds are tried before the full computation.
    """
    max_edits = _allowed_edits(min_similarity, greatest(length(one), length(other)))

    def strip_prefix_and_reverse(pair: Column) -> Column:
        matches = zip_with(pair[0], pair[1], lambda left, right: left.eqNullSafe(right))
        start = array_position(array_append(matches, False), False).cast("int")
        return bind(
            start,
            lambda pos: transform(
                pair, lambda words: reverse(F.slice(words, pos, size(words)))
            ),
        )

    def texts_match(texts: Column) -> Column:
        step = ceil(_ANCHOR_CHARACTERS + 2 * sqrt(length(texts[0]))).cast("int")
        section_bound = bind(
            array(step, max_edits),
            lambda args: _sectioned_edit_distance(texts, args[0], args[1]),
        )
        return (section_bound <= max_edits).eqNullSafe(True) | _bounded_edit_distance(
            texts[0], texts[1], max_edits
        ).isNotNull()

    def words_match(pair: Column) -> Column:
        edits = zip_with(pair[0], pair[1], lambda left, right: levenshtein(left, right))
        word_bound = when(size(pair[0]) == size(pair[1]), _array_sum(edits))
        texts = transform(pair, lambda words: array_join(array_append(words, ""), " "))
        return (word_bound <= max_edits).eqNullSafe(True) | bind(texts, texts_match)

    return reduce(
        bind,
        [strip_prefix_and_reverse] * 2 + [words_match],
        array(split(one, " "), split(other, " ")),
    )


def _sectioned_edit_distance(texts: Column, step: Column, max_edits: Column) -> Column:
    """Return an upper bound on the edit distance, or null, by summing over sections split at common anchors."""
    one, other = texts[0], texts[1]

    def find_split_point(offset: Column) -> Column:
        anchor = substring(one, offset, _ANCHOR_CHARACTERS)
        forward_pos, fallback_pos = (
            F.position(anchor, other, start)
            for start in (offset, greatest(offset - max_edits, lit(1)))
        )
        match_pos = bind(
            forward_pos, lambda pos: when(pos > 0, pos).otherwise(fallback_pos)
        )
        return struct(
            offset.alias("own"),
            when(offset == 1, offset).otherwise(match_pos).alias("others"),
        )

    def split_text(text: Column, starts: Column) -> Column:
        ends = array_append(F.slice(starts, 2, size(starts)), length(text) + 1)
        return zip_with(
            starts, ends, lambda start, end: substring(text, start, end - start)
        )

    def sum_section_distances(split_points: Column) -> Column:
        sections = split_text(one, split_points["own"]), split_text(
            other, sort_array(split_points["others"])
        )
        edits = zip_with(
            *sections,
            lambda left, right: _bounded_edit_distance(
                left, right, least(max_edits, step)
            ),
        )
        return when(size(split_points) > 1, _array_sum(edits))

    candidates = transform(
        sequence(lit(1), greatest(length(one) - _ANCHOR_CHARACTERS, lit(1)), step),
        find_split_point,
    )
    return bind(
        F.filter(candidates, lambda point: point["others"] > 0), sum_section_distances
    )


def _bounded_edit_distance(one: Column, other: Column, max_edits: Column) -> Column:
    """Return the edit distance, or null if it exceeds ``max_edits``."""
    distance = when(one == other, 0).otherwise(
        call_function("levenshtein", one, other, max_edits)
    )
    return bind(distance, lambda edits: when(edits >= 0, edits))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)
