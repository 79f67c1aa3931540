"""Generate candidate line pairs for an edit distance similarity join, with no false negatives.

A line that allows k edits is split into k + 1 segments, indexed from 0. If a line of equal or shorter length is within
k edits, then some segment i occurs in it unchanged, with i edits before it, at most k - i after it, and at most j in
the next j segments. (Take the last i that has at least i edits before it.) These are the filters of Li et al.,
"Pass-Join" (2011), and of Kärkkäinen and Na, "Faster Filters for Approximate String Matching" (2007).

Lines are partitioned into cells by length band and position zone. Only text spans (``stretches``) are shuffled; they
are exploded into segments and probe positions inside the join tasks. Larger bands get more zones to keep their cells
small. Unrelated lines share segments by chance, so part of the cost is quadratic in the number of lines.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    decode,
    encode,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    substring,
    try_divide,
    when,
)

from dayfold.operators.joins import broadcast_by_row_count
from dayfold.session import Store, create_local_df, session_settings

# Tuning constants. They affect only performance, never correctness.
_MOST_ZONES = 32
_FOLLOWING_PIECES = 3
_LONG_LINE = 1000
_POSITIONS_PER_STRETCH = 96
_CHARACTERS_PER_CELL = 3_000_000
_CHARACTERS_PER_TASK = 2_000_000
_LEAST_CHARACTERS_PER_PASS = 50_000_000
_PASSES = 16

_PAIR = "node bigint, group bigint, other bigint, other_group bigint, evidence bigint"
_LAYOUT = "length int, cell int, width int, span int, zones int, slices int, shortest int, longest int"

_JOIN_WITHIN_CELLS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class _LengthBand(NamedTuple):
    """A band of similar line lengths, with its join partners' lengths, their segment ``width`` and the cell layout.

    A line's positions are probed in only one band. Its segments, which are far fewer, are replicated to every band
    in which it is a partner (usually two), and it counts towards ``characters`` in each of them.
    """

    lengths: list[int]
    partner_lengths: list[int]
    characters: int
    width: int
    span: int
    zones: int
    slices: int


def edit_candidates(
    lines: DataFrame,
    groups: DataFrame,
    allowed_edits: Callable[[Column], Column],
    store: Store,
) -> DataFrame:
    """Return ``node, group, other, other_group`` candidates covering all cross-group pairs within the edit distance.

    ``lines`` has ``node``, ``line`` and ``length``; ``groups`` has the ``node``, ``group`` and ``length`` of the lines
    to search. They are joined in batches, so the text is neither materialised again nor shuffled all at once.
    If the files of ``lines`` are sorted by length, each batch reads only its own text. ``allowed_edits`` receives the
    longer line's length. ``evidence`` is the number of segment matches supporting a pair.
    """
    groups = groups.withColumn("edits", allowed_edits(col("length")))
    length_counts = sorted(groups.groupBy("length", "edits").count().collect())

    def process_batch(bands: list[_LengthBand]) -> DataFrame:
        min_length = bands[0].lengths[0]
        max_length = bands[-1].partner_lengths[-1]
        in_range = col("length").between(min_length, max_length)
        row_count = sum(
            row["count"]
            for row in length_counts
            if min_length <= row.length <= max_length
        )
        texts = lines.where(in_range).select("node", "line")
        return store(
            _find_band_pairs(
                texts.join(
                    broadcast_by_row_count(groups.where(in_range), row_count), "node"
                ),
                bands,
            )
        )[0]

    with session_settings(lines.sparkSession, _JOIN_WITHIN_CELLS):
        empty_df = create_local_df(lines.sparkSession, [], _PAIR)
        return reduce(
            DataFrame.union,
            map(process_batch, _batch_bands(list(_build_length_bands(length_counts)))),
            empty_df,
        )


def _build_length_bands(length_counts: list[Row]) -> Iterator[_LengthBand]:
    lengths = [row.length for row in length_counts]
    start = 0
    while start < len(length_counts):
        min_length, edits, _ = length_counts[start]
        end = bisect_right(lengths, min_length + edits)
        partners = length_counts[
            start : bisect_right(
                length_counts, lengths[end - 1], key=lambda row: row.length - row.edits
            )
        ]
        num_chars = sum(row.length * row["count"] for row in partners)
        width = min(row.length // (row.edits + 1) for row in partners)
        slices = math.ceil(num_chars / _CHARACTERS_PER_CELL / _MOST_ZONES)
        zones = math.ceil(num_chars / _CHARACTERS_PER_CELL / slices)
        zone_size = partners[-1].edits * width // zones + 1
        yield _LengthBand(
            lengths[start:end],
            [row.length for row in partners],
            num_chars,
            width,
            zone_size,
            zones,
            slices,
        )
        start = end


def _batch_bands(bands: list[_LengthBand]) -> list[list[_LengthBand]]:
    """Group bands into batches so that only one batch's shuffle data is on disk at a time."""
    max_batch_chars = max(
        _LEAST_CHARACTERS_PER_PASS, sum(band.characters for band in bands) / _PASSES
    )
    batches = []
    for band in bands:
        if (
            not batches
            or band.characters + sum(previous.characters for previous in batches[-1])
            > max_batch_chars
        ):
            batches.append([])
        batches[-1].append(band)
    return batches


def _find_band_pairs(lines: DataFrame, bands: list[_LengthBand]) -> DataFrame:
    spark = lines.sparkSession
    num_chars = sum(band.characters for band in bands)
    *cell_offsets, num_cells = accumulate(
        (band.zones * band.slices for band in bands), initial=0
    )
    num_partitions = min(
        num_cells,
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_chars / _CHARACTERS_PER_TASK),
        ),
    )
    build_layouts, probe_layouts = [], []
    for band, cell_offset in zip(bands, cell_offsets):
        layout = (
            cell_offset,
            band.width,
            band.span,
            band.zones,
            band.slices,
            band.lengths[0],
            band.lengths[-1],
        )
        build_layouts += [(length, *layout) for length in band.partner_lengths]
        probe_layouts += [(length, *layout) for length in band.lengths]
    build_df = _partition_and_encode(
        _segment_spans(lines, build_layouts), num_partitions
    )
    probe_df = _partition_and_encode(
        _probe_spans(lines.drop("edits"), probe_layouts), num_partitions
    )
    if bands[-1].partner_lengths[-1] > _LONG_LINE:
        segments = _deduplicate_segments(_explode_segments(_split_spans(build_df)))
        probes = _places(_split_spans(probe_df))
    else:
        segments = _explode_segments(build_df)
        probes = _places(probe_df)
    matches = probes.join(segments.hint("shuffle_hash"), ["cell", "hash"]).where(
        _passes_candidate_filters()
    )
    # As a filter, this rarely evaluated check would enlarge the generated probe loop, which must stay compilable.
    match_count = count(when(_following_segments_match(), 1)).alias("evidence")
    return (
        matches.groupBy("node", "group", "other", "other_group")
        .agg(match_count)
        .where("evidence > 0")
    )


def _passes_candidate_filters() -> Column:
    """Build the filter for a segment match at a probe position, with the cheapest checks first."""
    position = col("place")
    width = col("width")
    length_diff = col("other_length") - col("length")
    first, last, edits = map(col, ("first_piece", "last_piece", "edits"))
    # Break ties by group, or lines of equal length would match in both directions.
    is_valid_pair = expr(
        "if(length = other_length, group < other_group, length < other_length AND group != other_group)"
    )
    fits_start = position.between(first * (width - 1), last * (width + 1))
    fits_end = (position + length_diff).between(
        first * (width + 1) - edits, last * (width - 1) + edits
    )
    # Pigeonhole filter: split the following segments into more parts than allowed edits, so one part is unchanged.
    part_size = expr(f"int({_FOLLOWING_PIECES} * width div {_FOLLOWING_PIECES + 1})")
    starts = (
        _FOLLOWING_PIECES * width - (i + 1) * part_size
        for i in range(_FOLLOWING_PIECES + 1)
    )
    contains_part = reduce(
        or_,
        (
            col("text").contains(substring("following", start + 1, part_size))
            for start in starts
        ),
    )
    # Both texts are truncated to the same length, which can make each edit count twice.
    following_may_match = _is_within_edit_distance(
        col("following"), _text_after_segment(position), 2 * _following_edit_budget()
    )
    return when(
        fits_start & is_valid_pair & fits_end & contains_part, following_may_match
    )


def _following_segments_match() -> Column:
    """Check whether the following segments are within their edit budget of any prefix of the text after the match."""
    following = col("following")
    shifts = sorted(range(-_FOLLOWING_PIECES, _FOLLOWING_PIECES + 1), key=abs)
    prefixes = (
        _text_after_segment(col("place"), F.length(following) + shift)
        for shift in shifts
    )
    return reduce(
        or_,
        (
            _is_within_edit_distance(following, prefix, _following_edit_budget())
            for prefix in prefixes
        ),
    )


def _following_edit_budget() -> Column:
    return least(col("edits") - col("first_piece"), lit(_FOLLOWING_PIECES))


def _is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    return (left == right) | (call_function("levenshtein", left, right, max_edits) >= 0)


def _segment_spans(lines: DataFrame, layouts: list[tuple]) -> DataFrame:
    """For each zone, extract the span of segments that edits could shift into it, and hash it to one slice."""
    width, edits = col("width"), col("edits")
    start = col("zone_start")
    end = col("zone_end")
    min_length_diff = expr("greatest(length - longest, 0)")
    max_length_diff = expr("length - shortest")
    # Segment i shifts by at most i positions relative to the line's start, and at most k - i relative to its end.
    min_index = greatest(
        start / (width + 1), try_divide(start + min_length_diff - edits, width - 1)
    )
    max_index = least(
        try_divide(end, width - 1), (end + max_length_diff + edits) / (width + 1), edits
    )
    spans = _extract_spans(
        lines,
        layouts,
        ceil(min_index).cast("int") * width,
        floor(max_index).cast("int") * width,
    )
    return spans.withColumn("cell", col("cell") + pmod(F.hash("node"), col("slices")))


def _probe_spans(lines: DataFrame, layouts: list[tuple]) -> DataFrame:
    """For each zone, extract the span covering its probe positions, and replicate it to every slice."""
    spans = _extract_spans(
        lines,
        layouts,
        col("zone_start"),
        least("zone_end", col("length") - col("width")),
    )
    return spans.withColumn(
        "cell", explode(sequence("cell", col("cell") + col("slices") - 1))
    )


def _extract_spans(
    lines: DataFrame, layouts: list[tuple], first: Column, last: Column
) -> DataFrame:
    """For each zone of a line, extract the ``text`` needed to check segments starting from ``first`` to ``last``.

    Both bounds may reference ``zone_start`` and ``zone_end``. ``cell`` is the id of the zone's first slice.
    """
    bands = create_local_df(lines.sparkSession, layouts, _LAYOUT)
    zone, zone_size = col("zone"), col("span")
    return (
        lines.join(broadcast(bands), "length")
        .withColumn("zone", explode(sequence(lit(0), col("zones") - 1)))
        .withColumns(
            {"zone_start": zone * zone_size, "zone_end": (zone + 1) * zone_size - 1}
        )
        .withColumns({"first": first, "last": last})
        .where("first <= last")
        .withColumn("cell", col("cell") + zone * col("slices"))
        .withColumn(
            "text", substring("line", col("first") + 1, _span_length_from(col("first")))
        )
        .drop("line")
    )


def _split_spans(stretches: DataFrame) -> DataFrame:
    """Split spans into short chunks. Checking a segment scans its span, so spans must not grow with line length."""
    start = col("start")
    return (
        stretches.withColumn(
            "start", explode(sequence("first", "last", lit(_POSITIONS_PER_STRETCH)))
        )
        .withColumn("last", least("last", start + _POSITIONS_PER_STRETCH - 1))
        .withColumn(
            "encoded",
            explode(array(_encoded_substring(start, _span_length_from(start)))),
        )
        .withColumn("text", explode(array(decode("encoded", "UTF-32"))))
        .withColumn("first", start)
        .drop("start")
    )


def _span_length_from(first: Column) -> Column:
    """Return the length from ``first`` through the segments following the ``last`` one, allowing for insertions."""
    width = col("width")
    return col("last") - first + width + _FOLLOWING_PIECES * (width + 1)


def _explode_segments(stretches: DataFrame) -> DataFrame:
    """Explode spans into one row per segment and zone that edits could shift it into."""
    segment_index = col("piece")
    start = col("start")
    segment_indices = sequence(
        expr("int(first div width)"), expr("int(last div width)")
    )
    return (
        stretches.withColumn("piece", explode(segment_indices))
        .withColumn("start", segment_index * col("width"))
        .where("start >= first")
        .withColumns(
            {
                "first_piece": segment_index,
                "last_piece": segment_index,
                "hash": _hash_at(start),
                "following": _text_after_segment(start),
            }
        )
        .select(
            "first_piece",
            "last_piece",
            "group",
            "length",
            "edits",
            "cell",
            "hash",
            "node",
            "following",
        )
        .withColumnsRenamed(
            {"node": "other", "group": "other_group", "length": "other_length"}
        )
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate a line's identical segments to avoid quadratic join fan-out when it repeats a phrase."""
    grouped = segments.groupBy(segments.drop("first_piece", "last_piece").columns)
    return grouped.agg(
        F.min("first_piece").alias("first_piece"),
        F.max("last_piece").alias("last_piece"),
    )


def _places(stretches: DataFrame) -> DataFrame:
    """Explode spans into one row per probe position (``place``) where another line's segment could start."""
    probes = stretches.withColumn("place", explode(sequence("first", "last")))
    return probes.withColumn("hash", _hash_at(col("place"))).drop("encoded")


def _partition_and_encode(stretches: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by cell and encode as UTF-32 for constant-time indexing. The explode avoids re-encoding a text."""
    partitioned = stretches.repartitionById(num_partitions, "cell")
    return partitioned.withColumn("encoded", explode(array(encode("text", "UTF-32"))))


def _hash_at(position: Column) -> Column:
    """Hash the segment at ``position`` to 32 bits, which pack with the cell id into a single 64-bit join key."""
    return F.hash(_encoded_substring(position, col("width")))


def _encoded_substring(position: Column, num_chars: Column) -> Column:
    return substring("encoded", 4 * (position - col("first")) + 1, 4 * num_chars)


def _text_after_segment(position: Column, num_chars: Column | None = None) -> Column:
    """Return the text after the segment at ``position``. ``num_chars`` defaults to the following segments' length."""
    num_chars = _FOLLOWING_PIECES * col("width") if num_chars is None else num_chars
    return substring("text", position - col("first") + col("width") + 1, num_chars)
