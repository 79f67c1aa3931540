"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same host.

Pages with adjacent paths usually share a template. Their lines are aligned by longest common subsequence (LCS),
and the matching lines are treated as boilerplate. Diffing alone fails when the neighbour uses a different
template or quotes the article, so the result is also filtered using the page's semantic markup.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    length,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from dayfold.llm.columns import (
    Lookup,
    with_derived_columns,
    bind,
    text_or_empty,
    url_host,
    url_path,
)
from dayfold.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    MAIN,
    PROSE,
    SUSPECT,
    text_lines_column,
)
from dayfold.operators.ordering import add_row_numbers
from dayfold.session import checkpoint_df, scratch_tables

DUPLICATE_PAGE_THRESHOLD = 0.95


def extract_main_text(
    pages: DataFrame, copy_share: float = DUPLICATE_PAGE_THRESHOLD
) -> DataFrame:
    """Add ``lines``, ``text``, ``partner_path`` and ``n_shared_lines`` to rows with ``url`` and ``html``.

    A page's partner is the adjacent page on its host, in path order, that shares the longer path prefix. Ties
    go to the earlier path. Lines that align with the partner's are removed and counted in ``n_shared_lines``,
    except for paragraphs and headings inside article markup. A partner that matches at least ``copy_share`` of
    the page's characters is treated as a duplicate and causes no removals. Lines that are marked as boilerplate,
    or fall outside the article or main section when there is one, are also dropped. ``text`` is the remaining
    ``lines`` joined with spaces, without truncation.

    Null or empty HTML yields empty text. A page that has no host, or is the only one on its host, has no partner
    and is filtered by markup only. Pages with the same path are never partners, so duplicate rows get the same
    result. Empty input returns no rows.
    Input columns with the same names as the outputs are overwritten.
    """
    url = text_or_empty("url")
    lines = text_lines_column(text_or_empty("html"))
    page_key = struct(url_host(url).alias("host"), url_path(url).alias("path"))
    with scratch_tables(pages.sparkSession) as store:
        hashed = pages.where(page_key["host"] != "").select(
            page_key.alias("key"), _hash_lines(lines).alias("hashes")
        )
        page_hashes, _ = store(
            hashed.groupBy("key").agg(F.max("hashes").alias("hashes"))
        )
        partners = find_nearest_paths(page_hashes.select("key.*")).join(
            page_hashes.withColumnRenamed("key", "partner"), "partner"
        )
        partners = checkpoint_df(partners.select("key", "partner.path", "hashes"))

    lookup = Lookup(pages.withColumn("lines", lines), page_key, partners)
    shared_mask = _align_lines(_hash_lines(col("lines")), lookup["hashes"])
    diff = bind(
        shared_mask, lambda mask: _remove_shared_lines(col("lines"), mask, copy_share)
    )

    def build_outputs(result: Column) -> dict[str, Column]:
        return {
            "lines": result["lines"],
            "text": array_join(result["lines"], " "),
            "n_shared_lines": result["shared"],
        }

    return with_derived_columns(
        lookup.adding(partner_path=lookup["path"], lines=diff),
        col("lines"),
        build_outputs,
    )


def find_nearest_paths(paths: DataFrame) -> DataFrame:
    """Pair each distinct ``host`` and ``path``, as a ``key``, with the nearest ``partner`` on the same host."""
    numbered = add_row_numbers(paths, ["path"], "number", within=["host"])
    exploded = numbered.withColumn("side", explode(lit([-1, 0, 1])))
    offsets = {"before": -1, "path": 0, "after": 1}
    triples = exploded.groupBy("host", col("number") - col("side")).agg(
        *(
            F.max(when(col("side") == offset, col("path"))).alias(name)
            for name, offset in offsets.items()
        )
    )

    def find_first_mismatch(other_col: str) -> Column:
        char_matches = zip_with(
            split("path", ""),
            split(other_col, ""),
            lambda left, right: left.eqNullSafe(right),
        )
        return array_position(char_matches, False)

    next_is_nearer = col("before").isNull() | (
        find_first_mismatch("after") > find_first_mismatch("before")
    )
    nearest = when(next_is_nearer, col("after")).otherwise(col("before")).alias("path")
    paired = triples.where(
        col("path").isNotNull() & coalesce("before", "after").isNotNull()
    )
    return paired.select(
        struct("host", "path").alias("key"), struct("host", nearest).alias("partner")
    )


def lcs_mask(left: Sequence[int], right: Sequence[int]) -> list[bool]:
    """Return a mask of the elements of ``left`` that belong to a longest common subsequence with ``right``.

    Uses bit-parallel LCS (Crochemore et al., 2001): each row of the dynamic programming table is one integer
    whose zero bits mark where the LCS length increases. Only every sqrt(n)-th row is stored, and the rest are
    recomputed during backtracking, so long pages fit in memory.
    """
    common = set(left) & set(right)
    positions = [pos for pos, value in enumerate(left) if value in common]
    columns = np.array([value for value in right if value in common], np.int64)
    all_ones = (1 << len(columns)) - 1
    stride = math.isqrt(len(positions)) + 1

    def compute_next_row(row: int, pos: int) -> int:
        matches = row & int.from_bytes(
            np.packbits(columns == left[pos], bitorder="little").tobytes(), "little"
        )
        return ((row + matches) | (row - matches)) & all_ones

    checkpoint_rows = [
        row
        for i, row in enumerate(
            accumulate(positions, compute_next_row, initial=all_ones)
        )
        if i % stride == 0
    ]
    mask, width = [False] * len(left), len(columns)
    for block in reversed(range(len(checkpoint_rows))):
        block_positions = positions[block * stride : (block + 1) * stride]
        rows = list(
            accumulate(
                block_positions, compute_next_row, initial=checkpoint_rows[block]
            )
        )
        for pos, prev_row, row in reversed(list(zip(block_positions, rows, rows[1:]))):
            increments = ~row & ((1 << width) - 1)
            prev_increments = ~prev_row & ((1 << width) - 1)
            if increments.bit_count() > prev_increments.bit_count():
                mask[pos], width = True, increments.bit_length() - 1
    return mask


def _hash_lines(lines: Column) -> Column:
    return transform(lines, lambda line: xxhash64(line["text"]))


def _align_lines(hashes: Column, partner_hashes: Column) -> Column:
    @arrow_udf("array<boolean>")
    def align(page_batch: pa.Array, partner_batch: pa.Array) -> pa.Array:
        masks = [
            lcs_mask(page.as_py(), partner.as_py() or [])
            for page, partner in zip(page_batch, partner_batch)
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    return align(hashes, partner_hashes)


def _remove_shared_lines(
    lines: Column, shared_mask: Column, copy_share: float
) -> Column:
    """Return a struct of the page's remaining ``lines`` and the number of ``shared`` lines removed."""

    def has_flag(line: Column, flags: int) -> Column:
        return line["marks"].bitwiseAND(flags) != 0

    def count_chars(line_array: Column) -> Column:
        return length(array_join(line_array["text"], ""))

    def filter_by_markup(candidates: Column) -> Column:
        def is_content(line: Column) -> Column:
            return ~has_flag(line, FURNITURE | SUSPECT)

        def select_section(flag: int) -> Column:
            has_section = exists(
                lines, lambda line: has_flag(line, flag) & is_content(line)
            )
            return when(
                has_section, F.filter(candidates, lambda line: has_flag(line, flag))
            )

        remaining = F.filter(
            coalesce(select_section(ARTICLE), select_section(MAIN), candidates),
            is_content,
        )
        return struct(
            remaining["text"].alias("lines"),
            (size(lines) - size(candidates)).alias("shared"),
        )

    is_duplicate = count_chars(
        F.filter(lines, lambda _, pos: shared_mask[pos])
    ) >= copy_share * count_chars(lines)
    non_template_lines = F.filter(
        lines,
        lambda line, pos: ~shared_mask[pos]
        | has_flag(line, ARTICLE) & has_flag(line, PROSE),
    )
    return bind(
        when(is_duplicate, lines).otherwise(non_template_lines), filter_by_markup
    )
