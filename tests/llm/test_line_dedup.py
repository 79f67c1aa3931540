import random
import unicodedata
from functools import cache
from itertools import zip_longest

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import floor, lit, xxhash64

from dayfold.llm import edit_candidates, line_dedup
from dayfold.llm.line_dedup import dedup_lines, normalize_lines
from dayfold.llm.simhash import MIN_WORDS_FOR_MASKING, compute_simhashes
from dayfold.session import create_local_df, scratch_tables
from tests.llm.helpers import (
    documents,
    replace_words,
    collect_sorted,
    brute_force_components,
    random_words,
)


def expected_simhashes(spark, lines: list[str]) -> list[int]:
    """Compute reference SimHashes in Python, using Spark only to hash the word bigrams."""
    bigrams_by_line = {
        line: list(zip_longest(line.split(), line.split()[1:])) for line in lines
    }
    bigrams_df = create_local_df(
        spark, set().union(*bigrams_by_line.values()), "word string, next string"
    )
    hash_rows = bigrams_df.select(
        "*", *(xxhash64(xxhash64("word", "next"), lit(half)) for half in (0, 1))
    ).collect()
    hashes = {row[:2]: to_uint128(*row[2:]) for row in hash_rows}

    def majority_vote(bigrams: list[tuple], bit: int) -> bool:
        head, tail = (
            len(bigrams) // 4 * quarters for quarters in (bit // 32, 3 - bit // 32)
        )
        unmasked = (
            bigrams
            if len(bigrams) < MIN_WORDS_FOR_MASKING
            else bigrams[:head][:-1] + bigrams[len(bigrams) - tail :]
        )
        return 2 * sum(hashes[bigram] >> bit & 1 for bigram in unmasked) > len(unmasked)

    return [
        sum(majority_vote(bigrams_by_line[line], bit) << bit for bit in range(128))
        for line in lines
    ]


def to_uint128(upper: int, lower: int) -> int:
    return upper % 2**64 | lower % 2**64 << 64


@cache
def edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, char in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    prev_row[j] + (char != other_char), prev_row[j + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]


def test_packed_simhash_matches_bitwise_reference(spark):
    lines = [
        " ".join(random_words(count, count))
        for count in (1, 2, 7, 8, 10, 126, 127, 128, 3000, 32_767, 32_768)
    ]
    lines += [" ".join("a" * count) for count in (6, 7, 14, 15, 127, 16_383, 16_384)]
    rows = [(i, line, len(line)) for i, line in enumerate(lines)]
    simhashes_df = compute_simhashes(
        create_local_df(spark, rows, "number int, line string, length int")
    )
    actual = [
        to_uint128(*halves) for halves in collect_sorted(simhashes_df, "upper", "lower")
    ]
    assert actual == expected_simhashes(spark, lines)


def test_normalization_keeps_only_letters_marks_and_digits(spark):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices("aZé7٣中𝐀\u0301    \t\r\u00a0.,-…😀", k=length % 20))
        for length in range(600)
    ]
    cleaned_lines = (
        "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in line.lower())
        for line in lines
    )
    normalized_df = normalize_lines(
        create_local_df(spark, enumerate(lines), "number int, line string")
    )
    assert collect_sorted(normalized_df, "line") == [
        " ".join(line.split()) for line in cleaned_lines
    ]


def test_keeps_first_occurrence_ignoring_case_and_punctuation(spark):
    texts = [
        "Read more!\n\nOwn line.\nread  MORE\n---",
        "---\nRead, more…\r\nmore read\n",
        "OWN LINE",
        "",
        None,
    ]
    assert collect_sorted(
        dedup_lines(documents(spark, texts)), "text", "n_lines", "removed_lines"
    ) == [
        ("Read more!\n\nOwn line.\n---", 5, [3]),
        ("---\nmore read\n", 4, [1]),
        ("", 1, [0]),
        ("", 0, []),
        (None, 0, []),
    ]


def test_duplicate_groups_match_brute_force(spark):
    lines = [replace_words(random_words(i % 3, 24), i % 4, i) for i in range(60)]
    lines += [
        " ".join(random_words(0, 24)[:gap] + random_words(0, 24)[gap + 1 + gap % 3 :])
        for gap in range(0, 24, 2)
    ]
    lines += [" ".join(random_words(1, 24)[::-1]), " ".join(random_words(1, 25)[1:])]

    def is_near_duplicate(one: int, other: int) -> bool:
        max_length = max(len(lines[one]), len(lines[other]))
        return 10 * edit_distance(lines[one], lines[other]) <= max_length

    representatives = set(brute_force_components(len(lines), is_near_duplicate))
    expected = [line if i in representatives else "" for i, line in enumerate(lines)]
    assert (
        collect_sorted(dedup_lines(documents(spark, lines), blocks=8), "text")
        == expected
    )
    assert 4 < len(set(expected)) < len(set(lines)) - 10


def apply_random_edits(line: str, num_edits: int, rng: random.Random) -> str:
    """Return ``line`` with synthetic character insertions, substitutions and deletions at random positions."""
    for _ in range(num_edits):
        pos, (inserted, num_deleted) = rng.randrange(len(line)), rng.choice(
            [("é", 0), ("𠀀", 1), ("", 1)]
        )
        line = line[:pos] + inserted + line[pos + num_deleted :]
    return " ".join(line.split())


@pytest.mark.parametrize("in_small_portions", [False, True])
def test_randomly_edited_lines_are_matched_by_edit_distance_only(
    spark, monkeypatch, in_small_portions
):
    if in_small_portions:
        monkeypatch.setattr(edit_candidates, "_CHARACTERS_PER_CELL", 200)
        monkeypatch.setattr(edit_candidates, "_LEAST_CHARACTERS_PER_PASS", 20_000)
    rng = random.Random(2)
    lines = [" ".join(random_words(i, 3 + i % 25)) for i in range(400)]
    variants = [
        apply_random_edits(line, len(line) // 10 + rng.randrange(2), rng)
        for line in lines
    ]
    distances = map(edit_distance, lines, variants)
    expected_removed = [
        i
        for i, distance in enumerate(distances)
        if 10 * distance <= max(len(lines[i]), len(variants[i]))
    ]
    assert collect_sorted(
        dedup_lines(documents(spark, map("\n".join, (lines, variants)))),
        "removed_lines",
    ) == [[], expected_removed]
    assert 100 < len(expected_removed) < 350


def test_removes_duplicate_with_typo_at_any_position(spark):
    cases = [(count, pos) for count in (8, 9, 10, 11, 30) for pos in range(count)]
    lines = [random_words(str(case), case[0]) for case in cases]
    mistyped = [
        [*words[:pos], f"{words[pos]}x", *words[pos + 1 :]]
        for words, (_, pos) in zip(lines, cases)
    ]
    texts = ["\n".join(map(" ".join, doc_lines)) for doc_lines in (lines, mistyped)]
    assert collect_sorted(dedup_lines(documents(spark, texts)), "text") == [
        texts[0],
        "",
    ]


def test_removes_duplicate_with_single_word_edit_at_any_length(spark):
    # The edits are synthetic.
    pairs = []
    for count in range(1, 65):
        for pos in {0, count // 2, count}:
            for edit_type in ("added", "dropped", "mistyped"):
                words = random_words(f"{count} {pos} {edit_type}", count + 6)
                words = ["".join(words[:7]), *words[7:]]
                line = " ".join(words)
                longer = " ".join([*words[:pos], "i", *words[pos:]])
                mistyped = f"{line[:pos]}l{line[pos + 1 :]}"
                pairs.append(
                    {
                        "added": (line, longer),
                        "dropped": (longer, line),
                        "mistyped": (line, mistyped),
                    }[edit_type]
                )
    texts = ["\n".join(lines) for lines in zip(*pairs, ("Read more", "Read moore"))]
    assert collect_sorted(dedup_lines(documents(spark, texts)), "text") == [
        texts[0],
        "",
    ]


def test_removes_near_duplicate_of_very_long_line(spark):
    words = random_words("long", 20_000)
    deduped_df = dedup_lines(
        documents(spark, [" ".join(words), f"Kept.\n{replace_words(words, 3, 1)}"])
    )
    assert collect_sorted(deduped_df, "text") == [" ".join(words), "Kept."]


def test_text_of_unrelated_lines_is_materialized_once(spark, monkeypatch):
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path):
        original_write(writer, path)
        written_df = spark.read.parquet(path)
        if "string" in dict(written_df.dtypes).values():
            row_counts.append(written_df.count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    lines = [" ".join(random_words(i, 12)) for i in range(30)]
    assert collect_sorted(dedup_lines(documents(spark, lines)), "text") == lines
    assert sum(row_counts) == len(lines)


def test_clusters_near_duplicates_without_enumerating_all_pairs(spark, monkeypatch):
    candidate_counts = []

    def edit_candidates_spy(*args):
        pairs_df = edit_candidates.edit_candidates(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(line_dedup, "edit_candidates", edit_candidates_spy)
    words = random_words("family", 70)
    cluster = [*(replace_words(words, 5, i) for i in range(120)), " ".join(words)]
    different_middle = " ".join(
        [*words[:30], *random_words("stranger", 12), *words[42:]]
    )
    close_variants = [replace_words(words, 1, f"close {i}") for i in range(60)]
    actual = collect_sorted(
        dedup_lines(documents(spark, [*cluster, *close_variants, different_middle])),
        "text",
    )
    assert actual == [cluster[0], *[""] * 180, different_middle]
    assert sum(candidate_counts) < 3 * len(cluster)


def find_candidate_pairs(spark, groups: list[list[str]]) -> set[frozenset[str]]:
    """Return candidate pairs of lines from different groups, allowing one edit per ten characters."""
    lines = [(line, group) for group, members in enumerate(groups) for line in members]
    rows = [(node, group, line, len(line)) for node, (line, group) in enumerate(lines)]
    lines_df = create_local_df(
        spark, rows, "node long, group long, line string, length int"
    )
    with scratch_tables(spark) as materialize:
        pairs_df = edit_candidates.edit_candidates(
            lines_df.drop("group"),
            lines_df.drop("line"),
            lambda length: floor(length / 10).cast("int"),
            materialize,
        )
        return {
            frozenset((lines[pair.node][0], lines[pair.other][0]))
            for pair in pairs_df.collect()
        }


def test_each_position_is_searched_once_within_a_short_window(spark, monkeypatch):
    original_places = edit_candidates._places
    stats = []

    def places_spy(*args):
        positions_df = original_places(*args)
        stats.append(
            positions_df.selectExpr(
                "count(*) - count(DISTINCT node, place)", "max(length(text))"
            ).first()
        )
        return positions_df

    monkeypatch.setattr(edit_candidates, "_places", places_spy)
    repetitive_lines = ["la " * 2000, "la " * 2100]
    lines = [
        " ".join(random_words(count, count)) for count in range(20, 60)
    ] + repetitive_lines
    assert find_candidate_pairs(spark, [[line] for line in lines]) == {
        frozenset(repetitive_lines)
    }
    [(duplicate_positions, max_window_length)] = stats
    assert duplicate_positions == 0
    assert max_window_length < 200


def test_prunes_candidate_with_too_many_edits_after_shared_segment(spark):
    # The edits are synthetic.
    line = " ".join(random_words(0, 40))[:150]
    edited_prefixes = [
        f"{line[:9]}{'é' * num_edits}{line[9 + num_edits : 18]}é{line[19:27]}é{line[28:36]}"
        for num_edits in (1, 2)
    ]
    within_limit, over_limit = (prefix.ljust(149, "0") for prefix in edited_prefixes)
    assert find_candidate_pairs(spark, [[line], [within_limit, over_limit]]) == {
        frozenset((line, within_limit))
    }


@pytest.mark.parametrize("characters_per_cell", [10_000, 200_000])
def test_finds_single_unchanged_segment_at_any_shift(
    spark, monkeypatch, characters_per_cell
):
    # Each synthetic edit replaces the middle character of a segment with zero, one or two other characters.
    monkeypatch.setattr(edit_candidates, "_CHARACTERS_PER_CELL", characters_per_cell)
    line = " ".join(random_words(0, 300))[:1200]
    num_edits = 120
    variants = set()
    for unchanged_idx in range(num_edits + 1):
        num_insertions = min(unchanged_idx, num_edits - unchanged_idx)
        for prefix_edits in (
            [""] * unchanged_idx,
            ["é𠀀"] * num_insertions + ["é"] * (unchanged_idx - num_insertions),
        ):
            chars = list(line)
            chars[4 : 9 * (num_edits + 1) : 9] = [
                *prefix_edits,
                line[9 * unchanged_idx + 4],
                *[""] * (num_edits - unchanged_idx),
            ]
            variants.add("".join(chars))
    assert find_candidate_pairs(spark, [sorted(variants), [line]]) == {
        frozenset((line, variant)) for variant in variants
    }


@pytest.mark.parametrize("surplus", [0, 17, 40])
def test_segment_search_covers_all_shifts_allowed_by_length_difference(
    spark, monkeypatch, surplus
):
    # The synthetic edits shift the only unchanged segment as far as possible in each direction.
    monkeypatch.setattr(edit_candidates, "_CHARACTERS_PER_CELL", 500)
    line = " ".join(random_words(0, 100))[:400]
    num_edits = 40
    variants = set()

    def make_edit_templates(length_delta: int, count: int) -> list[str]:
        return ["é{}" if length_delta > 0 else ""] * abs(length_delta) + ["é"] * (
            count - abs(length_delta)
        )

    for unchanged_idx in range(num_edits + 1):
        shifts = [
            shift
            for shift in range(-unchanged_idx, unchanged_idx + 1)
            if abs(shift + surplus) <= num_edits - unchanged_idx
        ]
        for shift in (shifts[0], shifts[-1]):
            prefix_edits = make_edit_templates(shift, unchanged_idx)
            suffix_edits = make_edit_templates(
                -shift - surplus, num_edits - unchanged_idx
            )
            chars = list(line)
            chars[4 : 9 * (num_edits + 1) : 9] = map(
                str.format, [*prefix_edits, "{}", *suffix_edits], line[4::9]
            )
            variants.add("".join(chars))
    shortest_in_band = "0" * (10 * (len(line) - surplus) // 11 + 1)
    actual = find_candidate_pairs(spark, [sorted(variants), [line], [shortest_in_band]])
    assert actual == {frozenset((line, variant)) for variant in variants}
