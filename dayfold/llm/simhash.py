"""128-bit SimHashes of lines, in generated code from end to end.

Each word, paired with the next, is hashed and votes on the fingerprint's bits. A line has so few words that
changing one flips a tenth of a plain SimHash's bits. So the fingerprint has four parts of 32 bits, and each
quarter of the line abstains from voting on one of them. Changes within a quarter, such as a typing error or
another date, then leave that part as it was. That does not hold for short lines, nor where an added or dropped word
moves the quarters, so equal parts alone do not find all similar lines.

No bit is counted alone. Runs of seven words are added up bitwise, and their counts are summed in the lanes of
64-bit numbers. That makes one aggregated row per run. No value may be nullable: null checks would take the
generated methods past 8,000 bytes, from where the JVM only interprets them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    when,
    xxhash64,
)

from dayfold.llm.columns import text_or_empty

HASH_HALVES = ("upper", "lower")

# Three quarters of a shorter line are a common phrase, which too many unrelated lines share.
MIN_WORDS_FOR_MASKING = 8

_RUN_OFFSETS = range(7)
_PART_BITMASKS = (2**32 - 1, -1 << 32)


def compute_simhashes(lines: DataFrame) -> DataFrame:
    """Replace the ``line`` of rows that differ in their other columns by the two ``HALVES`` of its SimHash.

    A line is one or more words between single spaces, and comes with its ``length``. A tied vote gives 0.
    """
    fits_14_bits = col("length") < 2**15 - 1
    return _aggregate_bit_votes(lines.where(fits_14_bits), 16).union(
        _aggregate_bit_votes(lines.where(~fits_14_bits), 32)
    )


def _aggregate_bit_votes(lines: DataFrame, lane_bits: int) -> DataFrame:
    """SimHash lines whose number of words leaves the top two bits of a lane free."""
    keys = lines.drop("line").columns
    ones = _lane_ones(lane_bits)
    guard = lane_bits - 2

    def votes(half: str, shift: int) -> Column:
        counts = shiftright(f"{half}_counts_{shift % 4}", shift - shift % 4)
        return coalesce(
            F.sum(counts.bitwiseAND(len(_RUN_OFFSETS) * ones)), lit(0)
        ).alias(f"{half}_{shift}")

    def guarded_ties(number: int) -> Column:
        """Each lane has half its voters below a guard bit, which subtracting a majority of votes clears."""
        ties = (
            shiftright(_count_unmasked_features(2 * number + side), 1) * (ones & bits)
            for side, bits in enumerate(_PART_BITMASKS)
        )
        return reduce(Column.bitwiseOR, ties, lit(ones << guard))

    def majorities(half: str) -> Column:
        margins = (col(half) - col(f"{half}_{shift}") for shift in range(lane_bits))
        *lost, top_lost = (margin.bitwiseAND(ones << guard) for margin in margins)
        in_place = (shiftright(bits, guard - shift) for shift, bits in enumerate(lost))
        return bitwise_not(
            reduce(Column.bitwiseOR, in_place, shiftleft(top_lost, 1))
        ).alias(half)

    sums = (votes(half, shift) for half in HASH_HALVES for shift in range(lane_bits))
    totals = _count_votes_per_run(lines).groupBy(*keys, "n_words").agg(*sums)
    with_ties = totals.withColumns(
        {half: guarded_ties(number) for number, half in enumerate(HASH_HALVES)}
    )
    return with_ties.select(*keys, *map(majorities, HASH_HALVES))


def _count_votes_per_run(lines: DataFrame) -> DataFrame:
    """A row per run of words. Nibble n of a half's ``counts_k`` is the run's number of votes for bit 4n + k."""
    keys = [*lines.drop("line").columns, "n_words"]
    count = col("n_words")
    quarters = {
        f"{end}_{part}": at
        for part in range(4)
        for end, at in zip(("from", "until"), _masked_range(part))
    }
    split = lines.withColumn("words", F.split(text_or_empty("line"), " ")).withColumn(
        "n_words", size("words")
    )
    starts = explode(sequence(lit(0), count - 1, lit(len(_RUN_OFFSETS))))
    runs = split.withColumns(quarters).withColumn("start", starts)
    runs = runs.withColumns(
        {f"place_{word}": col("start") + word for word in range(len(_RUN_OFFSETS) + 1)}
    )

    def pair(word: int) -> Column:
        return xxhash64(*(get("words", col(f"place_{word + step}")) for step in (0, 1)))

    def ballot(word: int, number: int) -> Column:
        place = col(f"place_{word}")
        voting = (
            when(
                (place >= col(f"from_{part}")) & (place < col(f"until_{part}")), 0
            ).otherwise(bits)
            for part, bits in enumerate(_PART_BITMASKS, 2 * number)
        )
        votes = reduce(Column.bitwiseOR, voting).bitwiseAND(
            xxhash64(f"pair_{word}", lit(number))
        )
        return (
            when(place < count, votes)
            .otherwise(0)
            .alias(f"{HASH_HALVES[number]}_{word}")
        )

    def planes(half: str) -> list[Column]:
        counted = _count_bitwise([col(f"{half}_{word}") for word in _RUN_OFFSETS])
        return [
            plane.alias(f"{half}_plane_{power}") for power, plane in enumerate(counted)
        ]

    def counts(half: str, shift: int) -> Column:
        bits = (
            shiftright(f"{half}_plane_{power}", shift).bitwiseAND(_lane_ones(4))
            for power in range(3)
        )
        return reduce(Column.bitwiseOR, map(shiftleft, bits, range(3))).alias(
            f"{half}_counts_{shift}"
        )

    return (
        runs.withColumns({f"pair_{word}": pair(word) for word in _RUN_OFFSETS})
        .select(
            *keys,
            *(
                ballot(word, number)
                for word in _RUN_OFFSETS
                for number in range(len(HASH_HALVES))
            ),
        )
        .select(*keys, *(plane for half in HASH_HALVES for plane in planes(half)))
        .select(
            *keys, *(counts(half, shift) for half in HASH_HALVES for shift in range(4))
        )
    )


def _masked_range(part: int) -> tuple[Column, Column]:
    """From which place until before which the word pairs touch the quarter that has no vote on ``part``."""
    count = col("n_words")
    quarter = shiftright(count, 2)
    until = count - (3 - part) * quarter
    return (
        when(count < MIN_WORDS_FOR_MASKING, until).otherwise(
            greatest(part * quarter - 1, lit(0))
        ),
        until,
    )


def _count_unmasked_features(part: int) -> Column:
    start, until = _masked_range(part)
    return (col("n_words") - until + start).cast("bigint")


def _count_bitwise(seven: list[Column]) -> tuple[Column, Column, Column]:
    """How many of seven numbers have each bit set, as the bit planes of that count's ones, twos and fours."""
    first, first_carry = _full_adder(*seven[:3])
    second, second_carry = _full_adder(*seven[3:6])
    ones, carry = _full_adder(first, second, seven[6])
    return ones, *_full_adder(first_carry, second_carry, carry)


def _full_adder(one: Column, two: Column, three: Column) -> tuple[Column, Column]:
    either = one.bitwiseXOR(two)
    return either.bitwiseXOR(three), one.bitwiseAND(two).bitwiseOR(
        either.bitwiseAND(three)
    )


def _lane_ones(lane_bits: int) -> int:
    return sum(1 << lane for lane in range(0, 64, lane_bits))
