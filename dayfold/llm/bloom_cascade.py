"""Exact set membership as a single column expression, using a Bloom filter cascade.

The first level contains the member keys. The second contains the first level's false positives from the universe,
the third the members that match the second, and so on until a level has no false positives. See Larisch
et al., "CRLite" (2017). For n members among u keys, the cascade takes about n * (1.44 * log2(u / n) + 7) bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bool_or,
    call_function,
    col,
    count_if,
    explode,
    forall,
    getbit,
    lit,
    sequence,
    shiftrightunsigned,
    split,
    xxhash64,
)

from dayfold.session import scratch_tables

# Each hash probe halves a level's false positive rate.
_MIN_PROBES = 4


@dataclass(frozen=True)
class _BloomFilter:
    depth: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, depth: int, num_probes: int
    ) -> _BloomFilter:
        num_words = math.ceil(num_keys * num_probes / math.log(2) / 64)
        probes_df = keys.select(
            "key", explode(sequence(lit(1), lit(num_probes))).alias("probe")
        )
        word_index, bit_index = _place(col("key"), depth, col("probe"), num_words)
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        words_by_index = dict(probes_df.groupBy(word_index).agg(bit_or(mask)).collect())
        return cls(
            depth, num_probes, tuple(words_by_index.get(i, 0) for i in range(num_words))
        )

    def passes(self, key: Column) -> Column:
        # A single string literal is constant-folded into an array, so the optimizer avoids one expression per word.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            word_index, bit_index = _place(key, self.depth, probe, len(self.words))
            return getbit(words[word_index], bit_index) == 1

        return forall(sequence(lit(1), lit(self.probes)), is_bit_set)


def _place(
    key: Column, depth: int, probe: Column, num_words: int
) -> tuple[Column, Column]:
    """Return a probe's word index and bit index in a bit array of ``num_words`` 64-bit words."""
    key_hash = xxhash64(lit(depth), probe, key)
    return shiftrightunsigned(key_hash, 6) % num_words, key_hash.bitwiseAND(63).cast(
        "int"
    )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[_BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Encode which keys of ``universe`` are in ``members``. Both need a non-null ``key`` column; duplicates are allowed."""
        with scratch_tables(members.sparkSession) as materialize:
            members, metrics = materialize(
                members.select("key", lit(True).alias("listed")).distinct()
            )
            if not metrics["rows"]:
                return cls(())
            size_ratio = max(
                1,
                universe.agg(approx_count_distinct("key")).first()[0] / metrics["rows"],
            )
            levels = [
                _BloomFilter.of(
                    members,
                    metrics["rows"],
                    0,
                    max(_MIN_PROBES, math.ceil(math.log2(size_ratio))),
                )
            ]
            positives = universe.where(levels[0].passes(col("key"))).select(
                "key", lit(False).alias("listed")
            )
            candidates = (
                positives.union(members)
                .groupBy("key")
                .agg(bool_or("listed").alias("listed"))
            )
            while True:
                is_false_positive = col("listed") == (len(levels) % 2 == 0)
                candidates, metrics = materialize(
                    candidates, mistaken=count_if(is_false_positive)
                )
                if not metrics["mistaken"]:
                    return cls(tuple(levels))
                levels.append(
                    _BloomFilter.of(
                        candidates.where(is_false_positive),
                        metrics["mistaken"],
                        len(levels),
                        _MIN_PROBES,
                    )
                )
                candidates = candidates.where(levels[-1].passes(col("key")))

    def contains(self, key: Column) -> Column:
        """Check whether ``key`` is a member. Exact for keys in the universe; other keys may be false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member
