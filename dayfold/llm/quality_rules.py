"""Quality rules whose thresholds adapt to each language and source.

Typical values vary by group: German words are longer than English ones, and a programming forum uses more
symbols than a newspaper. Each signal's distribution is therefore sketched per language and source, and a
document is rejected if it lies far outside its group's interquartile range (IQR). Unlike a fixed quantile
cutoff, these outlier bounds (Tukey's fences) reject nothing in a group that is entirely clean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    flatten,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from dayfold.llm.columns import (
    WORD_PATTERN,
    Lookup,
    with_derived_columns,
    bind,
    text_or_empty,
    words,
)
from dayfold.operators.joins import broadcast_if_small, join_null_safe
from dayfold.session import checkpoint_df

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_GROUP_COLUMNS = ("lang", "source")
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3
_SKETCH_SIZE = 4096


@dataclass(frozen=True)
class Signal:
    """The ratio of two metrics. ``least_spread`` is a floor on its interquartile range."""

    name: str
    numerator: str
    denominator: str
    least_spread: float
    rejects_low: bool = False

    def of(self, metrics: Column) -> Column:
        return try_divide(metrics[self.numerator], metrics[self.denominator])


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base rule if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated n-grams. It fails a signal if the value is more than
    ``reach`` interquartile ranges beyond a quartile.

    A group with fewer than ``min_documents`` falls back to the quartiles of its language, then of the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    min_documents: int = 50
    signals: tuple[Signal, ...] = (
        Signal(
            "word_length", "word_chars", "n_words", least_spread=0.5, rejects_low=True
        ),
        Signal("symbol_rate", "n_symbols", "n_words", least_spread=0.03),
        Signal("dup_line_share", "n_dup_lines", "n_lines", least_spread=0.2),
    )


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Add the :data:`METRICS`, ``base_failed``, ``failed_signals`` and ``kept`` to rows with ``text``, ``lang``
    and ``source``.

    ``word_chars`` counts the characters in words, ``n_lines`` the lines containing a word, ``n_dup_lines`` those
    that duplicate an earlier line, and ``n_repeat_words`` the words covered by a repeated trigram.
    Thresholds are computed from ``docs``, or from precomputed ``sketches`` returned by :func:`sketch_signals`.

    Null text is treated as empty and fails the base rule. Long text is not truncated. A null language or source
    forms its own group. Bounds are inclusive. Duplicate rows are each counted and get the same result. Empty
    input returns no rows.
    Input columns with the same names as the outputs are overwritten.
    """
    sketches = (
        checkpoint_df(sketch_signals(docs, rules)) if sketches is None else sketches
    )
    group_bounds = compute_outlier_bounds(
        docs.select(*_GROUP_COLUMNS).distinct(), sketches, rules
    )
    with_metrics = with_derived_columns(
        docs,
        _compute_metrics(text_or_empty(), METRICS),
        lambda metrics: {name: metrics[name] for name in METRICS},
    )
    lookup = Lookup(
        with_metrics, struct(*_GROUP_COLUMNS), broadcast_if_small(group_bounds)
    )

    def get_name_if_outlier(signal: Signal) -> Column:
        value = signal.of(struct(*METRICS))
        bounds = lookup["fences"][signal.name]
        return when(
            (value > bounds["high"]) | (value < bounds["low"]) & signal.rejects_low,
            signal.name,
        )

    failed_signals = array_compact(array(*map(get_name_if_outlier, rules.signals)))
    exceeds_repeat_limit = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | exceeds_repeat_limit
    return lookup.adding(
        base_failed=base_failed,
        failed_signals=failed_signals,
        kept=~base_failed & (size(failed_signals) == 0),
    )


def sketch_signals(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return a ``documents`` count and a KLL sketch of each signal, per language and source.

    Only documents with at least ``rules.min_words`` words are included. Sketches are mergeable, so the results
    for several crawls can be unioned to describe their combined distribution.
    """
    required_metrics = {"n_words"}.union(
        *((signal.numerator, signal.denominator) for signal in rules.signals)
    )
    with_metrics = with_derived_columns(
        docs,
        _compute_metrics(text_or_empty(), sorted(required_metrics)),
        lambda metrics: {"measures": metrics},
    )
    values = {
        signal.name: zeroifnull(signal.of(col("measures"))) for signal in rules.signals
    }
    sketches = (
        kll_sketch_agg_double(value, _SKETCH_SIZE).alias(name)
        for name, value in values.items()
    )
    eligible_docs = with_metrics.where(col("measures.n_words") >= rules.min_words)
    return eligible_docs.groupBy(*_GROUP_COLUMNS).agg(
        count("*").alias("documents"), *sketches
    )


def compute_outlier_bounds(
    groups: DataFrame, sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each signal's ``low`` and ``high`` bounds for every language and source in ``groups``.

    Returns the group as ``key`` and its bounds as ``fences``.
    """

    def compute_signal_bounds(signal: Signal) -> Column:
        merged = kll_merge_agg_double(signal.name, _SKETCH_SIZE)
        q1, q3 = (
            kll_sketch_get_quantile_double(merged, lit(rank)) for rank in (0.25, 0.75)
        )
        margin = rules.reach * greatest(q3 - q1, lit(signal.least_spread))
        return struct((q1 - margin).alias("low"), (q3 + margin).alias("high")).alias(
            signal.name
        )

    def aggregate_bounds(
        keys: Sequence[str], output_col: str, min_documents: int
    ) -> DataFrame:
        bounds = when(
            F.sum("documents") >= min_documents,
            struct(*map(compute_signal_bounds, rules.signals)),
        )
        return sketches.groupBy(*keys).agg(bounds.alias(output_col))

    groups = join_null_safe(
        groups,
        aggregate_bounds(_GROUP_COLUMNS, "own", rules.min_documents),
        _GROUP_COLUMNS,
        "left",
    )
    groups = join_null_safe(
        groups,
        aggregate_bounds(["lang"], "of_language", rules.min_documents),
        ["lang"],
        "left",
    )
    bounds = coalesce(
        "own", "of_language", aggregate_bounds([], "of_corpus", 1).scalar()
    )
    return groups.select(struct(*_GROUP_COLUMNS).alias("key"), bounds.alias("fences"))


def _compute_metrics(text: Column, names: Sequence[str]) -> Column:
    """Compute only the named metrics and return them as a struct."""

    def build_metrics(tokens: Column, lines: Column) -> Column:
        values = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": size(regexp_extract_all(text, lit(_SYMBOL_PATTERN), 0)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return struct(*(values[name].cast("bigint").alias(name) for name in names))

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        words(text),
        lambda tokens: bind(
            lines_with_words, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent in O(n log n)."""
    starts = sequence(lit(0), size(tokens) - _REPEAT_NGRAM_SIZE)

    def hash_ngram(start: Column) -> Column:
        return xxhash64(
            *(tokens[start + offset] for offset in range(_REPEAT_NGRAM_SIZE))
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, pos: Column) -> Column:
            return ngram["window"].isin(
                get(sorted_ngrams, pos - 1)["window"],
                get(sorted_ngrams, pos + 1)["window"],
            )

        duplicate_starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(
            duplicate_starts,
            lambda start: sequence(start, start + _REPEAT_NGRAM_SIZE - 1),
        )
        return size(array_distinct(flatten(positions)))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = zip_with(
            hashes,
            starts,
            lambda value, start: struct(value.alias("window"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates, bind(sort_array(ngrams), count_covered_words)
        ).otherwise(0)

    return when(
        size(tokens) > _REPEAT_NGRAM_SIZE,
        bind(transform(starts, hash_ngram), count_from_hashes),
    ).otherwise(0)
