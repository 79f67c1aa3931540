"""Detect licence notices by sentence matching.

The method is that of German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010): split a text into sentences, normalise the legal ones, map each to
the identifier of a known sentence, and match the sequence of identifiers against ordered rules. A notice with
a clause missing, moved or added is reported as unknown rather than classified as the licence it resembles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from dayfold.llm.columns import with_derived_columns, bind, text_or_empty
from dayfold.llm.license_rules import (
    CATEGORIES,
    FALLBACK_RULE,
    LEGAL_WORDS,
    RULES,
    SENTENCES,
    LICENSE_TERMS_PATTERN,
    UNKNOWN_SENTENCE,
    LicenseRule,
    SentencePattern,
)

# A single line break does not end a sentence, since notices are usually wrapped. Nor does the dot in "v. 2" or "Inc.".
_SENTENCE_END_PATTERN = (
    r"(?<!\b(?:v|inc|ltd|co))\.\s|(?<=\bmet|\bconditions):|\n[ \t\r*#/]*+\n"
)

# (pattern, replacement) pairs that normalise equivalent spellings, applied in order.
_NORMALISATIONS = (
    (r"[^\p{L}\p{N}.]++|(?<![0-9])\.|\.(?![0-9])", " "),
    (r"licenc", "licens"),
    (r"(\bversion|\bv|(?<=gpl)v) *+(?=[0-9])", " "),
    (r"(?<=[0-9])\.0\b", ""),
    (r" {2,}", " "),
)


def scan_licenses(
    docs: DataFrame,
    sentences: Sequence[SentencePattern] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Add ``sentence_ids``, ``licenses`` and ``license_category`` columns derived from ``text``.

    ``sentence_ids`` lists the recognised legal sentences of the whole text in order, and ``licenses`` lists the
    distinct licences in rule order. If several licences match, the most restrictive determines the category.

    Null texts, empty texts and texts without a notice get empty lists and a null category. Duplicate rows get the
    same result, and empty input returns no rows.
    Input columns with the same names as the output columns are overwritten.
    """

    def match_licenses(sentence_ids: Column) -> Column:
        matched = when(
            size(sentence_ids) > 0, _match_rules(sentence_ids, rules)
        ).otherwise(array())
        return struct(sentence_ids.alias("identifiers"), matched.alias("rules"))

    def build_output_columns(result: Column) -> dict[str, Column]:
        categories = array_intersect(
            lit(list(reversed(CATEGORIES))), result["rules"]["category"]
        )
        return {
            "sentence_ids": result["identifiers"],
            "licenses": array_distinct(result["rules"]["license"]),
            "license_category": get(categories, 0),
        }

    return with_derived_columns(
        docs,
        bind(classify_sentences(text_or_empty(), sentences), match_licenses),
        build_output_columns,
    )


def classify_sentences(
    text: Column, sentences: Sequence[SentencePattern] = SENTENCES
) -> Column:
    """Return the identifiers of a text's legal sentences, in order.

    Texts without a legal keyword are skipped before splitting. Custom ``sentences`` disable this prefilter,
    since they may match without a keyword.
    """

    def passes_prefilter(lowered: Column) -> Column:
        return (
            reduce(or_, map(lowered.contains, LEGAL_WORDS))
            if set(sentences) <= set(SENTENCES)
            else lit(True)
        )

    def identify_sentence(sentence: Column) -> Column:
        patterns = [
            *sentences,
            SentencePattern(UNKNOWN_SENTENCE, LICENSE_TERMS_PATTERN),
        ]
        return coalesce(
            *(
                when(sentence.rlike(rf"\b({pattern})\b"), identifier)
                for identifier, pattern in patterns
            )
        )

    def normalise(sentence: Column) -> Column:
        return reduce(
            lambda acc, step: regexp_replace(acc, *step), _NORMALISATIONS, sentence
        )

    def extract_sentence_ids(lowered: Column) -> Column:
        candidates = F.filter(split(lowered, _SENTENCE_END_PATTERN), passes_prefilter)
        sentence_ids = array_compact(
            transform(transform(candidates, normalise), identify_sentence)
        )
        return when(passes_prefilter(lowered), sentence_ids).otherwise(array())

    return bind(lower(text), extract_sentence_ids)


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matching rules. Sentence ids are encoded as ``<a><b>`` so each rule is a substring match."""

    def rule_to_struct(rule: LicenseRule) -> Column:
        values = rule._replace(
            sentences="".join(f"<{name}>" for name in rule.sentences.split())
        )._asdict()
        return struct(*(lit(value).alias(name) for name, value in values.items()))

    def make_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("rest"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        next_state = make_state(
            replace(acc["rest"], rule["sentences"], lit("-")),
            array_append(acc["matched"], rule),
        )
        return when(acc["rest"].contains(rule["sentences"]), next_state).otherwise(acc)

    def apply_fallback(acc: Column) -> Column:
        return when(
            size(acc["matched"]) == 0, apply_rule(acc, rule_to_struct(FALLBACK_RULE))
        ).otherwise(acc)["matched"]

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    empty_rules = array().cast(
        "array<struct<license string, category string, sentences string>>"
    )
    return aggregate(
        concat(empty_rules, array(*map(rule_to_struct, rules))),
        make_state(sequence, empty_rules),
        apply_rule,
        apply_fallback,
    )
