"""Fuzzy matching of company names across systems with no shared key.

Matching ignores case, accents, spaces and punctuation, tries the full name and then the name without its
legal form, and tolerates one typo. There is no pairwise comparison: each name generates blocking keys
designed so that a shared key *guarantees* a match, and candidates are reduced to the best one per key before
the join. The cost is linear in the number of names, however many of them are similar.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    left,
    levenshtein,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    translate,
    trim,
    try_divide,
    upper,
    when,
    xxhash64,
)

from dayfold.functions.keys import FINGERPRINT_COLUMNS, row_fingerprint
from dayfold.operators.joins import join_null_safe
from dayfold.session import checkpoint_df

# Legal-form suffixes, which do not help identify a company.
LEGAL_FORMS = "AG|AND|CO|COMPANY|CORP|CORPORATION|GMBH|GROUP|INC|LIMITED|LLC|LTD|PLC"

# Ordered from strongest to weakest match.
MATCH_RULES = ("SAME_NAME", "SAME_CORE_NAME", "ONE_TYPO", "ONE_TYPO_IN_CORE_NAME")

# In shorter names, a one-character difference is more likely a different company than a typo.
MIN_TYPO_LENGTH = 6

_ACCENTED = "".join(
    c
    for c in map(chr, range(0xC0, 0x180))
    if unicodedata.normalize("NFD", c)[0].isascii()
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)


def normalize_name(name: Column) -> Column:
    return replace(_normalize_words(name), lit(" "))


def normalize_core_name(name: Column) -> Column:
    """Normalize a name, removing parenthesized text and legal-form suffixes."""
    words = _normalize_words(regexp_replace(name, r"\([^()]*\)", " "))
    return regexp_replace(words, rf"(?: (?:{LEGAL_FORMS})\b)++\z| ", "")


def _normalize_words(name: Column) -> Column:
    return trim(
        regexp_replace(
            translate(upper(name), _ACCENTED, _UNACCENTED), r"[^\p{L}\p{N}]+", " "
        )
    )


def find_best_matches(
    df: DataFrame,
    name_col: str,
    candidates_df: DataFrame,
    candidate_id_col: str,
    candidate_name_col: str,
    min_typo_length: int = MIN_TYPO_LENGTH,
) -> DataFrame:
    """Add the best-matching candidate for each row's name, or nulls if there is no match.

    Adds the candidate's id and name, the ``match_rule``, the ``similarity`` of the full names (0 to 1) and
    ``tied_candidates``, the number of equally good matches. Ties are broken by the lowest id.

    A typo is tolerated if both names have at least ``min_typo_length`` characters, giving a similarity of at
    least 1 - 2 / ``min_typo_length``. Set it to 1 to tolerate a typo in any name.
    """
    df = checkpoint_df(df)
    best_match_aggs = (F.min("match").alias("match"), F.sum("tied").alias("tied"))
    valid_candidates_df = (
        candidates_df.select(candidate_id_col, candidate_name_col).dropna().distinct()
    )
    per_name_df = valid_candidates_df.groupBy(candidate_name_col).agg(
        F.min(struct("*")).alias("match"), count("*").alias("tied")
    )
    index_df = (
        _generate_blocking_keys(
            per_name_df, candidate_name_col, min_typo_length, seeking=False
        )
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(*best_match_aggs)
    )
    probe_df = _generate_blocking_keys(
        df.select(name_col).distinct(), name_col, min_typo_length, seeking=True
    )
    # Force a sort-merge join: Spark assumes one key per name and would broadcast about 100x its size estimate.
    matches_df = join_null_safe(probe_df, index_df.hint("merge"), FINGERPRINT_COLUMNS)
    per_rule_df = matches_df.groupBy(name_col, "rule").agg(*best_match_aggs)
    best_matches_df = per_rule_df.groupBy(name_col).agg(
        F.min(struct("rule", "match", "tied")).alias("best")
    )

    input_name = normalize_name(col(name_col))
    matched_name = normalize_name(col("best.match")[candidate_name_col])
    distance = try_divide(
        levenshtein(input_name, matched_name),
        greatest(F.length(input_name), F.length(matched_name)),
    )
    return join_null_safe(df, best_matches_df, [name_col], "left").select(
        *df.columns,
        "best.match.*",
        get(lit(list(MATCH_RULES)), col("best.rule")).alias("match_rule"),
        (1 - distance).alias("similarity"),
        col("best.tied").alias("tied_candidates"),
    )


def _generate_blocking_keys(
    names_df: DataFrame, name_col: str, min_typo_length: int, seeking: bool
) -> DataFrame:
    """Return one row per name and blocking key, with the match ``rule`` that the key represents.

    Each name explodes into about a hundred keys, so the partition count is set explicitly to stop adaptive
    query execution from coalescing the small input partitions.
    """
    num_partitions = int(names_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name_forms = posexplode(
        array(normalize_name(col(name_col)), normalize_core_name(col(name_col)))
    ).alias("form", "text")
    keyed_df = (
        names_df.repartition(num_partitions, xxhash64(name_col))
        .select("*", name_forms)
        .where(col("text") != "")
        .withColumn("place", explode(sequence(lit(0), F.length("text"))))
        .select(
            "*",
            inline(
                _blocking_keys_at_position(
                    col("text"), col("place"), min_typo_length, seeking
                )
            ),
        )
        .where(col("key").isNotNull())
    )
    rule = 2 * col("typos") + col("form")
    return keyed_df.select(
        *names_df.columns, rule.alias("rule"), *row_fingerprint(["form", "key"])
    )


def _blocking_keys_at_position(
    text: Column, position: Column, min_typo_length: int, seeking: bool
) -> Column:
    """Build the blocking keys for one character position, or for the whole name at position 0.

    Both sides emit the exact name and a wildcard variant per character to detect substitutions. The index
    side adds single-character deletions prefixed with ``-``. The probe side (``seeking``) adds its own name
    prefixed with ``-`` to match those, plus its deletions and adjacent transpositions. A matching pair
    therefore shares exactly one key for its rule.
    """
    length = F.length(text)
    prefix = left(text, position - 1)
    suffix = substr(text, position + 1)
    char = substr(text, position, lit(1))
    next_char = left(suffix, lit(1))
    deletion = concat(prefix, suffix)
    wildcard = concat(prefix, lit("?"), suffix)
    transposition = concat(prefix, next_char, char, substr(text, position + 2))
    allows_typo = length >= min_typo_length
    is_run_end = (position > 0) & (char != next_char)
    allows_deletion = is_run_end & (length > min_typo_length)

    keys = [(position == 0, text, 0), ((position > 0) & allows_typo, wildcard, 1)]
    if seeking:
        keys.append(((position == 0) & allows_typo, concat(lit("-"), text), 1))
        keys.append((allows_deletion, deletion, 1))
        keys.append((is_run_end & allows_typo & (position < length), transposition, 1))
    else:
        keys.append((allows_deletion, concat(lit("-"), deletion), 1))
    return array(
        *(
            struct(when(condition, key).alias("key"), lit(typos).alias("typos"))
            for condition, key, typos in keys
        )
    )
