"""Test fuzzy name matching against a brute-force pairwise comparison. All company names are fictional."""

import random
import re

from dayfold.operators.matching import MIN_TYPO_LENGTH, find_best_matches
from dayfold.queries.learning import client_name_matching
from dayfold.session import create_local_df
from tests.helpers import row_multiset, executed_plan


def match(spark, names: list, candidates: list):
    candidates_df = create_local_df(
        spark, enumerate(candidates), "id int, known string"
    )
    return find_best_matches(
        create_local_df(spark, zip(names), "name string"),
        "name",
        candidates_df,
        "id",
        "known",
    )


def is_one_typo(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) < MIN_TYPO_LENGTH or left == right:
        return False
    if len(shorter) < len(longer):
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
    transpositions = (
        longer[:i] + longer[i + 1] + longer[i] + longer[i + 2 :]
        for i in range(len(longer) - 1)
    )
    return (
        sum(a != b for a, b in zip(shorter, longer)) == 1 or shorter in transpositions
    )


def test_blocking_keys_find_same_matches_as_brute_force(spark):
    rng = random.Random(7)
    names, candidates = (
        ["".join(rng.choices("XYZ", k=rng.randint(5, 8))) for _ in range(300)]
        for _ in range(2)
    )
    expected = []
    for name in names:
        exact_ids = [
            candidate_id
            for candidate_id, candidate in enumerate(candidates)
            if candidate == name
        ]
        typo_ids = [
            candidate_id
            for candidate_id, candidate in enumerate(candidates)
            if is_one_typo(name, candidate)
        ]
        best_ids, rule = (
            (exact_ids, "SAME_NAME") if exact_ids else (typo_ids, "ONE_TYPO")
        )
        expected.append(
            (name, min(best_ids), rule, len(best_ids))
            if best_ids
            else (name, None, None, None)
        )
    assert {row[2] for row in expected} == {"SAME_NAME", "ONE_TYPO", None}
    assert row_multiset(
        match(spark, names, candidates), "name", "id", "match_rule", "tied_candidates"
    ) == row_multiset(expected)


def test_matching_ignores_case_accents_punctuation_and_legal_suffixes(spark):
    candidates = [
        '"Émbervale" Haulage, Inc.',
        "Embervale Haulage Ltd",
        "Quillon Foods & Co (old)",
        "Ax Ltd",
        None,
        "?",
    ]
    expected = [
        ("EMBER VALE HAULAGE INC", 0, "SAME_NAME"),
        ("Embervale Haulge Ltd", 1, "ONE_TYPO"),
        ("quillon foods", 2, "SAME_CORE_NAME"),
        ("Quillno Foods Group", 2, "ONE_TYPO_IN_CORE_NAME"),
        ("Quillon Tools", None, None),
        ("Ox Ltd", None, None),
        ("!", None, None),
        (None, None, None),
    ]
    assert row_multiset(
        match(spark, [row[0] for row in expected], candidates),
        "name",
        "id",
        "match_rule",
    ) == row_multiset(expected)


def test_staged_fleets_match_only_clients_with_similar_names(spark, data_root):
    fleets = client_name_matching(spark, str(data_root / "sf0.01")).collect()
    matched_fleets = [fleet for fleet in fleets if fleet.clientid]
    assert len(fleets) / 3 < len(matched_fleets) < len(fleets)
    assert {"SAME_NAME", "ONE_TYPO"} <= {fleet.match_rule for fleet in matched_fleets}
    assert min(fleet.similarity for fleet in matched_fleets) > 0.7


def test_min_typo_length_is_configurable(spark):
    names_df = create_local_df(spark, [("Acme",)], "own string")
    candidates_df = create_local_df(spark, [(1, "Akme")], "id int, name string")
    matched_ids = [
        find_best_matches(names_df, "own", candidates_df, "id", "name", min_length)
        .first()
        .id
        for min_length in (4, 5)
    ]
    assert matched_ids == [1, None]


def test_blocking_keys_are_not_broadcast_even_for_small_inputs(spark):
    plan = executed_plan(
        match(spark, ["Quillon Foods"], ["Quillon Fods", "Embervale Haulage"])
    )
    assert re.findall(r"(\w+Join)\b.*_fingerprint_high", plan) == ["SortMergeJoin"]
