"""Test toxicity scoring with synthetic insults and obfuscated spellings."""

import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dayfold.llm.lexicon_fitting import fit_lexicon
from dayfold.llm.queries import run_toxicity_scoring
from dayfold.llm.toxicity import BASIC_ENGLISH, Lexicon, LexiconMatcher, score_toxicity
from dayfold.session import create_local_df
from dayfold.sources.extract import Extract
from tests.helpers import row_multiset
from tests.llm.helpers import documents, collect_sorted, random_words

LEXICON = Lexicon(
    {"loser": 1, "trash": 0.5, "idiot*": 2, "shut up": 1, "scum": 1}, ["trash can"]
)
LABEL_COLUMNS = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You LOSER!!", {"loser"}),
        ("l0s3r tr@$h $cum", {"loser", "trash", "scum"}),
        ("1oser 1d10ts", {"loser", "idiot*"}),
        ("lоsеr ТRАSН", {"loser", "trash"}),
        ("ｌoser sc\u200bum", {"loser", "scum"}),
        ("trash$$$ _scum_", {"trash", "scum"}),
        ("Shut,\n up", {"shut up"}),
        ("closer losers scummy idiot", set()),
        ("the TRASH  can", set()),
        ("trash cannot", {"trash"}),
        ("trash, in a trash can", {"trash"}),
    ],
)
def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(text, terms):
    assert LexiconMatcher(LEXICON).rates(text.encode()).keys() == terms


@given(st.lists(st.sampled_from(["a", "b", "ab", "abb", "c"]), max_size=20))
def test_automaton_counts_match_per_term_regex_search(words):
    patterns = {
        "a": " a ",
        "a b": " a b ",
        "b b": " b b ",
        "ab*": r" ab\w",
        "c": "(?<! a) c ",
    }
    text = f" {' '.join(words)} "
    counts = {
        term: len(re.findall(f"(?={pattern})", text))
        for term, pattern in patterns.items()
    }
    rates = LexiconMatcher(Lexicon(dict.fromkeys(patterns, 1), ["a c"])).rates(
        text.encode()
    )
    counts["a"] -= len(re.findall("(?= a c )", text))
    assert rates == {
        term: 100 * count / (len(words) + 100)
        for term, count in counts.items()
        if count
    }


def test_scores_increase_with_weight_and_decrease_with_length(spark):
    texts = ["loser trash", "word " * 99_899 + "loser", "fine", "", None]
    scored_df = score_toxicity(documents(spark, texts), LEXICON)
    assert collect_sorted(scored_df, "score") == pytest.approx(
        [1 - math.exp(-150 / 102), 1 - math.exp(-0.001), 0, 0, 0]
    )
    assert collect_sorted(scored_df, "predicted", "terms") == [
        (1, ["loser", "trash"]),
        (0, ["loser"]),
        *[(0, [])] * 3,
    ]
    assert set(
        collect_sorted(score_toxicity(documents(spark, texts), Lexicon({})), "score")
    ) == {0}


def test_fit_learns_toxic_terms_without_overfitting_to_duplicated_text(spark):
    duplicated_text = " ".join(random_words("copied", 60))
    toxic_texts = [
        " ".join([*random_words(i, 60), *["grok", "zxq"][: 1 + i % 2] * 2])
        for i in range(30)
    ]
    texts = [
        *toxic_texts,
        *[f"{duplicated_text} grok grok"] * 20,
        *(" ".join(random_words(-i, 60)) for i in range(1, 200)),
    ]
    labels = [(doc_id, int(doc_id < 50)) for doc_id in range(len(texts))] + [
        (None, 1),
        (7, None),
    ]
    lexicon = fit_lexicon(
        documents(spark, texts),
        create_local_df(spark, labels, LABEL_COLUMNS),
        Lexicon({}),
    )
    assert collect_sorted(
        score_toxicity(documents(spark, [duplicated_text, "you gr0k"]), lexicon),
        "predicted",
    ) == [0, 1]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1), (9, 0)]])
def test_fit_returns_prior_when_either_class_is_missing(spark, labels):
    assert (
        fit_lexicon(
            documents(spark, ["text"]), create_local_df(spark, labels, LABEL_COLUMNS)
        )
        == BASIC_ENGLISH
    )


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        run_toxicity_scoring(spark, data_dir)
        .where("held_out")
        .join(Extract(spark, data_dir).read("labels"), "doc_id")
    )
    confusion_matrix = row_multiset(held_out_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
