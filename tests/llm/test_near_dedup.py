import numpy as np
import pytest

from dayfold.llm.hashing import splitmix64
from dayfold.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    fast_sketch,
    mark_near_duplicates,
)
from dayfold.session import create_local_df
from tests.helpers import row_multiset
from tests.llm.helpers import (
    documents,
    replace_words,
    collect_sorted,
    brute_force_components,
    random_words,
)


@pytest.mark.parametrize("size", [5, 50, 50_000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    def estimate_jaccard(trial: int) -> float:
        values = splitmix64(
            np.arange(trial * size, (trial + 1) * size, dtype=np.uint64)
        )
        full_sketch = fast_sketch(values, 512)
        subset_sketch = fast_sketch(values[: size * 4 // 5], 512)
        assert len(set(full_sketch)) == 512
        return np.mean(full_sketch == subset_sketch)

    estimates = [estimate_jaccard(trial) for trial in range(60)]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 1.3 * (0.8 * 0.2 / 512) ** 0.5


def test_connected_components_match_brute_force(spark):
    texts = [replace_words(random_words(i % 2, 131), i % 9, i) for i in range(400)]
    texts += [
        " ".join(random_words("chain", 400)[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [" ".join(random_words("sizes", length)) for length in range(60, 140, 9)]
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    expected = brute_force_components(
        len(texts),
        lambda a, b: 5 * len(shingles[a] & shingles[b])
        >= 4 * len(shingles[a] | shingles[b]),
    )
    marked_df = mark_near_duplicates(documents(spark, texts))
    assert collect_sorted(marked_df, "n_shingles", "component_id") == list(
        zip(map(len, shingles), expected)
    )
    assert 100 < len(set(expected)) < 300


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    long_doc_words = random_words("long", 50_000)
    texts = [
        "a b c d e f",
        "A\tb\nc  d e",
        "g h i j k",
        "g h i j",
        "É",
        "é",
        "é ",
        "",
        " ",
        None,
    ]
    texts += [" ".join(long_doc_words), replace_words(long_doc_words, 900, 0)]
    marked_df = mark_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=2)
    )
    assert collect_sorted(marked_df, "component_id") == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
        10,
    ]
    assert collect_sorted(marked_df, "n_shingles")[:10] == [
        5,
        4,
        4,
        3,
        1,
        1,
        1,
        0,
        0,
        0,
    ]
    assert collect_sorted(marked_df, "kept = (doc_id = component_id)") == [True] * len(
        texts
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (5, "a"),
        (5, "a"),
        (5, "A"),
        (None, "b"),
        (None, "B"),
        (5, "c"),
        (7, ""),
        (8, ""),
        (8, ""),
    ]
    deduped_df = drop_near_duplicates(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )
    assert row_multiset(deduped_df, "doc_id", "lower(text)") == row_multiset(
        [(5, "a"), (None, "b"), (5, "c"), (7, ""), (8, "")]
    )
