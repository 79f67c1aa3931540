import random

import pytest
from pyspark.sql.functions import col

from dayfold.llm import decontamination
from dayfold.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    remove_spans,
)
from dayfold.session import create_local_df
from tests.llm.helpers import documents, collect_sorted

ITEM_COLUMNS = "item_id bigint, text string"


def expected_contamination(
    text: str, items: list[tuple[int, str]], ngram_size: int
) -> tuple:
    words = text.split()
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = item_text.split()
        width = min(ngram_size, len(item_words))
        ngrams = (
            [
                item_words[start : start + width]
                for start in range(len(item_words) - width + 1)
            ]
            if item_words
            else []
        )
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(item_ids), bool(matched_positions)


@pytest.mark.parametrize("max_hashes", [1000, 20], ids=["one scan", "several scans"])
@pytest.mark.parametrize(
    "hash_values", [2**63, 5], ids=["sound hashes", "colliding hashes"]
)
def test_contamination_matches_brute_force_search(
    spark, monkeypatch, max_hashes, hash_values
):
    window_hashes = decontamination.window_hashes
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda *args: window_hashes(*args) % hash_values,
    )
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcde", k=length)) for length in range(60)]
    items = [
        (length % 7, " ".join(rng.choices("abcde", k=length)))
        for length in (0, *range(3, 13))
    ]
    marked_df = mark_contamination(
        documents(spark, texts),
        create_local_df(spark, items, ITEM_COLUMNS),
        4,
        max_hashes,
    )
    expected = [expected_contamination(text, items, 4) for text in texts]
    assert (
        collect_sorted(marked_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = create_local_df(
        spark,
        [(1, "What is 2+2, É?"), (None, "secret"), (2, None), (3, "?!")],
        ITEM_COLUMNS,
    )
    texts = [
        "😀 So: WHAT_is 2 2\nÉ! And a Secret.",
        "what is 2 2 é",
        "filler " * 100_000 + "secret",
        "",
        None,
    ]
    marked_df = mark_contamination(documents(spark, texts), benchmark_df)
    assert collect_sorted(marked_df, "n_hit", "item_ids") == [
        (6, [1]),
        (0, []),
        (1, []),
        (0, []),
        (0, []),
    ]
    cleaned_df = marked_df.withColumn("text", remove_spans(col("text"), col("spans")))
    assert collect_sorted(cleaned_df, "text") == [
        "😀 So: ! And a .",
        texts[1],
        "filler " * 100_000,
        "",
        None,
    ]
    assert collect_sorted(
        drop_contaminated(documents(spark, texts), benchmark_df), "doc_id"
    ) == [1, 3, 4]


def test_empty_benchmark_flags_no_documents(spark):
    marked_df = mark_contamination(
        documents(spark, ["some words"]), create_local_df(spark, [], ITEM_COLUMNS)
    )
    assert collect_sorted(marked_df, "n_words", "contaminated") == [(2, False)]
