"""Shared helpers for the corpus tests. All texts, sites and labels in these tests are synthetic."""

import random
from collections.abc import Callable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame

from dayfold.session import create_local_df

DOCUMENT_COLUMNS = "doc_id bigint, text string, lang string, source string"


def random_words(seed, count: int) -> list[str]:
    """Generate random words that are unlikely to overlap across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghjkmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def replace_words(words: list[str], num_edits: int, seed) -> str:
    """Join ``words`` into a text, replacing ``num_edits`` of them at random."""
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    replacements = dict(zip(positions, random_words(f"edit {seed}", num_edits)))
    return " ".join(
        replacements.get(position, word) for position, word in enumerate(words)
    )


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create one document per text, with IDs starting at 0 and the same language and source."""
    return create_local_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_COLUMNS,
    )


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by the first column of ``df``."""
    sorted_rows = sorted(
        df.selectExpr(df.columns[0], *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in sorted_rows]


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Compute connected components by checking every pair of nodes."""
    labels = list(range(num_nodes))
    for i, j in combinations(range(num_nodes), 2):
        if labels[i] != labels[j] and has_edge(i, j):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
