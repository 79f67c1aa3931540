import random
import re
from collections import Counter

from dayfold.llm.quality_rules import METRICS, judge_quality, sketch_signals
from dayfold.session import create_local_df
from tests.llm.helpers import DOCUMENT_COLUMNS, documents, collect_sorted, random_words


def expected_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def text_with_symbols(seed, num_symbols: int) -> str:
    return " ".join(random_words(seed, 100)) + "#" * num_symbols


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(3), [
        "a",
        "B",
        "é😀",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(200)]
    texts += [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        " ".join(random_words(1, 40_000) * 2),
        None,
    ]
    quality_df = judge_quality(documents(spark, texts))
    assert collect_sorted(quality_df, *METRICS) == [
        expected_metrics(text or "") for text in texts
    ]


def test_base_rule_boundary_values(spark):
    def make_repetitive_text(num_words: int) -> str:
        return " ".join(
            [
                *random_words(1, 25),
                *random_words(2, num_words - 50),
                *random_words(1, 25),
            ]
        )

    texts = [
        " ".join(random_words(0, 49)),
        " ".join(random_words(0, 50)),
        make_repetitive_text(99),
        make_repetitive_text(100),
        "",
        None,
    ]
    assert collect_sorted(judge_quality(documents(spark, texts)), "kept") == [
        False,
        True,
        False,
        True,
        False,
        False,
    ]


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    baseline_rows = [(text_with_symbols(i, 0), "en", "news") for i in range(300)]
    baseline_rows += [
        (text_with_symbols(i, 30 + i % 20), None, "code") for i in range(60)
    ]
    groups = [
        ("en", "news"),
        (None, "code"),
        (None, "small"),
        ("en", None),
        ("rare", "small"),
    ]
    probe_rows = [(text_with_symbols("probe", 40), *group) for group in groups]
    docs_df = create_local_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(probe_rows + baseline_rows)],
        DOCUMENT_COLUMNS,
    )
    rejected = (False, ["symbol_rate"])
    accepted = (True, [])
    actual = collect_sorted(judge_quality(docs_df), "kept", "failed_signals")
    assert actual == [
        rejected,
        accepted,
        accepted,
        rejected,
        rejected,
        *[accepted] * len(baseline_rows),
    ]

    sketches_df = sketch_signals(docs_df.where("doc_id % 2 = 0")).union(
        sketch_signals(docs_df.where("doc_id % 2 = 1"))
    )
    new_batch_df = docs_df.where("doc_id < 5").replace(
        {"small": "unseen", "rare": "unseen"}
    )
    assert collect_sorted(
        judge_quality(new_batch_df, sketches=sketches_df), "kept"
    ) == [False, True, True, False, False]
