"""Toxicity scoring based on a weighted lexicon.

Text is normalized to undo homoglyph and leetspeak obfuscation, then a single Aho-Corasick pass finds all terms
and exception phrases. The score is 1 - exp(-d), where d is the total match weight per hundred words.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from dayfold.llm.columns import with_derived_columns, text_or_empty

THRESHOLD = 0.3

# Added to every word count so that a single mild term does not flag a short text.
_SMOOTHING_WORDS = 100

# Cyrillic, Greek and other homoglyphs of each Latin letter.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒЬ",
    "c": "сСϲϹ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝո",
    "o": "оОοΟօ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

# Soft hyphen and zero-width characters.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Maps leetspeak digits and symbols to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("0134578@$!", "oieastbasi")

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
} | dict.fromkeys(_INVISIBLE_CHARS, "")
_OBFUSCATION_PATTERN = re.compile(f"[{''.join(_HOMOGLYPH_TO_LATIN)}]")
_LEET_CHAR_PATTERN = re.compile(r"[0-9@$!]")
_WORD_PATTERN = re.compile(r"[^\W_]+")
_WORD_WITH_SYMBOLS_PATTERN = re.compile(
    r"(?:(?<![@$])\$)?[^\W_]+(?:[@$!]{1,2}[^\W_]+)*"
)


@dataclass(frozen=True)
class Lexicon:
    """Term ``weights`` and the exception phrases in which those terms are ignored.

    A term is a word or phrase and matches whole words. A term ending in ``*`` is a prefix and matches any
    longer word that starts with it.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


# Common English insults, weighted by how likely they are to be abusive, and benign phrases that contain them.
BASIC_ENGLISH = Lexicon(
    weights=dict.fromkeys(
        "asshole bastard bitch cretin dumbass idiot idiot* imbecile moron moron* scumbag".split(),
        2,
    )
    | dict.fromkeys(["go to hell", "kill yourself", "piece of shit", "shut up"], 2)
    | dict.fromkeys(
        "disgusting dumb jerk loser losers pathetic scum stupid vermin worthless".split(),
        1,
    )
    | dict.fromkeys("clown filthy fool freak garbage trash ugly useless".split(), 0.3),
    exceptions=(
        "circus clown",
        "garbage can",
        "garbage collection",
        "garbage collector",
        "idiot proof",
        "jerk chicken",
        "keep it simple stupid",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag",
        "trash can",
        "winners and losers",
    ),
)


def normalize_words(text: str) -> list[str]:
    """Tokenize text into lowercase words, replacing homoglyphs and leetspeak with Latin letters.

    Digits are replaced only in non-numeric words, and symbols only if the word continues after them.
    """
    normalized = _OBFUSCATION_PATTERN.sub(
        lambda match: _HOMOGLYPH_TO_LATIN[match[0]], unicodedata.normalize("NFKC", text)
    ).casefold()
    if not _LEET_CHAR_PATTERN.search(normalized):
        return _WORD_PATTERN.findall(normalized)
    words = _WORD_WITH_SYMBOLS_PATTERN.findall(normalized)
    return [
        (
            word
            if word.isalpha() or word.isdigit()
            else word.translate(_LEET_SUBSTITUTIONS)
        )
        for word in words
    ]


def _to_match_string(words: Sequence[str]) -> str:
    """Join and pad words with spaces, mapping ``l`` to ``i`` because ``1`` can stand for either."""
    return f" {' '.join(words)} ".replace("l", "i")


class LexiconMatcher:
    """Aho-Corasick matcher for a lexicon. If terms normalize to the same pattern, the highest weight is used."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        terms = [
            (term, term) for term in sorted(lexicon.weights, key=lexicon.weights.get)
        ]
        for phrase, term in [
            *terms,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := normalize_words(phrase):
                pattern = _to_match_string(words)[
                    : -1 if phrase.endswith("*") else None
                ]
                self._automaton.add_word(pattern, (term, len(pattern)))
        self._automaton.make_automaton()

    def rates(self, text: bytes) -> dict[str, float]:
        """Return each term's smoothed frequency per hundred words, excluding matches inside exception phrases."""
        words = normalize_words(text.decode(errors="replace"))
        match_string = _to_match_string(words)
        matches = []
        exception_positions = set()
        for end_index, (term, length) in (
            self._automaton.iter(match_string) if len(self._automaton) else ()
        ):
            span = range(end_index - length + 1, end_index + 1)
            if term is None:
                exception_positions.update(span)
            elif match_string[end_index] == " " or match_string[end_index + 1] != " ":
                matches.append((term, span))
        counts = Counter(
            term for term, span in matches if not exception_positions.issuperset(span)
        )
        return {
            term: 100 * count / (len(words) + _SMOOTHING_WORDS)
            for term, count in counts.items()
        }


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = BASIC_ENGLISH, threshold: float = THRESHOLD
) -> DataFrame:
    """Score the ``text`` column, adding ``score`` (0 to 1), the sorted matched ``terms`` and ``predicted``.

    ``predicted`` is 1 if the score is at or above ``threshold``, else 0. The score depends only on the text,
    which is never truncated. Null or empty text scores 0, as does any text if the lexicon is empty. Duplicate
    rows get the same result, and empty input returns no rows.
    Existing columns with the same names as the output columns are overwritten.
    """

    def score_matches(rates: dict[str, float]) -> tuple[float, list[str]]:
        return 1 - math.exp(
            -sum(lexicon.weights[term] * rate for term, rate in rates.items())
        ), sorted(rates)

    @arrow_udf("score double, terms array<string>")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        result_type = pa.struct(
            [("score", pa.float64()), ("terms", pa.list_(pa.string()))]
        )
        for texts in batches:
            yield pa.array(
                [score_matches(matcher.rates(text.as_py())) for text in texts],
                result_type,
            )

    return with_derived_columns(
        docs,
        toxicity(text_or_empty().cast("binary")),
        lambda result: {
            "score": result.score,
            "terms": result.terms,
            "predicted": (result.score >= threshold).cast("int"),
        },
    )
