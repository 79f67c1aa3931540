"""Fit a toxicity lexicon's terms and weights from labelled documents in any language.

Spark computes the document frequency of each word and stem per class, and those that are far more frequent in
toxic documents become candidates. Most candidates only co-occur with toxic terms, so the weights are fitted
jointly: a term retains weight only if it explains toxic documents that the other terms do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count_if,
    explode,
    inline,
    length,
    lit,
    log,
    substring,
    when,
    xxhash64,
)

from dayfold.llm.columns import text_or_empty
from dayfold.llm.toxicity import BASIC_ENGLISH, Lexicon, LexiconMatcher, normalize_words
from dayfold.operators.joins import broadcast_by_row_count
from dayfold.session import scratch_tables

MAX_EXAMPLES = 100_000
MAX_TERMS = 10_000

_STEM_LENGTHS = range(4, 9)
_MIN_TOXIC_DOCUMENTS = 2
_MIN_RATE_RATIO = 5

# Prior strength: equivalent to observing the term in one document at this rate per hundred words.
_PRIOR_EXPOSURE = 1.0
_EM_ITERATIONS = 300
_MIN_WEIGHT = 0.01


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    prior: Lexicon = BASIC_ENGLISH,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend and reweight ``prior`` using ``labels`` (``doc_id``, and ``toxic`` as 0 or 1) for a subset of ``docs``.

    The fit uses at most ``max_examples`` labelled documents, sampled by a hash of their id, and considers at most
    ``max_terms`` new terms. Labels with a null or no matching document are ignored. For duplicate ids, the
    maximum label and text are used. Returns ``prior`` unless there are both toxic and clean examples.
    """
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").cast("boolean").alias("toxic"))
        .dropna()
    )
    sampled_labels = broadcast_by_row_count(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples),
        max_examples,
    )
    labelled = docs.select("doc_id", text_or_empty().cast("binary").alias("text")).join(
        sampled_labels, "doc_id"
    )
    with scratch_tables(docs.sparkSession) as store:
        examples = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        examples, metrics = store(examples, toxic=count_if("toxic"))
        if not 0 < metrics["toxic"] < metrics["rows"]:
            return prior
        candidate_terms = _select_candidate_terms(
            examples, metrics["toxic"], metrics["rows"] - metrics["toxic"], max_terms
        )
        candidate_lexicon = Lexicon(
            dict.fromkeys(candidate_terms, 0.0) | dict(prior.weights), prior.exceptions
        )
        matches, _ = store(_match_terms(examples, candidate_lexicon))
        exposures = dict(matches.groupBy("term").sum("rate").collect())
        toxic_matches = (
            matches.where("toxic").select("doc_id", "term", "rate").toArrow()
        )
    weights = _fit_weights(
        candidate_lexicon, exposures, toxic_matches, metrics["toxic"], metrics["rows"]
    )
    return Lexicon(
        {term: round(weight, 6) for term, weight in weights if weight >= _MIN_WEIGHT},
        prior.exceptions,
    )


def _select_candidate_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> list[str]:
    """Select the words and stems with the strongest evidence of being overrepresented in toxic documents."""

    @arrow_udf("array<string>")
    def distinct_words_udf(texts: pa.Array) -> pa.Array:
        word_sets = (
            set(normalize_words(text.as_py().decode(errors="replace")))
            for text in texts
        )
        return pa.array(
            [pa.array(words, pa.string()) for words in word_sets], pa.list_(pa.string())
        )

    word_counts = (
        examples.select("toxic", explode(distinct_words_udf("text")).alias("word"))
        .groupBy("word")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
    )
    stems = (
        when(length("word") > n, concat(substring("word", 1, n), lit("*")))
        for n in _STEM_LENGTHS
    )
    terms = word_counts.withColumn("term", explode(array("word", *stems))).dropna(
        subset=["term"]
    )
    term_counts = terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    ratio = (col("toxic") / num_toxic) / ((col("clean") + 1) / num_clean)
    candidates = term_counts.where(
        (col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (ratio >= _MIN_RATE_RATIO)
    )
    return [
        row.term
        for row in candidates.orderBy((col("toxic") * log(ratio)).desc(), "term").take(
            max_terms
        )
    ]


def _match_terms(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per example and matched ``term`` (as its index in the lexicon), with the term's ``rate``."""
    term_to_index = {term: index for index, term in enumerate(lexicon.weights)}

    @arrow_udf("array<struct<term int, rate double>>")
    def term_rates_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        match_type = pa.struct([("term", pa.int32()), ("rate", pa.float64())])
        for texts in batches:
            doc_rates = (matcher.rates(text.as_py()) for text in texts)
            indexed_rates = [
                [(term_to_index[term], rate) for term, rate in rates.items()]
                for rates in doc_rates
            ]
            yield pa.array(indexed_rates, pa.list_(match_type))

    return examples.select("doc_id", "toxic", inline(term_rates_udf("text")))


def _fit_weights(
    lexicon: Lexicon,
    exposures: dict[int, float],
    toxic_matches: pa.Table,
    num_toxic: int,
    num_examples: int,
) -> Iterator[tuple[str, float]]:
    """Fit the term weights that best predict the labels, using expectation maximisation.

    The score is the probability of at least one event if each match generates events at its weight's rate. The
    E-step allocates each toxic document's expected events among its terms and a background rate, which absorbs
    label noise. The M-step divides each term's events by its exposure across all documents.
    """
    _, doc_index = np.unique(toxic_matches["doc_id"].to_numpy(), return_inverse=True)
    term_index = toxic_matches["term"].to_numpy()
    rate = toxic_matches["rate"].to_numpy()
    prior = np.array(list(lexicon.weights.values()), float)
    exposure = np.array([exposures.get(index, 0.0) for index in range(len(prior))])
    weights = np.ones(len(prior))
    background_rate = num_toxic / num_examples
    for _ in range(_EM_ITERATIONS):
        toxic_prob = -np.expm1(
            -background_rate
            - np.bincount(doc_index, weights[term_index] * rate, num_toxic)
        )
        expected_events = weights * np.bincount(
            term_index, rate / toxic_prob[doc_index], len(prior)
        )
        weights = (expected_events + _PRIOR_EXPOSURE * prior) / (
            exposure + _PRIOR_EXPOSURE
        )
        background_rate = (1 + background_rate * (1 / toxic_prob).sum()) / num_examples
    return zip(lexicon.weights, weights.tolist())
