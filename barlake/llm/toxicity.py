"""Toxicity scoring with a weighted lexicon.

Texts are normalized (see :mod:`barlake.llm.folding`), and one Aho-Corasick automaton finds all terms and exception
phrases in a single pass. Matches inside an exception phrase are ignored. The weights of the remaining matches are
summed, divided by the square root of the text length and converted to a probability.

The default lexicon contains a few English insults. :func:`learn_lexicon` adds words and stems, in any language, that
predict toxicity in a labelled sample, and fits all weights.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.batches import (
    as_list,
    broadcast_cached_factory,
    slice_by_bytes,
    to_struct_array,
    text_udf,
)
from barlake.llm.folding import (
    normalize_texts,
    normalize_with_ambiguous_edges,
    plain_reading,
    iter_word_variants,
)
from barlake.llm.labels import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    sample_labelled_documents,
)
from barlake.llm.logistic import fit_nonnegative, sigmoid
from barlake.scratch import materialize, temporary_tables

# Common English insults.
INSULTS = "asshole* bastard* bitch* cretin* dumbass* fuck* idiot* imbecile* loser* moron* scum scumbag* stupid".split()
# Allowlist of harmless phrases containing a word that is an insult in other contexts.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "idiotype*",
    "keep it simple stupid",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "winners and losers",
)
INSULT_WEIGHT = 4.0
# Added to the word count so that a single match does not give a very short text an extreme score.
PADDING_WORDS = 100
STEM_LENGTHS = range(4, 9)
MIN_TOXIC_DOCUMENTS = 2
MIN_PRECISION = 0.5
L2_PENALTY = 0.01


@dataclass(frozen=True)
class Lexicon:
    """The ``weights`` of words, phrases and stems, and the ``bias`` (log-odds of a text with no matches).

    ``stem*`` matches any word with that prefix; ``stem+`` requires at least one more character after the prefix.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, INSULT_WEIGHT)
    )
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = -3.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and sorted, distinct matched ``terms``.

    Null or empty texts have no matches, so their score depends only on the bias.
    """
    toxicity = _toxicity_column(docs.sparkSession, lexicon).alias("found")
    return docs.select("doc_id", toxicity).select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Does not shuffle."""
    return docs.filter(
        _toxicity_column(docs.sparkSession, lexicon)["score"] < threshold
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` using at most ``max_rows`` documents with a toxicity ``label``.

    Total text size is capped at ``max_bytes``, which bounds the terms and matches held on the driver during fitting.

    Documents are deduplicated by normalized text and labelled toxic if at least half of the duplicates are. All words
    and stems that occur mostly in toxic texts are candidates. Their weights are fitted jointly, so a word that only
    co-occurs with real insults gets a near-zero weight. Returns ``base_lexicon`` unchanged unless the sample contains
    both toxic and non-toxic examples.
    """
    with temporary_tables():
        normalize_udf = text_udf(
            lambda texts: pa.array(normalize_with_ambiguous_edges(texts)), "string"
        )
        sample = sample_labelled_documents(
            docs.select("doc_id", "text"), labels, max_rows, max_bytes
        )
        by_text = sample.select(
            "doc_id", "label", normalize_udf("text").alias("text")
        ).groupBy("text")
        majority_label = (F.avg("label") >= 0.5).cast("int").alias("label")
        sample = materialize(
            by_text.agg(F.min("doc_id").alias("doc_id"), majority_label)
        )
        n_rows, toxic_fraction = sample.agg(F.count("*"), F.avg("label")).first()
        if not n_rows or toxic_fraction in (0, 1):
            return base_lexicon
        base_patterns = set(_build_patterns(base_lexicon.weights))
        candidates = _find_candidate_terms(sample)
        terms = [
            *base_lexicon.weights,
            *(
                term
                for term, pattern in zip(candidates, _build_patterns(candidates))
                if pattern not in base_patterns
            ),
        ]
        get_matcher = broadcast_cached_factory(
            docs.sparkSession, lambda: _LexiconMatcher(terms, base_lexicon.exceptions)
        )
        densities_udf = text_udf(
            lambda texts: pa.array(
                map(get_matcher().densities, as_list(texts)),
                pa.map_(pa.int32(), pa.float64()),
            ),
            "map<int, double>",
        )
        training_table = (
            sample.select("doc_id", "label", densities_udf("text").alias("terms"))
            .toArrow()
            .sort_by("doc_id")
        )
    *weights, bias = _fit_term_weights(
        training_table,
        np.array(
            [
                *(base_lexicon.weights.get(term, 0.0) for term in terms),
                base_lexicon.bias,
            ]
        ),
    ).tolist()
    return replace(
        base_lexicon,
        weights={term: weight for term, weight in zip(terms, weights) if weight > 0},
        bias=bias,
    )


def _fit_term_weights(training_table: pa.Table, priors: np.ndarray) -> np.ndarray:
    """Fit the model and return the term weights followed by the bias.

    An easily separable sample lowers the bias, which would then outweigh base lexicon terms missing from the sample.
    To compensate, the model is refitted with the priors scaled in proportion to the bias.
    """
    features = training_table["terms"].combine_chunks()
    row_indices = np.repeat(np.arange(len(features)), np.diff(features.offsets))
    training_data = (
        row_indices,
        features.keys.to_numpy(),
        features.items.to_numpy(),
        training_table["label"].to_numpy(),
    )
    bias = fit_nonnegative(*training_data, priors, L2_PENALTY)[-1]
    return fit_nonnegative(
        *training_data,
        priors * (bias / priors[-1] if bias < priors[-1] < 0 else 1),
        L2_PENALTY,
    )


def _find_candidate_terms(sample: DataFrame) -> list[str]:
    """Return the sorted words and stems that meet the ``MIN_TOXIC_DOCUMENTS`` and ``MIN_PRECISION`` thresholds."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                doc_counts, toxic_counts = Counter(), Counter()
                for text, label in zip(
                    as_list(batch["text"][row_slice]),
                    as_list(batch["label"][row_slice]),
                ):
                    words = set(plain_reading(text).split())
                    terms = words | {
                        f"{word[:n]}+"
                        for n in STEM_LENGTHS
                        for word in words
                        if len(word) > n
                    }
                    doc_counts.update(terms)
                    if label:
                        toxic_counts.update(terms)
                if doc_counts:
                    n_toxic = [toxic_counts.get(term, 0) for term in doc_counts]
                    yield pa.record_batch(
                        {
                            "term": [*doc_counts],
                            "n_all": [*doc_counts.values()],
                            "n_toxic": n_toxic,
                        }
                    )

    counts = sample.mapInArrow(
        count_terms, "term string, n_all long, n_toxic long"
    ).groupBy("term")
    counts = counts.agg(
        F.sum("n_all").alias("n_all"), F.sum("n_toxic").alias("n_toxic")
    )
    n_all, n_toxic = F.col("n_all"), F.col("n_toxic")
    candidates = counts.filter(
        (n_toxic >= MIN_TOXIC_DOCUMENTS) & (n_toxic >= MIN_PRECISION * n_all)
    )
    return sorted(as_list(candidates.select("term").toArrow()["term"]))


def _toxicity_column(spark: SparkSession, lexicon: Lexicon) -> Column:
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    bias = lexicon.bias
    get_matcher = broadcast_cached_factory(
        spark, lambda: _LexiconMatcher(terms, lexicon.exceptions)
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        densities = list(
            map(get_matcher().densities, normalize_with_ambiguous_edges(texts))
        )
        logits = np.array(
            [
                bias
                + sum(weights[term_id] * density for term_id, density in row.items())
                for row in densities
            ]
        )
        matched_terms = pa.array(
            [sorted(terms[term_id] for term_id in row) for row in densities],
            pa.list_(pa.string()),
        )
        return to_struct_array(score=sigmoid(logits), terms=matched_terms)

    return text_udf(score_texts, "struct<score double, terms array<string>>")("text")


class _LexiconMatcher:
    """Aho-Corasick matcher for normalized texts.

    The main automaton maps each pattern to its length and term id, with a term id of None for exceptions. A second
    automaton indexes the individual words of all patterns and is used to resolve words with ambiguous edges.
    """

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._must_go_on = {
            term_id for term_id, term in enumerate(terms) if term.endswith("+")
        }
        self._automaton = Automaton()
        self._known_words = Automaton()
        for term_id, pattern in [
            *enumerate(_build_patterns(terms)),
            *((None, pattern) for pattern in _build_patterns(exceptions)),
        ]:
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), term_id))
                for word in re.findall(r"(?=( \S+ ?))", pattern):
                    self._known_words.add_word(word, True)
        self._automaton.make_automaton()
        self._known_words.make_automaton()

    def densities(self, normalized_text: str) -> dict[int, float]:
        """Return length-normalized match counts by term id, excluding matches inside exception phrases."""
        if not len(self._automaton):
            return {}
        if not normalized_text.islower():
            normalized_text = " ".join(
                [
                    word if word.islower() else self._read(word)
                    for word in normalized_text.split()
                ]
            )
        matches: list[tuple[int, int]] = []
        padded, exception_end = f" {normalized_text} ", -1
        for end, (length, term_id) in self._automaton.iter(padded):
            start = end + 1 - length
            if term_id is None:
                exception_end = end
                while matches and matches[-1][0] >= start:
                    matches.pop()
            elif start >= exception_end and not (
                term_id in self._must_go_on and padded[end + 1] == " "
            ):
                matches.append((start, term_id))
        if not matches:
            return {}
        scale = math.sqrt(
            PADDING_WORDS / (normalized_text.count(" ") + 1 + PADDING_WORDS)
        )
        return {
            term_id: count * scale
            for term_id, count in Counter(term_id for _, term_id in matches).items()
        }

    def _read(self, word: str) -> str:
        known_variants = (
            variant
            for variant in iter_word_variants(word)
            if any(self._known_words.iter(f" {variant} "))
        )
        return next(known_variants, None) or plain_reading(word)


def _build_patterns(entries: Iterable[str]) -> list[str]:
    """Convert lexicon entries to normalized search patterns, with spaces marking required word boundaries."""
    entries = list(entries)
    normalized = normalize_texts(pa.array(entries, pa.string()))
    return [
        f" {text}" if entry.endswith(("*", "+")) else f" {text} "
        for entry, text in zip(entries, normalized)
    ]
