"""Naive Bayes text quality features from hashed word unigrams, word bigrams and byte 4-grams."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barlake.llm.batches import as_list, broadcast_cached_factory, slice_by_bytes
from barlake.llm.hashing import HASH_MULTIPLIER, mix
from barlake.llm.joins import text_hash
from barlake.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch

N_NGRAM_TYPES = 3
BUCKET_BITS = 17
N_BUCKETS = 1 << BUCKET_BITS
BYTE_NGRAM_SIZE = 4
SMOOTHING = 0.5

# A text's hash bucket indices, one array per n-gram type.
Ngrams = tuple[np.ndarray, ...]
# A text's training label and sample weight, looked up by text hash.
WeightedLabel = tuple[int, float]


def hash_ngrams(texts: pa.Array) -> Iterator[Ngrams]:
    words = WordBatch.split(texts, PUNCTUATION_SPLIT_TABLE)
    distinct_words, word_indices = words.vocabulary()
    hashes = np.fromiter(
        map(xxh64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )[word_indices]
    byte_ngrams = np.ndarray(
        max(len(words.data) - BYTE_NGRAM_SIZE + 1, 0),
        f"<u{BYTE_NGRAM_SIZE}",
        words.data,
        strides=(1,),
    )
    unigrams, bigrams, byte_ngrams = map(
        _bucket_indices,
        (hashes, mix(hashes[:-1]) ^ hashes[1:], byte_ngrams * HASH_MULTIPLIER),
    )
    for start, stop in pairwise(words.bounds.tolist()):
        byte_start = words.starts[start]
        byte_stop = words.starts[stop] - BYTE_NGRAM_SIZE + 1
        yield unigrams[start:stop], bigrams[start : max(start, stop - 1)], byte_ngrams[
            byte_start : max(byte_start, byte_stop)
        ]


def count_ngrams(
    docs: DataFrame, labels_by_hash: Mapping[int, WeightedLabel]
) -> np.ndarray:
    """Return weighted n-gram counts for the labelled texts, indexed by n-gram type, label and hash bucket."""
    get_labels = broadcast_cached_factory(docs.sparkSession, lambda: labels_by_hash)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((N_NGRAM_TYPES, 2, N_BUCKETS))
        for batch in batches:
            texts = batch["text"].fill_null("")
            for row_slice in slice_by_bytes(texts):
                for key, ngrams in zip(
                    as_list(batch["text_hash"][row_slice]),
                    hash_ngrams(texts[row_slice]),
                ):
                    label, weight = get_labels().get(key, (0, 0.0))
                    for ngram_type, buckets in enumerate(ngrams):
                        np.add.at(counts[ngram_type, label], buckets, weight)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    partial_counts = docs.select(text_hash(), "text").mapInArrow(
        count_partition, "cell long, n double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["cell"], totals["n"], N_NGRAM_TYPES * 2 * N_BUCKETS
    ).reshape(N_NGRAM_TYPES, 2, N_BUCKETS)


class Vocabulary:
    """Scores a text's n-grams by their frequencies in low-quality (bad) and high-quality (good) texts."""

    def __init__(self, counts: np.ndarray):
        self._counts = (counts + SMOOTHING).astype(np.float32)
        self._totals = counts.sum(axis=2) + SMOOTHING * N_BUCKETS

    def evidence(
        self, ngrams: Ngrams, held_out_label: WeightedLabel | None = None
    ) -> list[float]:
        """Return the mean log-odds of good vs. bad per n-gram type, then the total log-odds of good vs. uniform noise.

        For a training text, pass its label and weight as ``held_out_label`` to exclude its own counts (leave-one-out).
        """
        mean_log_odds, log_odds_vs_noise = [], 0.0
        for counts, totals, buckets in zip(self._counts, self._totals.copy(), ngrams):
            counts = counts.take(buckets, axis=1)
            if held_out_label:
                label, weight = held_out_label
                _, inverse, occurrences = np.unique(
                    buckets, return_inverse=True, return_counts=True
                )
                counts[label] -= weight * occurrences[inverse]
                totals[label] -= weight * len(buckets)
            bad_score, good_score = np.log(counts).sum(axis=1, dtype=float) - len(
                buckets
            ) * np.log(totals / N_BUCKETS)
            mean_log_odds.append((good_score - bad_score) / max(len(buckets), 1))
            log_odds_vs_noise += good_score
        return [*mean_log_odds, log_odds_vs_noise]


def _bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
