"""Distributed stupid-backoff scoring (Brants et al., "Large Language Models in Machine Translation", 2007).

Scores are computed with aggregations and joins, so the model is never collected on a single node:

1. Documents are hash-partitioned into blocks, and each block is exploded into its distinct n-grams and their counts.
2. The n-grams are bucketed by hash and summed into the count table.
3. The count table is joined to the exploded n-grams within each bucket.
4. The joined counts are shuffled back to their block, where every word backs off to its longest known n-gram and the
   log scores are summed per document.

Counts are pre-aggregated per block, so frequent words do not skew the buckets. The n-grams of each block and bucket are
packed into one row, as a sorted run of about five bytes per n-gram. More blocks mean shorter runs; in the worst case, a
step processes one row per n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from barlake.llm.batches import as_bytes, as_list, text_udf
from barlake.llm.runs import pack_runs, unpack_runs
from barlake.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch
from barlake.session import get_shuffle_partitions

MIN_BLOCK_BYTES = 256 << 10
# Odd multiplier used in Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BUCKET_KEY = ["n", "bucket"]
_COUNTS_SCHEMA = "n long, bucket long, hashes binary, counts binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backoffs long, n_unknown long, log10_score double"
)


def stupid_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 8 << 20,
    hash_bits: int = 53,
) -> DataFrame:
    """Score each document using n-gram counts from ``corpus``, or by default from all other documents (leave-one-out).

    Text is tokenized on ASCII whitespace and punctuation, with A-Z lowercased. A word's score is the count of the
    longest known n-gram ending in it, divided by the count of that n-gram's context, times ``backoff`` per backoff
    step. Unigram counts are divided by the corpus word count. An unknown word backs off once more and gets count 1.

    Returns ``doc_id``, ``n_words``, ``n_backoffs`` (backoff steps), ``n_unknown``, the summed ``log10_score`` and the
    ``perplexity``. A text without words scores 0 and has a null perplexity. Each row is treated as a separate document,
    so duplicate rows contribute to each other's counts.

    A task needs about twenty times ``block_bytes`` of memory, and larger blocks shuffle less. N-grams are keyed by a
    hash of ``hash_bits`` bits, up to 62. By default, among a billion distinct n-grams, one in nine million collides.
    If collisions are unacceptable, use :func:`barlake.llm.exact_backoff.exact_backoff_scores`.
    """
    if order < 1 or not 0 < backoff <= 1 or not 0 < hash_bits <= 62:
        raise ValueError(
            "order must be at least 1, backoff above 0 and at most 1, and hash_bits at most 62"
        )
    leave_one_out = corpus is None
    blocks, n_blocks = _group_by_content_hash(docs, block_bytes)
    corpus_blocks, n_corpus_blocks = (
        (None, 0) if leave_one_out else _group_by_content_hash(corpus, block_bytes)
    )
    processor = _NgramProcessor(order, hash_bits, n_blocks + n_corpus_blocks)

    def explode_ngrams(grouped_docs: GroupedData) -> DataFrame:
        return grouped_docs.applyInArrow(
            lambda block: processor.explode(block), f"{_COUNTS_SCHEMA}, block long"
        )

    doc_ngrams = explode_ngrams(blocks)
    corpus_ngrams = doc_ngrams if leave_one_out else explode_ngrams(corpus_blocks)
    # An n-gram that occurs only once appears in no other document, so leave-one-out scoring can drop it.
    count_table = corpus_ngrams.groupBy(*_BUCKET_KEY).applyInArrow(
        lambda runs: processor.count(runs, 1 + leave_one_out), _COUNTS_SCHEMA
    )
    joined = (
        doc_ngrams.groupBy(*_BUCKET_KEY)
        .cogroup(count_table.groupBy(*_BUCKET_KEY))
        .applyInArrow(
            lambda runs, counts: processor.join(runs, counts),
            "n long, bucket long, block long, totals binary",
        )
    )

    def score_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        words = _words(block)
        return _sum_scores(
            block["doc_id"],
            words,
            processor.counts_by_word(words, totals, leave_one_out),
            backoff,
        )

    scores = blocks.cogroup(joined.groupBy("block")).applyInArrow(
        score_block, _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


@dataclass(frozen=True)
class _NgramProcessor:
    """Per-task n-gram operations. A bucket is a hash range for n-grams of a single order."""

    order: int
    hash_bits: int
    n_buckets: int

    def explode(self, block: pa.Table) -> pa.Table:
        by_order = (
            (n, np.unique(hashes, return_counts=True))
            for n, _, hashes in self._hash(_words(block))
        )
        runs = pa.concat_tables(
            self._as_runs(n, *hash_counts) for n, hash_counts in by_order
        )
        return runs.append_column("block", pa.repeat(block["block"][0], len(runs)))

    def count(self, runs: pa.Table, min_count: int) -> pa.Table:
        hashes, inverse = np.unique(self._hashes_of(runs)[0], return_inverse=True)
        totals = np.bincount(inverse, unpack_runs(runs["counts"])[0]).astype(np.int64)
        return self._as_runs(
            runs["n"][0].as_py(),
            hashes[totals >= min_count],
            totals[totals >= min_count],
        )

    def join(self, runs: pa.Table, count_table: pa.Table) -> pa.Table:
        """Left join the runs to the count table, preserving order within each run. Unmatched n-grams get count 0."""
        (query_hashes, bounds), known_hashes = (
            self._hashes_of(runs),
            self._hashes_of(count_table)[0],
        )
        indices = np.searchsorted(known_hashes, query_hashes)
        totals = np.append(unpack_runs(count_table["counts"])[0], 0)[indices] * (
            np.append(known_hashes, -1)[indices] == query_hashes
        )
        return runs.select([*_BUCKET_KEY, "block"]).append_column(
            "totals", pack_runs(totals, bounds)
        )

    def counts_by_word(
        self, words: WordBatch, joined: pa.Table, leave_one_out: bool
    ) -> Iterator[np.ndarray]:
        """Yield, for each order, the count of the n-gram ending at each word, or NaN if too few words precede it."""
        doc_indices = words.owners()
        for n, is_end, hashes in self._hash(words):
            totals = unpack_runs(
                joined.filter(pc.equal(joined["n"], n)).sort_by("bucket")["totals"]
            )[0]
            ngram_ids = np.unique(hashes, return_inverse=True)[1]
            counts = np.full(len(doc_indices), np.nan)
            counts[is_end] = totals[ngram_ids]
            if leave_one_out:
                _, inverse, doc_counts = np.unique(
                    doc_indices[is_end] * len(totals) + ngram_ids,
                    return_inverse=True,
                    return_counts=True,
                )
                counts[is_end] -= doc_counts[inverse]
            yield np.maximum(counts, 0)

    def _hash(self, words: WordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each order ``n``, a mask of the words that end an n-gram, and the hashes of those n-grams.

        Every word also ends the empty n-gram (``n = 0``), so its count is the corpus size.
        """
        vocabulary, word_ids = words.vocabulary()
        word_hashes = np.fromiter(
            map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[word_ids]
        positions = np.arange(len(word_ids)) - np.repeat(
            words.bounds[:-1], words.counts()
        )
        hashes = np.zeros(len(word_ids), np.uint64)
        for n in range(self.order + 1):
            if n:
                hashes = (
                    np.roll(hashes ^ hashes >> 29, 1) * HASH_MULTIPLIER + word_hashes
                ) * HASH_MULTIPLIER
            is_end = positions >= n - 1
            yield n, is_end, (hashes[is_end] >> (64 - self.hash_bits)).view(np.int64)

    def _bucket_width(self) -> int:
        return (1 << self.hash_bits) // self.n_buckets + 1

    def _as_runs(self, n: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack sorted hashes and counts into one row per bucket, delta-encoding the hashes from the bucket start."""
        buckets, offsets = np.divmod(hashes, self._bucket_width())
        run_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        deltas = np.diff(offsets, prepend=0)
        bounds = np.append(run_starts, len(hashes))
        deltas[run_starts] = offsets[run_starts]
        packed_columns = {
            "hashes": pack_runs(deltas, bounds),
            "counts": pack_runs(counts, bounds),
        }
        return pa.table(
            {
                "n": np.full(len(run_starts), n),
                "bucket": buckets[run_starts],
                **packed_columns,
            }
        )

    def _hashes_of(self, runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the decoded hashes of all runs, and the run boundaries."""
        deltas, bounds = unpack_runs(runs["hashes"])
        prefix_sums = np.cumsum(deltas)
        run_starts = bounds[:-1]
        run_offsets = (
            runs["bucket"].to_numpy() * self._bucket_width()
            + deltas[run_starts]
            - prefix_sums[run_starts]
        )
        return prefix_sums + np.repeat(run_offsets, np.diff(bounds)), bounds


def _group_by_content_hash(
    docs: DataFrame, block_bytes: int
) -> tuple[GroupedData, int]:
    """Group compressed texts into blocks by content hash, so that blocks are deterministic across task retries."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    min_parallelism = min(
        get_shuffle_partitions(docs.sparkSession), math.ceil(n_bytes / MIN_BLOCK_BYTES)
    )
    n_blocks = max(math.ceil(n_bytes / block_bytes), min_parallelism)

    def compress(texts: pa.Array) -> pa.Array:
        normalized = (
            text.translate(PUNCTUATION_SPLIT_TABLE) for text in as_bytes(texts)
        )
        return pa.array(map(ZstdCompressor(1).compress, normalized), pa.binary())

    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block")
    rows = docs.select(
        block,
        F.col("doc_id").cast("long"),
        text_udf(compress, "binary")("text").alias("compressed"),
    )
    return rows.groupBy("block"), n_blocks


def _words(block: pa.Table) -> WordBatch:
    texts = map(ZstdDecompressor().decompress, as_list(block["compressed"]))
    return WordBatch.split(pa.array(texts, pa.binary()), PUNCTUATION_SPLIT_TABLE)


def _sum_scores(
    doc_ids: pa.ChunkedArray,
    words: WordBatch,
    counts: Iterator[np.ndarray],
    backoff: float,
) -> pa.Table:
    corpus_size = next(counts)
    prev_counts = next(counts)
    is_unknown = prev_counts == 0
    ratios = np.maximum(prev_counts, 1) / np.maximum(corpus_size, 1)
    n_backoffs = is_unknown.astype(np.int32)
    for ngram_counts in counts:
        context_counts = np.roll(prev_counts, 1)
        np.divide(
            ngram_counts,
            context_counts,
            out=ratios,
            where=(ngram_counts > 0) & (context_counts > 0),
        )
        n_backoffs += ngram_counts == 0
        prev_counts = ngram_counts
    doc_indices = words.owners()

    def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(doc_ids)).astype(dtype)

    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.counts(),
            "n_backoffs": sum_by_document(n_backoffs, np.int64),
            "n_unknown": sum_by_document(is_unknown, np.int64),
            "log10_score": sum_by_document(
                np.log10(ratios) + n_backoffs * math.log10(backoff), np.float64
            ),
        }
    )
