"""Detect benchmark contamination in documents with a prefix-filtered set join.

A window is a word n-gram of a benchmark item; a shorter item forms a single window. A window can only occur where all
its shingles do, so for exact containment the prefix filter needs only one shingle, the rarest.

1. A single scan extracts candidate passages from each document: runs of shingles that may be in the benchmark and are
   long enough to contain a window. Passages are deduplicated across documents.
2. Shingle frequencies are computed over these passages, and each window is joined to them on its rarest shingle.
   Windows are also deduplicated, so an instruction prefixed to every benchmark item is searched for only once.
3. The shingle's offsets align the window with the passage. If the window is within bounds, the words are compared.
4. Items are looked up last, one row each, once per distinct set of windows matched by a document. Items that share a
   window are therefore never collected into one row or replicated for each matching document.

Hashes are only used to generate candidates, so the result is exact. The benchmark is a regular join input of any size.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.batches import to_struct_array, text_udf
from barlake.llm.bloom import BloomFilter, build_bloom_filter
from barlake.llm.joins import text_hash, anti_join_rejected
from barlake.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch
from barlake.operators.joins import salted_join
from barlake.scratch import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
# Stride, in words, for splitting long passages into overlapping chunks.
PIECE_WORDS = 64
# Words are delimited by ASCII whitespace, control characters and punctuation. Assumes A-Z is already lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_PASSAGES_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("passage", pa.binary())]))


@dataclass(frozen=True)
class Overlap:
    """Overlap between documents and a benchmark.

    ``documents`` has ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``text_hash`` and ``window_set`` for each
    input row. ``window_set`` is a digest of the matched windows, or null if there are none. ``items`` has one row per
    ``window_set`` and ``item_id`` (as a string) that contains one of those windows.
    """

    documents: DataFrame
    items: DataFrame


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = 20,
) -> Overlap:
    """Search documents for the windows of ``benchmark``, a DataFrame of ``item_id`` and ``text``.

    A hit is a word covered by a matched window. A document is contaminated if at least one in ``words_per_hit`` of its
    words is a hit.

    Texts without words never match. Items with null ids produce hits but are not listed, and duplicate items are
    listed once. If the benchmark is empty, no document is contaminated.
    """
    item_windows = _extract_item_windows(benchmark, window_words)
    windows = materialize(_deduplicate_windows(item_windows))
    min_window_sizes = dict(
        windows.groupBy("length").agg(F.min(F.size("window"))).collect()
    )
    shingle_filter = build_bloom_filter(
        _explode_window_shingles(windows).select("shingle"), "seen"
    )

    scan_udf = text_udf(
        lambda texts: _find_passages(
            texts, shingle_filter, min_window_sizes, window_words
        ),
        "struct<n_words long, passages array<struct<start int, passage binary>>>",
    )
    scanned = docs.select(
        "doc_id", text_hash(), scan_udf("text").alias("found")
    ).select("doc_id", "text_hash", "found.*")
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))
    occurrences = scanned.select("row", F.inline("passages"))
    passages = materialize(
        occurrences.groupBy("passage").agg(F.count("*").alias("n_occurrences"))
    )
    matched_passages = materialize(
        _match_windows(passages, windows, list(min_window_sizes) or [1])
    )

    positions = F.transform("hits", lambda hit: hit + F.col("start"))
    hits = salted_join(
        occurrences, matched_passages, "passage", "n_occurrences"
    ).groupBy("row")
    hits = hits.agg(
        F.size(_array_union_agg(positions)).alias("n_hit"),
        _array_union_agg(F.col("window_nos")).alias("window_nos"),
    )
    window_set = F.unhex(F.sha2(F.sort_array("window_nos").cast("string"), 256))
    hits = materialize(hits.withColumn("window_set", window_set))

    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    is_contaminated = (n_hit > 0) & (words_per_hit * n_hit >= F.col("n_words"))
    documents = scanned.join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        is_contaminated.alias("contaminated"),
        "text_hash",
        "window_set",
    )
    return Overlap(documents, _find_matched_items(hits, item_windows, windows))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = 20,
) -> DataFrame:
    """Return the documents from :func:`find_overlap` with sorted ``item_ids`` in place of ``window_set``.

    Each list must fit in a single row. If millions of items share a window, use :func:`find_overlap` instead.
    """
    overlap = find_overlap(docs, benchmark, window_words, words_per_hit)
    item_lists = overlap.items.groupBy("window_set").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids")
    )
    item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
    documents = join_window_set_summaries(overlap.documents, item_lists)
    return documents.select(
        "doc_id", "n_words", "n_hit", item_ids, "contaminated", "text_hash"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = 20,
) -> DataFrame:
    """Drop rows that :func:`find_overlap` flags as contaminated. Each is evaluated on its text, regardless of id."""
    return anti_join_rejected(
        docs,
        find_overlap(docs, benchmark, window_words, words_per_hit).documents.filter(
            "contaminated"
        ),
    )


def join_window_set_summaries(documents: DataFrame, summaries: DataFrame) -> DataFrame:
    """Left join ``summaries`` to documents on ``window_set``. Documents without hits bypass the join and get nulls."""
    has_hits = F.col("window_set").isNotNull()
    key_counts = documents.filter(has_hits).groupBy("window_set").count()
    joined = salted_join(
        documents.filter(has_hits), summaries, "window_set", "count", "left", key_counts
    )
    return joined.unionByName(documents.filter(~has_hits), allowMissingColumns=True)


def _extract_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    items = benchmark.select(
        F.col("item_id").cast("string"), words.alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window_words))
    )
    return items.select("item_id", window.alias("window"))


def _deduplicate_windows(item_windows: DataFrame) -> DataFrame:
    """Return distinct windows with their ``count``, a unique id and a shingle ``length`` (1 for short windows)."""
    length = F.when(F.size("window") >= SHINGLE_WORDS, SHINGLE_WORDS).otherwise(1)
    windows = item_windows.groupBy("window").count()
    return windows.withColumns(
        {"window_no": F.monotonically_increasing_id(), "length": length}
    )


def _find_matched_items(
    hits: DataFrame, item_windows: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return distinct (``window_set``, ``item_id``) pairs. Joins are salted to handle skew from common windows."""
    window_sets = hits.select("window_set", "window_nos").distinct()
    set_members = window_sets.select(
        "window_set", F.explode("window_nos").alias("window_no")
    )
    items_by_window = salted_join(
        item_windows.dropna(subset="item_id"), windows, "window", "count"
    ).select("window_no", "item_id")
    return (
        salted_join(items_by_window, set_members, "window_no", "count", sizes=windows)
        .select("window_set", "item_id")
        .distinct()
    )


def _hash_shingles(words_col: str, length: Column) -> Column:
    """Hash every shingle of ``length`` words, or return null if there are too few words."""
    starts = F.when(
        F.size(words_col) >= length,
        F.sequence(F.lit(1), F.size(words_col) - length + 1),
    )
    return F.transform(
        starts,
        lambda start: F.xxhash64(F.array_join(F.slice(words_col, start, length), " ")),
    )


def _explode_window_shingles(windows: DataFrame) -> DataFrame:
    return windows.select(
        "window",
        F.posexplode(_hash_shingles("window", F.col("length"))).alias(
            "offset", "shingle"
        ),
    )


def _find_passages(
    texts: pa.Array,
    shingle_filter: BloomFilter,
    min_window_sizes: dict[int, int],
    window_words: int,
) -> pa.Array:
    """Extract candidate passages. ``min_window_sizes`` maps each shingle length to its shortest window's word count."""
    words = WordBatch.split(texts, PUNCTUATION_SPLIT_TABLE)
    doc_indices = words.owners()
    passages = [[] for _ in range(len(texts))]
    for length, min_words in min_window_sizes.items():
        starts = words.shingle_starts(length)
        starts = starts[
            shingle_filter.might_contain(words.hash_phrases(starts, starts + length))
        ]
        # Adding the document index to each position leaves a gap between documents, so no run crosses a boundary.
        run_starts = np.flatnonzero(
            np.diff(starts + doc_indices[starts], prepend=-2) > 1
        )
        run_lengths = np.diff(run_starts, append=len(starts)) + length - 1
        is_long_enough = run_lengths >= min_words
        for start, n_words in zip(
            starts[run_starts[is_long_enough]].tolist(),
            run_lengths[is_long_enough].tolist(),
        ):
            doc_index = doc_indices[start]
            stop = start + n_words
            for chunk_start in range(start, stop - min_words + 1, PIECE_WORDS):
                phrase = words.phrase(
                    chunk_start, min(chunk_start + PIECE_WORDS + window_words - 1, stop)
                )
                passages[doc_index].append(
                    (chunk_start - words.bounds[doc_index], phrase)
                )
    return to_struct_array(
        n_words=words.counts(), passages=pa.array(passages, _PASSAGES_TYPE)
    )


def _match_windows(
    passages: DataFrame, windows: DataFrame, shingle_lengths: list[int]
) -> DataFrame:
    """Return the covered word positions and matched window ids for each passage that contains a window."""
    words = F.split(F.col("passage").cast("string"), " ")
    shingles = passages.select(
        "*", words.alias("words"), F.explode(F.lit(shingle_lengths)).alias("length")
    ).select(
        *passages.columns,
        F.posexplode(_hash_shingles("words", F.col("length"))).alias(
            "position", "shingle"
        ),
    )
    frequencies = materialize(
        shingles.groupBy("shingle").agg(F.count("*").alias("frequency"))
    )
    sort_key = F.struct(
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "shingle", "offset"
    )
    prefixes = (
        _explode_window_shingles(windows)
        .join(frequencies, "shingle", "left")
        .groupBy("window")
    )
    prefixes = prefixes.agg(F.min(sort_key).alias("rarest")).filter(
        F.col("rarest.frequency") > 0
    )
    prefixes = materialize(
        prefixes.join(windows, "window").select("window_no", "window", "rarest.*")
    )

    start = F.col("position") - F.col("offset")
    size = F.size("window")
    in_bounds = (start >= 0) & (start + size <= F.size(words))
    is_match = F.when(in_bounds, F.slice(words, start + 1, size)) == F.col("window")
    matches = salted_join(shingles, prefixes, "shingle", "frequency").filter(is_match)
    return matches.groupBy(*passages.columns).agg(
        _array_union_agg(F.sequence(start, start + size - 1)).alias("hits"),
        F.collect_set("window_no").alias("window_nos"),
    )


def _array_union_agg(arrays: Column) -> Column:
    """Aggregate a group's arrays into their distinct elements. Each group is a single passage or document."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
