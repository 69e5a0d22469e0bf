"""Exact substring deduplication with suffix arrays (Lee et al., "Deduplicating Training Data Makes Language Models
Better", 2022). Removes text that already occurs in an earlier document.

A suffix array of a whole corpus does not fit on one machine, but it is enough to co-locate equal windows in a small one:

1. Documents are partitioned into blocks by prefix, and each block is split into anchored passages (see
   :mod:`barlake.llm.passages`).
2. Anchors are counted across all blocks. A passage with a unique anchor has no duplicates and is filtered out.
3. The rest are shuffled by anchor. Their suffixes are sorted (see :mod:`barlake.llm.suffix_sort`), and in each run of
   suffixes with the same first window, all but the earliest document's are marked as duplicates.
4. The duplicate spans are shuffled back to their blocks, where they are merged and removed.

Texts are shuffled once. Each block deduplicates its anchors and passages before emitting them, so any number of copies
adds at most one row per block to a key. A hot anchor, shared by many distinct passages, is rekeyed by whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barlake.llm.batches import (
    as_list,
    rebatch_by_rows,
    offsets,
    concat_aranges,
    to_struct_array,
)
from barlake.llm.passages import MIN_WINDOW_LENGTH, Passages
from barlake.llm.shards import by_shard, compute_num_shards, hash_shard_id
from barlake.llm.suffix_sort import rank_suffixes
from barlake.scratch import materialize

MIN_BYTES = 50
PREFIX_BYTES = 32
# Per-row overhead counted towards the block size, so that large numbers of empty texts are also spread across blocks.
ROW_BYTES = 64
# Approximate number of passage bytes per suffix array.
SORT_BYTES = 1 << 20

_MAX_DOC_ID = np.iinfo(np.int64).max
_ANCHOR_SCHEMA = "anchor long, n_passages long, shard int"
# Spans of ``length`` bytes at each block offset in ``starts``. Rows with a null passage are confirmed duplicates.
_CANDIDATE_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "passage": pa.binary(),
        "shard": pa.int32(),
        "starts": pa.list_(pa.int32()),
        "length": pa.int64(),
    }
)
_SPAN_SCHEMA = "shard int, start long, length long"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = 8 << 20,
    max_variants: int = 256,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns, for every row, ``doc_id``, its ``n_bytes`` in UTF-8, the maximal removed ``spans`` (``start`` and exclusive
    ``end``, in bytes) and the remaining bytes as ``kept``. A span may end inside a character, so decode ``kept`` with
    ``make_valid_utf8``. Substrings are matched against the original input, may overlap, and never cross documents.

    A null text is treated as empty. Text repeated only within one document is kept, and rows with the same id are not
    deduplicated against each other. A null id is treated as the largest.

    A task needs about twenty times ``block_bytes`` of memory, or twenty times its longest text if that is larger. An
    anchor is split when its passage count exceeds its block count by more than ``max_variants``. Neither parameter
    affects the result.
    """
    if min_bytes < MIN_WINDOW_LENGTH:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_LENGTH}")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    blocks = by_shard(_assign_shards(texts, block_bytes))

    anchors = blocks.applyInArrow(
        lambda rows: _count_anchors(_Block.of(rows), min_bytes), _ANCHOR_SCHEMA
    )
    by_anchor = Window.partitionBy("anchor")
    n_passages = F.sum("n_passages").over(by_anchor)
    n_blocks = F.count("*").over(by_anchor)
    anchor_counts = anchors.withColumns(
        {"n_passages": n_passages, "crowded": n_passages - n_blocks > max_variants}
    )
    shared_anchors = anchor_counts.where(F.col("n_passages") > 1).select(
        "shard", "anchor", "crowded"
    )

    candidates = blocks.cogroup(by_shard(shared_anchors)).applyInArrow(
        lambda rows, anchor_rows: _build_candidates(
            _Block.of(rows), anchor_rows, min_bytes
        ),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )
    sorted_candidates = candidates.repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id"
    )
    duplicates = sorted_candidates.mapInArrow(
        lambda batches: _find_duplicate_spans(batches, min_bytes), _SPAN_SCHEMA
    )
    return blocks.cogroup(by_shard(duplicates)).applyInArrow(
        lambda rows, spans: _remove_spans(_Block.of(rows), spans), _RESULT_SCHEMA
    )


def _assign_shards(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each text to a block, stored in ``shard``.

    Copies and revisions usually share a prefix, and co-locating them avoids shuffling their common passages. Frequent
    prefixes are salted so that each fills at most about a quarter of any block.
    """
    with_prefix = texts.withColumn(
        "opening", F.xxhash64(F.substring("text", 1, PREFIX_BYTES))
    )
    prefix_sizes = materialize(
        with_prefix.groupBy("opening").agg(
            F.sum(F.length("text") + ROW_BYTES).alias("n_bytes")
        )
    )
    n_bytes = prefix_sizes.agg(F.sum("n_bytes")).first()[0] or 1
    n_blocks = compute_num_shards(texts.sparkSession, n_bytes, block_bytes)
    salt_counts = prefix_sizes.select(
        "opening", F.ceil(F.col("n_bytes") / (n_bytes / n_blocks / 4)).alias("n_salts")
    )
    salted = with_prefix.join(
        materialize(salt_counts.where(F.col("n_salts") > 1)), "opening", "left"
    )
    salt = F.pmod(F.xxhash64("doc_id", "text"), "n_salts")
    return salted.select(
        "doc_id", "text", hash_shard_id(["opening", salt], n_blocks).alias("shard")
    )


@dataclass(frozen=True)
class _Block:
    """A shard's texts, concatenated with a separator byte. They are sorted by id so every task sees the same bytes."""

    shard: pa.Scalar
    doc_ids: pa.ChunkedArray
    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Block:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        bounds = offsets(pc.binary_length(rows["text"]).to_numpy() + 1)
        return cls(
            rows["shard"][0],
            rows["doc_id"],
            b"\0".join([*as_list(rows["text"]), b""]),
            bounds,
        )

    def passages(self, window: int) -> Passages:
        return Passages.cut(
            self.data, self.bounds[:-1], np.diff(self.bounds) - 1, window
        )

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[
            np.searchsorted(self.bounds, positions, "right") - 1
        ]


def _count_anchors(block: _Block, window: int) -> pa.Table:
    """Count the distinct passages for each anchor in the block."""
    passages = block.passages(window)
    anchors, counts = np.unique(passages.anchors, return_counts=True)
    repeated = passages.select(_is_in(passages.anchors, anchors[counts > 1]))
    counts[counts > 1] = np.unique(
        repeated.anchors[_deduplicate_texts(repeated.texts())[2]], return_counts=True
    )[1]
    return pa.table(
        {
            "anchor": anchors,
            "n_passages": counts,
            "shard": pa.repeat(block.shard, len(anchors)),
        }
    )


def _build_candidates(block: _Block, anchor_rows: pa.Table, window: int) -> pa.Table:
    """Return each distinct passage with a shared anchor, with its offsets in the block's earliest document containing it.

    Occurrences of any passage in the block's later documents need no suffix sort and are emitted as confirmed duplicates.
    """
    passages = block.passages(window)
    shared_anchors = anchor_rows["anchor"].to_numpy()
    anchors, counts = np.unique(passages.anchors, return_counts=True)
    passages = passages.select(
        _is_in(passages.anchors, np.append(anchors[counts > 1], shared_anchors))
    )
    passages, passage_dups = _split_local_duplicates(block, passages)
    passages = passages.select(_is_in(passages.anchors, shared_anchors))
    passages = passages.shatter(
        _is_in(passages.anchors, shared_anchors[anchor_rows["crowded"].to_numpy()])
    )
    passages, window_dups = _split_local_duplicates(block, passages)

    texts, codes, first_rows = _deduplicate_texts(passages.texts())
    positions = pa.ListArray.from_arrays(
        offsets(np.bincount(codes)), passages.starts[np.argsort(codes)]
    )
    distinct = passages.select(first_rows)
    shards = pa.repeat(block.shard, len(first_rows))
    columns = [
        distinct.anchors,
        block.ids_at(distinct.starts),
        texts,
        shards,
        positions,
        distinct.lengths,
    ]
    return pa.concat_tables(
        [
            pa.table(columns, _CANDIDATE_SCHEMA.names).cast(_CANDIDATE_SCHEMA),
            passage_dups,
            window_dups,
        ]
    )


def _split_local_duplicates(
    block: _Block, passages: Passages
) -> tuple[Passages, pa.Table]:
    """Split passages into those absent from the block's earlier documents and confirmed duplicate spans.

    The spans get synthetic keys to spread them across partitions.
    """
    (_, codes, first_rows), doc_ids = _deduplicate_texts(
        passages.texts()
    ), block.ids_at(passages.starts)
    is_duplicate = doc_ids > doc_ids[first_rows][codes]
    starts, ends = _merge_spans(
        passages.starts[is_duplicate], passages.lengths[is_duplicate]
    )
    positions = pa.ListArray.from_arrays(np.arange(len(starts) + 1), starts)
    shards = pa.repeat(block.shard, len(starts))
    nulls = pa.nulls(len(starts))
    columns = [
        (starts << 32) + block.shard.as_py(),
        nulls,
        nulls,
        shards,
        positions,
        ends - starts,
    ]
    return passages.select(~is_duplicate), pa.table(
        columns, _CANDIDATE_SCHEMA.names
    ).cast(_CANDIDATE_SCHEMA)


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans of candidates sorted by anchor and id, processing them in bounded batches.

    A batch's last anchor may continue in the next batch, so its distinct passages are carried over and sorted again.
    """
    carryover = _CANDIDATE_SCHEMA.empty_table()
    for table in rebatch_by_rows(batches, SORT_BYTES // window + 1):
        is_confirmed = table["passage"].is_null()
        confirmed, candidates = table.filter(is_confirmed), pa.concat_tables(
            [carryover, table.filter(pc.invert(is_confirmed))]
        )
        yield _build_span_batch(
            confirmed,
            np.zeros(len(confirmed), np.int64),
            confirmed["length"].to_numpy(),
        )
        if len(candidates):
            texts, codes, first_rows = _deduplicate_texts(
                candidates["passage"].combine_chunks()
            )
            doc_ids, lengths, anchors = (
                candidates[name].to_numpy() for name in ("doc_id", "length", "anchor")
            )
            dup_starts, dup_ends = _find_duplicate_bounds(
                texts, doc_ids[first_rows], window
            )
            is_duplicate = doc_ids > doc_ids[first_rows][codes]
            dup_starts = np.where(is_duplicate, 0, dup_starts[codes])
            dup_ends = np.where(is_duplicate, lengths, dup_ends[codes])
            new_rows = np.flatnonzero(dup_ends[len(carryover) :]) + len(carryover)
            yield _build_span_batch(
                candidates.select(["shard", "starts"]).take(new_rows),
                dup_starts[new_rows],
                dup_ends[new_rows],
            )
            carryover = candidates.take(first_rows[anchors[first_rows] == anchors[-1]])


def _find_duplicate_bounds(
    passages: pa.Array, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end, within each passage, of the windows that also occur in an earlier document.

    All windows of a passage overlap, so they form a single span. The end is 0 if there are none.
    """
    lengths = pc.binary_length(passages).to_numpy()
    n_windows = lengths - window + 1
    passage_ids = np.repeat(np.arange(len(passages)), n_windows)
    positions = concat_aranges(n_windows)
    ranks = rank_suffixes(
        b"".join(as_list(passages)), offsets(lengths)[passage_ids] + positions, window
    )
    min_doc_ids = np.full(len(ranks), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, ranks, doc_ids[passage_ids])
    is_duplicate = min_doc_ids[ranks] < doc_ids[passage_ids]
    first_windows = offsets(n_windows)[:-1]
    dup_starts = np.minimum.reduceat(
        np.where(is_duplicate, positions, window), first_windows
    )
    return dup_starts, np.maximum.reduceat(
        np.where(is_duplicate, positions + window, 0), first_windows
    )


def _build_span_batch(
    candidates: pa.Table, dup_starts: np.ndarray, dup_ends: np.ndarray
) -> pa.RecordBatch:
    """Build one span per occurrence of each candidate. ``dup_starts`` and ``dup_ends`` are relative to the candidate."""
    positions = candidates["starts"].combine_chunks()
    rows = positions.value_parent_indices().to_numpy()
    shards = candidates["shard"].to_numpy()[rows]
    starts = positions.flatten().to_numpy() + dup_starts[rows]
    return pa.record_batch(
        {"shard": shards, "start": starts, "length": (dup_ends - dup_starts)[rows]}
    )


def _remove_spans(block: _Block, duplicates: pa.Table) -> pa.Table:
    starts, ends = _merge_spans(
        duplicates["start"].to_numpy(), duplicates["length"].to_numpy()
    )
    span_offsets = np.searchsorted(starts, block.bounds)
    deduped_texts = [
        b"".join(
            block.data[low:high]
            for low, high in zip(
                [doc_start, *ends[first:stop]], [*starts[first:stop], doc_end - 1]
            )
        )
        for (first, stop), (doc_start, doc_end) in zip(
            pairwise(span_offsets), pairwise(block.bounds)
        )
    ]
    doc_starts = np.repeat(block.bounds[:-1], np.diff(span_offsets))
    spans = pa.ListArray.from_arrays(
        span_offsets, to_struct_array(start=starts - doc_starts, end=ends - doc_starts)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.bounds) - 1,
            "spans": spans,
            "kept": deduped_texts,
        }
    )


def _merge_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return the resulting starts and ends."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def _deduplicate_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts in order of first occurrence, each row's dictionary code, and each text's first row."""
    encoded = texts.dictionary_encode()
    codes = encoded.indices.to_numpy()
    return (
        encoded.dictionary,
        codes,
        np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1)),
    )


def _is_in(anchors: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(anchors, pa.array(value_set)).to_numpy(zero_copy_only=False)
