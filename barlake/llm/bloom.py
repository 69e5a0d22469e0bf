"""Bloom filters over a column of 64-bit hashes, built on the executors without shuffling the hashes.

Each task builds two bit arrays: bits set at least once, and bits set more than once. The arrays are split into shards,
which are merged across tasks in parallel. Only the final filter is collected and broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.batches import as_list

MAX_FILTER_BYTES = 64 << 20
BITS_PER_HASH = 16
MAX_PROBES = 6
SHARD_BYTES = 32 << 10
HASHES_PER_TASK = 1 << 24


@dataclass(frozen=True)
class BloomFilter:
    bits: Broadcast
    n_probes: int

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        bits = self.bits.value
        byte_offsets, masks = _to_byte_offsets_and_masks(
            _compute_bit_indices(hashes, len(bits), self.n_probes)
        )
        return (bits[byte_offsets] & masks).all(axis=0)

    def matches(self, hashes: Column | str) -> Column:
        """Apply :meth:`might_contain` to a column of hashes."""

        def probe(batch: pa.Array) -> pa.Array:
            return pa.array(self.might_contain(batch.to_numpy()))

        return F.arrow_udf(probe, "boolean")(hashes)


def build_bloom_filter(
    hashes: DataFrame,
    mode: Literal["seen", "repeated"],
    max_bytes: int = MAX_FILTER_BYTES,
) -> BloomFilter:
    """Build a Bloom filter of all values (``seen``) or the duplicates (``repeated``) in a materialized one-column table.

    The filter is capped at ``max_bytes``. Too low a cap raises the false positive rate but causes no false negatives.
    """
    sc = hashes.sparkSession.sparkContext
    n_hashes = max(hashes.count(), 1)
    n_bytes = min(max(n_hashes * BITS_PER_HASH // 8, 64), max_bytes)
    n_probes = min(math.ceil(math.log(2) * 8 * n_bytes / n_hashes), MAX_PROBES)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, repeated = np.zeros((2, n_bytes), np.uint8)
        for batch in batches:
            bit_indices, counts = np.unique(
                _compute_bit_indices(batch.column(0).to_numpy(), n_bytes, n_probes),
                return_counts=True,
            )
            byte_offsets, masks = _to_byte_offsets_and_masks(bit_indices)
            is_repeated = (counts > 1) | (seen[byte_offsets] & masks > 0)
            np.bitwise_or.at(repeated, byte_offsets[is_repeated], masks[is_repeated])
            np.bitwise_or.at(seen, byte_offsets, masks)
        for start in range(0, n_bytes, SHARD_BYTES):
            shard = slice(start, start + SHARD_BYTES)
            if seen[shard].any():
                yield _serialize_shard(start, seen[shard], repeated[shard])

    schema = "start long, seen binary, repeated binary"
    n_tasks = max(sc.defaultParallelism, n_hashes // HASHES_PER_TASK)
    shards = (
        hashes.coalesce(n_tasks)
        .mapInArrow(build_shards, schema)
        .groupBy("start")
        .applyInArrow(_merge_shards, schema)
    )
    bits = np.zeros(n_bytes, np.uint8)
    for start, shard in shards.select("start", mode).collect():
        bits[start : start + len(shard)] = np.frombuffer(shard, np.uint8)
    return BloomFilter(sc.broadcast(bits), n_probes)


def _merge_shards(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge one shard across tasks. A bit is repeated if it is repeated within a task or set by multiple tasks."""
    seen = repeated = np.uint8(0)
    for batch in batches:
        for task_bits in zip(as_list(batch["seen"]), as_list(batch["repeated"])):
            task_seen, task_repeated = (
                np.frombuffer(bits, np.uint8) for bits in task_bits
            )
            repeated = repeated | task_repeated | (seen & task_seen)
            seen = seen | task_seen
    yield _serialize_shard(key[0].as_py(), seen, repeated)


def _serialize_shard(
    start: int, seen: np.ndarray, repeated: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"start": [start], "seen": [seen.tobytes()], "repeated": [repeated.tobytes()]}
    )


def _compute_bit_indices(hashes: np.ndarray, n_bytes: int, n_probes: int) -> np.ndarray:
    """Compute the bit indices of each hash, one row per probe, by double hashing with its two 32-bit halves."""
    hashes = hashes.view(np.uint64)
    steps = (hashes >> 32 | hashes << 32) | 1
    return (hashes + np.arange(n_probes, dtype=np.uint64)[:, None] * steps) % (
        8 * n_bytes
    )


def _to_byte_offsets_and_masks(
    bit_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    return (bit_indices >> 3).astype(np.int64), np.uint8(1) << (bit_indices & 7).astype(
        np.uint8
    )
