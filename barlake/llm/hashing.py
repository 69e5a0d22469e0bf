"""Vectorized integer hashing and a minimal perfect hash for 16-byte digests."""

from __future__ import annotations

import numpy as np

from barlake.llm.batches import offsets

# Odd multiplier used in Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

DIGEST_DTYPE = np.dtype("V16")
# Bits allocated at each level per unassigned digest. Higher values produce fewer levels.
BITS_PER_DIGEST = 2


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(32)) * HASH_MULTIPLIER
    return (values ^ values >> np.uint64(29)) * HASH_MULTIPLIER


class PerfectHash:
    """Maps ``n`` distinct digests to slots 0 to ``n - 1`` (Limasset et al., "Fast and Scalable Minimal Perfect
    Hashing for Massive Key Sets", 2017).

    Each level is a bit array. A digest that hashes to a bit without a collision sets it, and its slot is that bit's
    rank (the number of set bits before it). Colliding digests fall through to the next level. ``digests`` stores the
    digest for each slot, and every lookup is verified against it.
    """

    def __init__(self, digests: np.ndarray):
        distinct = remaining = np.unique(digests)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(remaining):
            n_bits = 64 * (BITS_PER_DIGEST * len(remaining) // 64 + 1)
            bit_indices = _compute_bit_indices(remaining, len(self._levels), n_bits)
            is_unique = np.bincount(bit_indices, minlength=n_bits) == 1
            words = np.packbits(is_unique, bitorder="little").view("<u8")
            self._levels.append(
                (
                    words,
                    len(distinct) - len(remaining) + offsets(np.bitwise_count(words)),
                )
            )
            remaining = remaining[~is_unique[bit_indices]]
        self.digests = np.zeros(len(distinct), DIGEST_DTYPE)
        self.digests[self._probe(distinct)] = distinct

    def __len__(self) -> int:
        return len(self.digests)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot of each digest. Raises ``KeyError`` if any digest is not in the table."""
        slots = self._probe(digests)
        if (slots < 0).any() or (self.digests[slots] != digests).any():
            raise KeyError("a digest is not in the table")
        return slots

    def _probe(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        remaining = np.arange(len(digests))
        for level, (words, rank_offsets) in enumerate(self._levels):
            bit_indices = _compute_bit_indices(
                digests[remaining], level, 64 * len(words)
            )
            prefix_bits = words[bit_indices >> 6] << (63 - (bit_indices & 63)).astype(
                np.uint64
            )
            found = prefix_bits.view(np.int64) < 0
            slots[remaining[found]] = (
                rank_offsets[bit_indices >> 6] + np.bitwise_count(prefix_bits) - 1
            )[found]
            remaining = remaining[~found]
        return slots


def _compute_bit_indices(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    high, low = digests.view(np.uint64).reshape(-1, 2).T
    return (
        (mix(mix(high + np.uint64(level)) ^ low) >> np.uint64(16)) % np.uint64(n_bits)
    ).view(np.int64)
