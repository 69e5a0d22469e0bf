"""Deep-shallow suffix sorting (Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm").

Multikey quicksort orders suffixes by their first few bytes. Those that still tie have a long common prefix, and each
such group is sorted with a blind trie, which compares a suffix with just one other. Each step is vectorized across all
groups, so that the loops run inside NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORD_BYTES = 8
SHALLOW_BYTES = 16
# Maximum suffixes per trie. Quicksort keeps partitioning larger groups past the shallow depth.
TRIE_SUFFIXES = 32

_POWERS_OF_TWO = np.uint64(1) << np.arange(64, dtype=np.uint64)


def pack_words(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a big-endian integer, preserving sort order. The end is zero-padded."""
    return np.ndarray(len(data), ">u8", data + bytes(WORD_BYTES), strides=(1,))


def rank_suffixes(data: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array rank of each suffix that begins at an offset in ``starts``.

    Only the first ``depth`` bytes are compared. There must be at least eight, all within ``data``. Suffixes that tie on
    these bytes share their minimum rank.
    """
    words = pack_words(data).astype(np.uint64)
    ranks, is_deep = _multikey_quicksort(words, starts, depth)
    deep_suffixes = np.flatnonzero(is_deep)
    if len(deep_suffixes):
        deep_suffixes = deep_suffixes[np.argsort(ranks[deep_suffixes])]
        group_starts = np.searchsorted(ranks[deep_suffixes], ranks[deep_suffixes])
        ranks[deep_suffixes] += _BlindTries(
            words, starts[deep_suffixes], group_starts, depth
        ).ranks()
    return ranks


def _multikey_quicksort(
    words: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum rank of each suffix's group, and whether that group still needs a trie sort.

    Each iteration does a three-way partition of every group on a pivot's next word. Only the partition equal to the
    pivot advances by a word.
    """
    ranks = np.zeros(len(starts), np.intp)
    is_deep = np.zeros(len(starts), bool)
    suffixes = np.random.default_rng(0).permutation(len(starts))
    positions = starts[suffixes]
    groups = np.zeros(len(starts), np.intp)
    group_ranks = np.zeros(1, np.intp)
    prefix_lengths = np.zeros(1, np.intp)
    while len(suffixes):
        keys = words[positions + np.minimum(prefix_lengths, depth - WORD_BYTES)[groups]]
        pivots = np.empty(len(group_ranks), np.uint64)
        pivots[groups] = keys
        pivots = pivots[groups]
        partitions = 3 * groups + (keys >= pivots) + (keys > pivots)

        sizes = np.bincount(partitions, minlength=3 * len(group_ranks))
        group_ranks = np.repeat(group_ranks, 3)
        prefix_lengths = np.repeat(prefix_lengths, 3)
        group_ranks[1::3] += sizes[::3]
        group_ranks[2::3] += sizes[::3] + sizes[1::3]
        prefix_lengths[1::3] += WORD_BYTES
        is_tied = (sizes > 1) & (prefix_lengths < depth)
        needs_split = is_tied & (
            (prefix_lengths < SHALLOW_BYTES) | (sizes > TRIE_SUFFIXES)
        )

        is_active = needs_split[partitions]
        if len(done := np.flatnonzero(~is_active)):
            ranks[suffixes[done]], is_deep[suffixes[done]] = (
                group_ranks[partitions[done]],
                is_tied[partitions[done]],
            )
            active = np.flatnonzero(is_active)
            suffixes = suffixes[active]
            positions = positions[active]
            partitions = partitions[active]
        groups = (np.cumsum(needs_split) - 1)[partitions]
        group_ranks = group_ranks[needs_split]
        prefix_lengths = prefix_lengths[needs_split]
    return ranks, is_deep


class _BlindTries:
    """One binary trie per group of adjacent suffixes. A branch node stores only which bit it tests, not its prefix.

    With ``n`` suffixes, suffix ``i`` is leaf ``i``, and inserting it creates branch node ``n + i``. A node's children are
    ``links[2 * node]`` and ``links[2 * node + 1]``. A group's first leaf has no children, so its link stores the root.
    """

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        group_starts: np.ndarray,
        depth: int,
    ):
        self.words = words
        self.starts = starts
        self.roots = 2 * group_starts
        self.n_bits = 8 * depth
        self.deep_offsets = np.minimum(
            np.arange(SHALLOW_BYTES, depth, WORD_BYTES), depth - WORD_BYTES
        )
        self.tested = np.full(2 * len(starts), self.n_bits)
        self.n_below = np.ones(2 * len(starts), np.intp)
        self.links = np.zeros(4 * len(starts), np.intp)
        self.links[self.roots] = group_starts
        insertion_order = np.arange(len(starts)) - group_starts
        for step in range(1, insertion_order.max() + 1):
            self._insert(np.flatnonzero(insertion_order == step))

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its group: the number of suffixes that sort before it."""
        ranks = np.zeros(len(self.starts), np.intp)
        leaves = np.arange(len(self.starts))
        for active, branches, sides in self._descend(
            leaves, np.full(len(leaves), self.n_bits)
        ):
            ranks[active] += sides * self.n_below[self.links[2 * branches]]
        return ranks

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert one suffix per trie: follow the tested bits to a leaf, compare, and branch at the first differing bit."""
        leaves = self.links[self.roots[suffixes]]
        for active, branches, sides in self._descend(
            suffixes, np.full(len(suffixes), self.n_bits)
        ):
            leaves[active] = self.links[2 * branches + sides]
        diff_bits = self._first_difference(suffixes, leaves)
        slots = self.roots[suffixes]
        for active, branches, sides in self._descend(suffixes, diff_bits):
            self.n_below[branches] += 1
            slots[active] = 2 * branches + sides

        differs = diff_bits < self.n_bits
        self.n_below[leaves[~differs]] += 1
        suffixes = suffixes[differs]
        diff_bits = diff_bits[differs]
        slots = slots[differs]
        branches = len(self.starts) + suffixes
        subtrees = self.links[slots]
        sides = self._bits(suffixes, diff_bits)
        self.tested[branches], self.n_below[branches] = (
            diff_bits,
            self.n_below[subtrees] + 1,
        )
        (
            self.links[2 * branches + sides],
            self.links[2 * branches + 1 - sides],
            self.links[slots],
        ) = (suffixes, subtrees, branches)

    def _descend(
        self, suffixes: np.ndarray, bit_limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, for each level, the indices of the active suffixes, their branch nodes and the sides they take.

        A suffix is active while its current node tests a bit before its limit.
        """
        active = np.arange(len(suffixes))
        nodes = self.links[self.roots[suffixes]]
        while (can_descend := self.tested[nodes] < bit_limits[active]).any():
            active = active[can_descend]
            branches = nodes[can_descend]
            sides = self._bits(suffixes[active], self.tested[branches])
            yield active, branches, sides
            nodes = self.links[2 * branches + sides]

    def _bits(self, suffixes: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
        return (
            self.words[self.starts[suffixes] + (bit_offsets >> 3)].view(np.int64)
            >> (63 - (bit_offsets & 7))
            & 1
        )

    def _first_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the offset of the first bit at which each pair of suffixes differs, or ``n_bits`` if there is none."""
        offsets = self.deep_offsets
        xor_words = (
            self.words[self.starts[left, None] + offsets]
            ^ self.words[self.starts[right, None] + offsets]
        )
        column = np.argmax(xor_words != 0, axis=1)
        bit_length = np.searchsorted(
            _POWERS_OF_TWO, xor_words[np.arange(len(left)), column], "right"
        )
        return np.where(bit_length, 8 * offsets[column] + 64 - bit_length, self.n_bits)
