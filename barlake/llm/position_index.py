"""Find words at edit distance 1 using a bit-sliced position index.

Each word maps to one bit. For each position and character, a bitset marks the words with that character at that
position. As a query word is scanned from left to right, bitwise AND and OR operations track the words that match it so
far and those that are one edit away, 64 words per machine operation. An insertion or deletion offsets the two words by
one character, so those candidate sets are filtered using a shifted position.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from barlake.llm.batches import offsets, concat_aranges

_ONE = np.uint64(1)
_LOW_BIT_MASKS = np.array([(1 << n) - 1 for n in range(65)], np.uint64)


def find_one_edit_neighbours(
    words: Sequence[str],
    cell_sizes: np.ndarray,
    width: int,
    allow_substitution: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's count of same-cell neighbours at edit distance 1, and the index of the first (-1 if none).

    Cells are contiguous groups of ``cell_sizes`` words, and words have at most ``width + 1`` characters. Neighbours must
    differ within the first ``width`` characters. Substitutions count only for words flagged in ``allow_substitution``.
    """
    char_codes, n_codes = _encode_letters(words, width + 2)
    # A lane compares one query word with one 64-bit block of the bitsets. Only blocks that overlap its cell are needed.
    cell_offsets = offsets(cell_sizes)
    cell_starts = np.repeat(cell_offsets[:-1], cell_sizes)
    cell_ends = np.repeat(cell_offsets[1:], cell_sizes)
    n_lanes = (cell_ends - 1) // 64 - cell_starts // 64 + 1
    query_ids = np.repeat(np.arange(len(words)), n_lanes)
    block_ids = cell_starts[query_ids] // 64 + concat_aranges(n_lanes)

    def build_mask_below(bound: np.ndarray) -> np.ndarray:
        return _LOW_BIT_MASKS[np.clip(bound[query_ids] - 64 * block_ids, 0, 64)]

    exact = build_mask_below(cell_ends) & ~build_mask_below(cell_starts)
    substituted, inserted, deleted = np.zeros((3, len(block_ids)), np.uint64)
    bitsets = _build_bitsets(char_codes[0], n_codes)
    query_chars = char_codes[0][query_ids]
    for position in range(width + 1):
        next_bitsets = _build_bitsets(char_codes[position + 1], n_codes)
        next_chars = char_codes[position + 1][query_ids]
        matches = bitsets[query_chars, block_ids]
        first_mismatch = exact & ~matches if position < width else np.uint64(0)
        exact &= matches
        substituted = (substituted & matches) | first_mismatch
        inserted = (inserted | first_mismatch) & next_bitsets[query_chars, block_ids]
        deleted = (deleted | first_mismatch) & bitsets[next_chars, block_ids]
        bitsets, query_chars = next_bitsets, next_chars

    neighbours = inserted | deleted | (substituted * allow_substitution[query_ids])
    min_ids = np.where(
        neighbours,
        64 * block_ids + np.bitwise_count(~neighbours & (neighbours - _ONE)),
        len(words),
    )
    lane_offsets = offsets(n_lanes)[:-1]
    counts = np.add.reduceat(np.bitwise_count(neighbours), lane_offsets, dtype=np.int64)
    return counts, np.where(counts, np.minimum.reduceat(min_ids, lane_offsets), -1)


def _encode_letters(words: Sequence[str], n_positions: int) -> tuple[np.ndarray, int]:
    """Return a zero-padded position-by-word matrix of character codes, and the number of codes including padding."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    alphabet, codes = np.unique(
        np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), return_inverse=True
    )
    char_codes = np.zeros((n_positions, len(words)), np.int32)
    char_codes[concat_aranges(lengths), np.repeat(np.arange(len(words)), lengths)] = (
        codes + 1
    )
    return char_codes, len(alphabet) + 1


def _build_bitsets(char_codes: np.ndarray, n_codes: int) -> np.ndarray:
    """Build the index for one position, mapping each character code to a bitset of the words that have it."""
    word_ids = np.arange(len(char_codes))
    bitsets = np.zeros((n_codes, len(char_codes) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (char_codes, word_ids // 64), _ONE << (word_ids % 64).astype(np.uint64)
    )
    return bitsets
