"""Content-defined chunking of texts into short passages, so that equal byte windows get equal anchors at any offset.

A window's anchor is a substring of just over half its length, selected from its content by a mod-minimizer (Groot
Koerkamp and Pibiri, 2024). Adjacent windows usually select the same anchor, and a passage is a run of windows that
share one. With 50-byte windows there is about one passage per 15 bytes of text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from barlake.llm.batches import concat_aranges
from barlake.llm.hashing import HASH_MULTIPLIER, mix
from barlake.llm.suffix_sort import WORD_BYTES, pack_words

MIN_WINDOW_LENGTH = 16
# Anchors only select candidate passages to compare, so hash collisions add work but do not affect the result.
ANCHOR_BITS = 48

_SEED_BYTES = 7
_WINDOWS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class Passages:
    """Passages in text order. Passage ``p`` covers ``n_windows[p]`` consecutive windows starting at ``starts[p]``."""

    data: bytes
    window: int
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def cut(
        cls, data: bytes, text_starts: np.ndarray, text_lengths: np.ndarray, window: int
    ) -> Passages:
        """Split ``data`` into passages covering every window that lies within a single text."""
        words = pack_words(data)
        n_offsets = (window - _SEED_BYTES + 1) // 2
        anchor_offsets = _compute_anchor_offsets(words, window, n_offsets)
        has_window = text_lengths >= window
        range_starts = text_starts[has_window]
        range_stops = (text_starts + text_lengths - window + 1)[has_window]
        is_boundary = np.concatenate([[True], np.diff(anchor_offsets) != -1, [True]])
        is_boundary[range_starts] = is_boundary[range_stops] = True
        bounds = np.flatnonzero(is_boundary)
        in_text = np.searchsorted(range_starts, bounds[:-1], "right") > np.searchsorted(
            range_stops, bounds[:-1], "right"
        )
        starts = bounds[:-1][in_text]
        anchors = _hash_spans(
            words, starts + anchor_offsets[starts], window - n_offsets + 1
        )
        return cls(data, window, starts, np.diff(bounds)[in_text], anchors)

    @property
    def lengths(self) -> np.ndarray:
        return self.n_windows + self.window - 1

    def select(self, rows: np.ndarray) -> Passages:
        return replace(
            self,
            starts=self.starts[rows],
            n_windows=self.n_windows[rows],
            anchors=self.anchors[rows],
        )

    def shatter(self, mask: np.ndarray) -> Passages:
        """Split the passages selected by ``mask`` into single-window passages, each anchored on its full window."""
        n_pieces = np.where(mask, self.n_windows, 1)
        pieces = self.select(np.repeat(np.arange(len(mask)), n_pieces))
        is_split = np.repeat(mask, n_pieces)
        starts = pieces.starts + concat_aranges(n_pieces)
        anchors = pieces.anchors
        anchors[is_split] = _hash_spans(
            pack_words(self.data), starts[is_split], self.window
        )
        return replace(
            pieces,
            starts=starts,
            n_windows=np.where(is_split, 1, pieces.n_windows),
            anchors=anchors,
        )

    def texts(self) -> pa.Array:
        """Return the bytes of each passage. Passages overlap, so these are zero-copy views of the block."""
        prefixes = np.ndarray(
            max(len(self.data) - 3, 0), "=i4", self.data, strides=(1,)
        )[self.starts]
        views = np.stack(
            [self.lengths, prefixes, np.zeros_like(prefixes), self.starts],
            axis=1,
            dtype=np.int32,
        )
        buffers = [None, pa.py_buffer(views.ravel()), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary_view(), len(views), buffers)


def _compute_anchor_offsets(
    words: np.ndarray, window: int, n_offsets: int
) -> np.ndarray:
    """Return each window's anchor offset: the position of its minimum-hash seed, modulo ``n_offsets``."""
    anchor_offsets = np.empty(max(len(words) - window + 1, 0), np.int32)
    n_seeds = 2 * n_offsets
    for start in range(0, len(anchor_offsets), _WINDOWS_PER_CHUNK):
        stop = min(start + _WINDOWS_PER_CHUNK, len(anchor_offsets))
        positions = np.arange(stop - start + n_seeds - 1, dtype=np.uint64)
        seeds = words[start : start + len(positions)] >> np.uint64(
            8 * (WORD_BYTES - _SEED_BYTES)
        )
        rolling_min = (seeds * HASH_MULTIPLIER >> 32 << 32) | positions
        span = 1
        while span < n_seeds:
            step = min(span, n_seeds - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        seed_offsets = (rolling_min - positions[: stop - start]).astype(np.int32)
        anchor_offsets[start:stop] = seed_offsets - (
            seed_offsets >= n_offsets
        ) * np.int32(n_offsets)
    return anchor_offsets


def _hash_spans(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, WORD_BYTES):
        hashes = mix(hashes ^ words[starts + min(offset, length - WORD_BYTES)])
    return (hashes >> np.uint64(64 - ANCHOR_BITS)).view(np.int64)
