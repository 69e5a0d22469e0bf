"""Batch tokenization with a per-worker word cache, so that only uncached words are tokenized."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barlake.llm.batches import as_bytes, as_list, split_bytes, offsets

# About 50 MB in each Python worker.
MAX_CACHED_WORDS = 1_000_000

_OTHER, _SPACE, _STOP, _LETTER, _SYMBOL, _TWO_BYTE_LEAD = range(6)


def _classify_byte(code: int) -> int:
    byte = bytes([code])
    if code >= 0x80:
        return _TWO_BYTE_LEAD if 0xC3 <= code <= 0xDF else _OTHER
    return (
        _SPACE
        if byte.isspace()
        else _STOP if byte in b".,;:!?" else _LETTER if byte.isalpha() else _SYMBOL
    )


_BYTE_CLASS_TABLE = bytes(map(_classify_byte, range(256)))


class WordTokenCache:
    """Caches the token ids of up to ``capacity`` words.

    Texts are split only where standard pre-tokenizers also split: at the start of whitespace, and between an ASCII
    letter and clause-ending punctuation. The concatenated ids therefore match those from tokenizing the whole text.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = self._packed_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, ending: Sequence[int] = ()) -> pa.ListArray:
        """Return the token ids of each text with ``ending`` appended."""
        encoded = as_bytes(texts)
        data = b"".join(encoded)
        text_offsets = offsets([len(text) for text in encoded])
        word_boundaries = _find_word_boundaries(data, text_offsets)
        words = split_bytes(data, word_boundaries).dictionary_encode()
        packed_ids = self._look_up(words.dictionary).take(words.indices)
        token_offsets = (
            offsets(pc.binary_length(packed_ids))[
                np.searchsorted(word_boundaries, text_offsets)
            ]
            // 4
        )
        token_ids = np.frombuffer(packed_ids.buffers()[2], np.int32, token_offsets[-1])
        terminated_ids = np.insert(
            token_ids,
            np.repeat(token_offsets[1:], len(ending)),
            np.tile(ending, len(texts)),
        )
        return pa.ListArray.from_arrays(
            token_offsets + len(ending) * np.arange(len(token_offsets)), terminated_ids
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, packed as bytes, tokenizing any cache misses.

        Builds a hash table of the requested words and probes it with the cached words. This small table fits in the
        CPU cache, which is faster than looking up each word in a large one.
        """
        match_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._learn(words.take(misses))
        packed_ids = self._packed_ids.take(cache_indices)
        if len(self._words) > self._capacity:
            # Evict the newest entries, since frequent words tend to be cached early.
            n_retained = self._capacity * 3 // 4
            self._words, self._packed_ids = (
                self._words[:n_retained],
                self._packed_ids[:n_retained],
            )
        return packed_ids

    def _learn(self, words: pa.Array) -> None:
        encoded = self._encode_words(
            [word.decode(errors="replace") for word in as_list(words)]
        )
        token_ids = pa.array(encoded, pa.list_(pa.int32()))
        packed_ids = split_bytes(
            token_ids.flatten().to_numpy().tobytes(),
            4 * offsets(token_ids.value_lengths()),
        )
        self._words = pa.concat_arrays([self._words, words])
        self._packed_ids = pa.concat_arrays([self._packed_ids, packed_ids])


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries. Two-byte characters from U+00C0 onward are never whitespace."""
    byte_classes = np.frombuffer(
        bytes(2) + data.translate(_BYTE_CLASS_TABLE) + bytes(1), np.uint8
    )
    before_previous = byte_classes[:-2]
    previous = byte_classes[1:-1]
    current = byte_classes[2:]
    follows_non_space = (previous > _SPACE) | (before_previous == _TWO_BYTE_LEAD)
    is_boundary = ((current == _SPACE) & follows_non_space) | (
        (current == _STOP) & (previous == _LETTER)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
