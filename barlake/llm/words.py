"""Split batches of texts into flat word arrays and hash word n-grams."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barlake.llm.batches import as_bytes, as_list, split_bytes, offsets

SPACE = ord(" ")
# Same seed as Spark's xxhash64, so hashes computed here match those computed in Spark SQL.
HASH_SEED = 42


def _make_translation_table(is_word_byte: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps every separator to a space."""
    return bytes(
        code if is_word_byte(bytes([code])) else SPACE for code in range(256)
    ).lower()


WHITESPACE_SPLIT_TABLE = _make_translation_table(lambda byte: not byte.isspace())
PUNCTUATION_SPLIT_TABLE = _make_translation_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses Spark's ``lower``, which is equivalent there and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


@dataclass(frozen=True)
class WordBatch:
    """Words indexed across a batch of texts; text ``t`` spans word indices ``bounds[t]:bounds[t + 1]``.

    ``data`` stores each word followed by one space, and ``starts`` holds each word's byte offset in it.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> WordBatch:
        encoded = as_bytes(texts)
        data = np.frombuffer(
            b" ".join([*encoded, b""]).translate(translation_table), np.uint8
        )
        in_word = data != SPACE
        after_word = np.roll(in_word, 1) & ~in_word
        packed = data[in_word | after_word]
        starts = np.concatenate([[0], np.flatnonzero(packed == SPACE) + 1])
        bounds = np.searchsorted(
            np.flatnonzero(after_word), offsets([len(text) + 1 for text in encoded])
        )
        return cls(packed.tobytes(), starts, bounds)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def shingle_starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word shingle that fits within a single text."""
        text_ends = np.repeat(self.bounds[1:], self.counts())
        return np.flatnonzero(np.arange(len(text_ends)) + length <= text_ends)

    def phrase(self, start: int, stop: int) -> bytes:
        """Return the words from ``start`` to ``stop`` (exclusive), joined by spaces."""
        return self.data[self.starts[start] : self.starts[stop] - 1]

    def hash_phrases(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> np.ndarray:
        """Return the unsigned XXH64 hash of the phrase in each word index range."""
        data = self.data
        byte_starts = self.starts[start_indices]
        byte_stops = self.starts[stop_indices] - 1
        hashes = (
            xxh64_intdigest(data[start:stop], HASH_SEED)
            for start, stop in zip(byte_starts.data, byte_stops.data)
        )
        return np.fromiter(hashes, np.uint64, len(start_indices))

    def vocabulary(self) -> tuple[list[bytes], np.ndarray]:
        """Return the distinct words, including trailing spaces, and each word's index into that list."""
        encoded = split_bytes(self.data, self.starts).dictionary_encode()
        return as_list(encoded.dictionary), encoded.indices.to_numpy()
