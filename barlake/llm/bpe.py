"""Linear-time byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). Each prefix of a word therefore has exactly one valid last token:
of all tokens ending there, the one compatible with the last token of the preceding prefix. An Aho-Corasick automaton
lists the tokens ending at each byte, and the ids are recovered by backtracking from the end of the word.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from barlake.llm.batches import (
    as_arrays,
    concat_byte_groups,
    offsets,
    broadcast_cached_factory,
    to_struct_array,
    text_udf,
)
from barlake.llm.word_memo import WordTokenCache

# Byte-level pre-tokenization pattern, with placeholders for letters, numbers and whitespace.
SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Bytes stored unchanged in vocabulary files. The rest are mapped, in order, to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
PAIR_CACHE_SIZE = 80_000
WORD_CACHE_SIZE = 250_000
ROWS_PER_CHUNK = 256


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, using a byte-level BPE file from the tokenizers library.

    Special tokens are recognised in the text but never added. Null and empty texts produce an empty list.
    """
    encode = text_udf(
        _build_encoder(docs.sparkSession, read_vocabulary(tokenizer_path)), "array<int>"
    )
    return docs.select("doc_id", encode("text").alias("ids"))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into the ``text`` column.

    Unknown and null ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    decode = F.arrow_udf(
        _build_decoder(encoded.sparkSession, read_vocabulary(tokenizer_path)), "string"
    )
    return encoded.withColumn("text", decode("ids"))


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in a single Python worker, which uses far less memory than chaining the two operators.

    Returns ``doc_id``, ``ids``, ``id_bytes`` (the ids as little-endian 32-bit integers) and the decoded ``text``.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    encode = _build_encoder(docs.sparkSession, vocabulary)
    decode = _build_decoder(docs.sparkSession, vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return to_struct_array(
            ids=ids,
            id_bytes=[row.astype("<u4").tobytes() for row in as_arrays(ids)],
            text=decode(ids),
        )

    round_trip_udf = text_udf(
        round_trip, "struct<ids array<int>, id_bytes binary, text string>"
    )
    return docs.select("doc_id", round_trip_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


class PrefixEncoder:
    """BPE encoder for individual texts. Bytes are represented as Latin-1 because the automaton requires strings."""

    def __init__(self, vocabulary: dict):
        self._split = re.compile(vocabulary["split_pattern"]).findall
        self._special_ids = vocabulary["special_ids"]
        specials_by_length = sorted(self._special_ids, key=len, reverse=True)
        self._split_specials = re.compile(
            f"({'|'.join(map(re.escape, specials_by_length)) or '(?!)'})"
        ).split
        merge_ranks: dict[tuple[int, int], int] = {}
        origins = {
            token: (-1, token, token)
            for token, data in vocabulary["bytes"].items()
            if len(data) == 1
        }
        is_valid_pair = partial(_is_valid_token_pair, merge_ranks, origins)
        for rank, (left, right, merged) in enumerate(vocabulary["merges"]):
            # A merge whose inputs are never adjacent is unreachable, so its token is never a candidate.
            if left in origins and right in origins and is_valid_pair(left, right):
                merge_ranks[left, right] = rank
                origins[merged] = (rank, left, right)
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(is_valid_pair)
        self._suffixes = Automaton()
        for token in origins:
            data = vocabulary["bytes"][token]
            self._suffixes.add_word(data.decode("latin-1"), (token, len(data)))
        self._suffixes.make_automaton()

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        return [self.encode(text) for text in texts]

    def encode(self, text: str) -> list[int]:
        ids = []
        for segment in self._split_specials(text):
            if segment in self._special_ids:
                ids.append(self._special_ids[segment])
            else:
                for word in self._split(segment):
                    ids += self._encode_word(word.encode().decode("latin-1"))
        return ids

    def _encode_word(self, word: str) -> list[int]:
        last_tokens, back_pointers = [], []
        prefix_length, is_valid_pair = 0, self._compatible
        for end, (token, length) in self._suffixes.iter(word):
            if end == prefix_length and (
                length > end or is_valid_pair(last_tokens[end - length], token)
            ):
                last_tokens.append(token)
                back_pointers.append(end - length)
                prefix_length += 1
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_tokens[end])
            end = back_pointers[end]
        return ids[::-1]


def _is_valid_token_pair(
    merge_ranks: dict, origins: dict, left: int, right: int
) -> bool:
    """Return whether BPE encodes the concatenated bytes of two tokens as exactly that pair.

    ``origins`` maps each token to the rank and inputs of the merge that produced it. Merges are undone in reverse rank
    order. The pair is invalid if, at any step, the two tokens at the boundary have a merge that would have been applied
    earlier. Ties go to the leftmost merge.
    """
    next_rank = sys.maxsize
    while merge_ranks.get((left, right), next_rank) >= next_rank:
        (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
            origins[left],
            origins[right],
        )
        if left_rank > right_rank:
            left, next_rank = left_suffix, left_rank
        elif right_rank >= 0:
            right, next_rank = right_prefix, right_rank + 1
        else:
            return True
    return False


def read_vocabulary(path: str) -> dict:
    """Load a tokenizer file as ``bytes`` by id, ordered ``merges`` (id triples), ``special_ids`` and ``split_pattern``."""
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    special_tokens = tokenizer["added_tokens"]
    non_printable_bytes = (code for code in range(256) if code not in PRINTABLE_BYTES)
    code_point_to_byte = dict(enumerate(non_printable_bytes, 0x100))
    unsupported = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        tokenizer["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            special[option]
            for special in special_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported) or not all(
        chr(code) in model["vocab"] for code in [*PRINTABLE_BYTES, *code_point_to_byte]
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = model["vocab"]
    special_ids = {special["content"]: special["id"] for special in special_tokens}
    token_bytes = {
        ids[text]: text.translate(code_point_to_byte).encode("latin-1")
        for text in ids.keys() - special_ids.keys()
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {
        "bytes": token_bytes
        | {token: text.encode() for text, token in special_ids.items()},
        "merges": [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
        "special_ids": special_ids,
        "split_pattern": SPLIT_PATTERN.format(
            L=_expand_character_class(r"\p{L}"),
            N=_expand_character_class(r"\p{N}"),
            S=_expand_character_class(r"\s"),
        ),
    }


@lru_cache
def _expand_character_class(character_class: str) -> str:
    """Expand a character class to ranges using the Unicode version of tokenizers, which may differ from Python's."""
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    matching_chars = normalizers.Replace(
        Regex(f"[^{character_class}]+"), ""
    ).normalize_str(all_chars)
    code_points = np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")
    code_ranges = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(
        f"\\U{code_range[0]:08x}-\\U{code_range[-1]:08x}" for code_range in code_ranges
    )


def _build_encoder(
    spark: SparkSession, vocabulary: dict
) -> Callable[[pa.Array], pa.Array]:
    get_encoder = broadcast_cached_factory(
        spark,
        lambda: WordTokenCache(PrefixEncoder(vocabulary).encode_all, WORD_CACHE_SIZE),
    )
    return lambda texts: get_encoder().encode(texts)


def _build_decoder(
    spark: SparkSession, vocabulary: dict
) -> Callable[[pa.Array], pa.Array]:
    n_ids = max(vocabulary["bytes"]) + 1
    token_bytes = pa.array(
        [vocabulary["bytes"].get(token, b"") for token in range(n_ids + 1)], pa.binary()
    )
    get_token_bytes = broadcast_cached_factory(spark, lambda: token_bytes)

    def decode(ids: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(ids), ROWS_PER_CHUNK):
            chunk = ids[start : start + ROWS_PER_CHUNK]
            tokens = chunk.flatten().fill_null(n_ids).to_numpy()
            byte_strings = get_token_bytes().take(
                np.where((tokens >= 0) & (tokens < n_ids), tokens, n_ids)
            )
            row_bytes = concat_byte_groups(
                byte_strings, offsets(chunk.value_lengths().fill_null(0))
            )
            texts.append(
                pa.array(
                    [data.decode(errors="replace") for data in row_bytes], pa.string()
                )
            )
        return pa.concat_arrays(texts)

    return decode
