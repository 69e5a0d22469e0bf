"""Read and write a tokenized corpus as ORC files.

``tokens/`` has one file per range of document ids, sorted by id, with a row for each document. ORC stores a stripe's
token ids as one run-length encoded integer stream. Stripes are read by separate tasks, and the row index with its Bloom
filters lets a lookup by ``doc_id`` skip nearly everything else. ``shards/`` has one row per file, with that file's
global token offset. It is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from barlake.llm.batches import (
    as_list,
    offsets,
    broadcast_cached_factory,
    rebatch_by_bytes,
)
from barlake.llm.word_memo import WordTokenCache

TOKEN_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
SHARD_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"
# Each distinct word is looked up once per batch of this size.
BATCH_BYTES = 4 << 20
WORDS_PER_CALL = 256
# Latin, Greek and Cyrillic letters, whose normalization does not depend on adjacent characters.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
# Length of the text prefix in the range partition key. It spreads duplicate or null ids over files, preserving order.
TIE_CHARS = 64
# Sample texts that detect whether a tokenizer adds a prefix or has tokens that span multiple words.
PROBE_TEXTS = [
    "It is one of the first, e.g. no. 12.5!\nSecond line:  two (and more) of them.\n\n\tend",
    " a b-c's\n",
]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    word_by_word: bool = True,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize documents with a ``tokenizers`` JSON file, append ``end_id`` to each, and write them to a new folder.

    No truncation, padding or special tokens are applied. A null or empty text yields only ``end_id``. Null ids sort
    first, rows with the same id are ordered by text, and duplicate rows are preserved.

    With ``word_by_word`` each distinct word is tokenized once, unless that changes the ids of a few probe texts, as it
    does for a tokenizer that adds a prefix. Disable it if only rare tokens span whitespace or punctuation, since the
    probes may miss them. ``index_stride`` is the number of rows per row-index entry.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = broadcast_cached_factory(
        docs.sparkSession, lambda: _make_encoder(tokenizer_json, end_id, word_by_word)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            ids = get_encoder()(batch["text"])
            lengths = ids.value_lengths().cast(pa.int64())
            *starts, token_offset = (token_offset + offsets(lengths)).tolist()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "offset": starts,
                    "n_tokens": lengths,
                    "ids": ids,
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    partitioned_texts = texts.repartitionByRange(
        "doc_id", F.substring("text", 1, TIE_CHARS)
    )
    sorted_texts = partitioned_texts.sortWithinPartitions("doc_id", "text")
    tokens = sorted_texts.mapInArrow(tokenize, TOKEN_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens.write.options(**orc_options).format("orc").save(f"{folder}/tokens")
    _summarize_shards(_read_tokens(docs.sparkSession, folder)).write.orc(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for every document.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and the token stream is only read if ``ids`` is selected.
    """
    shards = (
        spark.read.schema(SHARD_SCHEMA).orc(f"{folder}/shards").select("shard", "start")
    )
    start = F.col("start") + F.col("offset")
    return (
        _read_tokens(spark, folder)
        .join(shards, "shard")
        .select("doc_id", start.alias("start"), "n_tokens", "ids")
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{TOKEN_SCHEMA}, shard int").orc(f"{folder}/tokens")


def _summarize_shards(tokens: DataFrame) -> DataFrame:
    """Compute per-file statistics. The running total uses a single partition, but has only one row per file."""
    shards = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return shards.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    )


def _make_encoder(
    tokenizer_json: str, end_id: int, word_by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    # A task has one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = WordTokenCache(_make_word_encoder(tokenizer))
    if word_by_word and cache.encode(pa.array(PROBE_TEXTS)).to_pylist() == _encode(
        tokenizer, PROBE_TEXTS
    ):
        return lambda texts: cache.encode(texts, ending=[end_id])
    return lambda texts: pa.array(
        [[*ids, end_id] for ids in _encode(tokenizer, as_list(texts))],
        pa.list_(pa.int32()),
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _make_word_encoder(
    tokenizer: Tokenizer,
) -> Callable[[list[str]], pa.ListArray | list[list[int]]]:
    """Build a function that returns the token ids of each word.

    The library's per-text setup and preprocessing cost more than a word's BPE merges. So if the model has an
    end-of-word suffix, alphabetic words are normalized with a per-letter translation table, encoded in batches directly
    by the model, and split back into words at the end-of-word tokens.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix or tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return partial(_encode, tokenizer)

    def preprocess(text: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    char_map = {letter: "".join(preprocess(letter)) for letter in LETTERS}
    char_map = {
        letter: form
        for letter, form in char_map.items()
        if form and preprocess(f"a{letter}a") == [f"a{form}a"]
    }
    trans_table = str.maketrans(char_map)
    alpha_pattern = rf"\A[ \n]*[{''.join(char_map)}]+\z"
    word_end_ids = np.array(
        [
            token_id
            for text, token_id in tokenizer.get_vocab().items()
            if text.endswith(suffix)
        ]
    )
    raw_tokenizer = Tokenizer(tokenizer.model)
    raw_tokenizer.pre_tokenizer = WhitespaceSplit()

    def encode_words(words: list[str]) -> pa.ListArray | list[list[int]]:
        texts = pa.array(words, pa.string())
        is_alpha = pc.match_substring_regex(texts, alpha_pattern).to_numpy(
            zero_copy_only=False
        )
        joined = map(" ".join, batched(as_list(texts.filter(is_alpha)), WORDS_PER_CALL))
        ids = np.fromiter(
            chain(
                *(
                    _encode(raw_tokenizer, [text.translate(trans_table)])[0]
                    for text in joined
                )
            ),
            np.int32,
        )
        alpha_ids = pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(np.isin(ids, word_end_ids)) + 1), ids
        )
        if len(alpha_ids) != is_alpha.sum():
            return _encode(tokenizer, words)
        other_ids = pa.array(
            _encode(tokenizer, as_list(texts.filter(~is_alpha))), alpha_ids.type
        )
        return pa.concat_arrays([other_ids, alpha_ids]).take(
            np.argsort(np.argsort(is_alpha, stable=True))
        )

    has_added_words = any(
        token.content.strip().isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        partial(_encode, tokenizer)
        if has_added_words or "a" not in char_map
        else encode_words
    )
