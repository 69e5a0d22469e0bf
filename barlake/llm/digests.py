"""Checksums of token ids, formatted conversations and id sets, for verifying a dataset without transferring it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.llm.batches import as_arrays
from barlake.llm.chat import parse_marked_turns, unescape

_CHAT_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 1000
# Ids that differ only in this many low bits are concatenated into one chunk before being shuffled for hashing.
_ID_CHUNK_BITS = 14


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of ids encoded as little-endian 32-bit integers."""

    def compute_crc32(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [crc32(row.astype("<u4")) for row in as_arrays(id_lists)], pa.int64()
        )

    return F.arrow_udf(compute_crc32, "long")(ids)


def round_trip_digests() -> list[Column]:
    """Return columns for the number of ``ids`` and the SHA-256 digests of ``id_bytes`` and the decoded ``text``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    ]


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse the default template's output and return one row of counts and digests per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text under the loss mask. Hashing is sequential, so a multi-part conversation is streamed
    through one task without being held in memory in full. Single-part conversations are not shuffled.
    """
    schema = StructType.fromDDL(_CHAT_DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        rows = (
            _digest_conversation(*group)
            for group in groupby(parts, lambda part: part["conv_id"])
        )
        for row_batch in batched(rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(row_batch), arrow_schema)

    parts = formatted.select("conv_id", "part", "n_parts", "formatted", "loss_mask")
    multipart_df = (
        parts.where(F.col("n_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        parts.where(F.col("n_parts") == 1)
        .mapInArrow(digest_partition, schema)
        .union(multipart_df.mapInArrow(digest_partition, schema))
    )


def compute_id_set_digests(df: DataFrame, key_col: str, member_col: str) -> DataFrame:
    """Compute the ``sha256`` of each key's distinct integer ``member_col`` ids, sorted ascending and comma-separated.

    Hashing is sequential, so a large set is streamed through one task, in chunks sorted and concatenated upstream.
    """
    joined_ids = (
        F.array_join(F.sort_array(F.collect_set(member_col)), ",")
        .cast("binary")
        .alias("ids")
    )
    chunks = df.groupBy(
        key_col, F.shiftright(member_col, _ID_CHUNK_BITS).alias("run")
    ).agg(joined_ids)
    return _digest_in_order(chunks, key_col).drop("n_runs")


def compute_string_set_digests(
    df: DataFrame, key_col: str, member_col: str
) -> DataFrame:
    """Compute ``n_members`` and the ``sha256`` of each key's strings, sorted by code point and comma-separated.

    A large set is streamed through one task without being held in memory in full.
    """
    chunks = df.select(
        key_col,
        F.col(member_col).alias("run"),
        F.col(member_col).cast("binary").alias("ids"),
    )
    return _digest_in_order(chunks, key_col).withColumnRenamed("n_runs", "n_members")


def _digest_in_order(chunks: DataFrame, key_col: str) -> DataFrame:
    schema = (
        StructType([chunks.schema[key_col]])
        .add("n_runs", "long")
        .add("sha256", "string")
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        groups = groupby(sorted_chunks, lambda chunk: chunk[key_col])
        for row_batch in batched(
            ({key_col: key, **_digest_chunks(group)} for key, group in groups),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(row_batch), arrow_schema)

    return (
        chunks.repartition(key_col)
        .sortWithinPartitions(key_col, "run")
        .mapInArrow(digest_partition, schema)
    )


def _digest_chunks(chunks: Iterable[dict]) -> dict:
    digest, n_chunks = sha256(), 0
    for chunk in chunks:
        digest.update(b"," * bool(n_chunks) + chunk["ids"])
        n_chunks += 1
    return {"n_runs": n_chunks, "sha256": digest.hexdigest()}


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in parse_marked_turns(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_mask"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
