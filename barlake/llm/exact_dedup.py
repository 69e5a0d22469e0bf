"""Two-pass exact deduplication.

The first pass builds a Bloom filter of the digests that may occur more than once. In the second, rows that miss the
filter are unique and skip the shuffle; only the candidate duplicates are shuffled and compared by their full SHA-256.

Texts are duplicates if they are identical after lowercasing A-Z. Null and empty texts are all treated as equal. The
filter size is capped at ``max_filter_bytes``: above about one document per byte, false positives send more unique rows
through the shuffle, but the result does not change.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.batches import as_bytes, to_struct_array, text_udf
from barlake.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from barlake.operators.joins import salted_join
from barlake.scratch import materialize, temporary_tables


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    The largest id in each duplicate group is kept, with null ids sorting lowest. A repeated row counts twice towards
    ``group_size``, and both copies get the same ``kept`` value.
    """
    digests = materialize(_with_digests(docs))
    is_candidate = build_bloom_filter(
        digests.select("hash"), "repeated", max_filter_bytes
    ).matches("hash")
    unique = digests.filter(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    candidates = materialize(digests.filter(is_candidate).drop("hash"))
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    resolved_candidates = salted_join(
        candidates, materialize(groups), "digest", "group_size"
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return resolved_candidates.unionByName(unique.drop("hash")).select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping exactly one copy of the row with the largest id, with all its columns.

    Map-side aggregation reduces each text to one row per task before the shuffle, so large groups do not cause skew.
    """
    with temporary_tables():
        bloom_filter = build_bloom_filter(
            materialize(_with_digests(docs).select("hash")),
            "repeated",
            max_filter_bytes,
        )

    def compute_candidate_digests(texts: pa.Array) -> pa.Array:
        digests, hashes = _hash_texts(texts).flatten()
        return pc.if_else(bloom_filter.might_contain(hashes.to_numpy()), digests, None)

    # Marked nondeterministic only to stop the optimizer from inlining the UDF into the filters and evaluating it twice.
    digest = text_udf(compute_candidate_digests, "binary").asNondeterministic()("text")
    rows = docs.select(F.struct("*").alias("row"), digest.alias("digest"))
    max_id_row = F.max_by("row", F.struct("row.doc_id")).alias("row")
    deduplicated = (
        rows.filter(F.col("digest").isNotNull()).groupBy("digest").agg(max_id_row)
    )
    return (
        rows.filter(F.col("digest").isNull()).unionByName(deduplicated).select("row.*")
    )


def _with_digests(docs: DataFrame) -> DataFrame:
    digest_udf = text_udf(_hash_texts, "struct<digest binary, hash long>")
    return docs.select("doc_id", digest_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def _hash_texts(texts: pa.Array) -> pa.Array:
    """Return each lowercased text's SHA-256 digest, and its first eight bytes as the Bloom filter hash."""
    digests = [sha256(text.lower()).digest() for text in as_bytes(texts)]
    return to_struct_array(
        digest=digests, hash=np.frombuffer(b"".join(digests), np.int64)[::4].copy()
    )
