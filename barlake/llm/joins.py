"""Anti-join helpers for filtering out rejected documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.scratch import materialize


def text_hash() -> Column:
    """Return a hash of ``text``, used to distinguish rows with duplicate or null ids."""
    return F.xxhash64("text").alias("text_hash")


def anti_join_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents with no match in ``rejected`` on ``doc_id`` and ``text_hash``.

    The join keys are materialized first, so the planner broadcasts them if small and shuffles both sides otherwise.
    """
    rejected_keys = materialize(rejected.select("doc_id", "text_hash"))
    condition = docs["doc_id"].eqNullSafe(rejected_keys["doc_id"]) & (
        F.xxhash64(docs["text"]) == rejected_keys["text_hash"]
    )
    return docs.join(rejected_keys, condition, "left_anti")
