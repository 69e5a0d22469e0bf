"""Holdout splits and size-limited training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.bars import keep_latest
from barlake.scratch import materialize

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 96 << 20


def is_held_out() -> Column:
    """Return a predicate for a deterministic 20% holdout by CRC-32 of ``doc_id``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> DataFrame:
    """Apply :func:`sample_documents` to the documents in ``labels``, a table of ``doc_id`` and binary ``label``.

    Null labels and null ids are ignored, and an id labelled both 0 and 1 resolves to 1.
    """
    resolved_labels = (
        labels.dropna(subset="label")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    return sample_documents(
        docs, resolved_labels.join(docs, "doc_id", "left_semi"), max_rows, max_bytes
    )


def sample_documents(
    docs: DataFrame, ids: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents joined to ``ids``, totalling at most ``max_bytes`` of untruncated text.

    The sample is deterministic: documents are selected by a hash of their id, and rows that share an id are
    deduplicated by keeping the one whose text sorts last.
    """
    sample_order = [F.xxhash64("doc_id"), F.col("doc_id")]
    candidates = docs.join(
        F.broadcast(ids.orderBy(*sample_order).limit(max_rows)), "doc_id"
    )
    other_columns = [
        name for name in candidates.columns if name not in ("doc_id", "text")
    ]
    sample = materialize(
        keep_latest(candidates, ["doc_id"], ["doc_id", "text", *other_columns])
    )
    n_bytes = F.zeroifnull(F.octet_length("text"))
    within_limit = (
        F.sum(n_bytes).over(Window.orderBy(*sample_order)) <= max_bytes
    ).alias("fits")
    selected_ids = materialize(
        sample.filter(n_bytes <= max_bytes)
        .select("doc_id", within_limit)
        .filter("fits")
    )
    return sample.join(F.broadcast(selected_ids), "doc_id", "left_semi")
