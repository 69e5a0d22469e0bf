"""Read the Parquet tables in a corpus folder and locate tokenizer vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.labels import is_held_out

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the labels table, excluding held-out documents."""
    return (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)
