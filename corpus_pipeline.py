"""Corpus pipeline: toxicity filtering, exact and near deduplication, benchmark decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output and the directory of the corpus tables. All but the last
return the retained documents with their columns unchanged. Null text is treated as empty, and empty input produces
empty output. See the operators in :mod:`barlake.llm` for how null ids and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.llm.batches import limit_arrow_batch_size
from barlake.llm.bpe import encode_and_decode
from barlake.llm.decontamination import drop_contaminated
from barlake.llm.digests import round_trip_digests
from barlake.llm.exact_dedup import drop_exact_duplicates
from barlake.llm.simhash import drop_near_duplicates
from barlake.llm.tables import (
    BYTE_TOKENIZER,
    read_table,
    get_tokenizer_path,
    read_training_labels,
)
from barlake.llm.toxicity import drop_toxic, learn_lexicon
from barlake.scratch import scratch_folder, temporary_tables, materialize_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled documents in ``sf_dir``."""
    limit_arrow_batch_size(spark)
    lexicon = learn_lexicon(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "toxic"),
    )
    return drop_toxic(docs, lexicon)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the one with the largest id."""
    limit_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each cluster of similar SimHash fingerprints."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, with checksums of the ids and of the decoded text."""
    limit_arrow_batch_size(spark)
    return encode_and_decode(docs, get_tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id", *round_trip_digests(), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir``, so losing an executor never causes
    an earlier stage to be recomputed. A stage's temporary tables are removed once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables():
            docs = materialize_to_parquet(
                stage(spark, docs, sf_dir), scratch_folder(spark, name)
            )
    return docs
