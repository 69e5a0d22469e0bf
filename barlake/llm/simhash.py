"""Near-duplicate detection by SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.batches import text_udf
from barlake.llm.hamming_trie import FINGERPRINTS_PER_TASK, find_hamming_edges
from barlake.llm.joins import text_hash, anti_join_rejected
from barlake.llm.words import WHITESPACE_SPLIT_TABLE, WordBatch
from barlake.operators.components import connected_components
from barlake.operators.joins import salted_join
from barlake.scratch import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_BATCH_SIZE = 8192


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint. A bit is set if it is set in the XXH64 of more than half of the shingles.

    Text is split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = WordBatch.split(texts, WHITESPACE_SPLIT_TABLE)
        majority_bits = np.zeros((len(texts), 64), bool)
        for row, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
            if length := min(shingle_words, stop - start):
                starts = np.arange(start, stop - length + 1)
                majority_bits[row] = (
                    _count_bits(words.hash_phrases(starts, starts + length))
                    > len(starts) // 2
                )
        return pa.array(np.packbits(majority_bits).view(np.int64))

    return text_udf(compute_fingerprints, "long")(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    task_fingerprints: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``text_hash`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the smallest id in the
    row's connected component. Texts without words get no special treatment. Fingerprints are deduplicated first, so
    exact duplicates add no search cost.

    A row with a null id adds no edges and has a null component. Duplicate rows produce duplicate results. Different
    texts with the same id keep their own fingerprints, and their components are merged if that id is the smallest for
    each of those fingerprints.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        docs.select(F.col("doc_id").cast("long"), fingerprint, text_hash())
    )
    with_id = hashed_docs.filter(F.col("doc_id").isNotNull())
    nodes = materialize(
        with_id.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("n_rows")
        )
    )
    components = connected_components(
        find_hamming_edges(nodes, max_distance, task_fingerprints)
    )
    labeled_nodes = materialize(
        nodes.join(components.withColumnRenamed("node", "id"), "id", "left")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id"))
    return salted_join(
        hashed_docs, labeled_nodes, "fingerprint", "n_rows", "left"
    ).select("doc_id", "fingerprint", component.alias("component_id"), "text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each component, any exact duplicates of that row, and rows with a null id."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    return anti_join_rejected(
        docs, components.filter(F.col("component_id") != F.col("doc_id"))
    )


def _count_bits(hashes: np.ndarray) -> np.ndarray:
    """Count the hashes that have each bit set. Works in batches, as unpacked bits take eight times the memory."""
    batches = (
        hashes[start : start + HASH_BATCH_SIZE]
        for start in range(0, len(hashes), HASH_BATCH_SIZE)
    )
    return sum(
        np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        for batch in batches
    )
