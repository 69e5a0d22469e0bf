"""Exact stupid-backoff scoring with one row per n-gram, keyed by the n-gram text.

Implements the algorithm in :mod:`barlake.llm.language_model` with native Spark aggregations and joins, without Python
UDFs. This rules out hash collisions between n-grams, but shuffles about nine times as many bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.words import lower_ascii
from barlake.operators.joins import salted_join
from barlake.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def exact_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Compute :func:`barlake.llm.language_model.stupid_backoff_scores` without hashing, with matching edge cases."""
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    tokenized_docs = _tokenize_documents(docs)
    tokenized_corpus = tokenized_docs if corpus is None else _tokenize_documents(corpus)
    leave_one_out = int(corpus is None)
    corpus_size = (
        tokenized_corpus.agg(F.sum("n_words")).first()[0] or 0
    ) - leave_one_out * F.col("n_words")

    ngrams = materialize(_extract_ngrams(tokenized_docs, order))
    doc_counts = ngrams.select(
        "ngram",
        (leave_one_out * F.size("places")).alias("total"),
        F.lit(1).alias("n_asking"),
    )
    if corpus is not None:
        doc_counts = doc_counts.union(
            _extract_ngrams(tokenized_corpus, order).select(
                "ngram", F.size("places"), F.lit(0)
            )
        )
    counts = doc_counts.groupBy("ngram").agg(
        F.sum("total").alias("total"), F.sum("n_asking").alias("n_asking")
    )
    counts = materialize(
        counts.filter((F.col("total") > 0) & (F.col("n_asking") > leave_one_out))
    )

    adjusted_count = (F.col("total") - leave_one_out * F.size("places")).alias("count")
    matched = (
        salted_join(ngrams, counts, "ngram", "n_asking")
        .select("row", "n", adjusted_count, "places")
        .repartition("row")
    )
    by_word = matched.withColumn("place", F.explode("places")).groupBy("row", "place")
    counts_by_order = F.array(
        *(F.max(F.when(F.col("n") == n, F.col("count"))) for n in range(1, order + 1))
    )
    word_stats = by_word.agg(
        F.max("n").alias("longest"), counts_by_order.alias("counts")
    )
    context_count = F.get(
        F.lag("counts").over(Window.partitionBy("row").orderBy("place")),
        F.col("longest") - 2,
    )
    ratio = F.get("counts", F.col("longest") - 1) / F.coalesce(context_count, F.lit(1))
    by_doc = word_stats.withColumn("ratio", ratio).groupBy("row")
    doc_stats = by_doc.agg(
        F.count("*").alias("n_known"),
        F.count_if(F.col("longest") > 1).alias("n_in_context"),
        F.sum("longest").alias("n_matched"),
        F.sum(F.log10("ratio")).alias("log_ratios"),
    )

    n_words = F.col("n_words")
    n_backoffs = sum(F.greatest(n_words - n, F.lit(0)) for n in range(order)) - F.col(
        "n_matched"
    )
    unigram_log_normalizer = (n_words - F.col("n_in_context")) * F.log10(
        F.greatest(corpus_size, F.lit(1))
    )
    score = (
        F.col("log_ratios") - unigram_log_normalizer + n_backoffs * math.log10(backoff)
    )
    docs_with_stats = tokenized_docs.join(doc_stats, "row", "left").fillna(
        0, doc_stats.columns
    )
    return docs_with_stats.select(
        "doc_id",
        "n_words",
        n_backoffs.alias("n_backoffs"),
        (n_words - F.col("n_known")).alias("n_unknown"),
        score.alias("log10_score"),
        F.pow(10.0, -F.try_divide(score, n_words)).alias("perplexity"),
    )


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        lower_ascii(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
    ).alias("words")
    tokenized = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        words,
    )
    return materialize(tokenized.withColumn("n_words", F.size("words").cast("long")))


def _extract_ngrams(tokenized_docs: DataFrame, order: int) -> DataFrame:
    """Return each document's distinct n-grams, with their end positions in ``places``."""

    def build_ngram(n: int) -> Column:
        words = (
            F.get("words", F.col("place") - offset) for offset in reversed(range(n))
        )
        return F.struct(F.lit(n).alias("n"), F.concat_ws(" ", *words).alias("ngram"))

    tokens = tokenized_docs.repartition("row").select(
        "row", "words", F.posexplode("words").alias("place", "word")
    )
    ngrams = tokens.select(
        "row", "place", F.inline(F.array(*map(build_ngram, range(1, order + 1))))
    )
    complete_ngrams = ngrams.filter(F.col("place") >= F.col("n") - 1)
    return complete_ngrams.groupBy("row", "n", "ngram").agg(
        F.collect_list("place").alias("places")
    )
