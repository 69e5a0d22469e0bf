"""Entry points that run this package's operators on a folder of tables, each called as ``query(spark, folder)``.

Queries that can be expressed in SQL are followed by a ``..._SQL`` constant with the DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.batches import limit_arrow_batch_size
from barlake.llm.bpe import encode_and_decode
from barlake.llm.decontamination import find_overlap, join_window_set_summaries
from barlake.llm.digests import (
    ids_crc32,
    compute_string_set_digests,
    round_trip_digests,
)
from barlake.llm.exact_dedup import find_exact_duplicates
from barlake.llm.labels import is_held_out
from barlake.llm.language_model import stupid_backoff_scores
from barlake.llm.pii import find_personal_data
from barlake.llm.quality import score_quality
from barlake.llm.simhash import find_near_duplicates
from barlake.llm.substring_dedup import remove_repeated_substrings
from barlake.llm.tables import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_table,
    get_tokenizer_path,
    read_training_labels,
)
from barlake.llm.token_files import read_token_files, write_token_files
from barlake.llm.toxicity import learn_lexicon, score_toxicity
from barlake.scratch import scratch_folder

EOS_TOKEN_ID = 2
COUNTED_PII_TYPES = ("email", "ip", "card", "phone")

_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram language model built from all other documents."""
    return stupid_backoff_scores(_read_documents(spark, folder))


LANGUAGE_MODEL_SCORES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
grams AS (
    SELECT *, lag(word) OVER text_order AS one_back, lag(word, 2) OVER text_order AS two_back
    FROM tokens WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)),
counted AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
        count(one_back) OVER (PARTITION BY one_back, word)
            - count(one_back) OVER (PARTITION BY one_back, word, doc_id) AS c2,
        count(two_back) OVER (PARTITION BY two_back, one_back, word)
            - count(two_back) OVER (PARTITION BY two_back, one_back, word, doc_id) AS c3
    FROM grams),
scored AS (
    SELECT doc_id, c1, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS steps,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER word_order WHEN c2 > 0 THEN c2 / lag(c1) OVER word_order
            ELSE greatest(c1, 1) / greatest(total, 1) END AS ratio
    FROM counted WINDOW word_order AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(steps), 0)::BIGINT AS n_backoffs,
    count(*) FILTER (c1 = 0) AS n_unknown, coalesce(sum(log10(ratio * pow(0.4, steps))), 0) AS log10_score,
    pow(10, -avg(log10(ratio * pow(0.4, steps)))) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the ID of the document retained from that group."""
    return find_exact_duplicates(_read_documents(spark, folder))


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED_SQL} AS lowered FROM documents) WINDOW equal AS (PARTITION BY lowered)
"""


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training labels (20% are held out)."""
    docs = _read_documents(spark, folder)
    lexicon = learn_lexicon(docs, read_training_labels(spark, folder, "toxic"))
    return score_toxicity(docs, lexicon).select(
        *_prediction_columns(), F.size("terms").cast("long").alias("n_terms")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its connected component of near duplicates."""
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return find_near_duplicates(_read_documents(spark, folder)).select(
        "doc_id", fingerprint, "component_id"
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to token files, then read back each one's offset, token count and token ID checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        _read_documents(spark, folder),
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality with a model fit on the training labels (20% are held out)."""
    scores = score_quality(
        _read_documents(spark, folder), read_training_labels(spark, folder, "quality")
    )
    return scores.select(
        *_prediction_columns(),
        (F.col("score") >= 0.5).alias("kept"),
        "content_score",
        "page_score",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum for the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_TYPES
        ),
        F.sha2(serialize_spans(filter_spans(*COUNTED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """BPE-encode and decode each document, returning its token count and checksums of both results."""
    round_trip = encode_and_decode(
        _read_documents(spark, folder), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return round_trip.select("doc_id", *round_trip_digests())


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a checksum of the matching benchmark item IDs."""
    overlap = find_overlap(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return join_window_set_summaries(
        overlap.documents,
        compute_string_set_digests(overlap.items, "window_set", "item_id"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.zeroifnull("n_members").alias("n_items"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark WHERE size > 0),
windows AS (
    SELECT item_id, size, words[start:start + size - 1] AS run
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items)),
sized AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM texts),
runs AS (
    SELECT doc_id, start, words[start:start + size - 1] AS run
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM sized)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM runs JOIN windows USING (run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a checksum of the remaining text."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, limiting the Arrow batch size for operators that stream it through Python."""
    limit_arrow_batch_size(spark)
    return read_table(spark, folder, "documents")


def _prediction_columns() -> list[Column | str]:
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    ]
