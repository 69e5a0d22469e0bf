"""Test exact deduplication and its underlying Bloom filters and salted joins."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from barlake.llm.bloom import build_bloom_filter
from barlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from barlake.operators.joins import salted_join
from tests.llm.support import SCHEMAS, documents
from tests.support import make_df, collect_sorted_rows


def test_ignores_only_ascii_case(spark):
    result = find_exact_duplicates(
        documents(spark, ["Ab é", "aB é", "ab É", "ab é ", None, ""])
    )
    assert collect_sorted_rows(result, "doc_id", "keep_id", "group_size", "kept") == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
    ]
    assert (
        result.filter("doc_id = 0").first().text_sha256
        == sha256("ab é".encode()).hexdigest()
    )


def test_prefers_non_null_ids_and_deduplicates_identical_rows(spark):
    docs = make_df(
        spark,
        SCHEMAS["documents"],
        [(None, "a"), (-5, "a"), (None, "b"), (None, "b"), (3, "c"), (3, "c")],
    )
    assert collect_sorted_rows(drop_exact_duplicates(docs), "doc_id", "text") == [
        (None, "b"),
        (-5, "a"),
        (3, "c"),
    ]
    expected = (
        [(None, None, True)] * 2
        + [(None, -5, False), (-5, -5, True)]
        + [(3, 3, True)] * 2
    )
    assert (
        collect_sorted_rows(find_exact_duplicates(docs), "doc_id", "keep_id", "kept")
        == expected
    )


@pytest.mark.parametrize("max_filter_bytes", [1, 1 << 20])
def test_result_is_independent_of_bloom_filter_size(spark, max_filter_bytes):
    texts = ["hot" if n % 3 == 0 else f"text {n % 700}" for n in range(1000)]
    docs = documents(spark, texts).repartition(7)
    last_id_by_text = {text: n for n, text in enumerate(texts)}
    expected = [
        (n, last_id_by_text[text], texts.count(text)) for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            find_exact_duplicates(docs, max_filter_bytes),
            "doc_id",
            "keep_id",
            "group_size",
        )
        == expected
    )
    assert collect_sorted_rows(
        drop_exact_duplicates(docs, max_filter_bytes), "text", "doc_id"
    ) == sorted(last_id_by_text.items())


def test_bloom_filter_detects_duplicates_across_partitions_with_few_false_positives(
    spark,
):
    def hash_ids(df):
        return df.select(F.xxhash64("id"))

    hashes = hash_ids(
        spark.range(0, 50_000, 1, 5).union(spark.range(0, 50_000, 100, 1))
    )
    probe_hashes = hash_ids(spark.range(100_000)).toArrow().column(0).to_numpy()
    repeated, seen = (
        build_bloom_filter(hashes, mode).might_contain(probe_hashes)
        for mode in ("repeated", "seen")
    )
    assert repeated[:50_000:100].all() and repeated[:50_000].mean() < 0.015
    assert seen[:50_000].all() and seen[50_000:].mean() < 0.005
    assert len(build_bloom_filter(hashes, "seen", max_bytes=1000).bits.value) == 1000


def test_salted_join_distributes_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    joined = salted_join(df, df.groupBy("key").count(), "key", "count")
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6000
