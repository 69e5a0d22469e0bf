"""Test the perfect hash and conversation prefix trie against a pure Python reference. All chat turns are synthetic."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake.llm import prefix_trie
from barlake.llm.digests import compute_id_set_digests
from barlake.llm.hashing import DIGEST_DTYPE, PerfectHash
from barlake.llm.prefix_trie import (
    build_prefix_trie,
    build_conversation_steps,
    build_trie_from_steps,
)
from barlake.llm.shards import by_shard
from tests.llm.plain import group_conversations, build_reference_trie
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import make_df, collect_sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EMPTY_SHA256 = sha256().hexdigest()


def collect_node_stats(trie):
    nodes = trie.nodes.join(
        compute_id_set_digests(trie.ends, "node", "conv_id"), "node", "left"
    )
    return collect_sorted_rows(nodes.fillna(EMPTY_SHA256, "sha256").drop("node"))


@pytest.mark.parametrize("n_digests", [0, 1, 64, 50_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_digests(n_digests):
    digest_halves = np.stack(
        [np.arange(n_digests + 9) % 3, np.arange(n_digests + 9) // 3], axis=1
    )
    digests, unknown_digests = np.split(
        digest_halves.astype(np.uint64).view(DIGEST_DTYPE).ravel(), [n_digests]
    )
    perfect_hash = PerfectHash(np.tile(digests, 2))
    assert sorted(perfect_hash.slots(digests)) == list(range(n_digests))
    for unknown_digest in unknown_digests:
        with pytest.raises(KeyError):
            perfect_hash.slots(np.array([unknown_digest]))


def test_detects_digest_collision_between_nodes_with_different_parents():
    steps = {"conv_id": [1, 2], "depth": [2, 2], "n_tokens": [1, 1], "shard": [0, 0]}
    with pytest.raises(ValueError, match="same digest"):
        prefix_trie._count_members(
            pa.table(
                {**steps, "node": [b"n" * 16] * 2, "parent": [b"a" * 16, b"b" * 16]}
            )
        )


def test_node_stats_with_custom_token_counts(spark):
    conversations = {
        7: ["be kind", "hi there", "hello"],
        3: ["be kind", "hi there"],
        5: ["be kind", "bye"],
        9: ["hi there"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = build_prefix_trie(
        make_df(spark, TURN_SCHEMA, rows), n_tokens=F.size(F.split("text", " "))
    )
    assert collect_node_stats(trie) == [
        (3, 0, None, 4, 2, 3, 6, EMPTY_SHA256),
        (3, 1, 3, 3, 2, 2, 6, EMPTY_SHA256),
        (3, 2, 3, 2, 1, 1, 2, sha256(b"3").hexdigest()),
        (5, 2, 3, 1, 0, 1, 0, sha256(b"5").hexdigest()),
        (7, 3, 3, 1, 0, 1, 0, sha256(b"7").hexdigest()),
        (9, 1, 3, 1, 0, 1, 0, sha256(b"9").hexdigest()),
    ]


def test_handles_nulls_ties_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (1, 2)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, None, None, None),
        (3, -4, "user", "b"),
        (4, 0, "", ""),
        (4, 1, "user", "b"),
        (4, 1, "user", "b"),
    ]
    rows += [
        (5, 1, "user", "b"),
        (5, 1, "user", "a"),
        (5, 1, "bot", "z"),
        (-6, 1, "bot", "z"),
        (-6, 2, "user", "a"),
    ]
    rows += [
        (7, 0, "ab", "c"),
        (8, 0, "a", "bc"),
        (2**62, None, "a", "bc"),
        (None, 0, "user", "nobody's"),
    ]
    conflicting_columns = dict.fromkeys(
        ["depth", "node", "digest", "count", "place", "said", "n_tokens"], F.lit("x")
    )
    turns = make_df(spark, TURN_SCHEMA, rows).withColumns(conflicting_columns)
    assert collect_node_stats(build_prefix_trie(turns)) == collect_sorted_rows(
        build_reference_trie(group_conversations(rows))
    )
    assert collect_node_stats(build_prefix_trie(turns.limit(0))) == []


def test_deep_shared_prefixes_match_reference_across_shard_and_band_sizes(spark):
    rng = random.Random(2)
    conv_ids = rng.sample(range(99_999), 300)
    conversations = {
        conv_id: rng.choices(["a", "bé"], [9, 1], k=rng.randint(1, 14))
        for conv_id in conv_ids
    }
    rows = [
        (conv_id, 3 * turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    steps = build_conversation_steps(make_df(spark, TURN_SCHEMA, rows))
    expected = collect_sorted_rows(build_reference_trie(group_conversations(rows)))
    for options in [{}, {"shard_steps": 100, "band_depths": 4}, {"band_depths": 1}]:
        assert collect_node_stats(build_trie_from_steps(steps, **options)) == expected


def test_long_or_frequent_conversations_do_not_skew_shards(spark, monkeypatch):
    max_shard_sizes = []

    def spy_by_shard(df):
        max_shard_sizes.append(
            df.groupBy("shard").count().agg(F.max("count")).first()[0]
        )
        return by_shard(df)

    monkeypatch.setattr(prefix_trie, "by_shard", spy_by_shard)
    rows = [(0, turn, "user", "on") for turn in range(8000)] + [
        (n, 0, "user", "on") for n in range(1, 8001)
    ]
    nodes = build_trie_from_steps(
        build_conversation_steps(make_df(spark, TURN_SCHEMA, rows)), band_depths=64
    ).nodes
    assert collect_sorted_rows(nodes.filter("depth <= 2").drop("node")) == [
        (0, 0, None, 8001, 1, 1, 16_000),
        (0, 1, 0, 8001, 1, 1, 16_000),
        (0, 2, 0, 1, 1, 1, 0),
    ]
    assert max(max_shard_sizes) < 1.5 * 24_000 / 8
