"""Test suffix sorting and substring deduplication against pure-Python references. All texts are synthetic."""

import random
from bisect import bisect_left
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm import queries, substring_dedup, suffix_sort
from barlake.llm.passages import Passages
from barlake.llm.substring_dedup import remove_repeated_substrings
from barlake.llm.suffix_sort import rank_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    prose,
    read_corpus_texts,
)
from tests.support import data_folder, make_df, get_physical_plan, collect_sorted_rows

# Use a small alphabet and long chunks so that suffixes share long prefixes and differ in both high and low bits.
REPETITIVE_CHUNKS = st.lists(
    st.sampled_from(
        [b"a", b"\0", b"\xff", b"ab" * 9, b"a" * 30, b"common prefix of a group "]
    )
)


def brute_force_substring_dedup(rows, window=50):
    """Yield each row's ID, byte length, removed spans and remaining bytes, using a dictionary of all windows."""
    encoded = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(encoded, key=lambda row: -row[1]):
        first_seen.update(
            (data[start : start + window], sort_key)
            for start in range(len(data) - window + 1)
        )
    for doc_id, sort_key, data in encoded:
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if first_seen[data[start : start + window]] < sort_key:
                is_removed[start : start + window] = True
        bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(data), list(zip(bounds[::2], bounds[1::2])), np.frombuffer(
            data, np.uint8
        )[~is_removed].tobytes()


def removed(spark, rows, **settings):
    result = (
        remove_repeated_substrings(
            make_df(spark, SCHEMAS["documents"], rows), **settings
        )
        .toArrow()
        .to_pylist()
    )
    return collect_sorted_rows(
        (r["doc_id"], r["n_bytes"], [tuple(s.values()) for s in r["spans"]], r["kept"])
        for r in result
    )


@settings(deadline=None, max_examples=150)
@given(REPETITIVE_CHUNKS, st.sampled_from([8, 16, 17, 24, 50]))
def test_suffix_ranks_match_naive_sort(chunks, depth):
    data = b"".join(chunks)
    prefixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    sorted_prefixes = sorted(prefixes)
    ranks = rank_suffixes(data, np.arange(len(prefixes)), depth)
    assert ranks.tolist() == [
        bisect_left(sorted_prefixes, prefix) for prefix in prefixes
    ]


def test_quicksort_defers_groups_with_long_common_prefix_to_trie_sort():
    tails = [b"zebra", b"apple", b"apply", b"apple", b"mango"]
    data = (
        b"".join(b"a shared opening, long: " + tail for tail in tails)
        + b"something else entirely here."
    )
    starts = np.arange(6) * 29
    ranks, is_deferred = suffix_sort._multikey_quicksort(
        suffix_sort.pack_words(data).astype(np.uint64), starts, 29
    )
    assert (ranks.tolist(), is_deferred.tolist()) == (
        [0] * 5 + [5],
        [True] * 5 + [False],
    )
    assert rank_suffixes(data, starts, 29).tolist() == [4, 0, 2, 0, 3, 5]


@pytest.mark.parametrize("window", [16, 17, 50, 51, 300])
def test_passages_cover_each_window_once_and_equal_windows_have_equal_anchors(window):
    text = prose(1, 9000).encode()
    texts = [
        text,
        b"short",
        b"",
        text[3:900] + b"a" * 400,
        b"ab" * 200 + text[700:2000],
        text[:window],
    ]
    lengths = np.array([len(text) for text in texts])
    starts = np.cumsum(lengths) - lengths
    data = b"".join(texts)
    passages = Passages.cut(data, starts, lengths, window)
    passage_rows = zip(passages.starts, passages.n_windows, passages.anchors)
    windows = [
        (start + offset, anchor)
        for start, n_windows, anchor in passage_rows
        for offset in range(n_windows)
    ]
    expected = [
        start + offset
        for start, length in zip(starts, lengths)
        for offset in range(length - window + 1)
    ]
    assert [start for start, _ in windows] == expected
    window_anchors = {
        (data[start : start + window], anchor) for start, anchor in windows
    }
    assert len(window_anchors) == len(dict(window_anchors))
    assert len(passages.starts) < len(windows) * 8 / window


def test_substring_dedup_on_worked_example(spark):
    line = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    texts = [
        line * 2,
        f"({line[:49]})",
        f"<{line[:50]}>{line[5:60]}",
        line[:25],
        line[25:50],
        line[:50] + line[10:60],
    ]
    assert [row[2:] for row in removed(spark, enumerate(texts))] == [
        ([], texts[0].encode()),
        ([], texts[1].encode()),
        ([(1, 51), (52, 107)], b"<>"),
        ([], texts[3].encode()),
        ([], texts[4].encode()),
        ([(0, 100)], b""),
    ]


def test_handles_edge_case_texts_null_ids_and_duplicate_rows(spark):
    accents = "é" * 30
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, prose(1)),
        (None, prose(2)),
        (None, prose(2)),
        (90, prose(1, 30)),
    ]
    rows += [
        (-5, prose(3)),
        (-5, prose(3)),
        (-5, prose(4)),
        (91, prose(4)),
        (92, accents + "è"),
        (93, accents + "ê"),
    ]
    assert removed(spark, rows) == collect_sorted_rows(
        brute_force_substring_dedup(rows)
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"min_bytes": 16, "block_bytes": 2000}, {"min_bytes": 51, "max_variants": 0}],
)
def test_deduplicates_fragments_regardless_of_block_and_sort_sizes(
    spark, monkeypatch, options
):
    monkeypatch.setattr(substring_dedup, "SORT_BYTES", 900)
    rng = random.Random(5)
    sources = [prose(seed) for seed in range(12)]

    def sample_fragment():
        start = rng.randrange(300)
        return rng.choice(sources)[start : start + rng.randrange(120)]

    banner = "This banner stands in a third of all the documents, between other words. "
    rows = [
        (
            rng.randrange(900),
            sample_fragment()
            + banner * (n % 3 == 0)
            + sample_fragment()
            + sample_fragment(),
        )
        for n in range(400)
    ]
    assert removed(spark, rows, **options) == collect_sorted_rows(
        brute_force_substring_dedup(rows, options.get("min_bytes", 50))
    )


def test_duplicates_and_common_phrases_do_not_skew_shuffle_keys(spark, monkeypatch):
    shuffled_dfs = []
    monkeypatch.setattr(
        type(spark.range(0)),
        "repartition",
        lambda df, key: shuffled_dfs.append(df) or df,
    )
    phrase = " all rights reserved by the owners "
    texts = [prose(1)] * 2000 + [
        f"{prose(n, 5)}{n}{phrase}{n}{prose(-n, 5)}" for n in range(2000)
    ]
    remove_repeated_substrings(documents(spark, texts))
    (shuffled_df,) = shuffled_dfs
    assert (
        max(
            len(list(rows))
            for _, rows in groupby(collect_sorted_rows(shuffled_df, "anchor"))
        )
        <= 256 + 8
    )


def test_texts_are_shuffled_once(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    plan = get_physical_plan(queries.repeated_substrings(spark, data_folder("sf0.001")))
    assert (
        plan.count(") Exchange"),
        plan.count(") ReusedExchange"),
        plan.count("documents.parquet"),
    ) == (5, 2, 1)


@pytest.mark.parametrize("common", [prose(0), ""], ids=["text", "empty"])
def test_duplicates_share_a_shard_unless_they_cause_skew(spark, common):
    texts = [common] * 300 + [prose(seed, 20) for seed in range(1, 301)] * 2
    assignments = collect_sorted_rows(
        substring_dedup._assign_shards(documents(spark, texts), 1 << 20),
        "doc_id",
        "shard",
    )
    shards = [shard for _, shard in assignments]
    assert shards[300:600] == shards[600:]
    assert np.bincount(shards).max() < 2 * len(texts) / 8


def test_query_matches_brute_force_on_stored_documents(spark):
    folder = data_folder("sf0.01")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force_substring_dedup(
            read_corpus_texts(folder).items()
        )
    ]
    assert collect_sorted_rows(queries.repeated_substrings(spark, folder)) == expected
    assert sum(row[2] > 0 for row in expected) > 50
