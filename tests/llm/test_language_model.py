"""Test Stupid Backoff against hand-computed cases and a pure Python reference model."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barlake.llm.exact_backoff import exact_backoff_scores
from barlake.llm.language_model import stupid_backoff_scores
from barlake.llm.runs import pack_runs, unpack_runs
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def words_of(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts.update(
            words[i : i + n]
            for n in range(order + 1)
            for i in range(len(words) - max(n, 1) + 1)
        )
    return counts


def backoff_score(ngram, counts):
    if not ngram:
        return 1 / max(counts[()], 1)
    return (
        counts[ngram] / counts[ngram[:-1]]
        if counts[ngram]
        else 0.4 * backoff_score(ngram[1:], counts)
    )


def log_score(text, counts, order):
    words = words_of(text)
    ngrams = (words[max(end - order, 0) : end] for end in range(1, len(words) + 1))
    return math.fsum(math.log10(backoff_score(ngram, counts)) for ngram in ngrams)


@pytest.mark.parametrize("score", [stupid_backoff_scores, exact_backoff_scores])
def test_each_backoff_level_matches_hand_computed_score(spark, score):
    corpus = documents(spark, ["a b c", "A b, d!", "c a"])
    scores = score(documents(spark, ["a b c a d x", None]), corpus)
    product = (
        3 / 8 * 2 / 3 * 1 / 2 * (0.4 * 1 / 2) * (0.4**2 * 1 / 8) * (0.4**3 * 1 / 8)
    )
    assert_same_rows(
        scores,
        [
            (0, 6, 6, 1, math.log10(product), product ** (-1 / 6)),
            (1, 0, 0, 0, 0.0, None),
        ],
    )


def test_leave_one_out_excludes_document_but_not_its_duplicates(spark):
    scores = stupid_backoff_scores(documents(spark, ["x x x x", "p q r", "p q r"]))
    assert collect_sorted_rows(scores, "doc_id", "n_unknown", "n_backoffs") == [
        (0, 4, 9),
        (1, 0, 0),
        (2, 0, 0),
    ]


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 1 << 20), (3, 40), (5, 50_000)])
def test_scores_match_reference_across_block_sizes(spark, order, block_bytes):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(40)), *["the same hot line"] * 25]
    counts = count_ngrams(texts, order)
    expected = [
        (n, log_score(text, counts - count_ngrams([text], order), order))
        for n, text in enumerate(texts)
    ]
    scores = stupid_backoff_scores(
        documents(spark, texts), order=order, block_bytes=block_bytes
    )
    assert_same_rows(scores.select("doc_id", "log10_score"), expected)


def test_exact_backoff_matches_hashed_scores_using_native_joins(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *map(prose, range(40)), *["the same hot line"] * 250]
    )
    exact_scores = exact_backoff_scores(docs)
    assert "Join" in get_physical_plan(
        exact_scores
    ) and "Arrow" not in get_physical_plan(exact_scores)
    assert_same_rows(exact_scores, stupid_backoff_scores(docs))


def test_all_words_are_unknown_with_empty_corpus(spark):
    scores = stupid_backoff_scores(documents(spark, ["a b"]), documents(spark, []))
    assert_same_rows(
        scores.select("n_unknown", "log10_score"), [(2, 3 * math.log10(0.4))]
    )


def test_plan_has_no_broadcast_or_single_partition_exchange(spark):
    plan = get_physical_plan(stupid_backoff_scores(documents(spark, ["a b c"])))
    assert "Broadcast" not in plan and "SinglePartition" not in plan


def test_max_hash_width_produces_same_scores(spark):
    docs = documents(spark, map(prose, range(60)))
    assert_same_rows(
        stupid_backoff_scores(docs, block_bytes=1000, hash_bits=62),
        stupid_backoff_scores(docs),
    )


@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_pack_runs_round_trip(runs):
    values = np.array(sum(runs, []), np.int64)
    offsets = np.cumsum([0, *map(len, runs)])
    assert [part.tolist() for part in unpack_runs(pack_runs(values, offsets))] == [
        values.tolist(),
        offsets.tolist(),
    ]


def test_rejects_order_below_one(spark):
    with pytest.raises(ValueError, match="order"):
        stupid_backoff_scores(documents(spark, []), order=0)
