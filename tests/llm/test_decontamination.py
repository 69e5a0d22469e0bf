"""Test benchmark decontamination against hand-computed cases and a brute-force sliding window search."""

import random
import re
from hashlib import sha256

import pytest

from barlake.llm.decontamination import (
    find_contamination,
    find_overlap,
    join_window_set_summaries,
)
from barlake.llm.digests import compute_string_set_digests
from tests.llm.support import EDGE_CASE_TEXTS, SCHEMAS, documents, prose
from tests.support import make_df, collect_sorted_rows


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def found(spark, texts, items, **options):
    result = find_contamination(
        documents(spark, texts), make_df(spark, SCHEMAS["benchmark"], items), **options
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
    ]


def brute_force_contamination(text, items, window_words):
    def tokenize(text):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        size = min(window_words, len(item_words))
        windows = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in windows
        ):
            hit_positions.update(range(start, start + size))
            item_ids.add(str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_match_requires_thirteen_consecutive_words(spark):
    reordered = " ".join(reversed(make_numbered_words(0, 13).split()))
    texts = [
        make_numbered_words(3, 15),
        make_numbered_words(3, 16).upper().replace(" ", ",\n"),
        f"{make_numbered_words(0, 8)} x {make_numbered_words(8, 20)}",
    ]
    assert found(
        spark,
        [*texts, reordered, make_numbered_words(0, 7), make_numbered_words(7, 14)],
        [(1, make_numbered_words(0, 20))],
    ) == [
        (12, 0, [], False),
        (13, 13, ["1"], True),
        (21, 0, [], False),
        (13, 0, [], False),
        (7, 0, [], False),
        (7, 0, [], False),
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    texts = [
        make_numbered_words(0, 13) + " x" * n_filler_words
        for n_filler_words in (247, 248)
    ]
    assert found(spark, texts, [(1, make_numbered_words(0, 13))]) == [
        (260, 13, ["1"], True),
        (261, 13, ["1"], False),
    ]


def test_handles_short_items_overlapping_matches_and_null_or_duplicate_item_ids(spark):
    items = [(9, "a a"), (10, "a a"), (10, "A. A."), (None, "z"), (3, "..."), (4, None)]
    expected = [(5, 3, ["10", "9"], True), (1, 1, [], True), (0, 0, [], False)]
    assert found(spark, ["a a a b a", "z", "..."], items) == expected


def test_shared_prefix_matches_all_items(spark):
    items = [(n, f"{make_numbered_words(0, 14)} question{n}") for n in range(500)]
    all_item_ids = sorted(map(str, range(500)))
    texts = [
        make_numbered_words(0, 14),
        items[7][1],
        f"{make_numbered_words(2, 14)} question7",
    ]
    expected = [
        (14, 14, all_item_ids, True),
        (15, 15, all_item_ids, True),
        (13, 13, ["7"], True),
    ]
    assert found(spark, texts, items) == expected


def test_shared_window_items_are_not_duplicated_per_document(spark):
    items = make_df(
        spark,
        SCHEMAS["benchmark"],
        [(n, f"{make_numbered_words(0, 14)} question{n}") for n in range(3000)],
    )
    texts = [None, *(f"page{n} {make_numbered_words(0, 14)}" for n in range(600))]
    overlap = find_overlap(documents(spark, texts), items)
    assert overlap.items.count() == 3000

    summaries = join_window_set_summaries(
        overlap.documents,
        compute_string_set_digests(overlap.items, "window_set", "item_id"),
    )
    expected_digest = sha256(
        ",".join(sorted(map(str, range(3000)))).encode()
    ).hexdigest()
    assert collect_sorted_rows(summaries, "n_hit", "n_members", "sha256") == [
        (0, None, None),
        *[(14, 3000, expected_digest)] * 600,
    ]


def test_empty_benchmark_flags_no_documents(spark):
    assert found(spark, ["a b", None], []) == [(2, 0, [], False), (0, 0, [], False)]


@pytest.mark.parametrize(
    ("window_words", "broadcast_bytes"), [(13, "-1"), (5, "10m"), (2, "10m")]
)
def test_contamination_matches_brute_force(
    spark, configure, window_words, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = random.Random(window_words)

    def make_random_text(n_words):
        return " ".join(rng.choices(["a", "b", "é"], [6, 3, 1], k=n_words))

    items = list(
        enumerate(
            [
                *map(make_random_text, [3, 4, 5, 9, 12, 13, 14, 40, 80]),
                prose(0, 300),
                *EDGE_CASE_TEXTS[:9],
            ]
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *map(make_random_text, range(0, 400, 9)),
        prose(0, 300),
        *(f"{n} {items[6][1]}" for n in range(250)),
    ]
    expected = [brute_force_contamination(text, items, window_words) for text in texts]
    assert found(spark, texts, items, window_words=window_words) == expected
