"""Test spelling variant grouping against a brute-force pairwise comparison. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake.llm import spelling
from barlake.llm.position_index import find_one_edit_neighbours
from barlake.llm.spelling import count_words, group_variants, extract_words
from tests.llm.plain import is_within_one_edit, find_variants
from tests.llm.support import EDGE_CASE_TEXTS, SCHEMAS, prose
from tests.support import make_df, collect_sorted_rows

VOCABULARY_SCHEMA = "word string, n long"
WORD_LISTS = st.lists(
    st.text("ab\0é𝔘", max_size=4), min_size=1, max_size=90, unique=True
)


@settings(deadline=None, max_examples=50)
@given(st.lists(WORD_LISTS, min_size=1, max_size=4))
def test_index_finds_exactly_the_one_edit_neighbours_within_each_cell(cells):
    words, cell_ids = zip(
        *((word, cell_id) for cell_id, cell in enumerate(cells) for word in cell)
    )
    counts, first_indices = find_one_edit_neighbours(
        words, np.bincount(cell_ids), 4, np.ones(len(words), bool)
    )
    for word, cell_id, count, first_index in zip(
        words, cell_ids, counts, first_indices
    ):
        neighbours = [
            i
            for i, other in enumerate(words)
            if cell_ids[i] == cell_id and is_within_one_edit(word, other)
        ]
        assert (count, first_index) == (
            len(neighbours),
            neighbours[0] if neighbours else -1,
        )


def test_group_variants_on_worked_example(spark):
    counts = {
        "colour": 40,
        "color": 20,
        "colr": 10,
        "colt": 6,
        "dolor": 11,
        "molor": 3,
        "ocolr": 1,
        "cloour": 1,
    }
    counts |= {"bat": 8, "cat": 8, "at": 4}
    assert collect_sorted_rows(
        group_variants(make_df(spark, VOCABULARY_SCHEMA, counts.items()))
    ) == [
        ("at", "bat", "bat", 4, 2, 8),
        ("bat", None, "bat", 8, 2, None),
        ("cat", None, "cat", 8, 2, None),
        ("cloour", None, "cloour", 1, 0, None),
        ("color", "colour", "colour", 20, 4, 40),
        ("colour", None, "colour", 40, 1, None),
        ("colr", "color", "colour", 10, 3, 20),
        ("colt", None, "colt", 6, 1, None),
        ("dolor", None, "dolor", 11, 2, None),
        ("molor", "color", "colour", 3, 2, 20),
        ("ocolr", "colr", "colour", 1, 1, 10),
    ]


@pytest.mark.parametrize("max_cell_words", [3, spelling.MAX_CELL_WORDS])
def test_neighbour_pairs_are_counted_once_regardless_of_cell_size(
    spark, max_cell_words
):
    rng = random.Random(1)
    words = [
        "".join(letters)
        for length in range(8)
        for letters in product("aé", repeat=length)
    ]
    words += ["a" * 3000, "a" * 2999, "a" * 1500 + "ÿ" + "a" * 1499, "aÉ", "a𝔘", "a￿"]
    counts = {word: rng.choice([1, 2, 2, 4, 9, 30, 100]) for word in words}
    result = collect_sorted_rows(
        group_variants(
            make_df(spark, VOCABULARY_SCHEMA, counts.items()),
            max_cell_words=max_cell_words,
        )
    )
    assert result == collect_sorted_rows(find_variants(counts))
    assert [row[4] for row in result] == [
        sum(is_within_one_edit(word, other) for other in words)
        for word in sorted(words)
    ]


def test_common_prefix_does_not_skew_cell_sizes(spark):
    words = [
        ("international" + "".join(suffix), 1)
        for suffix in product("abcdefgh", repeat=3)
    ]
    assignments = spelling._assign_cells(make_df(spark, VOCABULARY_SCHEMA, words), 70)
    assert (
        assignments.groupBy(*spelling._CELL_KEY).count().agg(F.max("count")).first()[0]
        <= 70
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_name_collisions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÀBCDE Àbcde àbcde ab×cd ab×cd don't x1yzzzz",
        prose(1, 300),
    ]
    rows = [*enumerate(texts), (None, prose(2))] * 3
    docs = make_df(spark, SCHEMAS["documents"], rows).withColumns(
        dict.fromkeys(["word", "n", "size"], F.lit("x"))
    )
    words = (
        word for _, text in rows for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(word.encode().lower().decode() for word in words if len(word) >= 5)
    result = group_variants(count_words(extract_words(docs)))
    assert collect_sorted_rows(result) == collect_sorted_rows(find_variants(counts))
    empty_result = group_variants(count_words(extract_words(docs.limit(0))))
    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes


def test_sums_duplicate_vocabulary_rows_and_drops_invalid_rows(spark):
    rows = [
        ("tree", 3),
        ("tree", 3),
        ("free", 3),
        (None, 9),
        ("three", None),
        ("trees", 0),
    ]
    vocabulary = make_df(spark, VOCABULARY_SCHEMA, rows).withColumn("form", F.lit("x"))
    expected = [("free", "tree", "tree", 3, 1, 6), ("tree", None, "tree", 6, 1, None)]
    assert collect_sorted_rows(group_variants(vocabulary)) == expected
    with pytest.raises(ValueError, match="dominance"):
        group_variants(vocabulary, dominance=1)
