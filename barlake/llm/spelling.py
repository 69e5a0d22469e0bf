"""Group the spelling variants in a vocabulary under their canonical form.

Two words are *neighbours* if their edit distance is one (an insertion, deletion or substitution). To distribute the
search, the vocabulary is split into *cells*. A cell covers a range of positions in a word of length ``size``, and holds
the words of that length, or one letter shorter, that match on all letters outside the range. Each pair of neighbours is
found in exactly one cell: the one whose range contains their first difference. Ranges start as halves of a word, and
are halved again for oversized cells. :mod:`barlake.llm.position_index` searches within cells without enumerating pairs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barlake.llm.batches import as_list
from barlake.llm.position_index import find_one_edit_neighbours
from barlake.llm.shards import by_shard, compute_num_shards, hash_shard_id
from barlake.llm.words import lower_ascii
from barlake.scratch import materialize

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"
MAX_CELL_WORDS = 512
SHARD_WORDS = 50_000

_CELL_KEY = ["size", "start", "stop", "around"]
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "best": pa.string(),
        "best_n": pa.int64(),
    }
)


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern``, with A-Z lowercased. Null texts yield no rows."""
    matches = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word"),
    )
    return matches.withColumn("word", lower_ascii("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.where(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame, dominance: float = 2, max_cell_words: int = MAX_CELL_WORDS
) -> DataFrame:
    """Given each ``word`` and its count ``n``, return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the word's most frequent neighbour, with ties broken by code-point order, provided that it is at least
    ``dominance`` times as frequent as the word. Otherwise ``form`` and ``form_n`` are null. ``root`` is the last word
    in the chain of forms. Counts of duplicate words are summed, and rows with a null word or without a positive count
    are ignored. ``max_cell_words`` only affects partitioning, not the result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    valid_rows = vocabulary.where(F.col("word").isNotNull() & (F.col("n") > 0))
    words = materialize(
        valid_rows.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    )
    n_shards = compute_num_shards(words.sparkSession, 4 * words.count(), SHARD_WORDS)
    members = _assign_cells(words, max_cell_words).withColumn(
        "shard", hash_shard_id(_CELL_KEY, n_shards)
    )
    cell_matches = by_shard(members).applyInArrow(
        _search_cells, from_arrow_schema(_NEIGHBOURS_SCHEMA)
    )

    best = F.min(F.struct(-F.col("best_n"), "best", "best_n")).alias("best")
    neighbours = cell_matches.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    form = F.when(F.col("best.best_n") >= dominance * F.col("n"), F.col("best"))
    forms = words.join(neighbours, "word", "left").select(
        "word",
        form["best"].alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        form["best_n"].alias("form_n"),
    )
    return _resolve_roots(materialize(forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _assign_cells(words: DataFrame, max_words: int) -> DataFrame:
    """Return one row per word and cell. Single-position cells cannot be split, but the alphabet bounds their size."""
    size = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size")
    pending = words.select("word", "n", size).withColumns(
        {"start": F.lit(0), "stop": F.col("size")}
    )
    assigned = []
    while True:
        members = _split_cells(pending)
        cell_sizes = (
            members.where(F.col("stop") - F.col("start") > 1)
            .groupBy(*_CELL_KEY)
            .count()
        )
        oversized_cells = materialize(
            cell_sizes.where(F.col("count") > max_words).drop("count")
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, assigned, members)
        assigned.append(members.join(oversized_cells, _CELL_KEY, "left_anti"))
        pending = materialize(members.join(oversized_cells, _CELL_KEY, "left_semi"))


def _split_cells(members: DataFrame) -> DataFrame:
    start, stop = F.col("start"), F.col("stop")
    middle = F.shiftright(start + stop, 1)
    halves = F.inline(
        F.array(
            F.struct(start, middle.alias("stop")), F.struct(middle.alias("start"), stop)
        )
    )
    context = F.concat(F.left("word", start), F.right("word", F.col("size") - stop))
    return (
        members.select("word", "n", "size", halves)
        .where(start < stop)
        .withColumn("around", context)
    )


def _search_cells(members: pa.Table) -> pa.Table:
    """Find neighbours in each cell, batching cells by width. Words are sorted best first, so the lowest set bit wins."""
    members = members.sort_by(
        [
            *((name, "ascending") for name in _CELL_KEY),
            ("n", "descending"),
            ("word", "ascending"),
        ]
    )
    is_cell_start = reduce(
        pc.or_,
        (pc.not_equal(members[name][1:], members[name][:-1]) for name in _CELL_KEY),
    )
    cells = np.cumsum([0, *as_list(is_cell_start)])
    size, start, stop = (members[name].to_numpy() for name in ("size", "start", "stop"))
    is_longer = pc.utf8_length(members["word"]).to_numpy() == size
    words = as_list(members["word"])
    shares_cell = np.bincount(cells)[cells] > 1
    results = [_NEIGHBOURS_SCHEMA.empty_table()]
    for width in np.unique((stop - start)[shares_cell]):
        rows = np.flatnonzero(shares_cell & (stop - start == width))
        # Include one letter past the range to detect when a doubled letter moves the first difference to the next range.
        segments = [words[row][start[row] : stop[row] + is_longer[row]] for row in rows]
        cell_sizes = np.unique(cells[rows], return_counts=True)[1]
        counts, best_indices = find_one_edit_neighbours(
            segments, cell_sizes, width, is_longer[rows]
        )
        matched = members.take(rows[counts > 0])
        best = members.take(rows[best_indices[counts > 0]])
        results.append(
            pa.table(
                [matched["word"], counts[counts > 0], best["word"], best["n"]],
                schema=_NEIGHBOURS_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Propagate each root to its descendants, one level at a time.

    Counts drop by at least the dominance factor per level, so there are few levels. Only a word's neighbours join on
    it, so there are no hot join keys.
    """
    frontier = forms.where(F.col("form").isNull()).withColumn("root", F.col("word"))
    levels = []
    while not levels or not frontier.isEmpty():
        levels.append(frontier)
        frontier = materialize(
            forms.join(frontier.select(F.col("word").alias("form"), "root"), "form")
        )
    return reduce(DataFrame.unionByName, levels)
