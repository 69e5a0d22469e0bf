"""Pairwise stock correlation. All jobs take the daily bars of one market, where a symbol identifies an instrument.

Correlation is the Pearson correlation of two stocks' daily log returns on their overlapping days. It is defined only
if the overlap is long enough and neither series is constant over it. There is no cross join: each stock is shuffled as
a packed vector, and each task multiplies a bounded number of vectors and emits only its matches.

Stocks are hash-partitioned into 16 blocks, and each pair of blocks forms a tile, so each vector is shuffled 16 times.
At about 250,000 stocks with two years of history, blocks reach the per-task size limit. Beyond that, the replication
factor grows with the number of stocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.analytics.matrices import (
    MAX_CELLS,
    Subtile,
    iter_return_matrices,
    center_rows,
    compute_correlations,
    build_shared_calendar,
)
from barlake.analytics.returns import build_return_histories, select_valid_closes
from barlake.operators.components import connected_components
from barlake.scratch import materialize

MIN_OVERLAP_DAYS = 60

# Target number of unrelated stocks that collide in an LSH bucket by chance.
_STOCKS_PER_BUCKET = 8

# Default number of blocks. Reduced if blocks would be very small, and increased if they would not fit in a task.
_BLOCKS = 16
_SMALL_BLOCK_STOCKS = 128
_MAX_BLOCK_STOCKS = 16_384
_MAX_BLOCK_CELLS = 2 * MAX_CELLS

# If a stock's candidates exceed this fraction of a block, multiplying by the full block is cheaper than selecting them.
_LARGE_BUCKET_FRACTION = 1 / 16


@dataclass(frozen=True)
class _Panel:
    """Materialized return histories, the stock count, and the days on which at least two stocks have a return."""

    histories: DataFrame
    n_stocks: int
    calendar: np.ndarray

    @classmethod
    def of(cls, bars: DataFrame, min_days: int) -> _Panel:
        histories = materialize(
            build_return_histories(bars, min_days).select("symbol", "times", "returns")
        )
        return cls(histories, histories.count(), build_shared_calendar(histories))

    def vectors(self, dtype: type) -> DataFrame:
        """Return each ``symbol`` with its calendar-aligned, mean-centered returns packed into a binary ``vector``."""
        calendar = self.calendar

        def pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for symbols, matrix in iter_return_matrices(batches, calendar):
                centered, is_present = center_rows(matrix)
                rows = np.where(is_present, centered, np.nan).astype(dtype)
                vectors = pa.array([row.tobytes() for row in rows], pa.binary())
                yield pa.record_batch({"symbol": symbols, "vector": vectors})

        return self.histories.mapInArrow(pack_vectors, "symbol string, vector binary")


@dataclass(frozen=True)
class _Block:
    """A block of stocks: symbols in ascending order and a return matrix with one row per symbol."""

    symbols: pa.Array
    returns: np.ndarray

    @classmethod
    def of(cls, stocks: pa.Table, block_id: pa.Scalar, dtype: type) -> _Block:
        members = stocks.filter(pc.equal(stocks["block"], block_id)).sort_by("symbol")
        returns = np.array(
            [np.frombuffer(vector, dtype) for vector in members["vector"].to_numpy()]
        )
        return cls(members["symbol"].combine_chunks(), returns)


@dataclass(frozen=True)
class _HashTables:
    """Locality-sensitive hashing (LSH) parameters. Every task rebuilds the same tables, so buckets are never shuffled.

    Each stock requires ``n_tables`` tables, distributed over the windows in which it has data. A window uses the
    maximum count allocated to any of its stocks, but a collision only counts in a table allocated to either stock.
    """

    window_days: int
    n_bits: int
    n_tables: int
    seed: int

    @classmethod
    def of(
        cls, n_stocks: int, threshold: float, recall: float, min_days: int, seed: int
    ) -> _HashTables:
        n_bits = max(math.ceil(math.log2(1 + n_stocks / _STOCKS_PER_BUCKET)), 1)
        n_tables = math.ceil(
            math.log(1 - recall)
            / math.log1p(-((1 - math.acos(threshold) / math.pi) ** n_bits))
        )
        return cls(max(min_days // 2, 2), n_bits, n_tables, seed)

    def candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the pairs of left and right rows that collide in at least one bucket."""
        collisions = np.zeros((len(left), len(right)), bool)
        table_counts = [
            _allocate_hash_tables(~np.isnan(side), self.window_days, self.n_tables).T
            for side in (left, right)
        ]
        for window, (left_counts, right_counts) in enumerate(zip(*table_counts)):
            (i, x), (j, y) = self._moving(left, window), self._moving(right, window)
            left_counts = left_counts[i]
            right_counts = right_counts[j]
            for table in range(
                max(left_counts.max(initial=0), right_counts.max(initial=0))
            ):
                hyperplanes = np.random.default_rng([self.seed, window, table]).normal(
                    size=(x.shape[1], self.n_bits)
                )
                left_hashes, right_hashes = (
                    (returns @ hyperplanes > 0) @ (1 << np.arange(self.n_bits))
                    for returns in (x, y)
                )
                left_active = table < left_counts
                right_active = table < right_counts
                _mark_bucket_collisions(
                    collisions,
                    i[left_active],
                    left_hashes[left_active],
                    j,
                    right_hashes,
                )
                _mark_bucket_collisions(
                    collisions.T,
                    j[right_active],
                    right_hashes[right_active],
                    i[~left_active],
                    left_hashes[~left_active],
                )
        return collisions

    def _moving(self, matrix: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and mean-centered returns of the rows that are not constant within the window."""
        returns = center_rows(
            matrix[
                :, window * self.window_days : (window + 1) * self.window_days
            ].astype(float)
        )[0]
        rows = np.flatnonzero(returns.any(axis=1))
        return rows, returns[rows]


def correlated_pairs(
    bars: DataFrame,
    threshold: float = 0.8,
    min_days: int = MIN_OVERLAP_DAYS,
    block_size: int = 1024,
) -> DataFrame:
    """Return all stock pairs with a correlation of at least ``threshold``, with the smaller symbol first.

    The result is exact, so compute cost is quadratic in the number of stocks, though not in the number of bars.
    Use :func:`similar_stocks` if a few false negatives are acceptable.
    """
    schema = "symbol_a string, symbol_b string, n_days bigint, correlation double"
    return _search_tiles(
        _Panel.of(bars, min_days),
        threshold,
        min_days,
        block_size,
        lambda pairs: pairs,
        schema,
    )


def cluster_by_correlation(
    bars: DataFrame,
    threshold: float = 0.8,
    min_days: int = MIN_OVERLAP_DAYS,
    block_size: int = 1024,
) -> DataFrame:
    """Cluster stocks into connected components of highly correlated pairs, each labeled by its smallest symbol.

    Every stock with a return gets a row. Each task emits at most one edge per stock, so a large group of similar
    stocks does not produce a quadratic number of edges.
    """
    panel = _Panel.of(bars, min_days)

    def reduce_edges(pairs: Iterable[pa.Table]) -> Iterator[pa.Table]:
        yield _reduce_to_spanning_edges(
            pa.concat_tables(map(_reduce_to_spanning_edges, pairs))
        )

    edges = _search_tiles(
        panel,
        threshold,
        min_days,
        block_size,
        reduce_edges,
        "symbol_a string, symbol_b string",
    )
    components = connected_components(edges).toDF("symbol", "cluster")
    sizes = components.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    stocks = (
        select_valid_closes(bars).groupBy("symbol").count().filter(F.col("count") > 1)
    )
    return stocks.join(components.join(sizes, "cluster"), "symbol", "left").select(
        "symbol",
        F.coalesce("cluster", "symbol").alias("cluster"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def similar_stocks(
    bars: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.98,
    min_days: int = MIN_OVERLAP_DAYS,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find each stock's most correlated ``peer`` by approximate LSH search, and return their exact correlation.

    Each hash table buckets stocks by the signs of random projections of their returns in one window of days. The table
    count is chosen so that a pair at ``threshold`` collides with probability ``recall``, regardless of history or
    overlap length. Colliding stocks are compared on their full histories, with no cap on bucket size.

    Tables are built locally in each tile, so shuffle size does not depend on their number. Brute force is used where it
    is cheaper: for tiles of up to ``block_size`` stocks, and for stocks that collide with a large fraction of a block.
    Ties go to the smallest symbol.
    """
    panel = _Panel.of(bars, min_days)
    hash_tables = _HashTables.of(panel.n_stocks, threshold, recall, min_days, seed)

    def find_peers(left: _Block, right: _Block) -> Iterator[pa.Table]:
        return _find_best_peers(
            left,
            right,
            _iter_candidate_subtiles(left, right, hash_tables, block_size),
            min_days,
        )

    best_peers = (
        _map_tiles(
            panel,
            np.float32,
            block_size,
            find_peers,
            "symbol string, peer string, score double",
        )
        .groupBy("symbol")
        .agg(F.min(F.struct(-F.col("score"), "peer"))["peer"].alias("peer"))
    )
    stocks = (
        select_valid_closes(bars)
        .groupBy("symbol")
        .count()
        .filter(F.col("count") > min_days)
    )
    return stocks.join(_with_correlation(best_peers, panel), "symbol", "left").select(
        "symbol", "peer", "correlation"
    )


def _search_tiles(
    panel: _Panel,
    threshold: float,
    min_days: int,
    block_size: int,
    postprocess: Callable[[Iterable[pa.Table]], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Find each tile's correlated pairs, ``block_size`` stocks per side at a time, and apply ``postprocess``."""

    def find_pairs(left: _Block, right: _Block) -> Iterator[pa.Table]:
        subtiles = _iter_all_subtiles(left, right, block_size)
        for rows, columns, scores, overlap_days in compute_correlations(
            left.returns, right.returns, subtiles, min_days
        ):
            is_match = scores >= threshold
            i, j = np.nonzero(
                is_match & (rows[:, None] < columns) if left is right else is_match
            )
            left_symbols = left.symbols.take(rows[i])
            right_symbols = right.symbols.take(columns[j])
            ordered_pairs = {
                "symbol_a": pc.min_element_wise(left_symbols, right_symbols),
                "symbol_b": pc.max_element_wise(left_symbols, right_symbols),
            }
            yield pa.table(
                {
                    **ordered_pairs,
                    "n_days": overlap_days[i, j],
                    "correlation": scores[i, j],
                }
            )

    return _map_tiles(
        panel,
        np.float64,
        block_size,
        lambda left, right: postprocess(find_pairs(left, right)),
        schema,
    )


def _map_tiles(
    panel: _Panel,
    dtype: type,
    block_size: int,
    search: Callable[[_Block, _Block], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Hash-partition the stocks into blocks and apply ``search`` to every pair of blocks, including self-pairs."""
    parallelism = panel.histories.sparkSession.sparkContext.defaultParallelism
    blocks_for_parallelism = min(math.isqrt(2 * parallelism), panel.n_stocks // 8)
    blocks_for_memory = math.ceil(
        panel.n_stocks
        * max(1 / _MAX_BLOCK_STOCKS, len(panel.calendar) / _MAX_BLOCK_CELLS)
    )
    default_blocks = min(
        _BLOCKS, math.ceil(panel.n_stocks / min(block_size, _SMALL_BLOCK_STOCKS))
    )
    n_blocks = max(default_blocks, blocks_for_memory, blocks_for_parallelism, 1)

    def search_tile(
        tile_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stocks = pa.Table.from_batches(batches)
        left = _Block.of(stocks, tile_key[0], dtype)
        right = (
            left
            if tile_key[0] == tile_key[1]
            else _Block.of(stocks, tile_key[1], dtype)
        )
        if len(left.symbols) and len(right.symbols):
            for result in search(left, right):
                yield from result.to_batches()

    return (
        panel.vectors(dtype)
        .withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .groupBy(F.least("block", "partner"), F.greatest("block", "partner"))
        .applyInArrow(search_tile, schema)
    )


def _chunk_rows(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[offset : offset + size] for offset in range(0, len(rows), size)]


def _iter_all_subtiles(left: _Block, right: _Block, size: int) -> Iterator[Subtile]:
    """Yield subtiles of at most ``size`` stocks per side that cover all pairs in a tile."""
    subtiles = product(
        *(_chunk_rows(np.arange(len(block.symbols)), size) for block in (left, right))
    )
    return (
        (rows, columns)
        for rows, columns in subtiles
        if left is not right or rows[0] <= columns[0]
    )


def _reduce_to_spanning_edges(pairs: pa.Table) -> pa.Table:
    """Reduce pairs to one edge per stock, linking it to a representative of its connected component in the tile."""
    endpoints = pa.chunked_array(
        [*pairs["symbol_a"].chunks, *pairs["symbol_b"].chunks], pa.string()
    )
    encoded = endpoints.combine_chunks().dictionary_encode()
    src, dst = np.split(encoded.indices.to_numpy(), 2)
    labels = np.arange(len(encoded.dictionary))
    while (labels[src] != labels[dst]).any():
        min_labels = np.minimum(labels[src], labels[dst])
        np.minimum.at(labels, src, min_labels)
        np.minimum.at(labels, dst, min_labels)
        labels = labels[labels]
    return pa.table(
        {"symbol_a": encoded.dictionary, "symbol_b": encoded.dictionary.take(labels)}
    )


def _iter_candidate_subtiles(
    left: _Block, right: _Block, hash_tables: _HashTables, size: int
) -> Iterator[Subtile]:
    """Yield subtiles of at most ``size`` stocks per side that cover at least the tile's LSH candidate pairs."""
    if len(left.symbols) + len(right.symbols) <= size:
        yield from _iter_all_subtiles(left, right, size)
        return
    collisions = hash_tables.candidates(left.returns, right.returns)
    is_dense = collisions.mean(axis=1) > _LARGE_BUCKET_FRACTION
    yield from product(
        _chunk_rows(np.flatnonzero(is_dense), size),
        _chunk_rows(np.arange(len(right.symbols)), size),
    )
    for row in _chunk_rows(np.flatnonzero(~is_dense), 1):
        yield from product([row], _chunk_rows(np.flatnonzero(collisions[row]), size))


def _find_best_peers(
    left: _Block, right: _Block, subtiles: Iterable[Subtile], min_days: int
) -> Iterator[pa.Table]:
    """Yield each stock's best ``peer`` in the opposite block and its ``score``, searching only the given subtiles."""
    best_by_side = [
        (np.full(len(block.symbols), -np.inf), np.zeros(len(block.symbols), int))
        for block in (left, right)
    ]
    for rows, columns, scores, _ in compute_correlations(
        left.returns, right.returns, subtiles, min_days
    ):
        # Round so that identical series tie, since the last digits depend on the subtile shape.
        scores = np.fmax(scores.round(12), -np.inf)
        if left is right:
            scores[rows[:, None] == columns] = -np.inf
        for (best_scores, peers), (indices, candidates, side_scores) in zip(
            best_by_side, [(rows, columns, scores), (columns, rows, scores.T)]
        ):
            score = side_scores.max(axis=1)
            peer = candidates[side_scores.argmax(axis=1)]
            is_better = (score > best_scores[indices]) | (
                (score == best_scores[indices]) & (peer < peers[indices])
            )
            best_scores[indices[is_better]], peers[indices[is_better]] = (
                score[is_better],
                peer[is_better],
            )
    for (best_scores, peers), (block, peer_block) in zip(
        best_by_side, [(left, right), (right, left)]
    ):
        result = pa.table(
            {
                "symbol": block.symbols,
                "peer": peer_block.symbols.take(peers),
                "score": best_scores,
            }
        )
        yield result.filter(np.isfinite(best_scores))


def _mark_bucket_collisions(
    collisions: np.ndarray,
    rows: np.ndarray,
    row_buckets: np.ndarray,
    columns: np.ndarray,
    column_buckets: np.ndarray,
) -> None:
    """Set ``collisions`` in place where row and column buckets match. Large buckets are processed in row batches."""
    if not len(rows):
        return
    order = np.argsort(column_buckets)
    columns = columns[order]
    column_buckets = column_buckets[order]
    ends = np.searchsorted(column_buckets, row_buckets, side="right")
    sizes = ends - np.searchsorted(column_buckets, row_buckets)
    batch_size = max(1, MAX_CELLS // max(1, sizes.max()))
    for offset in range(0, len(rows), batch_size):
        batch = slice(offset, offset + batch_size)
        column_offsets = np.repeat(ends[batch] - np.cumsum(sizes[batch]), sizes[batch])
        collisions[
            np.repeat(rows[batch], sizes[batch]),
            columns[column_offsets + np.arange(len(column_offsets))],
        ] = True


def _allocate_hash_tables(
    has_return: np.ndarray, window_days: int, n_tables: int
) -> np.ndarray:
    """Return the number of hash tables allocated to each stock and window.

    Two histories may overlap only at one end, so the first full window of a history that starts late and the last full
    window of one that ends early each get at least half the tables.
    """
    if not has_return.size:
        return np.zeros((len(has_return), 0), int)
    day_counts = np.add.reduceat(
        has_return.astype(int), np.arange(0, has_return.shape[1], window_days), axis=1
    )
    table_counts = np.ceil(
        n_tables * day_counts / np.maximum(day_counts.sum(axis=1, keepdims=True), 1)
    ).astype(int)
    is_full = day_counts > 0.8 * day_counts.max(axis=1, keepdims=True)
    cumulative_full = np.cumsum(is_full, axis=1)
    late_start = (cumulative_full == 1) & ~is_full[:, :1]
    early_end = (cumulative_full == cumulative_full[:, -1:]) & (day_counts[:, -1:] == 0)
    return np.where(
        is_full & (late_start | early_end),
        np.maximum(table_counts, math.ceil(n_tables / 2)),
        table_counts,
    )


def _with_correlation(pairs: DataFrame, panel: _Panel) -> DataFrame:
    """Compute the full-precision correlation for each ``symbol`` and ``peer`` pair."""

    def select_returns(name: str) -> DataFrame:
        returns_by_time = F.map_from_arrays("times", "returns")
        return panel.histories.select(
            F.col("symbol").alias(name), returns_by_time.alias(f"{name}_returns")
        )

    aligned_returns = F.map_zip_with(
        "symbol_returns",
        "peer_returns",
        lambda _, x, y: F.struct(x.alias("x"), y.alias("y")),
    )
    joined = pairs.join(select_returns("peer"), "peer").join(
        select_returns("symbol"), "symbol"
    )
    daily_returns = joined.select(
        "symbol", "peer", F.inline(F.map_values(aligned_returns))
    )
    return daily_returns.groupBy("symbol", "peer").agg(
        F.corr("x", "y").alias("correlation")
    )
