"""Hamming-distance similarity join on 64-bit fingerprints, implemented as a binary trie self-join.

Nodes are traversed in pairs. The Hamming distance between two nodes' prefixes is a lower bound for every pair of leaves
below them, so a node pair is pruned as soon as that distance exceeds the maximum.

Pruning has no effect near the root. The bits are therefore split into more blocks than the maximum distance, with one
trie for each combination of blocks that could match exactly, using those blocks as the key prefix. Every edge then
falls within a single subtrie of some trie, so subtries can be traversed by separate tasks. A subtrie too large for one
task is expanded in Spark, as a DataFrame of node pairs, until all nodes are small enough. The result is exact.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from barlake.operators.joins import salted_join
from barlake.scratch import materialize
from barlake.session import get_shuffle_partitions

FINGERPRINTS_PER_TASK = 50_000
# Target number of unrelated fingerprints per subtrie. Blocks are added until it is met, subject to MAX_TRIE_COUNT.
CHANCE_LEAVES = 64
MAX_TRIE_COUNT = 128
LEVELS_PER_JOIN = 4
PAIRS_PER_CHUNK = 1 << 15


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    task_fingerprints: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return ``(one, other)`` edges between the ids of a materialized table of distinct ``fingerprint`` and ``id``.

    Each task emits only a spanning forest, but the connected components are the same as for all pairs within
    ``max_distance`` bits. Nodes with more than ``task_fingerprints`` leaves are split before being assigned to a task.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    n_leaves = fingerprints.count()
    keys, depth = _build_trie_keys(n_leaves, max_distance)
    leaves = fingerprints.select(
        "id", F.posexplode(F.array(*keys)).alias("trie", "key")
    ).withColumn("node", _key_prefix(depth))
    oversized_nodes = materialize(
        leaves.groupBy("node").count().filter(F.col("count") > task_fingerprints)
    )
    n_tasks = max(
        get_shuffle_partitions(fingerprints.sparkSession),
        n_leaves * len(keys) // task_fingerprints,
    )

    def traverse_small_subtries(df: DataFrame) -> DataFrame:
        bucket = F.pmod(
            F.xxhash64("node"), F.lit(math.ceil(n_tasks / len(keys)))
        ).alias("share")
        groups = df.select(
            "trie", bucket, "key", "id", F.lit(False).alias("across")
        ).groupBy("trie", "share")
        return _traverse_subtries(groups, max_distance, depth)

    if oversized_nodes.isEmpty():
        return traverse_small_subtries(leaves)
    leaves = salted_join(leaves, oversized_nodes, "node", "count", "left")
    skewed_leaves = leaves.filter(F.col("count").isNotNull())
    pair_groups = _descend(
        skewed_leaves, oversized_nodes, depth, max_distance, task_fingerprints
    )
    return traverse_small_subtries(leaves.filter(F.col("count").isNull())).union(
        _traverse_subtries(pair_groups, max_distance, depth)
    )


def _build_trie_keys(n_leaves: int, max_distance: int) -> tuple[list[Column], int]:
    """Return one permuted key column per trie, and the prefix length that matching keys share in at least one trie."""

    def count_tries(n_exact: int) -> int:
        return math.comb(max_distance + n_exact, n_exact)

    def prefix_depth(n_exact: int) -> int:
        return n_exact * (64 // (max_distance + n_exact))

    n_exact = 1
    while (
        n_exact < 2 or n_leaves > CHANCE_LEAVES << prefix_depth(n_exact)
    ) and count_tries(n_exact + 1) <= MAX_TRIE_COUNT:
        n_exact += 1
    n_blocks = max_distance + n_exact
    blocks = list(pairwise(64 * block // n_blocks for block in range(n_blocks + 1)))

    def append_block(key: Column, block: tuple[int, int]) -> Column:
        width = block[1] - block[0]
        bits = F.shiftrightunsigned("fingerprint", block[0]).bitwiseAND(
            (1 << width) - 1
        )
        return F.shiftleft(key, width).bitwiseOR(bits)

    block_orders = (
        [*prefix, *(block for block in blocks if block not in prefix)]
        for prefix in combinations(blocks, n_exact)
    )
    return [
        reduce(append_block, order, F.lit(0).cast("long")) for order in block_orders
    ], prefix_depth(n_exact)


def _key_prefix(depth: int) -> Column:
    """Return the ancestor node of ``key`` at the given depth."""
    mask = F.shiftleft(F.lit(-1).cast("long"), 64 - depth)
    return F.struct(
        "trie", F.col("key").bitwiseAND(mask).alias("prefix"), mask.alias("mask")
    )


def _descend(
    leaves: DataFrame, nodes: DataFrame, depth: int, max_distance: int, max_leaves: int
) -> GroupedData:
    """Split oversized subtries into small nodes, and group their leaves by the node pairs within ``max_distance``."""
    is_oversized = F.col("count") > max_leaves
    left, right = F.col("one"), F.col("other")
    distance = F.bit_count(
        left.prefix.bitwiseXOR(right.prefix)
        .bitwiseAND(left.mask)
        .bitwiseAND(right.mask)
    )
    pairs = nodes.select(F.col("node").alias("one"), F.col("node").alias("other"))
    while not nodes.filter(is_oversized).isEmpty():
        depth = min(depth + LEVELS_PER_JOIN, 64)
        child = F.when(is_oversized, _key_prefix(depth)).otherwise(F.col("node"))
        reassigned = materialize(
            leaves.select(
                "id", "trie", "key", F.col("node").alias("parent"), child.alias("node")
            )
        )
        children = materialize(reassigned.groupBy("parent", "node").count())
        for side in ("one", "other"):
            child_lookup = children.select(F.col("parent").alias(side), "node")
            pairs = (
                pairs.join(child_lookup, side)
                .drop(side)
                .withColumnRenamed("node", side)
                .filter(distance <= max_distance)
            )
        pairs = materialize(pairs)
        nodes = children.drop("parent")
        leaves = salted_join(reassigned.drop("parent"), nodes, "node", "count")
    endpoints = pairs.filter(left <= right).withColumn(
        "node", F.explode(F.array_distinct(F.array(left, right)))
    )
    pair_leaves = leaves.join(endpoints, "node").select(
        left, right, "key", "id", (left != right).alias("across")
    )
    return pair_leaves.groupBy(left, right)


def _traverse_subtries(groups: GroupedData, max_distance: int, depth: int) -> DataFrame:
    """Find edges locally in each group: within its subtries, or only between its two nodes if ``across`` is set."""

    def find_edges(group: pa.Table) -> pa.Table:
        keys = group["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        trie = _Trie(keys[order])
        ids = group["id"].to_numpy()[order]
        branch_nodes = (
            np.array([0]) if group["across"][0].as_py() else trie.forks_below(depth)
        )
        roots = ids[trie.self_join(branch_nodes, max_distance)]
        return pa.table({"one": ids, "other": roots}).filter(ids != roots)

    return groups.applyInArrow(find_edges, "one long, other long")


class _Trie:
    """A path-compressed binary trie over sorted distinct keys, stored as arrays with one entry per node.

    A node covers the keys from ``first`` to ``last``, which differ only in the low bits set in its ``free`` mask. Its
    children are the nodes ``child`` and ``child + 1``.
    """

    def __init__(self, keys: np.ndarray):
        levels = []
        first = np.array([0])
        last = np.array([len(keys) - 1])
        while len(first):
            suffix_mask = keys[first] ^ keys[last]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            levels.append((first, last, suffix_mask))
            first = first[suffix_mask > 0]
            last = last[suffix_mask > 0]
            suffix_mask = suffix_mask[suffix_mask > 0]
            split = np.searchsorted(keys, keys[last] & ~(suffix_mask >> 1))
            first = np.column_stack([first, split]).ravel()
            last = np.column_stack([split - 1, last]).ravel()
        self.first, self.last, self.free = map(np.concatenate, zip(*levels))
        self.child = 2 * np.cumsum(self.free > 0) - 1
        self.key = keys[self.first]
        self.n_keys = len(keys)

    def forks_below(self, depth: int) -> np.ndarray:
        return np.flatnonzero((self.free > 0) & (self.free < 1 << (64 - depth)))

    def self_join(self, branch_nodes: np.ndarray, max_distance: int) -> np.ndarray:
        """Join the two children of each branch node, and return the smallest key index in each key's component.

        Node pairs already in the same component are also pruned, which avoids visiting every pair in a dense cluster.
        """
        roots = np.arange(self.n_keys)
        labels = self._labels(roots)
        stack = [np.stack([self.child[branch_nodes], self.child[branch_nodes] + 1])]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > PAIRS_PER_CHUNK:
                stack.append(pairs[:, :-PAIRS_PER_CHUNK])
            left, right = pairs[:, -PAIRS_PER_CHUNK:]
            distances = np.bitwise_count(
                (self.key[left] ^ self.key[right])
                & ~(self.free[left] | self.free[right])
            )
            is_candidate = (distances <= max_distance) & (labels[left] != labels[right])
            left = left[is_candidate]
            right = right[is_candidate]
            shallower, deeper = np.where(
                self.free[left] >= self.free[right], [left, right], [right, left]
            )
            is_leaf_pair = self.free[shallower] == 0
            if is_leaf_pair.any():
                roots = _union_pairs(
                    roots,
                    self.first[shallower[is_leaf_pair]],
                    self.first[deeper[is_leaf_pair]],
                )
                labels = self._labels(roots)
            if not is_leaf_pair.all():
                child = self.child[shallower[~is_leaf_pair]]
                deeper = deeper[~is_leaf_pair]
                stack.append(np.hstack([[child, deeper], [child + 1, deeper]]))
        return roots

    def _labels(self, roots: np.ndarray) -> np.ndarray:
        """Label each node with the root shared by all its keys, or a unique negative value if their roots differ."""
        run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
        return np.where(
            run_ids[self.first] == run_ids[self.last],
            roots[self.first],
            ~np.arange(len(self.first)),
        )


def _union_pairs(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge each pair's sets with a vectorized union-find. The root of a set is its smallest member."""
    while (is_disjoint := roots[one] != roots[other]).any():
        one = roots[one[is_disjoint]]
        other = roots[other[is_disjoint]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
