"""Build a trie of conversation prefixes to find shared prefixes and the tokens that prefix caching would save.

Each node is identified by a 128-bit digest of its turns. Conversations are sharded evenly, regardless of shared
prefixes. Within a shard, a minimal perfect hash maps each distinct digest to a slot, counts are scattered into flat
arrays, and sums are propagated bottom-up through an array of parent slots. A node has at most one row per shard, so
even the root is not a hot key. There are two passes over the shards: the first counts each node's conversations, and
the second computes subtree sums, adding a node's own contribution only in the shard of its minimum ``conv_id``.

Long conversations are split into depth bands, which are sharded independently. Totals from deeper bands are carried
into each band's last node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.batches import as_list, split_bytes
from barlake.llm.hashing import DIGEST_DTYPE, PerfectHash
from barlake.llm.shards import by_shard, compute_num_shards, hash_shard_id
from barlake.operators.ordered import (
    RunningAggregate,
    with_range_partition,
    number_rows,
    scan_in_slices,
)
from barlake.scratch import materialize

STEPS_PER_SHARD = 200_000
LEVELS_PER_BAND = 1024

_SUM_COLUMNS = ("n_leaves", "saved_tokens")
_ATTRIBUTE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs")
_NODE_COUNTS_SCHEMA = "node binary, parent binary, depth long, n_tokens long, own_conv_id long, n_convs long, n_onward long, shard int"
_SUBTREE_SUMS_SCHEMA = "node binary, " + ", ".join(
    f"{name} long" for name in (*_ATTRIBUTE_COLUMNS, "n_children", *_SUM_COLUMNS)
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose ``nodes`` table has one row per distinct conversation prefix, including the empty root.

    Its columns are the digest ``node``, the minimum ``conv_id`` with that prefix, ``depth``, ``parent_conv_id`` (null
    for the root), the counts ``n_convs`` and ``n_children``, and two subtree sums that include the node itself:
    ``n_leaves``, and ``saved_tokens``, which counts the tokens of each node's last turn ``n_convs - 1`` times.
    ``ends`` maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(turns: DataFrame, n_tokens: Column | None = None) -> PrefixTrie:
    """Build the trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``. Empty input produces no root node."""
    return build_trie_from_steps(build_conversation_steps(turns, n_tokens))


def build_conversation_steps(
    turns: DataFrame, n_tokens: Column | None = None
) -> DataFrame:
    """Convert turns to ``conv_id``, ``depth``, a ``digest`` of role and text, and ``n_tokens`` (default: byte length).

    Each conversation also gets a depth-0 step with a null digest. Null roles and texts are treated as empty, and rows
    with a null ``conv_id`` are dropped. Rows are ordered by turn, nulls first, then by role and text. Duplicate rows are
    kept as separate turns. Texts are shuffled only when needed as a tiebreaker.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    hashed_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.struct("turn").alias("place"),
        F.struct(role.alias("role"), text.alias("text")).alias("said"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias(
            "digest"
        ),
        F.zeroifnull(F.octet_length(text) if n_tokens is None else n_tokens)
        .cast("long")
        .alias("n_tokens"),
    )
    ties = materialize(
        hashed_turns.groupBy("conv_id", "place").count().filter(F.col("count") > 1)
    )
    tiebreaker = F.struct(
        F.when(F.col("count") > 1, F.col("said")).alias("said"),
        F.monotonically_increasing_id(),
    )
    hashed_turns = materialize(
        hashed_turns.join(ties, ["conv_id", "place"], "left")
        .withColumn("said", tiebreaker)
        .drop("count")
    )
    order_by = ["place", "said"]
    numbered = number_rows(
        with_range_partition(hashed_turns, ["conv_id"], order_by),
        ["conv_id"],
        order_by,
        F.col("range_no"),
        "depth",
    )
    depths = F.when(F.col("depth") == 1, F.array(F.lit(0), "depth")).otherwise(
        F.array("depth")
    )
    steps = numbered.withColumn("depth", F.explode(depths))
    is_turn = F.col("depth") > 0
    digest = F.when(is_turn, F.col("digest"))
    token_count = F.when(is_turn, F.col("n_tokens")).otherwise(0)
    return materialize(
        steps.select(
            "conv_id", "depth", digest.alias("digest"), token_count.alias("n_tokens")
        )
    )


def build_trie_from_steps(
    steps: DataFrame,
    shard_steps: int = STEPS_PER_SHARD,
    band_depths: int = LEVELS_PER_BAND,
) -> PrefixTrie:
    """Build the trie from the output of :func:`build_conversation_steps`.

    A conversation with only a depth-0 step belongs only to the root. Each shard holds about ``shard_steps`` steps, in
    bands of at most ``band_depths`` levels. Neither setting affects the result.
    """
    band = F.floor(F.col("depth") / band_depths)
    paths = materialize(_with_prefix_digests(steps, band))
    n_shards = compute_num_shards(steps.sparkSession, paths.count(), shard_steps)
    paths = paths.withColumn("shard", hash_shard_id(["conv_id", band], n_shards))

    node_window = Window.partitionBy("node")
    totals = {name: F.sum(name).over(node_window) for name in ("n_convs", "n_onward")}
    node_counts = by_shard(paths).applyInArrow(_count_members, _NODE_COUNTS_SCHEMA)
    node_counts = node_counts.withColumns(
        {**totals, "conv_id": F.min("own_conv_id").over(node_window)}
    )
    is_owner_shard = F.col("own_conv_id").eqNullSafe(F.col("conv_id"))
    contributions = {
        "is_home": is_owner_shard,
        "n_leaves": (is_owner_shard & (F.col("n_onward") == 0)).cast("long"),
        "saved_tokens": F.when(
            is_owner_shard, (F.col("n_convs") - 1) * F.col("n_tokens")
        ).otherwise(0),
    }
    node_counts = materialize(node_counts.withColumns(contributions))

    carry_sums = by_shard(_sum_below_bands(node_counts, paths, band_depths))
    partial_sums = (
        by_shard(node_counts)
        .cogroup(carry_sums)
        .applyInArrow(
            lambda a, b: _sum_subtrees(a, b, band_depths), _SUBTREE_SUMS_SCHEMA
        )
    )
    agg_exprs = [
        *(F.max(name).alias(name) for name in _ATTRIBUTE_COLUMNS),
        *(F.sum(n).alias(n) for n in ("n_children", *_SUM_COLUMNS)),
    ]
    terminal_nodes = paths.groupBy("conv_id").agg(
        F.max_by("node", "depth").alias("node")
    )
    return PrefixTrie(partial_sums.groupBy("node").agg(*agg_exprs), terminal_nodes)


def _with_prefix_digests(steps: DataFrame, band: Column) -> DataFrame:
    """Compute prefix digests as a running XOR of (depth, turn) hashes, so bands can be processed independently."""

    def xor(left: Column | str, right: Column | str) -> Column:
        return F.zeroifnull(left).bitwiseXOR(F.zeroifnull(right))

    def to_binary(halves: list[Column]) -> Column:
        return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))

    terms = {
        half: F.when(F.col("depth") > 0, F.xxhash64(F.lit(half), "depth", "digest"))
        for half in ("high", "low")
    }
    prefix_xors = {
        half: RunningAggregate(term, lambda value, _: F.bit_xor(value), F.bit_xor, xor)
        for half, term in terms.items()
    }
    return scan_in_slices(steps, ["conv_id"], ["depth"], band, **prefix_xors).select(
        "conv_id",
        "depth",
        "n_tokens",
        to_binary([xor(half, term) for half, term in terms.items()]).alias("node"),
        to_binary([F.col(half) for half in terms]).alias("parent"),
    )


def _sum_below_bands(
    node_counts: DataFrame, paths: DataFrame, band_depths: int
) -> DataFrame:
    """For the last node in each band of a conversation, sum the contributions of deeper nodes that conversation owns."""
    prev_band_end = (F.col("depth") - F.col("depth") % band_depths - 1).alias("depth")
    deep_nodes = node_counts.filter(F.col("is_home") & (F.col("depth") >= band_depths))
    next_band_sums = deep_nodes.groupBy("conv_id", prev_band_end).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    band_ends = paths.filter(F.col("depth") % band_depths == band_depths - 1)
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    sums = (
        F.zeroifnull(F.sum(name).over(bottom_up_window)).alias(name)
        for name in _SUM_COLUMNS
    )
    return band_ends.join(next_band_sums, ["conv_id", "depth"], "left").select(
        "shard", "node", *sums
    )


def _count_members(steps: pa.Table) -> pa.Table:
    """Count conversations per node within one shard. The node preceding a band is also included, as its own parent."""
    nodes = _digests_to_numpy(steps["node"])
    parents = _digests_to_numpy(steps["parent"])
    depths = steps["depth"].to_numpy()
    node_index = PerfectHash(np.concatenate([nodes, parents]))
    slots = node_index.slots(nodes)
    parent_slots = node_index.slots(parents)

    def scatter(values: np.ndarray, out: np.ndarray) -> np.ndarray:
        out[slots] = values
        if (out[slots] != values).any():
            raise ValueError("two different prefixes have the same digest")
        return out

    n_convs = np.bincount(slots, minlength=len(node_index))
    min_conv_ids = np.full(len(node_index), np.iinfo(np.int64).max)
    np.minimum.at(min_conv_ids, slots, steps["conv_id"].to_numpy())
    return pa.table(
        {
            "node": _digests_to_arrow(node_index.digests),
            "parent": _digests_to_arrow(
                node_index.digests[scatter(parent_slots, np.arange(len(node_index)))]
            ),
            "depth": scatter(depths, np.zeros(len(node_index), np.int64)),
            "n_tokens": scatter(
                steps["n_tokens"].to_numpy(), np.zeros(len(node_index), np.int64)
            ),
            "own_conv_id": pa.array(min_conv_ids, mask=n_convs == 0),
            "n_convs": n_convs,
            "n_onward": np.bincount(
                parent_slots[depths > 0], minlength=len(node_index)
            ),
            "shard": pa.repeat(steps["shard"][0], len(node_index)),
        }
    )


def _sum_subtrees(nodes: pa.Table, carry_sums: pa.Table, band_depths: int) -> pa.Table:
    """Compute each node's partial child count and subtree sums within one shard."""
    node_index = PerfectHash(_digests_to_numpy(nodes["node"]))
    nodes = nodes.take(np.argsort(node_index.slots(_digests_to_numpy(nodes["node"]))))
    parent_slots = node_index.slots(_digests_to_numpy(nodes["parent"]))
    depths = nodes["depth"].to_numpy()

    levels = depths % band_depths
    bottom_up_order = np.argsort(-levels)[: np.count_nonzero(levels)]
    slots_by_level = np.split(
        bottom_up_order, np.flatnonzero(np.diff(levels[bottom_up_order])) + 1
    )
    sums = {name: nodes[name].to_numpy().copy() for name in _SUM_COLUMNS}
    for name, values in sums.items():
        np.add.at(
            values,
            node_index.slots(_digests_to_numpy(carry_sums["node"])),
            carry_sums[name].to_numpy(),
        )
        for slots in slots_by_level:
            np.add.at(values, parent_slots[slots], values[slots])

    is_child = nodes["is_home"].to_numpy() & (depths > 0)
    return pa.table(
        {
            **{name: nodes[name] for name in ("node", "conv_id", "depth", "n_convs")},
            "parent_conv_id": pa.array(
                nodes["conv_id"].to_numpy()[parent_slots], mask=~is_child
            ),
            "n_children": np.bincount(
                parent_slots[is_child], minlength=len(node_index)
            ),
            **sums,
        }
    )


def _digests_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(as_list(column)), DIGEST_DTYPE)


def _digests_to_arrow(digests: np.ndarray) -> pa.Array:
    return split_bytes(
        digests.tobytes(), np.arange(len(digests) + 1) * DIGEST_DTYPE.itemsize
    ).cast(pa.binary())
