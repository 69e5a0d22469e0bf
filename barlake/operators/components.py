"""Connected components of a graph represented as an edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Long paths shrink geometrically. Neighbourhoods are aggregated rather than collected into lists,
and the edges of high-degree nodes (hubs) are salted in every join, so even a node with a third of all edges causes
no task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.joins import ROWS_PER_SALT, salted_join
from barlake.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest node reachable from it."""
    src, dst = edge_list.columns
    edges = materialize(
        edge_list.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
        .distinct()
    )
    while (
        not (nodes := materialize(_find_hubs_and_unconverged_nodes(edges)))
        .filter("unsettled")
        .isEmpty()
    ):
        edges = materialize(_small_star(materialize(_large_star(edges, nodes)), nodes))
    roots = edges.select(F.col("parent").alias("node"), "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest neighbour. This never increases a node's parent count."""
    grandparents, hubs = (
        df.withColumnRenamed("node", "parent") for df in (_min_parents(edges), nodes)
    )
    joined = salted_join(edges, grandparents, "parent", "degree", "left", sizes=hubs)
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = salted_join(edges, _min_parents(edges), "node", "degree", sizes=nodes)
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _find_hubs_and_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return hubs with their ``degree``, and unconverged (``unsettled``) nodes: those with a parent and another edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "end").groupBy(
        F.col("end").alias("node")
    )
    is_unconverged = F.bool_or(F.col("role") == "node") & (F.count("*") > 1)
    nodes = endpoints.agg(
        F.count("*").alias("degree"), is_unconverged.alias("unsettled")
    )
    return nodes.filter(F.col("unsettled") | (F.col("degree") > ROWS_PER_SALT))
