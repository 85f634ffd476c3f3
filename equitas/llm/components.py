"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Hang neighbours of each node under the smallest node among them and itself.

    The larger neighbours are moved, or with ``smaller_only`` the smaller ones
    and the node.  The smallest neighbour is aggregated before the join, so a
    node with very many neighbours is never gathered in one task.  It is stored
    before the join, which can then split the edges of such a node.
    """
    if smaller_only:
        pairs = edges
        least = pairs.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        moved = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.unionByName(least.select("a", F.col("low").alias("b"))).where("a != b").distinct()
    pairs = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).checkpoint()
    moved = pairs.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def _open_nodes(edges: DataFrame) -> int:
    """Nodes that hang under several others, or under one while others hang under them."""
    above = edges.select(F.col("a").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below"))
    below = edges.select(F.col("b").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below"))
    nodes = above.unionByName(below).groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return nodes.where("above > 0 and above + below > 1").count()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``) except the smallest ones.

    Alternating stars: every round at least halves long chains, and each
    round's edges are checkpointed, so a lost executor costs one round at most.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        # Python's handles of past plans form cycles; until they are collected, the JVM keeps those plans and their shuffle files.
        gc.collect()
        if not _open_nodes(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = _stars(_stars(edges, False), True).checkpoint()
