"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge to another one.

    ``edges`` has columns ``a`` and ``b`` of one orderable type, in any direction; loops, repeated
    edges and edges with a null end are ignored. Returns ``node`` and ``root``, one row per node, the
    root included. Alternating large-star and small-star steps move every node towards its smallest
    neighbour; each step aggregates before it joins, and its result is checkpointed, so the lineage
    stays short and a lost executor costs one step.
    """
    shared_root(edges.sparkSession)
    current = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    seen = _signature(current)
    while seen[0]:
        current = _small_star(_large_star(current)).checkpoint()
        now = _signature(current)
        if now == seen:
            break
        seen = now
    members = current.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    return members.unionByName(members.select(F.col("root").alias("node"), "root")).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Count and order-free hash of the edge set: equal for two steps only when nothing moved."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
