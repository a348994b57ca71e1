"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import checkpoint_root


def _linked_to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the other) neighbours of every node to the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    joined = near.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).where("a <> b").distinct()
    own = least.select("a", F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").unionByName(own).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of the edges (``a``, ``b``).

    Two kinds of steps take turns: each moves neighbours to the least node around them and
    keeps all connections, until every component is a star. A node with very many neighbours
    is a least value to aggregate and a skewed join, never one task's list. Edges are
    checkpointed every turn, so lost executors cost one turn at most.
    """
    checkpoint_root(edges.sparkSession)
    edges, before = edges.where("a <> b").select("a", "b").distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = _linked_to_least(_linked_to_least(edges, True), False).checkpoint()
    ends = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(ends)
