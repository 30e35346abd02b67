"""Connected components of an edge table, by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleaudit.session import checkpointed


def least_reachable(edges: DataFrame) -> DataFrame:
    """``(node, least)`` for every node of the edges ``(a, b)``: the smallest node it is connected to.

    Each round links every node's neighbours to the smallest of them, first the
    larger ones, then the smaller ones; the edge table shrinks towards stars and
    the number of rounds grows with the logarithm of the longest path. Groups
    are only ever aggregated, never gathered in one place.
    """
    links = checkpointed(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("least")).distinct()
    )
    state = _digest(links)
    while state[0]:
        links = checkpointed(_towards_least(_towards_least(links, larger=True), larger=False))
        before, state = state, _digest(links)
        if state == before:
            break
    ends = links.select("node", "least")
    return ends.unionByName(ends.select(F.col("least").alias("node"), "least").distinct())


def _digest(links: DataFrame) -> tuple:
    """Number of links and a sum of their hashes: equal before and after a round that changed nothing."""
    hashed = F.xxhash64("node", "least").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashed)).first())


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node, and itself, to its least neighbour."""
    near = links.select(F.col("node").alias("hub"), F.col("least").alias("near"))
    if larger:
        near = near.unionByName(near.select(F.col("near").alias("hub"), F.col("hub").alias("near")))
    hubs = near.groupBy("hub").agg(F.min("near").alias("lowest"))
    hubs = hubs.withColumn("lowest", F.least("hub", "lowest"))
    moved = near.filter("near > hub") if larger else near
    linked = moved.join(hubs, "hub").select(F.col("near").alias("node"), F.col("lowest").alias("least"))
    if not larger:
        linked = linked.unionByName(hubs.select(F.col("hub").alias("node"), F.col("lowest").alias("least")))
    return linked.filter("node <> least").distinct()
