"""Importance of nodes in the link graph, and the property gaps worth repairing first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import terms as T
from ..session import checkpointed
from .completeness import clean_properties
from .graph import resource_vertices
from .profiles import RDFS_DOMAIN

DAMPING = 0.85
#: Rounds whose shares are added up before the next ones, to keep plans short.
ROUNDS_PER_SUM = 16


def pagerank(edges: DataFrame, damping: float = DAMPING, tolerance: float = 5e-4) -> DataFrame:
    """``(node, importance)`` of every IRI and blank-node vertex, each within ``tolerance`` of its exact value.

    What restarts and vertices without links spread evenly only scales all values,
    so every vertex starts with one share and passes on ``damping`` of what it last
    received; the sums are scaled to 1 at the end. A round handles only vertices
    that still receive something. Once nobody receives more than ``tolerance`` of
    a first share, all later rounds together add at most that part to any value.
    """
    vertices = checkpointed(resource_vertices(edges).select("node"))
    links = edges.filter(F.col("dst_kind") != T.KIND_LITERAL).select("src", "dst").distinct()
    passed_on = links.groupBy("src").agg((F.lit(damping) / F.count("*")).alias("part"))
    links = checkpointed(links.join(passed_on, on="src"))
    received = vertices.select("node", F.lit(1.0).alias("share"))
    shares = [received]
    while True:
        received = checkpointed(
            received.join(links, received["node"] == links["src"])
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("share") * F.col("part")).alias("share"))
        )
        shares.append(received)
        most = received.agg(F.max("share")).first()[0]
        if most is None or most <= tolerance:
            break
        if len(shares) > ROUNDS_PER_SUM:
            shares = [checkpointed(_summed(shares))]
    total = checkpointed(_summed(shares))
    return total.select("node", (F.col("share") / F.lit(total.agg(F.sum("share")).first()[0])).alias("importance"))


def _summed(shares: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, shares).groupBy("node").agg(F.sum("share").alias("share"))


def property_gaps(edges: DataFrame, properties: str) -> DataFrame:
    """``(source, missing)``: nodes without a required property whose declared domain is one of their classes."""
    required = F.col("property").isin(clean_properties(properties))
    domains = edges.filter(F.col("predicate") == RDFS_DOMAIN).select(F.col("src").alias("property"), F.col("dst").alias("class"))
    expected = (
        edges.filter(F.col("predicate") == T.RDF_TYPE).select(F.col("src").alias("source"), F.col("dst").alias("class"))
        .join(domains.filter(required).distinct(), on="class").select("source", "property").distinct()
    )
    present = edges.select(F.col("src").alias("source"), F.col("predicate").alias("property")).filter(required).distinct()
    return (
        expected.join(present, on=["source", "property"], how="left_anti")
        .groupBy("source").agg(F.array_sort(F.collect_set("property")).alias("missing"))
    )


def repair_priorities(edges: DataFrame, properties: str) -> DataFrame:
    """``(source, missing, importance)`` of every node with a property gap."""
    ranked = pagerank(edges).withColumnRenamed("node", "source")
    return property_gaps(edges, properties).join(ranked, on="source").select("source", "missing", "importance")
