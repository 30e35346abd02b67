"""How nodes hang together: circles of links, dense cores, and links among neighbours.

Each function iterates joins and aggregations over tables of node pairs. Rounds
end in a reliable checkpoint, and no node's neighbours are ever gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import terms as T
from ..session import checkpointed
from .graph import resource_vertices


def _links(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` between two different IRIs or blank nodes."""
    return edges.filter((F.col("dst_kind") != T.KIND_LITERAL) & (F.col("src") != F.col("dst"))).select("src", "dst").distinct()


def _on_paths(links: DataFrame) -> DataFrame:
    """The links that remain when links from nodes without a link to them, or to nodes without one from them, go."""
    before, now = None, links.count()
    while now != before:
        entered, left = links.select(F.col("dst").alias("src")).distinct(), links.select(F.col("src").alias("dst")).distinct()
        links = checkpointed(links.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst"))
        before, now = now, links.count()
    return links


def _least_both_ways(links: DataFrame) -> DataFrame:
    """``(node, before, after)``: the least node that leads to each node, and the least that it leads to, itself included."""
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    found = checkpointed(nodes.select("node", F.col("node").alias("before"), F.col("node").alias("after")))
    digest = lambda: found.agg(F.bit_xor(F.xxhash64("node", "before", "after"))).first()[0]
    last, now = None, digest()
    while now != last:
        none = F.lit(None).cast("string")
        onward = links.join(found, links["src"] == found["node"]).select(F.col("dst").alias("node"), "before", none.alias("after"))
        back = links.join(found, links["dst"] == found["node"]).select(F.col("src").alias("node"), none.alias("before"), "after")
        spread = found.unionByName(onward).unionByName(back)
        found = checkpointed(spread.groupBy("node").agg(F.min("before").alias("before"), F.min("after").alias("after")))
        last, now = now, digest()
    return found


def link_circles(edges: DataFrame) -> DataFrame:
    """``(node, circle, n_members)`` of nodes that links lead away from and back to.

    Two nodes share a circle if each can be reached from the other; its name is
    its least node. Nodes are coloured by the least node before and after them.
    Where both are the same node, that one closes the circle. Members of one
    circle have equal colours, so links between different colours go, and what
    is left is coloured again. A link from a node to itself counts for nothing.
    """
    links = _on_paths(checkpointed(_links(edges)))
    closed = links.select(F.col("src").alias("node"), F.col("dst").alias("circle")).limit(0)
    while not links.isEmpty():
        colours = _least_both_ways(links)
        closed = closed.unionByName(colours.filter("before = after").select("node", F.col("before").alias("circle")))
        rest = colours.filter("before <> after")
        of = lambda end: rest.select(F.col("node").alias(end), F.struct("before", "after").alias(f"of_{end}"))
        same = links.join(of("src"), "src").join(of("dst"), "dst").filter("of_src = of_dst")
        links = _on_paths(checkpointed(same.select("src", "dst")))
    sizes = closed.groupBy("circle").agg(F.count("*").alias("n_members")).filter("n_members > 1")
    return closed.join(sizes, "circle").select("node", "circle", "n_members")


def _neighbours(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(node, id)`` of every IRI and blank node, and ``(id, other)`` for each of its neighbours.

    Neighbours are different nodes with a link either way. Numbers instead of long
    names keep the rounds that follow small.
    """
    nodes = checkpointed(resource_vertices(edges).select("node", F.monotonically_increasing_id().alias("id")))
    of = lambda end: nodes.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id"))
    ends = _links(edges).join(of("src"), "src").join(of("dst"), "dst")
    way = lambda a, b: F.struct(F.col(a).alias("id"), F.col(b).alias("other"))
    both = ends.select(F.inline(F.array(way("src_id", "dst_id"), way("dst_id", "src_id"))))
    return nodes, checkpointed(both.distinct())


def core_numbers(edges: DataFrame) -> DataFrame:
    """``(node, core_number)``: the greatest k for which a node is in a set whose members have k neighbours in it.

    Starting from its number of neighbours, each node's rank becomes the greatest
    r for which r of its neighbours rank r or more, until no rank falls. A node's
    neighbours are counted by rank first, so a hub is a few rows.
    """
    nodes, near = _neighbours(edges)
    degrees = checkpointed(near.groupBy("id").agg(F.count("*").alias("rank")))
    # Neighbours with one link only never raise a rank above 1.
    inner = degrees.filter("rank > 1").select("id")
    near = checkpointed(near.join(inner, "id", "left_semi").join(inner.withColumnRenamed("id", "other"), "other", "left_semi"))
    ranks = checkpointed(near.select("id").distinct().join(degrees, "id"))
    total = lambda: ranks.agg(F.sum("rank")).first()[0]
    before, now = None, total()
    from_top = Window.partitionBy("id").orderBy(F.col("rank").desc())
    while now != before:
        counted = near.join(ranks.withColumnRenamed("id", "other"), "other").groupBy("id", "rank").agg(F.count("*").alias("n"))
        reached = counted.withColumn("n", F.sum("n").over(from_top))
        ranks = checkpointed(reached.groupBy("id").agg(F.max(F.least("rank", "n")).alias("rank")))
        before, now = now, total()
    linked = degrees.select("id", F.lit(1).cast("long").alias("least"))
    return nodes.join(linked, "id", "left").join(ranks, "id", "left").select(
        "node", F.coalesce("rank", "least", F.lit(0)).cast("long").alias("core_number")
    )


def neighbour_links(edges: DataFrame) -> DataFrame:
    """``(node, n_neighbours, n_linked, linked_share)``: how many pairs of a node's neighbours are neighbours too.

    Every pair is directed from the end with fewer neighbours. Triangles are then
    found from their least connected corner, so hubs don't pair off their neighbours.
    """
    nodes, near = _neighbours(edges)
    degrees = checkpointed(near.groupBy("id").agg(F.count("*").alias("n_neighbours")))
    order = lambda end: degrees.select(F.col("id").alias(end), F.struct("n_neighbours", "id").alias(f"{end}_order"))
    upward = near.filter("id < other").join(order("id"), "id").join(order("other"), "other").select(
        F.least("id_order", "other_order").alias("low"), F.greatest("id_order", "other_order").alias("high")
    )
    upward = checkpointed(upward.select(F.col("low.id").alias("low"), F.col("high.id").alias("high"), F.col("high").alias("order")))
    corner = upward.alias("x").join(upward.alias("y"), (F.col("x.low") == F.col("y.low")) & (F.col("x.order") < F.col("y.order")))
    corner = corner.select(F.col("x.low").alias("corner"), F.col("x.high").alias("low"), F.col("y.high").alias("high"))
    triangles = corner.join(upward.select("low", "high"), ["low", "high"])
    linked = triangles.select(F.explode(F.array("corner", "low", "high")).alias("id")).groupBy("id").agg(F.count("*").alias("n_linked"))
    n, linked_pairs = F.coalesce("n_neighbours", F.lit(0)).cast("long"), F.coalesce("n_linked", F.lit(0)).cast("long")
    return nodes.join(degrees, "id", "left").join(linked, "id", "left").select(
        "node", n.alias("n_neighbours"), linked_pairs.alias("n_linked"),
        F.when(n > 1, linked_pairs / (n * (n - 1) / 2)).alias("linked_share"),
    )
