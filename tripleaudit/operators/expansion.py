"""Hop expansion and the interlinking metric.

For a source ``s``, level 1 is the set of objects of edges leaving ``s``, and
level ``k + 1`` the set of objects of edges leaving the nodes of level ``k``,
over any predicate.  A node counts once per level however many paths reach
it, may recur at other levels, and a cycle may bring back the source.

Each level is one equi-join of the previous frontier with the link table
followed by a de-duplication on ``(source, node)``:

* literals are dropped from the frontier before the join (they never have
  outgoing edges), so long literal texts are never shuffled twice;
* the de-duplication hashes on ``(source, node)``, not on ``source`` alone,
  so a source that reaches most of the graph (a collection listing every
  post) is spread over all tasks instead of one;
* a node with a huge in-degree (a class every post is typed with) makes one
  hot join key on the frontier side; adaptive execution splits such skewed
  partitions at run time (``spark.sql.adaptive.skewJoin.enabled``).

All levels belong to one logical plan.  The node kind travels as an
aggregate, not a grouping key, so filters on it cannot be pushed below the
de-duplication; every use of a level then has the same subtree and Spark
reuses its shuffle (``ReusedExchange``) instead of parsing or joining again.

The metric only needs the size of each level, which ``level_counts`` finds
without listing the nodes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import terms as T
from ..session import checkpointed


def links(edges: DataFrame) -> DataFrame:
    """``(src, dst, dst_kind)``: edges with predicates dropped, as a set.

    The kind is carried as an aggregate rather than a grouping column: it is
    a function of ``dst`` anyway, and a later filter on it then stays above
    this aggregation, so every use of the link table shares one shuffle.
    """
    return edges.groupBy("src", "dst").agg(T.same_kind(F.col("dst_kind")).alias("dst_kind"))


def _restrict_sources(link_df: DataFrame, subjects: DataFrame | None) -> DataFrame:
    if subjects is None:
        return link_df
    chosen = subjects.select(F.col("node").alias("src")).distinct()
    return link_df.join(chosen, on="src", how="left_semi")


def expand_levels(
    edges: DataFrame, depth: int = 3, subjects: DataFrame | None = None
) -> DataFrame:
    """``(source, level, node, kind)`` for levels 1 to ``depth``.

    ``edges`` needs ``src, dst, dst_kind`` (repeats allowed).  ``subjects``,
    a one-column ``node`` DataFrame, restricts the sources only: paths still
    pass through any node.
    """
    return _union_levels(level_frames(edges, depth, subjects))


def level_frames(
    edges: DataFrame,
    depth: int = 3,
    subjects: DataFrame | None = None,
    materialize: bool = True,
) -> list[DataFrame]:
    """One ``(source, node, kind)`` DataFrame per level, level 1 first.

    With ``materialize`` (the default) the link table and every level but
    the last are written once to the checkpoint folder, so the input is
    parsed once and no level is recomputed however many later steps read it;
    this runs one job per materialised frame when the frames are built.
    """
    depth = int(depth)
    if depth < 1:
        raise ValueError("depth must be at least 1")
    link_df = links(edges)
    if materialize and depth > 1:
        link_df = checkpointed(link_df)
    nxt = link_df.select(
        F.col("src").alias("node"), F.col("dst").alias("next"), F.col("dst_kind").alias("next_kind")
    )
    level = _restrict_sources(link_df, subjects).select(
        F.col("src").alias("source"), F.col("dst").alias("node"), F.col("dst_kind").alias("kind")
    )
    levels = [level]
    for k in range(depth - 1):
        frontier = level.filter(F.col("kind") != T.KIND_LITERAL).select("source", "node")
        level = (
            frontier.join(nxt, on="node", how="inner")
            .groupBy("source", F.col("next").alias("node"))
            .agg(T.same_kind(F.col("next_kind")).alias("kind"))
        )
        if materialize and k < depth - 2:
            # Read twice (its own scores and the next hop): materialise it
            # once, which also keeps each level's lineage one join deep.
            level = checkpointed(level)
        levels.append(level)
    return levels


def _union_levels(levels: list[DataFrame]) -> DataFrame:
    out = None
    for i, level in enumerate(levels, start=1):
        tagged = level.select("source", F.lit(i).alias("level"), "node", "kind")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def _both_hashes(column: str) -> list[F.Column]:
    """Two 64-bit hashes of a set of nodes, which no two sets share by chance, and its size."""
    return [
        F.bit_xor(F.xxhash64(column)).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(1), column)).alias("b"),
        F.count(F.lit(1)).alias("n"),
    ]


def _sizes() -> list[F.Column]:
    return [F.count_if(F.col("dst_kind") == T.KIND_IRI).alias("n_iri"), F.count(F.lit(1)).alias("n_total")]


def _number(node: str, attempt: int) -> F.Column:
    return F.xxhash64(F.lit(attempt), node)


def numbered_links(edges: DataFrame) -> DataFrame:
    """``(src, src_id, dst_id, dst_kind)``: ``links`` with a number for every node, which joins and groups faster than its text.

    The number is a hash of the text. Should two nodes of the graph share one,
    which a second hash shows, all nodes are numbered anew by another hash.
    """
    for attempt in itertools.count():
        second = lambda node: F.xxhash64(F.lit(-1 - attempt), node)
        ends = edges.select("src", _number("dst", attempt).alias("dst_id"), second("dst").alias("dst_2"), "dst_kind")
        link_df = ends.groupBy("src", "dst_id", "dst_2").agg(T.same_kind(F.col("dst_kind")).alias("dst_kind"))
        link_df = checkpointed(link_df.withColumn("src_id", _number("src", attempt)))
        sources = link_df.select(F.col("src_id").alias("id"), second("src").alias("second"))
        numbers = sources.unionByName(link_df.select(F.col("dst_id").alias("id"), F.col("dst_2").alias("second")))
        if numbers.groupBy("id").agg(F.min("second").alias("a"), F.max("second").alias("b")).filter("a != b").isEmpty():
            return link_df.drop("dst_2")


def link_groups(edges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The graph in the form that ``union_sizes`` counts: ``(links, arcs, steps)``, with numbers for nodes.

    Nodes linked from the same nodes are always reached together and make one
    group. ``arcs`` has the groups that each ``node`` links to, each named by one
    of its members, with its size. ``steps`` has each link from ``source`` to a node
    that leads on, as ``lead``: that node and how much it links to.
    """
    link_df = numbered_links(edges)
    nodes = link_df.groupBy("dst_id").agg(T.same_kind(F.col("dst_kind")).alias("dst_kind"), *_both_hashes("src_id"))
    groups = nodes.groupBy("a", "b", "n").agg(F.min("dst_id").alias("dst_id"), *_sizes())
    arcs = link_df.select(F.col("src_id").alias("node"), "dst_id").join(groups.drop("a", "b", "n"), "dst_id")
    arcs = checkpointed(arcs.withColumnRenamed("dst_id", "member"))
    steps = link_df.filter(F.col("dst_kind") != T.KIND_LITERAL).select(F.col("src_id").alias("source"), F.col("dst_id").alias("node"))
    return link_df, arcs, checkpointed(steps.join(leads(arcs), "node").select("source", "lead"))


def leads(arcs: DataFrame) -> DataFrame:
    """``(node, lead)`` for every node with links, the one that links to most groups being the greatest ``lead``."""
    sizes = arcs.groupBy("node").agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("n_iri").alias("n_iri"), F.sum("n_total").alias("n_total")
    )
    return sizes.select("node", F.struct("n_groups", "node", "n_iri", "n_total").alias("lead"))


def union_sizes(frontier: DataFrame, arcs: DataFrame) -> DataFrame:
    """``(source, n_iri, n_total)``: how many nodes the leads of each source link to together.

    A popular author with a long description is reached by many posts, so listing
    what every source reaches takes posts times description. The lead with most
    links therefore counts whole, and only what the others add to it is listed.
    ``frontier`` has distinct ``(source, lead)``.
    """
    most = checkpointed(frontier.groupBy("source").agg(F.max("lead").alias("most")))
    others = frontier.join(most.select("source", F.col("most.node").alias("most")), "source").filter(F.col("lead.node") != F.col("most"))
    reached = others.select("source", "most", F.col("lead.node").alias("node")).join(arcs, "node")
    reached = reached.groupBy("source", "most", "member").agg(F.max("n_iri").alias("n_iri"), F.max("n_total").alias("n_total"))
    added = reached.join(arcs.select(F.col("node").alias("most"), "member"), ["most", "member"], "left_anti")
    added = added.groupBy("source").agg(F.sum("n_iri").alias("more_iri"), F.sum("n_total").alias("more"))
    return most.join(added, "source", "left").select(
        "source",
        (F.col("most.n_iri") + F.coalesce("more_iri", F.lit(0))).alias("n_iri"),
        (F.col("most.n_total") + F.coalesce("more", F.lit(0))).alias("n_total"),
    )


def level_counts(edges: DataFrame, depth: int = 3, subjects: DataFrame | None = None) -> list[DataFrame]:
    """One ``(source, n_iri, n_total)`` DataFrame per level: the sizes of ``level_frames``, without listing the nodes."""
    depth = int(depth)
    if depth < 1:
        raise ValueError("depth must be at least 1")
    return list(itertools.islice(next_level_counts(edges, subjects), depth))


def next_level_counts(edges: DataFrame, subjects: DataFrame | None = None) -> Iterator[DataFrame]:
    """The counts of level 1, 2 and so on without end; each level is counted when it is asked for.

    Only nodes that lead on are followed from level to level. Sources from which
    the same nodes lead on have equal counts from there on, and are counted once.
    """
    link_df, arcs, frontier = link_groups(edges)
    steps = frontier.withColumnRenamed("source", "node")
    first = checkpointed(_restrict_sources(link_df, subjects).groupBy("src", "src_id").agg(*_sizes()))
    names = first.select(F.col("src_id").alias("id"), F.col("src").alias("name"))
    yield first.select(F.col("src").alias("source"), "n_iri", "n_total")
    if subjects is not None:
        frontier = frontier.join(names.select(F.col("id").alias("source")), "source", "left_semi")
    shared = None
    while True:
        seen = frontier.groupBy("source").agg(*_both_hashes("lead.node"))
        alike = seen.groupBy("a", "b", "n").agg(F.min("source").alias("first"))
        same = seen.join(alike, ["a", "b", "n"]).select("source", "first")
        if shared is not None:
            same = shared.join(same.withColumnRenamed("source", "via"), "via").select("source", "first")
        same = checkpointed(same)
        frontier = checkpointed(frontier.join(same.select(F.col("first").alias("source")).distinct(), "source", "left_semi"))
        counts = checkpointed(union_sizes(frontier, arcs)).withColumnRenamed("source", "first")
        named = names.join(same.withColumnRenamed("source", "id"), "id").join(counts, "first")
        yield named.select(F.col("name").alias("source"), "n_iri", "n_total")
        shared = same.withColumnRenamed("first", "via")
        onward = frontier.select("source", F.col("lead.node").alias("node"))
        frontier = checkpointed(onward.join(steps, "node").select("source", "lead").distinct())


def interlinking(
    edges: DataFrame, depth: int = 3, subjects: DataFrame | None = None
) -> DataFrame:
    """``(source, level, n_iri, n_total, measurement)`` per source and level.

    ``measurement`` is the share of IRIs among the distinct nodes reached at
    that level; blank nodes and literals count only in ``n_total``.  Levels
    that reach nothing give no row.
    """
    return scored_levels(level_counts(edges, depth, subjects))


def scored_levels(levels: list[DataFrame]) -> DataFrame:
    """The rows of ``interlinking`` from the counts of its levels."""
    out = None
    for i, counts in enumerate(levels, start=1):
        scored = counts.select(
            "source",
            F.lit(i).alias("level"),
            "n_iri",
            "n_total",
            (F.col("n_iri") / F.col("n_total")).cast("double").alias("measurement"),
        )
        out = scored if out is None else out.unionByName(scored)
    return out


def vertex_id(node: F.Column) -> F.Column:
    """The first 15 hex digits of MD5(node) as a non-negative long (output only)."""
    return F.conv(F.substring(F.md5(node), 1, 15), 16, 10).cast("bigint")


def measurement_records(scores: DataFrame, level: bool = True) -> DataFrame:
    """Project a metric to ``(vertexId, node, level, measurement)``.

    ``level`` is null for metrics without levels (schema completeness).
    """
    level_col = F.col("level").cast("int") if level else F.lit(None).cast("int")
    return scores.select(
        vertex_id(F.col("source")).alias("vertexId"),
        F.col("source").alias("node"),
        level_col.alias("level"),
        F.col("measurement"),
    )


def distinct_sources(scores: DataFrame) -> DataFrame:
    """The distinct ``source`` values of a metric's rows."""
    return scores.select("source").distinct()
