"""The graph model: edges, vertices, size and degrees, all as DataFrames.

``triples`` is any DataFrame with ``subject, predicate, object, object_kind``
term keys (see ``tripleaudit.functions.terms``).  Edges form a set; vertices
are the distinct terms in subject or object position, literals included.

Every operator here is one or two aggregations.  Spark plans them with a
partial (map-side) aggregation before the shuffle, so a subject that holds a
large share of all statements is collapsed to one row per task before it is
exchanged, and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import terms as T


def graph_edges(triples: DataFrame, distinct: bool = True) -> DataFrame:
    """``(src, predicate, dst, dst_kind)``, one row per distinct statement."""
    edges = triples.select(
        F.col("subject").alias("src"),
        "predicate",
        F.col("object").alias("dst"),
        F.col("object_kind").alias("dst_kind"),
    )
    if not distinct:
        return edges
    return edges.groupBy("src", "predicate", "dst").agg(T.same_kind(F.col("dst_kind")).alias("dst_kind"))


def as_edges(triples: DataFrame) -> DataFrame:
    """Rename a triple table to edge columns, keeping duplicates."""
    return graph_edges(triples, distinct=False)


def _endpoint_terms(edges: DataFrame, literals: bool = True) -> DataFrame:
    """Every (node, kind) occurrence at either end of an edge."""
    src_kind = F.when(F.col("src").startswith("_:"), F.lit(T.KIND_BNODE)).otherwise(
        F.lit(T.KIND_IRI)
    )
    ends = [F.struct(F.col("src").alias("node"), src_kind.alias("kind"))]
    dst = F.struct(F.col("dst").alias("node"), F.col("dst_kind").alias("kind"))
    ends.append(dst if literals else F.when(F.col("dst_kind") != T.KIND_LITERAL, dst))
    terms = edges.select(F.inline(F.array(*ends)))
    return terms if literals else terms.filter(F.col("node").isNotNull())


def graph_vertices(edges: DataFrame) -> DataFrame:
    """``(node, kind)``, one row per distinct term in subject or object position.

    ``edges`` may hold repeated statements; they collapse here.
    """
    return _endpoint_terms(edges).groupBy("node").agg(T.same_kind(F.col("kind")).alias("kind"))


def resource_vertices(edges: DataFrame) -> DataFrame:
    """IRI and blank-node vertices only: ``(node, kind)``.

    Literal objects are dropped before the shuffle, so the long texts many
    literals carry are never exchanged.
    """
    return _endpoint_terms(edges, literals=False).groupBy("node").agg(T.same_kind(F.col("kind")).alias("kind"))


def graph_size(edges: DataFrame) -> DataFrame:
    """One row ``(numVertices, numEdges)``; ``(0, 0)`` for an empty graph.

    ``edges`` may hold repeated statements; both counts are of distinct items.
    """
    distinct_edges = edges.select("src", "predicate", "dst").distinct()
    return pair_counts(graph_vertices(edges), distinct_edges)


def pair_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row ``(numVertices, numEdges)`` counting two DataFrames."""
    n_v = vertices.agg(F.count(F.lit(1)).alias("n")).select(F.lit("v").alias("k"), "n")
    n_e = edges.agg(F.count(F.lit(1)).alias("n")).select(F.lit("e").alias("k"), "n")
    k, n = F.col("k"), F.col("n")
    return n_v.unionByName(n_e).agg(
        F.max(F.when(k == "v", n)).alias("numVertices"),
        F.max(F.when(k == "e", n)).alias("numEdges"),
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(node, in_degree)`` for every node with an incoming edge."""
    return edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(node, out_degree)`` for every node with an outgoing edge."""
    return edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """``(node, degree)``: in-degree plus out-degree; a self-loop counts twice."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def hub_nodes(edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nodes of highest degree, ties by node; ``rank`` 1 to ``k``.

    ``orderBy(...).limit(k)`` is planned as a top-k (``TakeOrderedAndProject``):
    each task keeps only its own best ``k`` rows, so nothing unbounded moves.
    """
    top = degrees(edges).orderBy(F.col("degree").desc(), F.col("node").asc()).limit(k)
    ranked = top.select(
        "node",
        "degree",
        # A window over the k rows the limit kept, not over the graph.
        F.row_number()
        .over(Window.orderBy(F.col("degree").desc(), F.col("node").asc()))
        .alias("rank"),
    )
    return ranked


def dangling_iris(edges: DataFrame) -> DataFrame:
    """IRIs that are objects of some edge but the subject of none."""
    incoming = (
        edges.filter(F.col("dst_kind") == T.KIND_IRI)
        .groupBy(F.col("dst").alias("node"))
        .agg(
            F.count(F.lit(1)).alias("in_degree"),
            F.count_distinct("predicate").alias("n_predicates"),
        )
    )
    # De-duplicated first: a subject with millions of edges becomes one row
    # (combined map-side) instead of a skewed join partition.
    subjects = edges.select(F.col("src").alias("node")).distinct()
    return incoming.join(subjects, on="node", how="left_anti")


def predicate_usage(edges: DataFrame) -> DataFrame:
    """Per predicate: edges, distinct subjects, objects and literal objects.

    Subjects and objects are counted apart, each in two steps, so that no task
    holds every edge once per count. ``edges`` is read twice.
    """
    subjects = edges.groupBy("predicate", "src").agg(F.count(F.lit(1)).alias("n"))
    subjects = subjects.groupBy("predicate").agg(F.sum("n").alias("n_edges"), F.count("src").alias("n_subjects"))
    literal = F.max(F.coalesce(F.col("dst_kind") == T.KIND_LITERAL, F.lit(False)))
    objects = edges.filter(F.col("dst").isNotNull()).groupBy("predicate", "dst").agg(literal.alias("literal"))
    objects = objects.groupBy(F.col("predicate").alias("of")).agg(
        F.count(F.lit(1)).alias("n_objects"), F.count_if("literal").alias("n_literal_objects")
    )
    none = F.lit(0).cast("bigint")
    return subjects.join(objects, F.col("predicate").eqNullSafe(F.col("of")), "left").select(
        "predicate", "n_edges", "n_subjects",
        F.coalesce("n_objects", none).alias("n_objects"), F.coalesce("n_literal_objects", none).alias("n_literal_objects"),
    )


def type_edges(edges: DataFrame) -> DataFrame:
    """``(node, class)`` for every rdf:type statement."""
    return edges.filter(F.col("predicate") == T.RDF_TYPE).select(
        F.col("src").alias("node"), F.col("dst").alias("class")
    )


def class_instance_counts(edges: DataFrame) -> DataFrame:
    """``(class, n_instances)``: distinct subjects typed with each class."""
    return type_edges(edges).groupBy("class").agg(F.count(F.lit(1)).alias("n_instances"))
