"""Finding nodes that are the same thing, and giving each thing one name.

Blank nodes are the same if they say the same; IRIs are the same if identity
links (``owl:sameAs``) say so. Both kinds of group are found by rounds of joins
and aggregations that only ever pass on digests or node keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import terms as T
from ..session import checkpointed
from .traversal import component_labels

SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"


def _outgoing(triples: DataFrame) -> DataFrame:
    """Distinct ``(node, predicate, object, target)`` of blank-node subjects; ``target`` is a blank-node object."""
    scoped = lambda label: F.struct("file_name", F.col(label).alias("label"))
    found = triples.filter(F.col("subject").startswith("_:")).select(
        scoped("subject").alias("node"), "predicate", "object",
        F.when(F.col("object_kind") == T.KIND_BNODE, scoped("object")).alias("target"),
    )
    return found.dropDuplicates(["node", "predicate", "object"])


def _digest(*parts) -> tuple:
    """Two 64-bit hashes: together long enough that no two things share them by chance."""
    return F.xxhash64(*parts), F.xxhash64(F.lit(1), *parts)


def equal_blank_nodes(triples: DataFrame) -> DataFrame:
    """``(file_name, label, group_file, group_label, n_members)`` of every blank node.

    ``triples`` has ``file_name, subject, predicate, object, object_kind``, repeats
    allowed; a label means another node in each file. All blank nodes that say
    anything start as one group. Every round splits the groups by what their
    members say, where a blank-node object counts as its group; it ends when no
    group splits. So cycles that look alike stay together. Nodes that say nothing
    stay alone. The rounds are as many as the longest chain that tells two nodes apart.
    """
    statements = checkpointed(_outgoing(triples))
    named = triples.filter(F.col("object_kind") == T.KIND_BNODE).select("file_name", F.col("object").alias("label"))
    silent = named.select(F.struct("file_name", "label").alias("node")).distinct().join(
        statements.select("node").distinct(), "node", "left_anti"
    )
    fixed = [h.alias(f"h{i}") for i, h in enumerate(_digest("predicate", "object"))]
    said = statements.select("node", *[F.when(F.col("target").isNull(), h).alias(f"h{i}") for i, h in enumerate(fixed)])
    own = checkpointed(said.groupBy("node").agg(F.bit_xor("h0").alias("h0"), F.bit_xor("h1").alias("h1")).fillna(0))
    links = checkpointed(statements.filter("target IS NOT NULL").select("node", "predicate", "target"))
    alone = checkpointed(silent.select("node", *[h.alias(f"g{i}") for i, h in enumerate(_digest(F.lit("alone"), "node"))]))

    groups = own.select("node", F.lit(0).cast("long").alias("g0"), F.lit(0).cast("long").alias("g1"))
    n, before = 1, 0
    while n != before:
        of_target = groups.unionByName(alone).withColumnRenamed("node", "target")
        items = links.join(of_target, "target").select("node", *[h.alias(f"i{i}") for i, h in enumerate(_digest("predicate", "g0", "g1"))])
        items = items.distinct().groupBy("node").agg(F.bit_xor("i0").alias("i0"), F.bit_xor("i1").alias("i1"))
        whole = own.join(items, "node", "left").fillna(0)
        groups = checkpointed(whole.select("node", *[h.alias(f"g{i}") for i, h in enumerate(_digest("h0", "h1", "i0", "i1"))]))
        n, before = groups.select("g0", "g1").distinct().count(), n
    groups = groups.unionByName(alone)
    first = groups.groupBy("g0", "g1").agg(F.min("node").alias("first"), F.count("*").alias("n_members"))
    return groups.join(first, ["g0", "g1"]).select(
        "node.file_name", "node.label", F.col("first.file_name").alias("group_file"), F.col("first.label").alias("group_label"), "n_members"
    )


def identity_links(edges: DataFrame) -> DataFrame:
    """The ``owl:sameAs`` edges between IRIs or blank nodes."""
    return edges.filter((F.col("predicate") == SAME_AS) & (F.col("dst_kind") != T.KIND_LITERAL))


def entity_names(edges: DataFrame) -> DataFrame:
    """``(node, entity)`` for every node that identity links join to another one.

    An entity is named by its least IRI, or by its least blank node if it has no IRI.
    """
    labels = component_labels(identity_links(edges))
    members = checkpointed(labels.unionByName(labels.select(F.col("component").alias("node"), "component").distinct()))
    iri = F.when(~F.col("node").startswith("_:"), F.col("node"))
    names = members.groupBy("component").agg(F.coalesce(F.min(iri), F.min("node")).alias("entity"))
    return members.join(names, "component").select("node", "entity")


def with_entity_names(edges: DataFrame, names: DataFrame) -> DataFrame:
    """The distinct edges with each node under its entity's name, without the links that joined them.

    The names are hashed, so that the edges, of which many can share a node, pass by without being sorted.
    """
    joining = (F.col("predicate") == SAME_AS) & (F.col("dst_kind") != T.KIND_LITERAL)
    named = lambda end: names.select(F.col("node").alias(end), F.col("entity").alias(f"{end}_name")).hint("shuffle_hash")
    renamed = edges.filter(~joining).join(named("src"), "src", "left").join(named("dst"), "dst", "left")
    dst = F.coalesce("dst_name", "dst")
    return renamed.select(
        F.coalesce("src_name", "src").alias("src"), "predicate", dst.alias("dst"), T.key_kind(dst).alias("dst_kind")
    ).distinct()


def publisher(iri: str) -> Column:
    """The part of an IRI between ``://`` and the next ``/``, ``?`` or ``#``, in lower case; null without ``://``."""
    found = F.regexp_extract(iri, r"(?s)^.*?://([^/?#]*)", 1)
    return F.when(F.col(iri).contains("://"), F.lower(found))


def identity_conflicts(names: DataFrame) -> DataFrame:
    """``(node, entity, publisher, n_members)``: IRIs of one publisher that identity links equate.

    A publisher is taken to give each thing one IRI, so two of them in one entity are a mistake.
    """
    published = names.filter(~F.col("node").startswith("_:")).withColumn("publisher", publisher("node")).filter("publisher IS NOT NULL")
    counts = published.groupBy("entity", "publisher").agg(F.count("*").alias("n_members")).filter("n_members > 1")
    return published.join(counts, ["entity", "publisher"]).select("node", "entity", "publisher", "n_members")
