"""Statements that follow from a graph's own ontology: domains, ranges, sub-classes and sub-properties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import terms as T
from ..session import checkpointed

DOMAIN, RANGE = T.RDFS + "domain", T.RDFS + "range"
SUB_CLASS, SUB_PROPERTY = T.RDFS + "subClassOf", T.RDFS + "subPropertyOf"

_COLUMNS = ["src", "predicate", "dst", "dst_kind"]


def _consequences(edges: DataFrame, ontology: DataFrame) -> DataFrame:
    """What follows from one edge and one ontology statement about its predicate or its object."""
    rules = ontology.select(F.col("src").alias("of"), F.col("predicate").alias("rule"), F.col("dst").alias("to"), F.col("dst_kind").alias("to_kind"))
    edge = lambda src, predicate, dst, kind: F.struct(*[c.alias(n) for c, n in zip((src, predicate, dst, kind), _COLUMNS)])
    src, predicate, dst, kind, rule, to, to_kind = map(F.col, (*_COLUMNS, "rule", "to", "to_kind"))
    typed = lambda node: edge(node, F.lit(T.RDF_TYPE), to, to_kind)

    of_predicate = rules.filter((rule != SUB_CLASS) & ((rule != SUB_PROPERTY) | (to_kind == T.KIND_IRI)))
    used = edges.join(of_predicate, predicate == F.col("of")).select(
        F.when(rule == SUB_PROPERTY, edge(src, to, dst, kind)).when(rule == DOMAIN, typed(src)).when(kind != T.KIND_LITERAL, typed(dst)).alias("edge")
    )
    # Types pass on along sub-classes, and both hierarchies along themselves.
    chain = ((rule == SUB_CLASS) & predicate.isin(T.RDF_TYPE, SUB_CLASS)) | ((rule == SUB_PROPERTY) & (predicate == SUB_PROPERTY))
    stepped = edges.filter(predicate.isin(T.RDF_TYPE, SUB_CLASS, SUB_PROPERTY) & (kind != T.KIND_LITERAL)).join(
        rules.filter(rule.isin(SUB_CLASS, SUB_PROPERTY)), (dst == F.col("of")) & chain
    ).select(edge(src, predicate, to, to_kind).alias("edge"))
    return used.unionByName(stepped).filter("edge IS NOT NULL").select("edge.*").distinct()


def implied_statements(edges: DataFrame) -> DataFrame:
    """``(src, predicate, dst, dst_kind)`` of every statement that follows from the edges and isn't among them.

    A round pairs only what the last one added with the ontology, and what it added
    to the ontology with all edges, until nothing new follows. Hierarchies may contain cycles.
    """
    ontology_of = lambda part: part.filter(F.col("predicate").isin(DOMAIN, RANGE, SUB_CLASS, SUB_PROPERTY))
    known = edges.select(_COLUMNS)
    added = known.limit(0)
    fresh, ontology = known, checkpointed(ontology_of(known))
    first = True
    while True:
        found = _consequences(fresh, ontology)
        if not first and not (more := ontology_of(fresh)).isEmpty():
            found = found.unionByName(_consequences(known.unionByName(added), more)).distinct()
        new = found.join(known.unionByName(added).select("src", "predicate", "dst"), ["src", "predicate", "dst"], "left_anti")
        fresh = checkpointed(new.select(_COLUMNS).dropDuplicates(["src", "predicate", "dst"]))
        if fresh.isEmpty():
            return added
        added, first = added.unionByName(fresh), False
        ontology = checkpointed(ontology.unionByName(ontology_of(fresh)))
