"""Profiles of terms, statements and ontology use, with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from tripleaudit.functions import terms as T
from tripleaudit.operators import graph as G
from tripleaudit.sources import ntriples as NT
from tripleaudit.sources import quads as Q
from tests.test_findings import edges_df


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_use_of_nodes_predicates_and_classes(spark):
    edges = edges_df(spark, [("a", "p", "b"), ("a", "q", "b"), ("b", "p", '"1"'), ("a", "p", "c"), ("c", T.RDF_TYPE, "C")])
    assert rows(G.dangling_iris(edges)) == [("C", 1, 1)]
    assert rows(G.predicate_usage(edges))[1:] == [("p", 3, 2, 3, 1), ("q", 1, 1, 1, 0)]
    assert rows(G.class_instance_counts(edges)) == [("C", 1)]


def test_predicates_are_profiled_without_copying_edges_for_each_count(spark, capsys):
    edges = edges_df(spark, [("a", "p", "b"), ("a", "p", "c"), ("b", "q", '"1"')])
    G.predicate_usage(edges).explain()
    assert "Expand" not in capsys.readouterr().out


def test_blank_nodes_of_different_files(spark):
    lines = [("_:b", "p", "_:b", "bnode", "f1"), ("_:b", "p", "x", "iri", "f2"), ("_:b", "p", '"_:b"', "literal", "f1")]
    triples = spark.createDataFrame(lines, "subject string, predicate string, object string, object_kind string, file_name string")
    size = G.graph_size(G.as_edges(NT.scope_blank_nodes(triples))).first()
    assert tuple(size) == (4, 3)


def test_store_export(spark):
    # Made up: repeated, padded and deliberately broken rows.
    exported = [("<http://x/a>", "<http://x/p>", '"v"@EN'), (" <http://x/a> ", "<http://x/p>", '"v"@en'), ('"v"', "<http://x/p>", "_:b"), ("_:b", "<http://x/p>", None)]
    table = spark.createDataFrame(exported, "subject string, predicate string, object string")
    assert rows(Q.scan_quads(table)) == [("http://x/a", "http://x/p", '"v"@en', "literal")]
    assert Q.rejected_quads(table).count() == 2
