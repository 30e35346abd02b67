"""Graph operators and metrics on small graphs, checked against brute force in Python."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tripleaudit.functions import terms as T
from tripleaudit.functions.rules import apply_rule_set, quality_levels
from tripleaudit.operators import completeness as C
from tripleaudit.operators import expansion as X
from tripleaudit.operators import graph as G

# A diamond, a cycle, a literal, a blank node and a repeated statement.
EDGES = [
    ("a", "p", "b", "iri"), ("a", "p", "c", "iri"), ("b", "p", "d", "iri"), ("c", "q", "d", "iri"),
    ("d", "p", "a", "iri"), ("d", "name", '"D"', "literal"), ("b", "p", "_:x", "bnode"),
    ("_:x", "p", "e", "iri"), ("a", "p", "b", "iri"), ("e", "p", "e", "iri"),
]


def edges_df(spark, rows=EDGES):
    return spark.createDataFrame(rows, "src string, predicate string, dst string, dst_kind string")


def brute_levels(depth):
    out = {}
    nxt = {}
    for s, _, d, _ in set(EDGES):
        nxt.setdefault(s, set()).add(d)
    for s in nxt:
        level = set(nxt[s])
        for k in range(1, depth + 1):
            for n in level:
                out[(s, k, n)] = True
            level = {m for n in level for m in nxt.get(n, ())}
    return set(out)


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_expand_levels_brute_force(spark, depth):
    got = {(r.source, r.level, r.node) for r in X.expand_levels(edges_df(spark), depth).collect()}
    assert got == brute_levels(depth)


def test_interlinking_scores(spark):
    rows = {(r.source, r.level): r for r in X.interlinking(edges_df(spark), 3).collect()}
    b1 = rows[("b", 1)]
    assert (b1.n_iri, b1.n_total, b1.measurement) == (1, 2, 0.5)
    d1 = rows[("d", 1)]
    assert (d1.n_iri, d1.n_total) == (1, 2)
    for r in rows.values():
        assert 0.0 <= r.measurement <= 1.0


def popular_author(spark, n):
    """``n`` posts of one author with ``n`` names, who also shares a name with another author that the last post mentions."""
    posts = spark.range(n).selectExpr("concat('post', id) AS src", "'by' AS predicate", "'author' AS dst", "'iri' AS dst_kind")
    names = spark.range(n).selectExpr("'author' AS src", "'name' AS predicate", "concat('\"', id, '\"') AS dst", "'literal' AS dst_kind")
    more = [(f"post{n - 1}", "mentions", "other", "iri"), ("other", "name", '"0"', "literal"), ("other", "name", '"new"', "literal"), ("other", "likes", "author", "iri")]
    return posts.unionByName(names).unionByName(edges_df(spark, more))


def test_interlinking_sizes_equal_the_listed_levels(spark):
    for edges in (edges_df(spark), popular_author(spark, 20)):
        listed = X.expand_levels(edges, 4).groupBy("source", "level").agg(F.count_if(F.col("kind") == "iri"), F.count("*"))
        got = X.interlinking(edges, 4).select("source", "level", "n_iri", "n_total")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, listed.collect()))


def test_interlinking_of_a_popular_author_lists_no_pairs(spark):
    """Every one of 50,000 posts reaches 50,000 names: too many pairs to list."""
    n = 50_000
    second = X.interlinking(popular_author(spark, n), 2).filter("level = 2").groupBy("n_iri", "n_total").count()
    assert {tuple(r) for r in second.collect()} == {(0, n, n), (1, n + 2, 1)}


def test_schema_completeness(spark):
    rows = {r.source: r for r in C.schema_completeness(edges_df(spark), " p , q ,p,,").collect()}
    has = {}
    for s, p, _, _ in EDGES:
        if p in ("p", "q"):
            has.setdefault(s, set()).add(p)
    for node, r in rows.items():
        assert r.measurement == len(has.get(node, ())) / 2
    assert rows["c"].measurement == 0.5 and rows["e"].measurement == 0.5
    assert '"D"' not in rows
    assert rows["_:x"].n_present == 1 and rows["_:x"].n_required == 2
    with pytest.raises(ValueError):
        C.schema_completeness(edges_df(spark), " , ")


def test_missing_properties(spark):
    rows = {r.source: r for r in C.missing_properties(edges_df(spark), "p,q").collect()}
    assert rows["a"].missing == ["q"] and rows["a"].n_missing == 1
    assert rows["c"].missing == ["p"]
    only_p = {r.source for r in C.missing_properties(edges_df(spark), "p").collect()}
    assert "a" not in only_p and "c" in only_p


def test_graph_size_and_degrees(spark):
    e = edges_df(spark)
    size = G.graph_size(e).first()
    distinct = set((s, p, d) for s, p, d, _ in EDGES)
    nodes = {s for s, _, _ in distinct} | {d for _, _, d in distinct}
    assert (size.numVertices, size.numEdges) == (len(nodes), len(distinct))
    ge = e.dropDuplicates(["src", "predicate", "dst"])
    assert G.in_degrees(ge).agg(F.sum("in_degree")).first()[0] == len(distinct)
    assert G.out_degrees(ge).agg(F.sum("out_degree")).first()[0] == len(distinct)
    deg = {r.node: r.degree for r in G.degrees(ge).collect()}
    assert deg["e"] == 3  # a self-loop counts twice


def test_empty_graph_size(spark):
    empty = spark.createDataFrame([], "src string, predicate string, dst string, dst_kind string")
    row = G.graph_size(empty).first()
    assert (row.numVertices, row.numEdges) == (0, 0)


def test_quality_levels_bounds(spark):
    df = spark.createDataFrame([(0.34,), (0.35,), (0.67,), (0.68,), (float("nan"),), (None,)], "m double")
    out = [r.label for r in apply_rule_set(df, "m", "label", quality_levels(0.34, 0.67)).collect()]
    assert out == ["BAD", "NORMAL", "NORMAL", "GOOD", "GOOD", None]
    with pytest.raises(ValueError):
        quality_levels(0.8, 0.5)
    assert math.isnan(float("nan"))


def test_subject_selection_equals_filter(spark):
    e = edges_df(spark)
    chosen = spark.createDataFrame([("b",), ("zzz",)], "node string")
    sub = {tuple(r) for r in X.interlinking(e, 3, chosen).collect()}
    full = {tuple(r) for r in X.interlinking(e, 3).collect() if r.source == "b"}
    assert sub == full and sub


def test_hub_nodes_top_k(spark):
    rows = G.hub_nodes(edges_df(spark).dropDuplicates(["src", "predicate", "dst"]), k=2).collect()
    assert [r.rank for r in rows] == [1, 2]
    assert rows[0].degree >= rows[1].degree


def test_gaps_together(spark):
    rows = [
        ("a", T.RDF_TYPE, "C", "iri"), ("a", T.RDF_TYPE, "D", "iri"), ("a", "p", "x", "iri"), ("a", "p", "x", "iri"),
        ("b", T.RDF_TYPE, "C", "iri"), ("b", "r", '"1"', "literal"), ("c", T.RDF_TYPE, "C", "iri"),
    ]
    got = {r["class"]: tuple(r)[1:] for r in C.gaps_together(edges_df(spark, rows), "r,p").collect()}
    assert got == {
        "C": ("p", "r", 3, 2, 2, 1, 1 / 3),
        "D": ("p", "r", 1, 0, 1, 0, 0.0),
        None: ("p", "r", 3, 3, 3, 3, 1.0),
    }
    assert C.gaps_together(edges_df(spark, rows), "p").isEmpty()


def test_edges_and_links_are_not_sorted(spark):
    """Distinct edges, vertices and links are found by hashing; sorting takes every task's whole input."""
    rows = [("a", "p", '"x"', "literal"), ("a", "p", '"x"', "literal"), ("a", "q", "_:b", "bnode"), ("_:b", "q", "a", "iri")]
    triples = spark.createDataFrame(rows, "subject string, predicate string, object string, object_kind string")
    edges = G.graph_edges(triples)
    assert {tuple(r) for r in edges.collect()} == set(rows) and edges.count() == 3
    for found in (edges, G.graph_vertices(edges), G.resource_vertices(edges), X.links(edges)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_nodes_that_share_a_number_are_numbered_anew(spark, monkeypatch):
    """The first hash gives only two numbers here."""
    monkeypatch.setattr(X, "_number", lambda node, attempt: F.xxhash64(F.lit(attempt), node) if attempt else F.length(node).cast("bigint"))
    listed = X.expand_levels(edges_df(spark), 3).groupBy("source", "level").agg(F.count_if(F.col("kind") == "iri"), F.count("*"))
    got = X.interlinking(edges_df(spark), 3).select("source", "level", "n_iri", "n_total")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, listed.collect()))
