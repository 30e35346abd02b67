"""Post records, disjoint classes and repair priorities on small hand-built graphs."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from tripleaudit.functions import terms as T
from tripleaudit.operators import importance as I
from tripleaudit.operators.records import post_records

V = "http://a.example/v#"
TYPE, DOMAIN, RANGE, SUB = T.RDF_TYPE, T.RDFS + "domain", T.RDFS + "range", T.RDFS + "subClassOf"


def kind(key):
    return "literal" if key.startswith('"') else "bnode" if key.startswith("_:") else "iri"


def edges_df(spark, rows):
    return spark.createDataFrame([(*row, kind(row[2])) for row in rows], "src string, predicate string, dst string, dst_kind string")


def typed(value, datatype):
    return f'"{value}"^^<{T.XSD}{datatype}>'


def test_post_records(spark):
    rows = [
        ("p1", TYPE, V + "Post"), ("p1", TYPE, V + "Post"), ("p1", V + "hasUser", "u1"), ("p1", V + "hasUser", '"not a node"'),
        ("p1", V + "hasText", '"hello"@en'), ("p1", V + "hasLang", typed("en", "language")),
        ("p1", V + "hasTimeStampMs", typed("86400000", "unsignedLong")), ("p1", V + "hasTimeStampMs", typed("soon", "unsignedLong")),
        ("p1", V + "hasRepostCount", typed("007", "long")), ("p1", V + "hasRepostCount", typed("7", "long")),
        ("p1", V + "hasFavouriteCount", typed("1", "long")), ("p1", V + "hasFavouriteCount", typed("2", "long")),
        ("p1", V + "isTruncated", typed("0", "boolean")), ("p1", V + "hasCoordinates", "_:c"),
        ("_:c", V + "lat", typed("1.5", "double")), ("_:c", V + "long", typed("x", "double")),
        ("p1", V + "hasHashtag", "t2"), ("p1", V + "hasHashtag", "t1"), ("p1", V + "hasHashtag", "t2"),
        ("p2", TYPE, V + "Post"), ("_:b", TYPE, V + "Post"), ("u1", TYPE, V + "User"),
    ]
    found = {r.post: tuple(r)[1:] for r in post_records(edges_df(spark, rows), V).collect()}
    assert found == {
        "p1": ("u1", "hello", "en", datetime(1970, 1, 2), 7, None, False, 1.5, None, ["t1", "t2"], []),
        "p2": (None,) * 9 + ([], []),
    }


def exact_importance(links, nodes):
    value = dict.fromkeys(nodes, 1 / len(nodes))
    out = {n: [b for a, b in links if a == n] for n in nodes}
    for _ in range(300):
        idle = sum(v for n, v in value.items() if not out[n])
        new = dict.fromkeys(nodes, (0.15 + 0.85 * idle) / len(nodes))
        for n in nodes:
            for b in out[n]:
                new[b] += 0.85 * value[n] / len(out[n])
        value = new
    return value


def test_pagerank(spark):
    rng = random.Random(5)
    names = [f"n{i}" for i in range(30)]
    links = {(rng.choice(names[:20]), rng.choice(names)) for _ in range(60)} | {("n0", "n0"), ("n1", "n2"), ("n2", "n1")}
    rows = [(a, p, b) for a, b in links for p in ("p", "q")] + [("alone", "p", '"text"')]
    nodes = {n for pair in links for n in pair} | {"alone"}
    found = {r.node: r.importance for r in I.pagerank(edges_df(spark, rows)).collect()}
    assert found == pytest.approx(exact_importance(links, nodes), rel=1e-3)
    assert sum(found.values()) == pytest.approx(1)


def test_property_gaps(spark):
    rows = [
        ("p", DOMAIN, "C"), ("q", DOMAIN, "C"), ("q", DOMAIN, "D"), ("r", DOMAIN, "C"),
        ("a", TYPE, "C"), ("b", TYPE, "C"), ("b", "p", "x"), ("b", "q", '"1"'), ("c", TYPE, "D"), ("d", "p", "x"),
    ]
    found = I.property_gaps(edges_df(spark, rows), "q,p")
    assert {r.source: r.missing for r in found.collect()} == {"a": ["p", "q"], "c": ["q"]}
    ranked = I.repair_priorities(edges_df(spark, rows), "q,p").collect()
    assert {r.source for r in ranked} == {"a", "c"} and all(0 < r.importance < 1 for r in ranked)
