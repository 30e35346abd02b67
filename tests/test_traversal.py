"""Reachability, distances, components, RDF lists and XSD validity on small built graphs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripleaudit.functions import xsd

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"

EDGES = [
    ("r", "p", "a", "iri"), ("a", "p", "b", "iri"), ("b", "p", "r", "iri"), ("b", "p", "c", "iri"),
    ("c", "p", '"lit"', "literal"), ("x", "p", "y", "iri"), ("z", "p", "y", "iri"), ("_:n", "p", "x", "iri"),
    ("lonely", "p", '"only a literal"', "literal"),
]


def edges_df(spark, rows=EDGES):
    return spark.createDataFrame(rows, "src string, predicate string, dst string, dst_kind string")


def brute_reach():
    nxt = {}
    for s, _, d, _ in EDGES:
        nxt.setdefault(s, set()).add(d)
    out = {}
    for s in nxt:
        seen, todo = set(), list(nxt[s])
        while todo:
            n = todo.pop()
            if n not in seen:
                seen.add(n)
                todo.extend(nxt.get(n, ()))
        out[s] = seen
    return out


def test_xsd_validity(spark):
    cases = [
        (" 12 ", xsd.XSD_LONG, True), ("9223372036854775808", xsd.XSD_LONG, False),
        ("-9223372036854775808", xsd.XSD_LONG, True), ("18446744073709551615", xsd.XSD_UNSIGNED_LONG, True),
        ("18446744073709551616", xsd.XSD_UNSIGNED_LONG, False), ("-1", xsd.XSD_UNSIGNED_LONG, False),
        ("1", xsd.XSD_BOOLEAN, True), ("yes", xsd.XSD_BOOLEAN, False),
        ("2026-02-29", xsd.XSD_DATE, False), ("2024-02-29", xsd.XSD_DATE, True),
        ("Sat Sep 02 17:34:49 +0000 2026", xsd.XSD_DATE, False), ("1e3", xsd.XSD_DOUBLE, True),
        ("INF", xsd.XSD_DOUBLE, True), ("1.2.3", xsd.XSD_DOUBLE, False),
        ("2026-01-01T24:00:00Z", xsd.XSD_DATETIME, True), ("2026-01-01T25:00:00", xsd.XSD_DATETIME, False),
        ("en-GB", xsd.XSD_LANGUAGE, True), ("englishlanguage", xsd.XSD_LANGUAGE, False),
    ]
    df = spark.createDataFrame(cases, "lex string, dt string, want boolean")
    got = df.select("lex", "want", xsd.is_valid(F.col("lex"), F.col("dt")).alias("got")).collect()
    assert [(r.lex, r.got) for r in got] == [(r.lex, r.want) for r in got]
