"""Implied statements, restored hashtags and class tables on small made-up graphs."""

from __future__ import annotations

import datetime
import random

import pytest
from tripleaudit.functions import terms as T
from tripleaudit.operators import inference as I
from tripleaudit.operators import reshape

EDGES = "src string, predicate string, dst string, dst_kind string"
V = "http://a.example/v#"


def kind(key):
    return "literal" if key.startswith('"') else "bnode" if key.startswith("_:") else "iri"


def edges_df(spark, rows):
    return spark.createDataFrame([(*row, kind(row[2])) for row in rows], EDGES)


def everything_implied(rows):
    """All rules on all pairs of statements, again and again."""
    known = set(rows)
    while True:
        new = set()
        for s, p, o in known:
            for a, rule, b in known:
                if a == p and rule == I.DOMAIN:
                    new.add((s, T.RDF_TYPE, b))
                if a == p and rule == I.RANGE and kind(o) != "literal":
                    new.add((o, T.RDF_TYPE, b))
                if a == p and rule == I.SUB_PROPERTY and kind(b) == "iri":
                    new.add((s, b, o))
                if a == o and (rule, p) in {(I.SUB_CLASS, T.RDF_TYPE), (I.SUB_CLASS, I.SUB_CLASS), (I.SUB_PROPERTY, I.SUB_PROPERTY)}:
                    new.add((s, p, b))
        if new <= known:
            return known - set(rows)
        known |= new


@pytest.mark.parametrize("seed", [1, 2])
def test_implied_statements(spark, seed):
    rng = random.Random(seed)
    names = lambda letter, n: f"{letter}{rng.randrange(n)}"
    rows = [(names("C", 6), I.SUB_CLASS, names("C", 6)) for _ in range(5)] + [(names("p", 5), I.SUB_PROPERTY, names("p", 5)) for _ in range(3)]
    rows += [(names("p", 5), rule, names("C", 6)) for rule in (I.DOMAIN, I.RANGE)] + [(names("x", 9), T.RDF_TYPE, names("C", 6)) for _ in range(4)]
    rows += [(names("x", 9), names("p", 5), rng.choice(["_:b", '"text"', names("x", 9)])) for _ in range(12)]
    # A property of the ontology's own: what it says becomes part of the class hierarchy.
    rows += [("narrower", I.SUB_PROPERTY, I.SUB_CLASS), ("C0", "narrower", "C9"), ("p0", I.SUB_PROPERTY, "_:q")]
    found = I.implied_statements(edges_df(spark, rows + rows[:3]))
    assert sorted(tuple(r)[:3] for r in found.collect()) == sorted(everything_implied(rows))
    assert I.implied_statements(edges_df(spark, rows).unionByName(found)).isEmpty()


def test_class_tables(spark, scratch):
    typed = lambda value, name: f'"{value}"^^<{T.XSD}{name}>'
    rows = [(m, T.RDF_TYPE, c) for m, c in (("a", V + "Post"), ("b", V + "Post"), ("b", V + "post"), ("c", V + "Empty"))]
    rows += [
        ("a", V + "n", typed(1, "long")), ("b", V + "n", typed("02", "long")), ("a", V + "day", typed("2026-01-02", "date")),
        ("a", V + "tag", "t1"), ("a", V + "tag", '"t2"'), ("b", V + "tag", "t1"), ("a", V + "mixed", typed(1, "long")), ("b", V + "mixed", '"x"'),
    ]
    values = reshape.class_values(edges_df(spark, rows * 2))
    columns = reshape.class_columns(values)
    post = {(V + "n", 2, 2, False, "bigint"), (V + "day", 2, 1, False, "date"), (V + "tag", 2, 2, True, "string"), (V + "mixed", 2, 2, False, "string")}
    only_b = {(V + "n", 1, 1, False, "bigint"), (V + "tag", 1, 1, False, "string"), (V + "mixed", 1, 1, False, "string")}
    assert {tuple(r) for r in columns.collect()} == {(V + "Post", *r) for r in post} | {(V + "post", *r) for r in only_b}
    folders = reshape.write_class_tables(values, columns, scratch)
    members = spark.read.parquet(f"{folders[V + 'Post']}/members").select("member", "n", "day", "mixed")
    assert sorted(map(tuple, members.collect())) == [("a", 1, datetime.date(2026, 1, 2), "1"), ("b", 2, None, "x")]
    tags = spark.read.parquet(f"{folders[V + 'Post']}/tag")
    assert sorted(map(tuple, tags.collect())) == [("a", "t1"), ("a", "t2"), ("b", "t1")]
    assert len({f.lower() for f in folders.values()}) == 2
