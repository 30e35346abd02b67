"""Equal blank nodes, entity names and histories on small made-up graphs, by plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from tripleaudit.functions import terms as T
from tripleaudit.operators import history
from tripleaudit.operators import merging as M
from tripleaudit.plans import landed

TRIPLES = "file_name string, subject string, predicate string, object string, object_kind string"
EDGES = "src string, predicate string, dst string, dst_kind string"


def kind(key):
    return "literal" if key.startswith('"') else "bnode" if key.startswith("_:") else "iri"


def largest_groups(rows):
    """Start from every allowed pair and strike out those that differ, until none is left to strike."""
    says = {}
    for file, s, p, o in rows:
        for node in (s, o):
            if node.startswith("_:"):
                says.setdefault((file, node), set())
        if s.startswith("_:"):
            says[file, s].add((p, (file, o) if o.startswith("_:") else o))
    alike = {(a, b) for a in says for b in says if a == b or (says[a] and says[b])}
    same = lambda x, y: x == y or (isinstance(x, tuple) and isinstance(y, tuple) and (x, y) in alike)
    matched = lambda a, b: all(any(p == q and same(x, y) for q, y in says[b]) for p, x in says[a])
    while struck := {(a, b) for a, b in alike if a != b and not (matched(a, b) and matched(b, a))}:
        alike -= struck
    groups = {a: {b for b in says if (a, b) in alike} for a in says}
    return {(*a, *min(g), len(g)) for a, g in groups.items()}


def test_blank_nodes_that_say_the_same(spark):
    rows = []
    for file in ("f1", "f2", "f3"):
        names = [f"_:{file if file != 'f3' else 'f1'}{i}" for i in range(12)]
        random.Random(file).shuffle(names)
        a, b, c, d, e, f, g, h, i, j, k, last = names
        # A list, two cycles of different length that look alike, one that doesn't, and nodes that say nothing.
        rows += [(file, a, "first", "x"), (file, a, "rest", b), (file, b, "first", "y"), (file, b, "rest", "nil")]
        rows += [(file, c, "next", d), (file, d, "next", c), (file, e, "next", f), (file, f, "next", g), (file, g, "next", e)]
        rows += [(file, h, "next", i), (file, i, "next", h), (file, i, "name", '"odd one"'), (file, j, "next", k), ("f1", a, "first", "x")]
        rows += [(file, last, "next", c), (file, last, "next", e), ("x", "p", "q", file)]
    rng = random.Random(4)
    rows += [("g", f"_:{rng.randrange(14)}", rng.choice("pq"), rng.choice(["x", f"_:{rng.randrange(14)}"])) for _ in range(30)]
    triples = spark.createDataFrame([(*r, kind(r[3])) for r in rows + rows[:5]], TRIPLES)
    found = M.equal_blank_nodes(triples)
    expected = largest_groups(rows)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert max(n for *_, n in expected) >= 15
    assert M.equal_blank_nodes(triples.limit(0)).isEmpty()


def test_histories(spark):
    day = lambda n: datetime(2026, 1, 1) + timedelta(days=n)
    name = lambda file, at, *values: [(file, day(at), "u", "name", f'"{v}"', "literal") for v in values]
    rows = [
        *name("a", 1, "Ann"), *name("a", 3, "Ann"),  # delivered again: changes nothing
        *name("b", 2, "Bea", "B"), *name("c", 2, "Ann"), *name("d", 4, "Ann", "Bea", "B"), *name("e", 5, "Ann"),
        ("e", day(5), "u", "knows", "v", "iri"), ("e", day(5), "other", "name", '"x"', "literal"),
    ]
    triples = spark.createDataFrame(rows, "file_name string, arrived_at timestamp, subject string, predicate string, object string, object_kind string")
    authors = spark.createDataFrame([("u",), ("u",)], "subject string")
    for given in (triples, triples.unionAll(triples)):
        found = history.literal_history(given, authors).orderBy("valid_from").collect()
        assert [tuple(r) for r in found] == [
            ("u", "name", ['"Ann"'], day(1), day(2)),
            ("u", "name", ['"Ann"', '"B"', '"Bea"'], day(2), day(5)),
            ("u", "name", ['"Ann"'], day(5), None),
        ]


def test_entities_get_one_name(spark):
    same = [("http://b.example/x", "http://a.example/x"), ("_:1", "http://b.example/x"), ("_:3", "_:2"), ("_:2", "_:3"), ("self", "self"), ("_:a", "http://A.example/y?")]
    rows = [(a, M.SAME_AS, b) for a, b in same] + [
        ("_:1", "p", "_:3"), ("http://a.example/x", "p", "_:2"), ("http://b.example/x", M.SAME_AS, '"text"'), ("free", "p", "self"),
        ("http://a.example/x", M.SAME_AS, "http://b.example/x"), ("_:1", M.SAME_AS, "http://a.example/y"),
    ]
    edges = spark.createDataFrame([(*r, kind(r[2])) for r in rows], EDGES)
    names = M.entity_names(edges)
    x = "http://a.example/x"
    assert dict(map(tuple, names.collect())) == {
        x: x, "http://b.example/x": x, "_:1": x, "http://a.example/y": x, "_:2": "_:2", "_:3": "_:2",
        "_:a": "http://A.example/y?", "http://A.example/y?": "http://A.example/y?",
    }
    merged = M.with_entity_names(edges, names)
    assert sorted(map(tuple, merged.collect())) == [("free", "p", "self", "iri"), (x, M.SAME_AS, '"text"', "literal"), (x, "p", "_:2", "bnode")]
    conflicts = sorted(map(tuple, M.identity_conflicts(names).collect()))
    assert conflicts == [(x, x, "a.example", 2), ("http://a.example/y", x, "a.example", 2)]


def test_naming_entities_does_not_sort_the_edges(spark):
    edges = spark.createDataFrame([("a", "p", "b", "iri")], "src string, predicate string, dst string, dst_kind string")
    merged = M.with_entity_names(edges, spark.createDataFrame([("b", "c")], "node string, entity string"))
    assert merged._jdf.queryExecution().executedPlan().toString().count("ShuffledHashJoin") == 2
    assert [tuple(r) for r in merged.collect()] == [("a", "p", "c", "iri")]


@pytest.fixture()
def written(spark):
    """What a run wrote: the newest folder of a kind."""
    return lambda what: max(
        (str(f.getPath()) for f in _list(spark, f"{landed.output_root(spark)}/{what}")), key=lambda p: p.rsplit("/", 1)[1]
    )


def _list(spark, path):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(where)
