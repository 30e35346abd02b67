"""Circles, cores, neighbours, property rules and keys on random graphs, against plain Python."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tripleaudit.functions import terms as T
from tripleaudit.operators import structure

EDGES = "src string, predicate string, dst string, dst_kind string"


def kind(key):
    return "literal" if key.startswith('"') else "bnode" if key.startswith("_:") else "iri"


def edges_df(spark, rows):
    return spark.createDataFrame([(*row, kind(row[2])) for row in rows], EDGES)


@pytest.fixture(scope="module", params=[1, 2])
def links(request):
    """A dense part, a long chain into a circle, a hub, a node that links to itself, and repeated statements."""
    rng = random.Random(request.param)
    pairs = [(f"n{rng.randrange(30)}", f"n{rng.randrange(30)}") for _ in range(55)]
    pairs += [(f"d{i}", f"d{j}") for i in range(6) for j in range(i)] + [(f"c{i:02}", f"c{i + 1:02}") for i in range(14)]
    pairs += [("c14", "c09"), ("self", "self"), ("d0", "c00")] + [("hub", f"n{i}") for i in range(25)] + [("_:b", "n1"), ("n1", "_:b")]
    return [(a, p, b) for a, b in pairs for p in ("p", "q")] + [("alone", "p", '"text"'), ("d0", "p", '"d1"')]


def test_circles(spark, links):
    after = {n: {b for a, _, b in links if a == n and kind(b) != "literal"} for a, _, b in links for n in (a, b)}
    while any((more := {n: set().union(*(after.get(m, ()) for m in seen)) - seen for n, seen in after.items()}).values()):
        after = {n: seen | more[n] for n, seen in after.items()}
    circles = {n: {m for m in seen if n in after.get(m, ())} | {n} for n, seen in after.items()}
    expected = sorted((n, min(c), len(c)) for n, c in circles.items() if len(c) > 1)
    assert sorted(map(tuple, structure.link_circles(edges_df(spark, links)).collect())) == expected
    turned = [(b, p, a) for a, p, b in links if kind(b) != "literal"]
    assert sorted(map(tuple, structure.link_circles(edges_df(spark, turned)).collect())) == expected


def neighbours(links):
    near = {n: set() for a, _, b in links for n in (a, b) if kind(n) != "literal"}
    for a, _, b in links:
        if a != b and kind(b) != "literal":
            near[a].add(b)
            near[b].add(a)
    return near


def test_cores(spark, links):
    near = neighbours(links)
    expected = dict.fromkeys(near, 0)
    for k in range(1, 30):
        inside = set(near)
        while weak := {n for n in inside if len(near[n] & inside) < k}:
            inside -= weak
        expected |= dict.fromkeys(inside, k)
    assert dict(map(tuple, structure.core_numbers(edges_df(spark, links)).collect())) == expected


def test_links_among_neighbours(spark, links):
    near = neighbours(links)
    expected = {}
    for n, others in near.items():
        linked = sum(b in near[a] for a, b in combinations(others, 2))
        pairs = len(others) * (len(others) - 1) // 2
        expected[n] = (len(others), linked, linked / pairs if pairs else None)
    found = {r.node: tuple(r)[1:] for r in structure.neighbour_links(edges_df(spark, links)).collect()}
    assert found == expected
    assert sum(n for _, n, _ in found.values()) % 3 == 0


def test_graphs_without_links(spark):
    for rows in ([("a", "p", '"text"')], []):
        edges = spark.createDataFrame([(*r, "literal") for r in rows], EDGES)
        assert structure.link_circles(edges).isEmpty()
        assert [tuple(r) for r in structure.core_numbers(edges).collect()] == [("a", 0)] * len(rows)
        assert [tuple(r) for r in structure.neighbour_links(edges).collect()] == [("a", 0, 0, None)] * len(rows)
