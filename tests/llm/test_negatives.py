"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripleaudit.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, i int"


def brute_force(rows, every):
    """All pairs; rows are ``(id, vector, label)`` with whole numbers, none of them repeated."""
    found = set()
    for a, u, own in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(u, v)), b, label) for b, v, label in rows)
        for s, p, label in [r for r in scored if r[1] != a and r[2] == own][:5]:
            inside = [r for r in scored if r[2] != own and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            found |= {(a, p, rank, b, -s, -t) for rank, (t, b, _) in enumerate(inside, 1)}
    return found


@pytest.mark.parametrize("width", [3, 64, 70])
def test_negatives_equal_scores_of_all_pairs(spark, monkeypatch, width):
    monkeypatch.setattr(negatives, "BLOCK", 90)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(4, width))
    vectors = (centres[rng.integers(0, 4, 400)] + rng.normal(size=(400, width)) * 0.7).astype(np.float32)
    vectors[50:120] = vectors[50]  # ties
    labels = rng.integers(0, 3, 400)
    rows = [(i, [float(x) for x in v], int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(400, [], 1), (410, rows[0][1][:2], 9), (-10, rows[5][1], 2)]
    odd = [(500, None, 1), (501, [1.0, None], 1), (502, [math.nan], 1), (503, [math.inf], 1), (510, [1.0], None), (None, [1.0], 1), rows[3]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA)
    found = negatives.hard_negatives(negatives.whole_vectors(docs), F.col("vec_id") % 10 == 0)
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    expected = brute_force(whole, 10)
    assert {tuple(r) for r in found.collect()} == expected
    assert len(expected) > 200


def test_no_vectors_give_no_negatives(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(negatives.whole_vectors(empty), F.lit(True)).count() == 0


def test_true_products_lie_within_their_intervals():
    rng = np.random.default_rng(2)
    rows, anchors = rng.integers(-200, 200, (500, 64)), rng.integers(-200, 200, (20, 64))
    rows[0], anchors[0] = 0, 0
    turn = negatives.rotation(64)
    estimate, reach = negatives.intervals(anchors, negatives.encode(rows, turn), turn)
    assert (np.abs(anchors @ rows.T - estimate) <= reach).all()
    assert np.median(reach) < 0.2 * np.median(np.linalg.norm(rows, axis=1)) * np.median(np.linalg.norm(anchors, axis=1))
