"""The label model must do no worse than always guessing a level's most common label, on sources held out."""

from __future__ import annotations

from collections import Counter, defaultdict

from tripleaudit.operators import model as M
from tripleaudit.plans import landed

from .conftest import data_dir


def test_held_out_accuracy_beats_majority(spark):
    edges = landed.checkpointed(landed.graph_edges(spark, data_dir("sf0.001")))
    scored = M.predicted_labels(edges, expanded=2_000).cache()
    assert scored.count() == 3 * edges.select("src").distinct().count()
    assert scored.filter("contextualAssessment IS NOT NULL").count() <= 3 * 2_000
    levels = defaultdict(list)
    for row in scored.filter("held_out").collect():
        levels[row.level].append(row)
    assert sorted(levels) == [1, 2, 3]
    for rows in levels.values():
        most_common = Counter(r.contextualAssessment for r in rows).most_common(1)[0][1]
        assert sum(r.correct for r in rows) >= most_common


def test_no_edges_give_no_labels(spark):
    edges = spark.createDataFrame([], "src string, predicate string, dst string, dst_kind string")
    assert M.predicted_labels(edges).isEmpty()
