"""Summaries of schema labels over a small landed folder, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from tripleaudit.functions import terms as T
from tripleaudit.plans import landed

V = landed.VOCAB
BEFORE, AFTER = datetime(2026, 4, 1), datetime(2026, 6, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two posts: the first has all required properties once a late hashtag lands, the second lacks one."""
    path = str(tmp_path_factory.mktemp("landed"))
    statements = [
        ("f1", BEFORE, "p1", T.RDF_TYPE, V + "Post"), ("f1", BEFORE, "p1", V + "hasUser", "http://x/u"),
        ("f2", BEFORE, "p2", T.RDF_TYPE, V + "Post"), ("f2", BEFORE, "p2", V + "hasUser", "http://x/u"),
        ("f1", AFTER, "p1", V + "hasHashtag", "http://x/t"),
    ]
    lines = [(i, file, i, f"<http://x/{s}> <{p}> <{o}> .", at) for i, (file, at, s, p, o) in enumerate(statements)]
    kinds = "line_id long, file_name string, line_no int, value string, arrived_at timestamp"
    spark.createDataFrame(lines, kinds).write.parquet(f"{path}/nt_lines.parquet")
    sets = [(" A", "<http://x/p1>"), ("a", "http://x/p2 "), ("a", "http://x/nowhere"), ("a", None), ("none", None)]
    spark.createDataFrame(sets, "set_name string, node string").write.parquet(f"{path}/subject_sets.parquet")
    return path


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_label_shares(spark, folder):
    assert rows(landed.schema_label_summary(spark, folder)) == [("BAD", 3, 0.6), ("GOOD", 1, 0.2), ("NORMAL", 1, 0.2)]


def test_classes(spark, folder):
    assert rows(landed.schema_completeness_by_class(spark, folder)) == [(V + "Post", 2, 0.75, 1, 0)]


def test_files(spark, folder):
    assert rows(landed.file_quality_summary(spark, folder)) == [("f1", 1, 1.0, 0, 0, 1), ("f2", 1, 0.5, 0, 1, 0)]


def test_subject_sets(spark, folder):
    assert rows(landed.subject_set_assessment(spark, folder)) == [("a", 3, 2, 0, 1, 1), ("none", 0, 0, 0, 0, 0)]


def test_changes_since_a_cutoff(spark, folder):
    assert rows(landed.assessment_snapshot_diff(spark, folder)) == [
        ("http://x/p1", "NORMAL", "GOOD", 0.5, 1.0), ("http://x/t", None, "BAD", None, 0.0),
    ]
