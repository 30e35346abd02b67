"""Exports, run records and common records with known values."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from tripleaudit.operators import expansion as X
from tripleaudit.operators import sinks as S

SCORES = "source string, level int, n_iri bigint, n_total bigint, measurement double, contextualAssessment string"


def scores(spark):
    rows = [("b", 2, 0.5), ("b", 1, 0.5), ("a", 3, 0.5), ("Z", 9, 0.5), ("n", 1, math.nan), ("none", 1, None), ("top", 1, 1.0), ("low", 1, 0.0)]
    return spark.createDataFrame([(s, level, 1, 2, m, None) for s, level, m in rows], SCORES).repartition(4)


def test_samples_are_in_order(spark):
    order = lambda n: [(r.source, r.level) for r in S.result_sample(scores(spark), ["source", "level"], n).collect()]
    whole = [("low", 1), ("Z", 9), ("a", 3), ("b", 1), ("b", 2), ("top", 1), ("n", 1), ("none", 1)]
    assert order(None) == order(100) == whole
    assert order(4) == whole[:4] and order(0) == []


def data_files(path):
    return [f for f in os.listdir(path.removeprefix("file:")) if f.startswith("part-")]


def test_a_sample_is_one_file_and_never_overwritten(spark, scratch):
    path = S.write_results(scores(spark), scratch, "InterlinkingAssessment", "run", n=7, keys=["source", "level"])
    assert path == f"{scratch}/InterlinkingAssessment/run" and len(data_files(path)) == 1
    back = S.read_json(spark, path, S.INTERLINKING_SCHEMA)
    assert str(sorted(map(tuple, back.collect()))) == str(sorted(map(tuple, S.result_sample(scores(spark), ["source", "level"], 7).collect())))
    with pytest.raises(AnalysisException):
        S.write_results(scores(spark), scratch, "InterlinkingAssessment", "run")
    whole = S.write_results(scores(spark), scratch, "InterlinkingAssessment", "whole", n=None)
    assert len(data_files(whole)) > 1 and S.read_json(spark, whole, S.INTERLINKING_SCHEMA).count() == 8


def test_run_records(spark, scratch):
    size = lambda nodes, edges: spark.createDataFrame([(nodes, edges)], "numVertices long, numEdges long")
    record = S.run_statistics(size(4, 0), "m", datetime(2026, 7, 1, 3, tzinfo=timezone.utc), 10, 30)
    want = ("2026-07-01T03:00:00+0000", "m", 10, 30, 40, 4, 0, 2.5, None, 7.5, None)
    assert [tuple(r) for r in record.collect()] == [want]
    path = S.write_statistics(record, scratch, "run")
    assert path == f"{scratch}/{S.STATISTICS_FOLDER}/run" and len(data_files(path)) == 1
    assert [tuple(r) for r in S.read_json(spark, path, S.STATISTICS_SCHEMA).collect()] == [want]
    with pytest.raises(AnalysisException):
        S.write_statistics(record, scratch, "run")


def test_common_records_and_sources(spark):
    found = sorted(map(tuple, X.measurement_records(scores(spark).filter("source IN ('a', 'b')")).collect()))
    # The first 15 digits of the MD5 digests 0cc175b9c0f1b6a831c399e269772661 and 92eb5ffee6ae2fec3ad71c777531578f.
    assert found == [(0x0CC175B9C0F1B6A, "a", 3, 0.5), (0x92EB5FFEE6AE2FE, "b", 1, 0.5), (0x92EB5FFEE6AE2FE, "b", 2, 0.5)]
    assert {r.level for r in X.measurement_records(scores(spark).drop("level"), level=False).collect()} == {None}
    assert sorted(r.source for r in X.distinct_sources(scores(spark)).collect()) == ["Z", "a", "b", "low", "n", "none", "top"]
