"""Jobs that write and resume, typed terms, and results that do not depend on the session's time zone."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.conftest import data_dir, odd_dir
from tripleaudit.functions import xsd
from tripleaudit.operators import sinks
from tripleaudit.plans import landed


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dates_of_any_length_are_checked_and_typed(spark):
    cases = {"2024-02-29": True, "2023-02-29": False, "12024-02-29": True, "1234567-01-31": True,
             "1234567-04-31": False, "": False, "Sat Sep 02 17:34:49 +0000 2026": False}
    table = spark.createDataFrame([(c,) for c in cases], "lexical string")
    kind = F.lit(xsd.XSD_DATE)
    got = table.select("lexical", xsd.is_valid(F.col("lexical"), kind).alias("ok"), xsd.date_value(F.col("lexical"), kind).alias("day"))
    found = {r.lexical: (r.ok, str(r.day)) for r in got.collect()}
    assert {c: ok for c, (ok, _) in found.items()} == cases
    assert found["2024-02-29"][1] == "2024-02-29" and found["2023-02-29"][1] == "None"


def test_terms_are_typed_over_odd_rows(spark):
    assert landed.nt_terms(spark, odd_dir()).count() > 0


def test_results_do_not_depend_on_the_session_zone(spark):
    folder = data_dir("sf0.001")
    size = spark.createDataFrame([(2, 3)], "numVertices long, numEdges long")
    stamp = lambda: sinks.run_statistics(size, "m", datetime(2026, 7, 1, tzinfo=timezone.utc), 1, 2).first().calculationDate
    utc = rows(landed.daily_quality_trend(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows(landed.daily_quality_trend(spark, folder)) == utc
        assert stamp() == "2026-07-01T00:00:00+0000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_quarantined_lines_and_rejected_quads_are_kept(spark):
    folder = odd_dir()
    assert landed.nt_quarantine(spark, folder).inputFiles()
    landed.quads_scan(spark, folder)
    kept = spark.read.parquet(f"{landed.output_root(spark)}/rejected-quads/*")
    assert kept.count() > 0
