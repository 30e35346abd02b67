"""Readers for the landed tables of a warehouse folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``; only the
columns a query uses are read, and filters on them reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NT_LINES = "nt_lines"
FILE_ARRIVALS = "file_arrivals"
QUADS = "quads"
SUBJECT_SETS = "subject_sets"
ASSESSMENT_REQUESTS = "assessment_requests"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def nt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, file_name, line_no, value, arrived_at)``: landed N-Triples lines."""
    return read_table(spark, folder, NT_LINES)
