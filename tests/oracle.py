"""Compare a Spark DataFrame with the rows a DuckDB query returns over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "nt_lines", "file_arrivals", "quads", "subject_sets", "assessment_requests",
    "region", "nation", "customer", "orders", "lineitem", "part", "supplier",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def same_rows(df, folder: str, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows."""
    got = sorted(spark_rows(df), key=repr)
    want = sorted(duckdb_rows(folder, sql), key=repr)
    if got == want:
        return True, ""
    missing = [r for r in want if r not in got][:3]
    extra = [r for r in got if r not in want][:3]
    return False, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
