"""The landing manifest: deliveries of N-Triples files and their lines.

A *delivery* is one landing of a file.  Its lines share ``file_name`` and
``arrived_at``; the manifest row of a delivery is stamped up to a few
seconds after its lines.  Files may be re-delivered (identical copies, or a
cut-off copy followed by the whole file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH_WINDOW_SECONDS = 10
#: A file should have arrived whole so long after its first delivery.
DUE_HOURS = 24
#: Deliveries that hold all lines, as far as anyone knows.
WHOLE = ("complete", "long", "undeclared")


def delivery_line_counts(lines: DataFrame) -> DataFrame:
    """``(file_name, arrived_at, n_lines)``: lines landed per file and instant.

    Aggregated (map-side first) before any join, so the join below sees one
    row per landing instead of one per line.
    """
    return lines.groupBy("file_name", "arrived_at").agg(F.count(F.lit(1)).alias("n_lines"))


def reconcile(arrivals: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Compare each manifest delivery with the lines that landed for it.

    A delivery owns the lines of its file whose ``arrived_at`` lies within
    the ``MATCH_WINDOW_SECONDS`` up to and including its own ``arrived_at``.
    Columns: ``arrival_id, file_name, declared_lines, actual_lines, status``.
    """
    a = arrivals.select("arrival_id", "file_name", "declared_lines", F.col("arrived_at").alias("_at"))
    c = line_counts.select(
        F.col("file_name").alias("_file"), F.col("arrived_at").alias("_line_at"), "n_lines"
    )
    cond = (
        (F.col("file_name") == F.col("_file"))
        & (F.col("_line_at") <= F.col("_at"))
        & (F.col("_line_at") >= F.col("_at") - F.expr(f"INTERVAL {MATCH_WINDOW_SECONDS} SECONDS"))
    )
    matched = a.join(c, cond, "left").groupBy("arrival_id", "file_name", "declared_lines").agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("actual_lines")
    )
    actual, declared = F.col("actual_lines"), F.col("declared_lines")
    status = (
        F.when(actual == 0, F.lit("missing"))
        .when(declared.isNull(), F.lit("undeclared"))
        .when(actual == declared, F.lit("complete"))
        .when(actual < declared, F.lit("short"))
        .otherwise(F.lit("long"))
    )
    return matched.select("arrival_id", "file_name", "declared_lines", "actual_lines", status.alias("status"))


def overdue_at(first_arrival: Column) -> Column:
    """When a file is overdue unless a whole delivery has arrived."""
    return first_arrival + F.expr(f"INTERVAL {DUE_HOURS} HOURS")


def judged_files(deliveries: DataFrame, now: Column) -> DataFrame:
    """``(file_name, deadline, n_deliveries, completed_at, overdue)`` of every file.

    ``deliveries`` has ``file_name, arrived_at, status``. A file is overdue if its
    deadline isn't after ``now`` and no whole delivery arrived by then.
    ``n_deliveries`` counts those that had; ``completed_at`` is when a later one was whole.
    """
    first = deliveries.groupBy("file_name").agg(overdue_at(F.min("arrived_at")).alias("deadline"))
    in_time, whole = F.col("arrived_at") <= F.col("deadline"), F.col("status").isin(*WHOLE)
    judged = deliveries.join(first, "file_name").groupBy("file_name", "deadline").agg(
        F.count_if(in_time).alias("n_deliveries"),
        F.min(F.when(~in_time & whole, F.col("arrived_at"))).alias("completed_at"),
        F.max(in_time & whole).alias("came"),
    )
    overdue = F.coalesce((F.col("deadline") <= now) & ~F.col("came"), F.lit(False))
    return judged.withColumn("overdue", overdue).drop("came")


def latest_delivery_lines(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's latest delivery, all columns unchanged."""
    latest = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    return lines.join(latest, on=["file_name", "arrived_at"], how="left_semi").select(*lines.columns)


# Reference SQL of the manifest checks, over views named like the tables.
DELIVERY_RECONCILIATION_SQL = """
WITH landed AS (
    SELECT file_name, arrived_at, count(*) AS n
    FROM nt_lines GROUP BY file_name, arrived_at
), matched AS (
    SELECT a.arrival_id, a.file_name, a.declared_lines,
           CAST(coalesce(sum(l.n), 0) AS BIGINT) AS actual_lines
    FROM file_arrivals a
    LEFT JOIN landed l
      ON l.file_name = a.file_name
     AND l.arrived_at <= a.arrived_at
     AND l.arrived_at >= a.arrived_at - INTERVAL 10 SECOND
    GROUP BY a.arrival_id, a.file_name, a.declared_lines
)
SELECT arrival_id, file_name, declared_lines, actual_lines,
       CASE WHEN actual_lines = 0 THEN 'missing'
            WHEN declared_lines IS NULL THEN 'undeclared'
            WHEN actual_lines = declared_lines THEN 'complete'
            WHEN actual_lines < declared_lines THEN 'short'
            ELSE 'long' END AS status
FROM matched
"""

LATEST_FILE_LINES_SQL = """
SELECT l.line_id, l.file_name, l.line_no, l.value, l.arrived_at
FROM nt_lines l
JOIN (SELECT file_name, max(arrived_at) AS arrived_at FROM nt_lines GROUP BY file_name) latest
  ON l.file_name = latest.file_name AND l.arrived_at = latest.arrived_at
"""
