"""Export of assessment results and run statistics as JSON lines.

Layout under an output root, one run id shared by both folders of a run:

* ``<root>/<Metric>/<run id>/`` - the exported sample of a metric;
* ``<root>/DQAssessmentStatistics/<run id>/`` - the run record, a folder
  both metrics share.

Writes refuse to overwrite an existing run folder.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STATISTICS_FOLDER = "DQAssessmentStatistics"

INTERLINKING_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("level", IntegerType()),
        StructField("n_iri", LongType()),
        StructField("n_total", LongType()),
        StructField("measurement", DoubleType()),
        StructField("contextualAssessment", StringType()),
    ]
)

SCHEMA_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("n_present", LongType()),
        StructField("n_required", LongType()),
        StructField("measurement", DoubleType()),
        StructField("contextualAssessment", StringType()),
    ]
)

STATISTICS_SCHEMA = StructType(
    [
        StructField("calculationDate", StringType()),
        StructField("metric", StringType()),
        StructField("loadGraphTime", LongType()),
        StructField("processTime", LongType()),
        StructField("totalTime", LongType()),
        StructField("nNodes", LongType()),
        StructField("nEdges", LongType()),
        StructField("avgReadTimePerNode", DoubleType()),
        StructField("avgReadTimePerEdge", DoubleType()),
        StructField("avgProcessTimePerNode", DoubleType()),
        StructField("avgProcessTimePerEdge", DoubleType()),
    ]
)


def new_run_id() -> str:
    """A run id: epoch milliseconds plus a random suffix, unique across launches."""
    return f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def run_folder(root: str, folder: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{folder}/{run_id}"


def result_sample(scores: DataFrame, keys: list[str], n: int | None = 100) -> DataFrame:
    """The ``n`` rows with the lowest measurement, ties by ``keys``.

    NaN sorts after every number and nulls last.  With ``n=None`` every row
    is kept.  Sort plus limit is planned as a per-task top-k
    (``TakeOrderedAndProject``): no task holds more than ``n`` rows.
    """
    order = [F.col("measurement").asc_nulls_last()] + [F.col(k).asc() for k in keys]
    ordered = scores.orderBy(*order)
    return ordered if n is None else ordered.limit(int(n))


def write_json(rows: DataFrame, path: str, single_file: bool = True) -> None:
    """Write rows as JSON lines to ``path``, failing if it exists.

    ``single_file`` gathers the rows into one file; use it only for bounded
    output such as a sample or a statistics row.  Otherwise every task
    writes its own part in parallel.
    """
    out = rows.coalesce(1) if single_file else rows
    out.write.mode("errorifexists").json(path)


def write_results(
    rows: DataFrame, root: str, metric: str, run_id: str, n: int | None = 100, keys: list[str] | None = None
) -> str:
    """Write the exported sample of a metric; returns the run folder."""
    path = run_folder(root, metric, run_id)
    sample = rows if n is None else result_sample(rows, keys or ["source"], n)
    write_json(sample, path, single_file=n is not None)
    return path


def write_statistics(stats: DataFrame, root: str, run_id: str) -> str:
    """Write the run record under the shared statistics folder; returns the folder."""
    path = run_folder(root, STATISTICS_FOLDER, run_id)
    write_json(stats, path, single_file=True)
    return path


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read written JSON lines back with an explicit schema (omitted nulls stay null)."""
    return spark.read.schema(schema).json(path)


def run_statistics(
    size: DataFrame,
    metric: str,
    started_at: datetime,
    load_ms: int,
    process_ms: int,
) -> DataFrame:
    """The eleven-column run record from a ``graph_size`` row and measured times.

    ``calculationDate`` is ``started_at`` formatted ``yyyy-MM-dd'T'HH:mm:ssZ``
    in UTC; rates are null when a count is 0.
    """
    if started_at.tzinfo is None:
        started_at = started_at.replace(tzinfo=timezone.utc)
    load = F.lit(int(load_ms)).cast("bigint")
    proc = F.lit(int(process_ms)).cast("bigint")
    nodes = F.col("numVertices").cast("bigint")
    edges = F.col("numEdges").cast("bigint")

    def rate(a, b):
        return F.try_divide(a.cast("double"), F.when(b != 0, b.cast("double")))

    return size.select(
        F.lit(started_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+0000")).alias("calculationDate"),
        F.lit(metric).alias("metric"),
        load.alias("loadGraphTime"),
        proc.alias("processTime"),
        (load + proc).alias("totalTime"),
        nodes.alias("nNodes"),
        edges.alias("nEdges"),
        rate(load, nodes).alias("avgReadTimePerNode"),
        rate(load, edges).alias("avgReadTimePerEdge"),
        rate(proc, nodes).alias("avgProcessTimePerNode"),
        rate(proc, edges).alias("avgProcessTimePerEdge"),
    )
