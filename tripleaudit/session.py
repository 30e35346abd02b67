"""Session helpers: the checkpoint folder and lineage cuts.

Iterative and multi-level plans cut their lineage with a *reliable*
checkpoint: the data is written to the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor costs a re-read, not a
recomputation of every earlier step.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tripleaudit", master: str | None = None) -> SparkSession:
    """A session with the settings the assessments are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``.

    Raises if the session names none: a job must not invent a machine-local
    folder on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # A single-machine session (tests, a laptop) may use a fresh folder.
        configured = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the checkpoint folder and return the cut DataFrame."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
