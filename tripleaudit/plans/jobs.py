"""The assessment jobs: load once, score, label, export a sample and a run record.

A job reads N-Triples (a path, folder or glob of text files, or a table of
landed lines), materialises the edge table once to the checkpoint folder
(that is the timed *load*, ending with one edge count), computes and labels
its metric (the timed *process*, materialised the same way), then writes the
exported sample and the statistics row under one run id.  The returned
DataFrame reads the materialised result, so using it does not recompute the
metric.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_BAD, DEFAULT_NORMAL, check_thresholds, label
from ..operators import completeness as C
from ..operators import expansion as X
from ..operators import graph as G
from ..operators import sinks as S
from ..sources import ntriples as NT
from ..session import checkpointed

INTERLINKING = "InterlinkingAssessment"
SCHEMA = "SchemaAssessment"


@dataclass
class RunResult:
    """What a job produced: its rows, its run record and where they were written."""

    rows: DataFrame
    statistics: DataFrame
    results_path: str
    statistics_path: str
    run_id: str


def read_lines(spark: SparkSession, source: str | list[str] | DataFrame) -> DataFrame:
    """Lines of N-Triples text: a table with a ``value`` column, or text files."""
    if isinstance(source, DataFrame):
        return source
    return NT.read_text_lines(spark, source)


def load_edges(spark: SparkSession, source, on_error: str = "drop") -> tuple[DataFrame, int]:
    """Parse once and materialise the edge table; returns it with its row count."""
    lines = read_lines(spark, source)
    keep = ("line_id",) if "line_id" in lines.columns else ()
    triples = NT.scan_lines(lines, on_error=on_error, keep=keep)
    edges = checkpointed(G.as_edges(triples).select("src", "predicate", "dst", "dst_kind"))
    return edges, edges.count()


def timed_edges(spark: SparkSession, source, on_error: str = "drop") -> tuple[DataFrame, int]:
    """The materialised edge table and the milliseconds that reading and counting it took."""
    start = time.time()
    edges, _ = load_edges(spark, source, on_error)
    return edges, _ms(start)


def _ms(start: float) -> int:
    return int(round((time.time() - start) * 1000))


def _chosen(rows: DataFrame, subjects: DataFrame | None) -> DataFrame:
    if subjects is None:
        return rows
    return rows.join(subjects.select(F.col("node").alias("source")).distinct(), "source", "left_semi")


class SharedGraph:
    """One parsed graph that several jobs assess.

    Scores of all nodes, levels of links and the size of the graph are found once,
    when a job first needs them, and each job takes its part. ``spent_ms`` of a
    result is what finding it took, which counts as process time of every job that uses it.
    """

    def __init__(self, edges: DataFrame, load_ms: int):
        self.edges, self.load_ms = edges, load_ms
        self._found: dict[object, tuple[DataFrame, int]] = {}
        self._levels = None

    def _once(self, key: object, find: Callable[[], DataFrame]) -> tuple[DataFrame, int]:
        if key not in self._found:
            start = time.time()
            self._found[key] = checkpointed(find()), _ms(start)
        return self._found[key]

    def size(self) -> tuple[DataFrame, int]:
        """``(graph_size, spent_ms)``."""
        return self._once("size", lambda: G.graph_size(self.edges))

    def schema(self, properties, subjects: DataFrame | None = None) -> tuple[DataFrame, int]:
        """``(schema_completeness, spent_ms)`` for these properties."""
        wanted = tuple(C.clean_properties(properties))
        rows, spent_ms = self._once(wanted, lambda: C.schema_completeness(self.edges, wanted))
        return _chosen(rows, subjects), spent_ms

    def interlinking(self, depth: int, subjects: DataFrame | None = None) -> tuple[DataFrame, int]:
        """``(interlinking, spent_ms)`` up to ``depth``; only levels that no job has asked for are counted."""
        depth = int(depth)
        if depth < 1:
            raise ValueError("depth must be at least 1")
        try:
            levels = [self._once(level, self._next_level) for level in range(1, depth + 1)]
        except Exception:
            # Counting cannot go on after a failure, so the next job begins at level 1 again.
            self._levels = None
            self._found = {key: found for key, found in self._found.items() if not isinstance(key, int)}
            raise
        return _chosen(X.scored_levels([counts for counts, _ in levels]), subjects), sum(ms for _, ms in levels)

    def _next_level(self) -> DataFrame:
        self._levels = self._levels or X.next_level_counts(self.edges)
        return next(self._levels)


def _finish(
    metric: str,
    rows: DataFrame,
    edges: DataFrame,
    keys: list[str],
    started_at: datetime,
    load_ms: int,
    process_ms: int,
    root: str,
    run_id: str | None,
    sample_size: int | None,
    graph: SharedGraph | None,
) -> RunResult:
    run_id = run_id or S.new_run_id()
    size = graph.size()[0] if graph else G.graph_size(edges)
    stats = S.run_statistics(size, metric, started_at, load_ms, process_ms)
    results_path = S.write_results(rows, root, metric, run_id, n=sample_size, keys=keys)
    statistics_path = S.write_statistics(stats, root, run_id)
    return RunResult(rows, stats, results_path, statistics_path, run_id)


def run_interlinking(
    spark: SparkSession,
    source,
    root: str,
    run_id: str | None = None,
    depth: int = 3,
    bad: float = DEFAULT_BAD,
    normal: float = DEFAULT_NORMAL,
    on_error: str = "drop",
    subjects: DataFrame | None = None,
    sample_size: int | None = 100,
    edges: DataFrame | None = None,
    load_ms: int = 0,
    graph: SharedGraph | None = None,
) -> RunResult:
    """Interlinking of every node (or of ``subjects``) per hop level, labelled and exported.

    ``graph`` replaces ``source`` and ``edges`` for jobs on the same graph.
    """
    bad, normal = check_thresholds(bad, normal)
    started_at = datetime.now(timezone.utc)
    if graph:
        edges, load_ms = graph.edges, graph.load_ms
    elif edges is None:
        edges, load_ms = timed_edges(spark, source, on_error)
    scores, spent_ms = graph.interlinking(depth, subjects) if graph else (None, 0)
    t1 = time.time()
    rows = checkpointed(label(scores if graph else X.interlinking(edges, depth, subjects), bad, normal))
    process_ms = spent_ms + _ms(t1)
    return _finish(INTERLINKING, rows, edges, ["source", "level"], started_at, load_ms, process_ms,
                   root, run_id, sample_size, graph)


def run_schema(
    spark: SparkSession,
    source,
    root: str,
    properties,
    run_id: str | None = None,
    bad: float = DEFAULT_BAD,
    normal: float = DEFAULT_NORMAL,
    on_error: str = "drop",
    subjects: DataFrame | None = None,
    sample_size: int | None = 100,
    edges: DataFrame | None = None,
    load_ms: int = 0,
    graph: SharedGraph | None = None,
) -> RunResult:
    """Schema completeness of every resource (or of ``subjects``), labelled and exported.

    ``graph`` replaces ``source`` and ``edges`` for jobs on the same graph.
    """
    bad, normal = check_thresholds(bad, normal)
    C.clean_properties(properties)
    started_at = datetime.now(timezone.utc)
    if graph:
        edges, load_ms = graph.edges, graph.load_ms
    elif edges is None:
        edges, load_ms = timed_edges(spark, source, on_error)
    scores, spent_ms = graph.schema(properties, subjects) if graph else (None, 0)
    t1 = time.time()
    rows = checkpointed(label(scores if graph else C.schema_completeness(edges, properties, subjects), bad, normal))
    process_ms = spent_ms + _ms(t1)
    return _finish(SCHEMA, rows, edges, ["source"], started_at, load_ms, process_ms,
                   root, run_id, sample_size, graph)


def report(graph: SharedGraph, metric: str, root: str, run_id: str, properties=None, subjects: DataFrame | None = None) -> int:
    """Write an unlabelled report and its run record; returns how many rows the report has.

    With ``properties`` it is the schema completeness of every resource (or of
    ``subjects``), written as a sample; without, the size of the graph.
    """
    started_at = datetime.now(timezone.utc)
    rows, spent_ms = graph.size() if properties is None else graph.schema(properties, subjects)
    t0 = time.time()
    if properties is None:
        S.write_json(rows, S.run_folder(root, metric, run_id), single_file=True)
    else:
        rows = checkpointed(rows)
        S.write_results(rows, root, metric, run_id, keys=["source"])
    process_ms = spent_ms + _ms(t0)
    S.write_statistics(S.run_statistics(graph.size()[0], metric, started_at, graph.load_ms, process_ms), root, run_id)
    return rows.count()


def run_graph_statistics(spark: SparkSession, source, on_error: str = "drop") -> DataFrame:
    """``(numVertices, numEdges)`` of the graph read from ``source``."""
    lines = read_lines(spark, source)
    return G.graph_size(checkpointed(G.as_edges(NT.scan_lines(lines, on_error=on_error, keep=()))))


def run_schema_report(spark: SparkSession, source, properties, on_error: str = "drop", show: int = 100) -> DataFrame:
    """Unlabelled schema completeness of every resource; displays ``show`` rows."""
    edges, _ = load_edges(spark, source, on_error)
    rows = checkpointed(C.schema_completeness(edges, properties))
    if show:
        rows.show(show, truncate=False)
    return rows


def new_run_id_folder(parent: str) -> str:
    """A fresh run folder under ``parent``, named by a new run id."""
    return f"{parent.rstrip('/')}/{S.new_run_id()}"
