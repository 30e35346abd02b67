"""Ready-made assessments over a folder of landed tables.

Every function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a DataFrame. Queries that read the parsed graph more than
once, expand hops or write results run those steps at once; the others are lazy.
They are thin compositions of the operators in ``tripleaudit.operators``
with the default parameters of the microblog archive.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import terms as T
from ..functions import xsd
from ..functions import rules
from ..functions.rules import label
from ..operators import approx as A
from ..operators import completeness as C
from ..operators import consistency as D
from ..operators import expansion as X
from ..operators import graph as G
from ..operators import importance as I
from ..operators import profiles as P
from ..operators import records
from ..operators import sinks as S
from ..operators import traversal as TR
from ..sources import landing as L
from ..sources import ntriples as NT
from ..sources import quads as Q
from ..session import checkpoint_dir, checkpointed
from ..sources import tables
from . import jobs as J
from . import requests as R

VOCAB = "http://vocab.example.org/microblog#"
DEFAULT_PROPERTIES = f"{VOCAB}hasHashtag,{VOCAB}hasUser"
DEFAULT_DEPTH = 3


def landed_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Valid statements of every landed line: ``(line_id, subject, predicate, object, object_kind)``."""
    return NT.scan_lines(tables.nt_lines(spark, folder), on_error="drop")


def landed_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edge-shaped statements of the landed lines, repeats kept."""
    return G.as_edges(landed_triples(spark, folder))


def parsed_edges(spark: SparkSession, folder: str) -> DataFrame:
    """``landed_edges``, parsed once and materialised for queries that read them more than once."""
    return checkpointed(landed_edges(spark, folder))


def nt_scan(spark: SparkSession, folder: str) -> DataFrame:
    return landed_triples(spark, folder).select("line_id", *NT.TRIPLE_COLUMNS)


def nt_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set the malformed lines aside in a table of their own and return it."""
    path = f"{output_root(spark)}/quarantine/{S.new_run_id()}"
    NT.write_quarantine(tables.nt_lines(spark, folder), path)
    return spark.read.parquet(path)


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    return G.graph_edges(landed_triples(spark, folder))


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return G.graph_vertices(landed_edges(spark, folder))


def graph_size(spark: SparkSession, folder: str) -> DataFrame:
    return G.graph_size(parsed_edges(spark, folder))


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.in_degrees(graph_edges(spark, folder))


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.out_degrees(graph_edges(spark, folder))


def degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.degrees(graph_edges(spark, folder))


def hub_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return G.hub_nodes(graph_edges(spark, folder), k=20)


def dangling_iris(spark: SparkSession, folder: str) -> DataFrame:
    return G.dangling_iris(graph_edges(spark, folder))


def predicate_usage(spark: SparkSession, folder: str) -> DataFrame:
    return G.predicate_usage(checkpointed(graph_edges(spark, folder)))


def class_instance_counts(spark: SparkSession, folder: str) -> DataFrame:
    return G.class_instance_counts(graph_edges(spark, folder))


def expand_levels(spark: SparkSession, folder: str) -> DataFrame:
    return X.expand_levels(landed_edges(spark, folder), DEFAULT_DEPTH)


def interlinking(spark: SparkSession, folder: str) -> DataFrame:
    return X.interlinking(landed_edges(spark, folder), DEFAULT_DEPTH)


def quality_levels(spark: SparkSession, folder: str) -> DataFrame:
    scored = label(interlinking(spark, folder))
    return scored.select("source", "level", "measurement", "contextualAssessment")


def measurement_records(spark: SparkSession, folder: str) -> DataFrame:
    return X.measurement_records(interlinking(spark, folder))


def distinct_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every subject is scored, at the first hop at least, so the subjects are the sources."""
    return X.distinct_sources(landed_edges(spark, folder).select(F.col("src").alias("source")))


def schema_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return C.schema_completeness(landed_edges(spark, folder), DEFAULT_PROPERTIES)


def missing_properties(spark: SparkSession, folder: str) -> DataFrame:
    return C.missing_properties(landed_edges(spark, folder), DEFAULT_PROPERTIES)


def predicate_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return C.gaps_together(parsed_edges(spark, folder), DEFAULT_PROPERTIES)


def labelled_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Schema completeness of every node with the default labels."""
    return label(schema_completeness(spark, folder))


def interlinking_label_summary(spark: SparkSession, folder: str) -> DataFrame:
    scored = label(interlinking(spark, folder))
    return scored.groupBy("level", F.col("contextualAssessment").alias("label")).agg(
        F.count(F.lit(1)).alias("n_sources"), F.avg("measurement").alias("avg_measurement")
    )


# ---------------------------------------------------------------------------
# Subject sets and summaries of labelled scores.
# ---------------------------------------------------------------------------

DEFAULT_SUBJECT_SET = "audit_sample"
POST_CLASS = f"{VOCAB}Post"
TIMESTAMP_MS = f"{VOCAB}hasTimeStampMs"
ARCHIVE_ROOT = "http://data.example.org/mb/dataset/microblog-archive"
SNAPSHOT_CUTOFF = "2026-05-01T00:00:00Z"


def subject_set_members(spark: SparkSession, folder: str) -> DataFrame:
    """``(set_name, node)``: cleaned, distinct members of the analysts' sets.

    Set names are trimmed and lower-cased; nodes trimmed and stripped of
    enclosing angle brackets. A set whose members are all null keeps one null
    member, so that it is not lost; other null members are dropped.
    """
    sets = tables.read_table(spark, folder, tables.SUBJECT_SETS)
    members = sets.select(
        F.lower(F.trim("set_name")).alias("set_name"),
        F.regexp_replace(F.trim("node"), r"^<(.*)>$", "$1").alias("node"),
    )
    named = members.filter(F.col("node").isNotNull()).distinct()
    empty = members.groupBy("set_name").agg(F.max("node").alias("node")).filter(F.col("node").isNull())
    return named.unionByName(empty)


def subject_selection(spark: SparkSession, folder: str, set_name: str = DEFAULT_SUBJECT_SET) -> DataFrame:
    chosen = subject_set_members(spark, folder).filter(
        (F.col("set_name") == set_name.strip().lower()) & F.col("node").isNotNull()
    )
    return X.interlinking(landed_edges(spark, folder), DEFAULT_DEPTH, chosen.select("node"))


def schema_label_summary(spark: SparkSession, folder: str) -> DataFrame:
    labelled = labelled_schema(spark, folder)
    counts = labelled.groupBy(F.col("contextualAssessment").alias("label")).agg(
        F.count(F.lit(1)).alias("n_nodes")
    )
    total = F.sum("n_nodes").over(Window.partitionBy())
    return counts.select("label", "n_nodes", (F.col("n_nodes") / total).alias("share"))


def schema_completeness_by_class(spark: SparkSession, folder: str) -> DataFrame:
    edges = parsed_edges(spark, folder)
    typed = G.type_edges(edges).distinct()
    scored = label(C.schema_completeness(edges, DEFAULT_PROPERTIES))
    joined = typed.join(scored, typed["node"] == scored["source"], "inner")
    return joined.groupBy("class").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.avg("measurement").alias("avg_measurement"),
        F.count_if(F.col("measurement") == 1.0).alias("n_complete"),
        F.count_if(F.col("contextualAssessment") == "BAD").alias("n_bad"),
    )


def _label_counts(df: DataFrame) -> list:
    lab = F.col("contextualAssessment")
    return [
        F.count_if(lab == "BAD").alias("n_bad"),
        F.count_if(lab == "NORMAL").alias("n_normal"),
        F.count_if(lab == "GOOD").alias("n_good"),
    ]


def file_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    triples = checkpointed(NT.scan_lines(tables.nt_lines(spark, folder), keep=("file_name",)))
    edges = G.as_edges(triples)
    posts = triples.filter(
        (F.col("predicate") == T.RDF_TYPE) & (F.col("object") == POST_CLASS)
    ).select("file_name", F.col("subject").alias("source")).distinct()
    scored = label(C.schema_completeness(edges, DEFAULT_PROPERTIES))
    joined = posts.join(scored, on="source", how="inner")
    return joined.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("measurement").alias("avg_measurement"),
        *_label_counts(joined),
    )


def subject_set_assessment(spark: SparkSession, folder: str) -> DataFrame:
    members = subject_set_members(spark, folder)
    scored = labelled_schema(spark, folder).select(
        F.col("source").alias("node"), "contextualAssessment", F.lit(1).alias("_scored")
    )
    joined = members.join(scored, on="node", how="left")
    return joined.groupBy("set_name").agg(
        F.count("node").alias("n_members"),
        F.count("_scored").alias("n_scored"),
        *_label_counts(joined),
    )


def post_times(edges: DataFrame) -> DataFrame:
    """``(post, posted_at)`` for posts with exactly one valid time stamp value.

    A post is a subject typed ``Post``; its time is its ``hasTimeStampMs``
    value as valid ``xsd:unsignedLong`` milliseconds.  Posts with no valid
    value, or with two different values, are left out.
    """
    posts = edges.filter((F.col("predicate") == T.RDF_TYPE) & (F.col("dst") == POST_CLASS)).select(
        F.col("src").alias("post")
    ).distinct()
    lexical, _, datatype = T.key_parts(F.col("dst"))
    stamps = (
        edges.filter(F.col("predicate") == TIMESTAMP_MS)
        .select(F.col("src").alias("post"), xsd.unsigned_long_value(lexical, datatype).alias("ms"))
        .filter(F.col("ms").isNotNull())
        .groupBy("post")
        .agg(F.min("ms").alias("ms"), F.count_distinct("ms").alias("n"))
        .filter(F.col("n") == 1)
    )
    return posts.join(stamps, on="post", how="inner").select(
        "post", xsd.epoch_millis_timestamp(F.col("ms")).alias("posted_at")
    ).filter(F.col("posted_at").isNotNull())


def daily_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    edges = parsed_edges(spark, folder)
    times = post_times(edges)
    scored = label(C.schema_completeness(edges, DEFAULT_PROPERTIES))
    joined = times.join(scored, times["post"] == scored["source"], "inner")
    utc_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_millis("posted_at") / 86_400_000).cast("int"))
    return joined.groupBy(utc_day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("measurement").alias("avg_measurement"),
        (F.count_if(F.col("contextualAssessment") == "GOOD") / F.count(F.lit(1))).alias("good_share"),
    )


def assessment_snapshot_diff(spark: SparkSession, folder: str, cutoff: str = SNAPSHOT_CUTOFF) -> DataFrame:
    triples = checkpointed(NT.scan_lines(tables.nt_lines(spark, folder), keep=("arrived_at",)))
    landed_before = triples.filter(F.col("arrived_at") < F.to_timestamp(F.lit(cutoff)))
    before = label(C.schema_completeness(G.as_edges(landed_before), DEFAULT_PROPERTIES))
    after = label(C.schema_completeness(G.as_edges(triples), DEFAULT_PROPERTIES))
    b = before.select("source", F.col("contextualAssessment").alias("label_before"),
                      F.col("measurement").alias("measurement_before"))
    a = after.select("source", F.col("contextualAssessment").alias("label_after"),
                     F.col("measurement").alias("measurement_after"))
    joined = b.join(a, on="source", how="full")
    return joined.filter(~F.col("label_before").eqNullSafe(F.col("label_after"))).select(
        "source", "label_before", "label_after", "measurement_before", "measurement_after"
    )


# ---------------------------------------------------------------------------
# Terms, typing and ontology profiles.
# ---------------------------------------------------------------------------


def nt_terms(spark: SparkSession, folder: str) -> DataFrame:
    return P.object_terms(landed_edges(spark, folder))


def literal_validation(spark: SparkSession, folder: str) -> DataFrame:
    return P.literal_validation(graph_edges(spark, folder))


def duplicate_statements(spark: SparkSession, folder: str) -> DataFrame:
    triples = NT.scan_lines(tables.nt_lines(spark, folder), keep=("file_name",))
    return P.duplicate_statements(triples)


def declared_range_conformance(spark: SparkSession, folder: str) -> DataFrame:
    return P.declared_range_conformance(checkpointed(graph_edges(spark, folder)))


def declared_domain_conformance(spark: SparkSession, folder: str) -> DataFrame:
    return P.declared_domain_conformance(checkpointed(graph_edges(spark, folder)))


def file_scoped_graph_size(spark: SparkSession, folder: str) -> DataFrame:
    triples = NT.scan_lines(tables.nt_lines(spark, folder), keep=("file_name",))
    return G.graph_size(G.as_edges(NT.scope_blank_nodes(triples)))


# ---------------------------------------------------------------------------
# The store export, merged with the landed files.
# ---------------------------------------------------------------------------


def quads_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The usable statements of the export; unusable rows are kept in a table of their own."""
    quads = tables.read_table(spark, folder, tables.QUADS)
    Q.write_rejected(quads, f"{output_root(spark)}/rejected-quads/{S.new_run_id()}")
    return Q.scan_quads(quads)


def combined_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed statements and accepted store statements, repeats kept."""
    landed = NT.parse_lines(tables.nt_lines(spark, folder)).filter(F.col("status") == NT.STATUS_VALID)
    cols = ["subject", "predicate", "object", "object_kind", "object_lang_raw"]
    store = Q.quads_triples(tables.read_table(spark, folder, tables.QUADS))
    return landed.select(*cols).unionByName(store.select(*cols))


def combined_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    return G.graph_edges(combined_triples(spark, folder))


def language_tag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.language_tag_profile(combined_triples(spark, folder))


def combined_interlinking(spark: SparkSession, folder: str) -> DataFrame:
    edges = G.as_edges(combined_triples(spark, folder))
    sources = Q.scan_quads(tables.read_table(spark, folder, tables.QUADS)).select(F.col("subject").alias("node")).distinct()
    return X.interlinking(edges, DEFAULT_DEPTH, sources)


# ---------------------------------------------------------------------------
# The landing manifest.
# ---------------------------------------------------------------------------


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    arrivals = tables.read_table(spark, folder, tables.FILE_ARRIVALS)
    counts = L.delivery_line_counts(tables.nt_lines(spark, folder).select("file_name", "arrived_at"))
    return L.reconcile(arrivals, counts)


def overdue_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of which no whole delivery arrived within a day of the first one."""
    arrivals = tables.read_table(spark, folder, tables.FILE_ARRIVALS).select("arrival_id", "arrived_at")
    now = arrivals.agg(F.max("arrived_at")).first()[0]
    deliveries = delivery_reconciliation(spark, folder).join(arrivals, "arrival_id")
    return L.judged_files(deliveries, F.lit(now)).filter("overdue").drop("overdue")


def latest_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.latest_delivery_lines(tables.nt_lines(spark, folder))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.nt_lines(spark, folder).filter(NT.may_state(TIMESTAMP_MS))
    triples = NT.scan_lines(lines, keep=("file_name", "arrived_at"))
    lexical, _, datatype = T.key_parts(F.col("object"))
    ms = xsd.unsigned_long_value(lexical, datatype)
    newest = (
        triples.filter(F.col("predicate") == TIMESTAMP_MS)
        .select("file_name", "arrived_at", ms.alias("ms"))
        .filter(F.col("ms").isNotNull())
        .groupBy("file_name", "arrived_at")
        .agg(F.max("ms").alias("ms"))
    )
    last = xsd.epoch_millis_timestamp(F.col("ms"))
    lag = (F.unix_micros("arrived_at") - F.col("ms").cast("double") * 1000.0) / 3.6e9
    return newest.select(
        "file_name", "arrived_at", last.alias("last_post_at"), lag.alias("lag_hours")
    ).filter(F.col("lag_hours") > 24.0)


def late_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose statements first landed more than a day after they were posted."""
    triples = NT.scan_lines(tables.nt_lines(spark, folder), keep=("arrived_at",))
    seen = triples.groupBy(F.col("subject").alias("post")).agg(F.min("arrived_at").alias("first_seen"))
    return posts_seen_late(post_times(G.as_edges(triples)), seen)


def posts_seen_late(times: DataFrame, seen: DataFrame) -> DataFrame:
    joined = times.join(seen, on="post", how="inner")
    hours = (F.unix_micros("first_seen") - F.unix_micros("posted_at")) / 3.6e9
    return joined.select("post", "posted_at", "first_seen", hours.alias("lateness_hours")).filter(
        F.col("lateness_hours") > 24.0
    )


# ---------------------------------------------------------------------------
# Traversals and approximations.
# ---------------------------------------------------------------------------


def reachable_counts(spark: SparkSession, folder: str) -> DataFrame:
    return TR.reachable_counts(landed_edges(spark, folder))


def archive_reach_distance(spark: SparkSession, folder: str, root: str = ARCHIVE_ROOT) -> DataFrame:
    return TR.reach_distance(landed_edges(spark, folder), root)


def weakly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    resource = F.when(F.col("dst_kind") != T.KIND_LITERAL, F.col("dst")).alias("dst")
    edges = checkpointed(landed_edges(spark, folder).select("src", resource, "dst_kind").distinct())
    return TR.weakly_connected_components(edges, G.resource_vertices(edges))


def rdf_list_members(spark: SparkSession, folder: str) -> DataFrame:
    return TR.rdf_list_members(graph_edges(spark, folder))


def approx_graph_size(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_graph_size(landed_triples(spark, folder))


def approx_measurement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_quantiles_by(interlinking(spark, folder), "level", "measurement")


def sampled_label_shares(spark: SparkSession, folder: str, p: float = 0.05) -> DataFrame:
    return A.sampled_shares(labelled_schema(spark, folder), "contextualAssessment", p)


def approx_hub_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_hubs(landed_triples(spark, folder))


# ---------------------------------------------------------------------------
# Whole jobs, exports and the request launcher.
# ---------------------------------------------------------------------------

RUN_STATS_STARTED = datetime(2026, 7, 1, tzinfo=timezone.utc)


def output_root(spark: SparkSession) -> str:
    """Where jobs launched from here write: a folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/assessments"


def interlinking_assessment(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.nt_lines(spark, folder)
    return J.run_interlinking(spark, lines, output_root(spark), depth=DEFAULT_DEPTH).rows


def schema_assessment(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.nt_lines(spark, folder)
    return J.run_schema(spark, lines, output_root(spark), DEFAULT_PROPERTIES).rows


def graph_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return J.run_graph_statistics(spark, tables.nt_lines(spark, folder))


def schema_completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    return J.run_schema_report(spark, tables.nt_lines(spark, folder), DEFAULT_PROPERTIES, show=100)


def labelled_interlinking(spark: SparkSession, folder: str) -> DataFrame:
    return label(interlinking(spark, folder))


def result_sample(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return S.result_sample(labelled_interlinking(spark, folder), ["source", "level"], n)


def results_json_sink(spark: SparkSession, folder: str) -> DataFrame:
    path = S.write_results(
        labelled_interlinking(spark, folder), output_root(spark), J.INTERLINKING, S.new_run_id(),
        n=100, keys=["source", "level"],
    )
    return S.read_json(spark, path, S.INTERLINKING_SCHEMA)


def run_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return S.run_statistics(graph_size(spark, folder), J.INTERLINKING, RUN_STATS_STARTED, 1000, 5000)


def statistics_json_sink(spark: SparkSession, folder: str) -> DataFrame:
    path = S.write_statistics(run_statistics(spark, folder), output_root(spark), S.new_run_id())
    return S.read_json(spark, path, S.STATISTICS_SCHEMA)


def combined_assessment(spark: SparkSession, folder: str) -> DataFrame:
    """Both labelled metrics over one parse of the landed lines, as common records."""
    root = output_root(spark)
    graph = J.SharedGraph(*J.timed_edges(spark, tables.nt_lines(spark, folder)))
    run_id = S.new_run_id()
    links = J.run_interlinking(spark, None, root, f"{run_id}-interlinking", graph=graph)
    schema = J.run_schema(spark, None, root, DEFAULT_PROPERTIES, f"{run_id}-schema", graph=graph)

    def labelled_records(rows: DataFrame, metric: str, level: bool) -> DataFrame:
        level_col = F.col("level").cast("int") if level else F.lit(None).cast("int")
        return rows.select(
            F.lit(metric).alias("metric"),
            F.col("source").alias("node"),
            level_col.alias("level"),
            X.vertex_id(F.col("source")).alias("vertexId"),
            "measurement",
            "contextualAssessment",
        )

    return labelled_records(links.rows, J.INTERLINKING, True).unionByName(
        labelled_records(schema.rows, J.SCHEMA, False)
    )


def apply_rule_set(spark: SparkSession, folder: str) -> DataFrame:
    """A caller's rule on any result: here the share of IRIs reached, as a percentage band."""
    def percent_band(col):
        return F.concat((F.floor(col * 10) * 10).cast("int").cast("string"), F.lit("%"))

    return rules.apply_rule_set(interlinking(spark, folder), "measurement", "band", percent_band)


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    return R.validate_requests(
        tables.read_table(spark, folder, tables.ASSESSMENT_REQUESTS),
        tables.read_table(spark, folder, tables.SUBJECT_SETS),
    )


def launch_requests(spark: SparkSession, folder: str) -> DataFrame:
    return R.launch_requests(
        spark,
        tables.read_table(spark, folder, tables.ASSESSMENT_REQUESTS),
        tables.read_table(spark, folder, tables.SUBJECT_SETS),
        tables.nt_lines(spark, folder),
        output_root(spark),
    )


def quality_label_model(spark: SparkSession, folder: str) -> DataFrame:
    """Interlinking labels of every node, predicted from one-hop features."""
    from ..operators import model as M

    return M.predicted_labels(checkpointed(graph_edges(spark, folder)), DEFAULT_DEPTH)


# ---------------------------------------------------------------------------
# Records, consistency and repairs.
# ---------------------------------------------------------------------------


def post_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every post as one typed row, ready for analysis."""
    triples = NT.scan_lines(tables.nt_lines(spark, folder), on_error="drop", keep=("file_name",))
    return records.post_records(G.as_edges(NT.scope_blank_nodes(triples)), VOCAB)


def consistency_assessment(spark: SparkSession, folder: str) -> DataFrame:
    """Disjoint classes with their members and violations; the violating nodes are written to a table of their own."""
    edges = parsed_edges(spark, folder)
    pairs = checkpointed(D.disjoint_pairs(edges))
    classes = pairs.select(F.explode(F.array("class_a", "class_b")).alias("class")).distinct()
    members = checkpointed(D.class_members(edges, classes))
    path = f"{output_root(spark)}/consistency/{S.new_run_id()}"
    D.disjointness_violations(members, pairs).write.mode("errorifexists").parquet(path)
    return D.disjointness_summary(pairs, members, spark.read.parquet(path))


def repair_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes that lack a property their class should have, weighed by their importance in the link graph."""
    return I.repair_priorities(parsed_edges(spark, folder), DEFAULT_PROPERTIES)
