"""Schema completeness: the share of required properties each node carries.

One pass over the statements and one shuffle: every statement names its subject
with its predicate, and a resource object without one. The rows of a node are
then folded into one flag per required property. Flags of separate batches fold
the same way, so scores can be kept current without reading old statements.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import terms as T
from .graph import type_edges


def clean_properties(properties: str | Iterable[str] | None) -> list[str]:
    """Split a comma-separated property list, trim, drop empties, de-duplicate.

    Order of first appearance is kept.  An empty result is an error.
    """
    items = properties.split(",") if isinstance(properties, str) else list(properties or [])
    out: list[str] = []
    for item in items:
        prop = (item or "").strip()
        if prop and prop not in out:
            out.append(prop)
    if not out:
        raise ValueError("the required property list is empty")
    return out


def property_flags(edges: DataFrame, properties: str | Iterable[str]) -> DataFrame:
    """``(source, has)``: for each IRI or blank node, which required properties it carries, in their order."""
    subject = F.struct(F.col("src").alias("source"), "predicate")
    resource = F.struct(F.col("dst").alias("source"), F.lit(None).cast("string").alias("predicate"))
    ends = edges.select(F.inline(F.array(subject, F.when(F.col("dst_kind") != T.KIND_LITERAL, resource))))
    flags = [F.max(F.coalesce(F.col("predicate") == p, F.lit(False))) for p in clean_properties(properties)]
    return ends.filter(F.col("source").isNotNull()).groupBy("source").agg(F.array(*flags).alias("has"))


def merged_flags(flags: DataFrame, properties: str | Iterable[str]) -> DataFrame:
    """Fold the flags that several batches found for a node into one row."""
    merged = [F.max(F.get("has", F.lit(i))) for i in range(len(clean_properties(properties)))]
    return flags.groupBy("source").agg(F.array(*merged).alias("has"))


def completeness_scores(flags: DataFrame, *keep: str) -> DataFrame:
    """``(source, n_present, n_required, measurement)`` of each row of flags, with the columns of it to ``keep``."""
    n_present, n_required = F.size(F.filter("has", lambda flag: flag)), F.size("has")
    return flags.select(
        "source",
        *keep,
        n_present.cast("bigint").alias("n_present"),
        n_required.cast("bigint").alias("n_required"),
        (n_present / n_required).alias("measurement"),
    )


def _chosen(flags: DataFrame, subjects: DataFrame | None) -> DataFrame:
    if subjects is None:
        return flags
    return flags.join(subjects.select(F.col("node").alias("source")).distinct(), on="source", how="left_semi")


def schema_completeness(
    edges: DataFrame,
    properties: str | Iterable[str],
    subjects: DataFrame | None = None,
) -> DataFrame:
    """``(source, n_present, n_required, measurement)`` per IRI or blank node.

    Every IRI or blank-node vertex gets a row, also those that are only
    objects (score 0.0); literals get none.  ``edges`` may hold repeats.
    ``subjects`` restricts which nodes are scored.
    """
    return completeness_scores(_chosen(property_flags(edges, properties), subjects))


def missing_properties(
    edges: DataFrame,
    properties: str | Iterable[str],
    subjects: DataFrame | None = None,
) -> DataFrame:
    """``(source, missing, n_missing)`` for nodes lacking a required property.

    ``missing`` is sorted in code-point order without repeats.
    """
    props = sorted(clean_properties(properties))
    missing = F.filter(F.array(*[F.lit(p) for p in props]), lambda p, i: ~F.get("has", i))
    out = _chosen(property_flags(edges, props), subjects).select("source", missing.alias("missing"))
    return out.select("source", "missing", F.size("missing").alias("n_missing")).filter(
        F.col("n_missing") > 0
    )


def gaps_together(edges: DataFrame, properties: str | Iterable[str]) -> DataFrame:
    """Per class and pair of required properties, how many nodes lack each, and how many lack both.

    A node counts in each of its classes, and under a null class if it has none.
    ``together_share`` is the share of nodes lacking both among those lacking one
    at least. ``edges`` is read twice.
    """
    props = sorted(clean_properties(properties))
    lacks = [~F.get("has", F.lit(i)) for i in range(len(props))]
    pairs = F.array(*[
        F.struct(F.lit(a).alias("property_a"), F.lit(b).alias("property_b"), lacks[i].alias("a"), lacks[j].alias("b"))
        for i, a in enumerate(props) for j, b in enumerate(props) if i <= j
    ])
    classes = type_edges(edges).distinct().withColumnRenamed("node", "source")
    nodes = property_flags(edges, props).join(classes, on="source", how="left").select("class", F.inline(pairs))
    counts = nodes.filter("property_a < property_b").groupBy("class", "property_a", "property_b").agg(
        F.count("*").alias("n_nodes"),
        F.count_if("a").alias("n_missing_a"),
        F.count_if("b").alias("n_missing_b"),
        F.count_if(F.col("a") & F.col("b")).alias("n_missing_both"),
    )
    either = F.col("n_missing_a") + F.col("n_missing_b") - F.col("n_missing_both")
    return counts.withColumn("together_share", F.try_divide(F.col("n_missing_both").cast("double"), either.cast("double")))
