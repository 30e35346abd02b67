"""Predicting interlinking labels from cheap, one-hop features.

Expanding three hops for every node is the costliest step of the
interlinking job.  This model expands a bounded number of nodes only, and
learns the label of each (source, level) from features that need no more than
the node's own edges (degrees, distinct predicates, the kinds of its direct
objects) and the level.  It then predicts the labels of every node.  Training
and scoring are Spark ML (a decision tree), distributed over the feature table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import terms as T
from ..functions.rules import label
from ..session import checkpointed
from .expansion import interlinking

#: Nodes whose hops are expanded to learn from, at most.
EXPANDED_SOURCES = 10_000
#: The label of a level at which a node reaches nothing.
NOTHING_REACHED = "NONE"

FEATURES = ["level", "out_degree", "in_degree", "n_predicates", "iri_share", "bnode_share", "literal_share"]


def node_features(edges: DataFrame) -> DataFrame:
    """``(source, out_degree, in_degree, n_predicates, iri_share, bnode_share, literal_share)``."""
    kind = F.col("dst_kind")
    out = edges.groupBy(F.col("src").alias("source")).agg(
        F.count(F.lit(1)).alias("out_degree"),
        F.count_distinct("predicate").alias("n_predicates"),
        F.avg((kind == T.KIND_IRI).cast("double")).alias("iri_share"),
        F.avg((kind == T.KIND_BNODE).cast("double")).alias("bnode_share"),
        F.avg((kind == T.KIND_LITERAL).cast("double")).alias("literal_share"),
    )
    inc = edges.groupBy(F.col("dst").alias("source")).agg(F.count(F.lit(1)).alias("in_degree"))
    return out.join(inc, on="source", how="left").fillna(0, subset=["in_degree"])


def predicted_labels(
    edges: DataFrame, depth: int = 3, expanded: int = EXPANDED_SOURCES, holdout: float = 0.2, seed: int = 7
) -> DataFrame:
    """``(source, level, predicted, held_out, contextualAssessment, correct)`` for every source and level.

    The expanded sources are the first in the order of a hash of their key; a
    share ``holdout`` of them is kept from training to test on. The last two
    columns are null for sources that were not expanded. ``edges`` are distinct
    statements, read several times. A graph without edges gives no rows.
    """
    order = F.xxhash64("source", F.lit(seed))
    features = node_features(edges).withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(depth))))
    chosen = edges.select(F.col("src").alias("source")).distinct().orderBy(order, "source").limit(expanded)
    chosen = checkpointed(chosen.withColumn("held_out", F.pmod(F.xxhash64("source"), F.lit(1000)) < int(holdout * 1000)))
    found = label(interlinking(edges, depth, chosen.select(F.col("source").alias("node"))))
    known = chosen.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(depth)))).join(
        found.select("source", "level", "contextualAssessment"), on=["source", "level"], how="left"
    ).fillna(NOTHING_REACHED, subset=["contextualAssessment"])
    data = checkpointed(features.join(known, on=["source", "level"], how="left"))
    train = data.filter("NOT held_out")
    if train.isEmpty():
        train = data.filter("held_out")
    if train.isEmpty():
        return data.select(
            "source", "level", F.lit(NOTHING_REACHED).alias("predicted"), "held_out", "contextualAssessment",
            F.lit(None).cast("boolean").alias("correct"),
        )
    indexer = StringIndexer(inputCol="contextualAssessment", outputCol="y").fit(train)
    learner = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        DecisionTreeClassifier(labelCol="y", featuresCol="features", maxDepth=8, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
    ])
    return learner.fit(indexer.transform(train)).transform(data).select(
        "source", "level", "predicted", F.coalesce("held_out", F.lit(False)).alias("held_out"), "contextualAssessment",
        (F.col("predicted") == F.col("contextualAssessment")).alias("correct"),
    )
