"""Histories of described things: which values a property had from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import terms as T


def literal_history(triples: DataFrame, subjects: DataFrame) -> DataFrame:
    """``(source, predicate, values, valid_from, valid_to)``: one row per period of equal values.

    ``triples`` has ``file_name, arrived_at, subject, predicate, object, object_kind``;
    ``subjects`` lists the ``subject`` terms of interest. A file states a statement
    when it first lands with it, so later deliveries of the file change nothing.
    All literals stated of a property at one moment replace the earlier ones.
    ``valid_to`` is null for the values that still hold.
    """
    literals = triples.filter(F.col("object_kind") == T.KIND_LITERAL).join(subjects.select("subject").distinct(), "subject", "left_semi")
    stated = literals.groupBy("file_name", "subject", "predicate", "object").agg(F.min("arrived_at").alias("at"))
    moments = stated.groupBy("subject", "predicate", "at").agg(F.array_sort(F.collect_set("object")).alias("values"))
    in_time = Window.partitionBy("subject", "predicate").orderBy("at")
    changes = moments.withColumn("earlier", F.lag("values").over(in_time)).filter(~F.col("values").eqNullSafe(F.col("earlier")))
    return changes.select(
        F.col("subject").alias("source"), "predicate", "values",
        F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to"),
    )
