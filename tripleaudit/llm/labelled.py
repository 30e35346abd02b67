"""Labelled training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sampled_labels(labels: DataFrame, label: str, held_out: Column, limit: int) -> DataFrame:
    """``(doc_id, label)`` of at most ``limit`` documents outside the held-out fold.

    The first in the order of a hash of their id: a random sample that is the same in
    each run. Rows without an id or a label are left out, and repeated ids count once.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
    return known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def training_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``(doc_id, text, label)`` of the ``chosen`` labels in one partition, shuffled alike in each run.

    ``chosen`` comes from ``sampled_labels``, whose limit bounds what is broadcast and
    what the one training task reads. Of texts with the same id, one is taken.
    """
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return texts.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "label").select("doc_id", "text", "label")
