"""From raw documents to training tokens: filter, de-duplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but the
last keep the columns of ``documents``. ``run`` writes every stage's result as
Parquet before the next one reads it, so a lost executor or a stopped job costs
one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleaudit.llm import bpe, contamination, credentials, simhash, toxicity
from tripleaudit.session import checkpoint_dir
from tripleaudit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold; each row is judged by its own text.

    A null or empty text has the score of no evidence. Labels without an id or a value teach nothing.
    """
    return toxicity.without_toxic_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id; a null id comes last.

    Repeated rows leave one. Texts that are null or without words form one group.
    """
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not give benchmark items away; rows with a null or repeated id are judged by their own texts.

    Texts that are null or without words stay.
    """
    return contamination.without_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts and ``n_chars`` counted anew; a null text stays null."""
    kind = docs.schema["n_chars"].dataType
    clean = docs.withColumn("text", credentials.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(kind)).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again; a null text has no tokens."""
    encoded = bpe.encoded_documents(docs)
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", restored.alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; results lie in a new folder below the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{i}-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
