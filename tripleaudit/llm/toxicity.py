"""Toxicity scores by FTRL-proximal logistic regression over hashed words.

Features are the words of a text, its word pairs and its pairs with one word
skipped, hashed to a fixed number of weights; each counts once per text. The
beginnings of words count too: inflected languages and compounds spell one insult
in many ways. The per-coordinate rates let rare words learn fast, and the L1 term
leaves most weights at exactly zero, so what the scoring tasks receive is a short list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleaudit.llm import wordscan as W
from tripleaudit.llm.labelled import fold, sampled_labels, training_rows
from tripleaudit.sources.tables import read_table

#: Labelled texts used for training, at most.
TRAINING_TEXTS = 20_000
#: Weights are hashed to 2 ** HASH_BITS places.
HASH_BITS = 20
EPOCHS = 3
THRESHOLD = 0.3
#: Lengths in bytes of the word beginnings that are features of their own.
BEGINNINGS = (4, 6, 8)

#: ASCII letters and digits and all bytes of other characters belong to words.
WORD_BYTES = np.array([chr(b).isalnum() or b > 127 for b in range(128)] + [True] * 128)


def text_features(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """``(document, feature)`` of each word, its beginnings, word pair and pair with a word between, repeats included."""
    hashes = W.hash_words(words)
    docs, found = [words.doc], [hashes]
    for gap, salt in ((1, 0x51ED2701), (2, 0x2545F491)):
        pair = W.mix(hashes[:-gap] * np.uint64(salt) + hashes[gap:])
        inside = words.doc[:-gap] == words.doc[gap:]
        docs.append(words.doc[:-gap][inside])
        found.append(pair[inside])
    for length in BEGINNINGS:
        docs.append(words.doc)
        found.append(W.mix(W.hash_words(words, length) + np.uint64(length)))
    return np.concatenate(docs), (np.concatenate(found) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


class FtrlProximal:
    """Logistic regression by follow-the-regularised-leader, one text at a time (McMahan et al., KDD 2013)."""

    def __init__(self, size: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(size + 1)
        self.n = np.zeros(size + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, features: np.ndarray, label: int) -> None:
        """One step on a text that has these (different) features; the last coordinate is the bias."""
        at = np.append(features, len(self.z) - 1)
        w = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        rate = (np.sqrt(self.n[at] + slope * slope) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += slope - rate * w
        self.n[at] += slope * slope


def train(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Places and values of the non-zero weights, and the bias, learnt from ``(text, label)`` in one partition."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in W.freed(batches):
            labels = batch["label"].to_numpy()
            for words in W.blocks(batch["text"], WORD_BYTES, lower=True):
                keys = np.unique((lambda doc, f: doc << HASH_BITS | f)(*text_features(words)))
                edges = np.searchsorted(keys, np.arange(words.n_docs + 1) << HASH_BITS)
                places = (keys & (1 << HASH_BITS) - 1).astype(np.int32)
                rows += [(places[a:b], labels[words.first + i]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
        model = FtrlProximal(1 << HASH_BITS)
        for _ in range(EPOCHS):
            for features, label in rows:
                model.learn(features, label)
        weights = model.weights()
        at = np.flatnonzero(weights[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, len(weights) - 1)), pa.array(np.append(weights[at], weights[-1]))], ["place", "weight"]
        )

    found = texts.mapInArrow(fit, "place long, weight double").toArrow()
    place, weight = found["place"].to_numpy(), found["weight"].to_numpy()
    bias = weight[place == 1 << HASH_BITS]
    own = place < 1 << HASH_BITS
    return place[own], weight[own], float(bias[0]) if len(bias) else 0.0


def score(text: Column, model: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """Likelihood that a text is toxic, from 0 to 1. A null or empty text gets that of no evidence."""
    places, values, bias = model

    @F.arrow_udf("double")
    def likelihood(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << HASH_BITS)
        weights[places] = values
        counts = weights != 0
        for batch in W.freed(texts):
            sums = np.full(len(batch), bias)
            for words in W.blocks(batch, WORD_BYTES, lower=True):
                doc, feature = text_features(words)
                known = counts[feature]
                keys = np.unique(doc[known] << HASH_BITS | feature[known])
                sums[words.first : words.first + words.n_docs] += np.bincount(
                    keys >> HASH_BITS, weights[keys & (1 << HASH_BITS) - 1], words.n_docs
                )
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return likelihood(text)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights learnt from the labelled documents that are not held out for testing."""
    chosen = sampled_labels(labels, "toxic", is_held_out(F.col("doc_id")), TRAINING_TEXTS)
    return train(training_rows(docs, chosen).select("text", "label"))


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from, to test the scores on."""
    return fold(doc_id, 4) == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether its label was held out.

    One row per row of ``documents``, each judged by its own text, also if its ``doc_id``
    is repeated or null; a null id is not held out, and its label teaches nothing.
    """
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return docs.select(
        "doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity score stays below the threshold."""
    return docs.filter(score(F.col("text"), toxicity_model(docs, labels)) < THRESHOLD)
