"""Quality scores learnt from trusted good texts and unlabelled web text.

Bad text has no trusted examples: it comes in ever new forms. So the model sees
texts known to be good, texts of unknown quality, and an estimate of how many of
the latter are good. It minimises the non-negative unbiased risk (Kiryo et al.,
NeurIPS 2017): the loss of calling unlabelled texts bad, less the share of it
that falls on good ones, is the loss on bad texts and cannot go below zero.

How many unlabelled texts are good is read off the scores of a first model (best bin
estimation, Garg et al., NeurIPS 2021): above a cut that hardly any bad text passes,
unlabelled texts are as much rarer than trusted ones as good texts are among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleaudit.llm import wordscan as W
from tripleaudit.llm.labelled import fold, sampled_labels, training_rows
from tripleaudit.sources.tables import read_table

#: Trusted texts used for training, and unlabelled ones, at most.
TRAINING_TEXTS = 20_000
STEPS = 1_500
THRESHOLD = 0.3
#: Chance that the bounds on the share of good texts do not hold.
CHANCE = 0.1


def _bytes_of(characters: bytes) -> np.ndarray:
    marked = np.zeros(256, dtype=bool)
    marked[list(characters)] = True
    return marked


#: Kinds of bytes whose share in a text tells something about its quality.
BYTE_KINDS = {
    "upper": _bytes_of(bytes(range(65, 91))),
    "digit": _bytes_of(bytes(range(48, 58))),
    "stop": _bytes_of(b".,;:?"),
    "shout": _bytes_of(b"!"),
    "symbol": _bytes_of(b"#$%&*+<=>@[\\]^_`{|}~"),
    "line": _bytes_of(b"\n"),
}
LETTERS = W.NON_SPACE & ~(BYTE_KINDS["stop"] | BYTE_KINDS["shout"] | BYTE_KINDS["symbol"])
SIGNALS = (*BYTE_KINDS, "word_length", "bare", "same_word", "new_pairs", "new_words")


def text_signals(words: W.Words) -> np.ndarray:
    """One row of ``SIGNALS`` per document: shares per word, word length, and how much of the text repeats."""
    count = np.diff(words.bounds)
    per_word = 1 / np.maximum(count, 1)
    total = lambda flags: np.bincount(words.doc[flags], minlength=words.n_docs)
    columns = []
    for kind in BYTE_KINDS.values():
        at = np.flatnonzero(kind[words.data])
        doc = words.doc[np.minimum(np.searchsorted(words.start, at, "right"), len(words.doc)) - 1] if len(words.doc) else at[:0]
        columns.append(np.bincount(doc, minlength=words.n_docs) * per_word)
    columns.append(np.bincount(words.doc, words.end - words.start, words.n_docs) * per_word / 10)
    lettered = np.concatenate([[0], np.cumsum(LETTERS[words.data])])
    columns.append(total(lettered[words.end] == lettered[words.start]) * per_word)
    hashes = W.hash_words(words)
    salted = hashes ^ W.mix(words.doc.astype(np.uint64) + np.uint64(1))
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = salted[1:] == salted[:-1]
    columns.append(total(again) * per_word)
    pairs = W.mix(salted[:-1] * np.uint64(3) + salted[1:])
    for values in (pairs, salted):
        _, at = np.unique(values, return_index=True)
        columns.append(np.where(count > 0, np.bincount(words.doc[at], minlength=words.n_docs) * per_word, 1))
    return np.stack(columns, axis=1)


def _expanded(signals: np.ndarray) -> np.ndarray:
    """Signals and their square roots: a little of a rare sign says more than its share."""
    return np.concatenate([signals, np.sqrt(signals)], axis=1)


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, signals: np.ndarray) -> np.ndarray:
        x = np.clip((_expanded(signals) - self.centre) / self.scale, -10, 10)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -35, 35)))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> QualityModel:
    """Minimise the non-negative risk over the signals of ``trusted`` good texts and of ``unlabelled`` ones.

    ``prior`` is the estimated share of good texts among the unlabelled ones. With
    no trusted or no unlabelled text, every text scores ``prior``.
    """
    width = 2 * len(SIGNALS)
    w, bias = np.zeros(width), float(np.log(prior / (1 - prior)))
    if not len(trusted) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), w, bias)
    x = _expanded(unlabelled)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x, good = (np.clip((_expanded(rows) - centre) / scale, -10, 10) for rows in (unlabelled, trusted))
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    probability = lambda rows: 1 / (1 + np.exp(-np.clip(rows @ w + bias, -35, 35)))
    slope = lambda rows, residual: np.append(residual @ rows, residual.sum()) / len(rows)
    for step in range(1, steps + 1):
        p_good, p_any = probability(good), probability(x)
        bad_risk = -np.log1p(-p_any + 1e-12).mean() + prior * np.log1p(-p_good + 1e-12).mean()
        bad_slope = slope(x, p_any) - prior * slope(good, p_good)
        # Below zero the model has fitted the sample: step back from it instead.
        gradient = prior * slope(good, p_good - 1) + bad_slope if bad_risk >= 0 else -bad_slope
        gradient += np.append(1e-3 * w, 0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return QualityModel(centre, scale, w, float(bias))


def best_bin_share(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from the scores of both.

    At each cut, the share of unlabelled scores from it on over that of trusted ones is
    no less than the wanted share, but for chance. The cut with the least upper bound counts.
    """
    cuts = np.unique(trusted)
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), cuts) / len(scores)
    chance = sum(np.sqrt(np.log(4 / CHANCE) / (2 * len(scores))) for scores in (trusted, unlabelled))
    best = np.argmin((above(unlabelled) + chance) / above(trusted))
    return above(unlabelled)[best] / above(trusted)[best]


def estimated_prior(trusted: np.ndarray, unlabelled: np.ndarray, halves: tuple[np.ndarray, np.ndarray]) -> float:
    """The share of good texts among the unlabelled ones, without any text known to be bad.

    ``halves`` flags the rows of either table that belong to the first half of the
    documents. A model of each half, which takes even odds, scores the other half. Without
    rows in each half there is no evidence, and the odds are even.
    """
    shares = []
    for own in (halves, tuple(~half for half in halves)):
        parts = trusted[own[0]], unlabelled[own[1]], trusted[~own[0]], unlabelled[~own[1]]
        if not all(map(len, parts)):
            return 0.5
        model = fit(parts[0], parts[1], 0.5)
        shares.append(best_bin_share(model.scores(parts[2]), model.scores(parts[3])))
    return float(np.clip(np.mean(shares), 0.01, 0.99))


def signals(text: Column) -> Column:
    """The ``SIGNALS`` of each text as an array; a null text has those of an empty one."""

    @F.arrow_udf("array<double>")
    def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in W.freed(texts):
            rows = [text_signals(words) for words in W.blocks(batch)]
            flat = np.concatenate(rows).ravel() if rows else np.zeros(0)
            yield pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * len(SIGNALS), flat)

    return measured(text)


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from texts labelled good and from unlabelled ones, none of them held out.

    Labels of bad texts are not used. The unlabelled texts are a sample of all documents.
    """
    held_out = is_held_out(F.col("doc_id"))
    good = sampled_labels(labels.filter("quality = 1"), "quality", held_out, TRAINING_TEXTS)
    unlabelled = sampled_labels(docs.select("doc_id", F.lit(0).alias("unknown")), "unknown", held_out, TRAINING_TEXTS)
    first_half = F.xxhash64("doc_id", F.lit(2)) % 2 == 0
    rows = training_rows(docs, good.unionByName(unlabelled))
    found = rows.select(signals(F.col("text")).alias("signals"), "label", first_half.alias("first_half")).toArrow()
    measured = found["signals"].combine_chunks().flatten().to_numpy().reshape(-1, len(SIGNALS))
    trusted, half = found["label"].to_numpy() == 1, found["first_half"].to_numpy()
    prior = estimated_prior(measured[trusted], measured[~trusted], (half[trusted], half[~trusted]))
    return fit(measured[trusted], measured[~trusted], prior)


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from, to test the scores on."""
    return fold(doc_id, 5) == 0


def score(text: Column, model: QualityModel) -> Column:
    """Likelihood that a text is good, from 0 to 1; empty and null texts are scored by their signals too."""

    @F.arrow_udf("double")
    def likelihood(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in W.freed(texts):
            rows = [model.scores(text_signals(words)) for words in W.blocks(batch)]
            yield pa.array(np.concatenate(rows) if rows else np.zeros(0))

    return likelihood(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, and whether its label was held out.

    One row per row of ``documents``, each judged by its own text, also if its ``doc_id``
    is repeated or null; a null id is not held out, and its text is not learnt from.
    """
    docs = read_table(spark, folder, "documents")
    model = quality_model(docs, read_table(spark, folder, "labels"))
    return docs.select(
        "doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
