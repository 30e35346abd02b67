"""Removal of passages that an earlier document already has, by seed and extend.

A *window* is ``length`` consecutive words of one document. Every window has one
anchor, the least of its word k-grams by hash, which depends on nothing but the
window's own words. Neighbouring windows with the same anchor form a *stretch*:
the anchor extended both ways as far as it is the windows' least. So windows
that are alike in two documents hang on alike anchors, and the comparison needs
one row per anchor instead of one per word:

1. Stretches that are alike in several documents are whole repeats. All but the
   first document lose them.
2. Where an anchor has several different stretches, the first document of each
   still may share part of one with another; only there are single windows
   compared.

Overlapping repeated windows join up to the maximal repeats that are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleaudit.llm import wordscan as W
from tripleaudit.session import checkpointed
from tripleaudit.sources.tables import read_table

#: Words of the shortest passage that counts as repeated.
PASSAGE_WORDS = 50
#: Words of an anchor.
ANCHOR_WORDS = 16


class Stretches:
    """The windows of a block of documents, grouped to stretches that hang on one anchor.

    ``window`` holds each window's hash and ``first`` its first word; stretch i covers
    the windows ``begin[i]`` to ``end[i]`` and has hashes of its anchor and all its words.
    """

    def __init__(self, words: W.Words, length: int, anchor: int):
        hashes = W.hash_words(words)
        self.first = np.flatnonzero(W.gram_docs(words, length))
        self.window = W.hash_runs(hashes, self.first, self.first + length)
        grams = W.hash_grams(hashes, anchor)
        at = W.rolling_argmin(grams, length - anchor + 1)[self.first] if len(self.first) else self.first
        doc = words.doc[self.first]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])
        self.begin = np.flatnonzero(new)
        self.end = np.append(self.begin[1:], len(at))[: len(self.begin)]
        self.doc = doc[self.begin]
        self.anchor = grams[at[self.begin]]
        self.text = W.hash_runs(hashes, self.first[self.begin], self.first[self.end - 1] + length)

    def windows_of(self, chosen: np.ndarray) -> np.ndarray:
        """Whether each window belongs to a chosen stretch."""
        return np.repeat(chosen, self.end - self.begin)


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _distinct(ids: pa.Array, doc: np.ndarray, *hashes: np.ndarray) -> list[pa.Array]:
    """Id and hashes of each document's different rows."""
    if len(doc):
        order = np.lexsort((*hashes, doc))
        rows = np.stack([doc.astype(np.uint64), *hashes])[:, order]
        order = order[np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))]
        doc, hashes = doc[order], [h[order] for h in hashes]
    return [ids.take(pa.array(doc)), *map(_signed, hashes)]


def _members(lists: pa.Array, words: W.Words, doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is in the list of its own document."""
    own = lists.slice(words.first, words.n_docs)
    listed = pa.compute.fill_null(pa.compute.list_value_length(own), 0).to_numpy(zero_copy_only=False)
    if not listed.any():
        return np.zeros(len(hashes), dtype=bool)
    keys = own.flatten().to_numpy().view(np.uint64)
    salt = W.mix(np.arange(words.n_docs, dtype=np.uint64) + np.uint64(1))
    return np.isin(hashes ^ salt[doc], keys ^ np.repeat(salt, listed))


def _stretch_table(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """``(doc_id, anchor, stretch)`` of every document, each once."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.freed(batches):
            for words in W.blocks(batch["text"]):
                s = Stretches(words, length, anchor)
                rows = _distinct(batch["doc_id"], words.first + s.doc, s.anchor, s.text)
                yield pa.RecordBatch.from_arrays(rows, ["doc_id", "anchor", "stretch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.filter("doc_id IS NOT NULL").mapInArrow(scan, f"doc_id {kind}, anchor long, stretch long")


def _window_table(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """``(doc_id, window)`` of every window in the stretches that a document's ``compare`` lists."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.freed(batches):
            for words in W.blocks(batch["text"]):
                s = Stretches(words, length, anchor)
                chosen = s.windows_of(_members(batch["compare"], words, s.doc, s.text))
                doc = words.first + words.doc[s.first[chosen]]
                yield pa.RecordBatch.from_arrays(_distinct(batch["doc_id"], doc, s.window[chosen]), ["doc_id", "window"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.filter("compare IS NOT NULL").mapInArrow(scan, f"doc_id {kind}, window long")


def _kept(words: W.Words, removed: np.ndarray) -> Iterator[str]:
    """Each document's words that stay, joined by one space."""
    edges = np.searchsorted(np.flatnonzero(removed), words.bounds)
    for i in range(words.n_docs):
        a, b = words.bounds[i], words.bounds[i + 1]
        text = words.data[words.start[a] : words.end[b - 1]].tobytes().split() if b > a else []
        if edges[i] < edges[i + 1]:
            text = compress(text, (~removed[a:b]).tolist())
        yield b" ".join(text).decode()


def _cut(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """Remove every word covered by a window of a ``repeated`` stretch or in ``windows``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.freed(batches):
            for words in W.blocks(batch["text"]):
                s = Stretches(words, length, anchor)
                gone = s.windows_of(_members(batch["repeated"], words, s.doc, s.text))
                gone |= _members(batch["windows"], words, words.doc[s.first], s.window)
                steps = np.zeros(len(words.doc) + 1, dtype=np.int64)
                steps[s.first[gone]] += 1
                steps[s.first[gone] + length] -= 1
                removed = np.cumsum(steps)[:-1] > 0
                count = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.bounds])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(words.first, words.n_docs),
                        pa.array(np.diff(words.bounds), pa.int64()),
                        pa.array(count, pa.int64()),
                        pa.array(_kept(words, removed), pa.string(), size=words.n_docs),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept_text"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def without_repeated_passages(
    docs: DataFrame, length: int = PASSAGE_WORDS, anchor: int = ANCHOR_WORDS
) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)``: documents less what an earlier one has.

    A word goes if a window of ``length`` words over it also stands in a document
    with a smaller ``doc_id``. Words are runs of anything but ASCII white space;
    those that stay are joined by one space. Windows are judged on the texts as
    given. A null text has no words; a document without ``doc_id`` keeps all of
    its words and takes none from others; rows that repeat a ``doc_id`` do not
    count as earlier than one another.
    """
    docs = docs.select("doc_id", "text")
    stretches = _stretch_table(docs, length, anchor)
    # Most anchors stand in one document only: what follows works on the others.
    common = checkpointed(stretches.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"))
    shared = checkpointed(stretches.join(common, "anchor"))
    # One row per anchor and stretch: how many documents have it, and which is the first.
    kinds = checkpointed(
        shared.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    )
    repeated = (
        shared.join(kinds.filter("n > 1").select("anchor", "stretch", "first_id"), ["anchor", "stretch"])
        .filter("doc_id > first_id")
        .groupBy("doc_id").agg(F.collect_set("stretch").alias("repeated"))
    )
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("anchor")
    compare = (
        kinds.join(several, "anchor").groupBy(F.col("first_id").alias("doc_id")).agg(F.collect_set("stretch").alias("compare"))
    )
    windows = checkpointed(_window_table(docs.join(compare, "doc_id"), length, anchor))
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    later = (
        windows.join(first, "window").filter("doc_id > first_id")
        .groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
    )
    return _cut(docs.join(repeated.join(later, "doc_id", "full"), "doc_id", "left"), length, anchor)


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what stays of each document without repeated passages."""
    kept = without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
