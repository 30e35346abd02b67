"""Benchmark decontamination by winnowing, in Spark's own functions throughout.

A match is a *window* of consecutive words of a benchmark item that also stands
in a document. Of the word k-grams in each window only the one with the least
hash is kept as a fingerprint. As that choice depends on the window's words
alone, a shared window has the same fingerprint on both sides: joining the
hashes finds every document with a shared window. Only those documents are read
again. Extending each hit both ways, word by word, leaves no false match.

The plan is the same for every benchmark size. Fingerprints are stored as a
table, so Spark knows their size when it chooses how to join them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleaudit.llm.wordarrays import bound, covered, gram_hash, gram_hashes, letter_words, starts, text_key, word_count
from tripleaudit.session import checkpoint_dir, checkpointed
from tripleaudit.sources.tables import read_table

#: Words of a window; an item with fewer words is one window.
WINDOW_WORDS = 13
#: Words of a fingerprint, at most.
GRAM_WORDS = 6


def _stored(rows: DataFrame) -> DataFrame:
    """The rows as a table below the checkpoint folder."""
    path = f"{checkpoint_dir(rows.sparkSession)}/fingerprints-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def gram_words(window: int) -> int:
    """Words of the fingerprints of a window."""
    return min(window, GRAM_WORDS)


def fingerprints(words: Column, windows: list[int]) -> Column:
    """The different least k-gram hashes of the windows of a word array, for windows of every given length."""

    def least(hashes: Column, width: int) -> Column:
        each = [lambda i, k=k: F.get(hashes, i + (k - 1)) for k in range(width)]
        return F.transform(starts(F.size(hashes), width), lambda i: F.least(*[at(i) for at in each]) if width > 1 else each[0](i))

    def of_gram(gram: int) -> Column:
        widths = [n - gram + 1 for n in windows if gram_words(n) == gram]
        return bound(gram_hashes(words, gram), lambda hashes: F.concat(*[least(hashes, width) for width in widths]))

    return F.array_distinct(F.concat(*[of_gram(gram) for gram in sorted({gram_words(n) for n in windows})]))


def _places(words: Column, gram: int, wanted: Column) -> Column:
    """Where the k-grams start whose hash is wanted: structs of ``print``, ``before`` (words left out), ``at`` and ``near``.

    ``near`` has the words within reach of any window that holds the k-gram, and ``at`` its place in them.
    """
    reach = WINDOW_WORDS - gram
    found = F.filter(starts(F.size(words), gram), lambda i: F.array_contains(wanted, gram_hash(words, i, gram)))
    before = lambda i: F.greatest(F.lit(0), i - 1 - reach)
    return F.transform(found, lambda i: F.struct(
        gram_hash(words, i, gram).alias("print"), before(i).alias("before"), (i - before(i)).alias("at"),
        F.slice(words, before(i) + 1, i - before(i) + gram - 1 + reach).alias("near"),
    ))


def _item_fingerprints(items: DataFrame, window: int) -> DataFrame:
    """``(print, item_id, n, own_at, own_near)``: each fingerprint of items with windows of ``window`` words, and its surroundings."""
    words = F.col("item_words")
    placed = items.select("item_id", F.inline(_places(words, gram_words(window), fingerprints(words, [window]))))
    return placed.select(
        "print", "item_id", F.lit(window).alias("n"), F.col("at").alias("own_at"), F.col("near").alias("own_near")
    ).distinct()


def shared_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, text_key, item_id, first, last)``: word positions in documents of the items' windows, from 1.

    ``docs`` has ``doc_id`` and ``text``; ``items`` has ``item_id``, ``item_words`` and ``n``, the words of its windows.
    """
    lengths = sorted(row[0] for row in items.select("n").distinct().collect()) or [WINDOW_WORDS]
    prints = _stored(reduce(DataFrame.unionByName, (_item_fingerprints(items.filter(F.col("n") == n), n) for n in lengths)))
    known = _stored(prints.select("print").distinct())
    key = text_key(F.col("text")).alias("text_key")
    marked = docs.select("doc_id", key, F.explode(bound(letter_words(F.col("text")), lambda words: fingerprints(words, lengths))).alias("print"))
    met = marked.join(known, "print").groupBy(F.col("doc_id").alias("met_id"), F.col("text_key").alias("met_key"))
    met = _stored(met.agg(F.collect_set("print").alias("prints")))

    # A table of eight bytes a document picks the texts to read again, so that only these move to their fingerprints.
    short = _stored(met.select(F.xxhash64("met_id", "met_key").alias("short_key")))
    picked = docs.select("doc_id", key, "text").join(short, F.xxhash64("doc_id", "text_key") == F.col("short_key"), "left_semi")
    own = F.col("doc_id").eqNullSafe(F.col("met_id")) & (F.col("text_key") == F.col("met_key"))
    again = picked.join(met, own).select("doc_id", "text_key", "prints", letter_words(F.col("text")).alias("words"))
    grams = sorted({gram_words(n) for n in lengths})
    near = again.select("doc_id", "text_key", F.inline(F.concat(*[_places(F.col("words"), gram, F.col("prints")) for gram in grams])))
    # Each shift puts the fingerprint elsewhere in a window; its words must agree from end to end.
    n, at, own_at = F.col("n"), F.col("at"), F.col("own_at")
    part = lambda words, place: F.when((place > 0) & (place + n - 1 <= F.size(words)), F.slice(words, F.greatest(F.lit(1), place), n))
    shifts = F.filter(
        F.sequence(F.lit(0), n - F.least(n, F.lit(GRAM_WORDS))), lambda k: part(F.col("near"), at - k) == part(F.col("own_near"), own_at - k)
    )
    hits = near.join(prints, "print").select("doc_id", "text_key", "item_id", "before", "at", "n", F.explode(shifts).alias("shift"))
    first = F.col("before") + at - F.col("shift")
    return hits.select("doc_id", "text_key", "item_id", first.alias("first"), (first + n - 1).alias("last"))


def contaminated_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, text_key, n_hit, items)`` of every document that holds a window of a benchmark item.

    ``n_hit`` counts the document's words inside such windows, ``items`` lists the
    items they are from, as strings in order. Words are runs of letters, digits and
    characters beyond ASCII, with A-Z in lower case. Texts that are null or have no
    word match nothing. Each text is judged by itself, also if its ``doc_id`` is null or
    that of another; rows that repeat both share one result.
    """
    items = benchmark.select("item_id", letter_words(F.col("text")).alias("item_words")).filter("size(item_words) > 0")
    items = checkpointed(items.withColumn("n", F.least(F.size("item_words"), F.lit(WINDOW_WORDS))))
    hits = shared_windows(docs, items)
    spans = F.array_sort(F.collect_set(F.struct("first", "last")))
    return (
        hits.groupBy("doc_id", "text_key")
        .agg(spans.alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
        .select("doc_id", "text_key", covered(F.col("spans")).alias("n_hit"), "items")
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, contaminated)`` of every document.

    A document is contaminated if at least a twentieth of its words is hit. Rows with
    a null or repeated ``doc_id`` are judged by their own texts.
    """
    return _judged(docs, benchmark).drop("text_key")


def _judged(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``contamination`` with the ``text_key`` of every document."""
    sized = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), word_count(F.col("text")).alias("n_words"))
    hit = contaminated_words(docs, benchmark).withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
    own = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    joined = sized.join(hit, own, "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return joined.select(
        "doc_id",
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents less those that the benchmark contaminates, whether or not they have a ``doc_id``."""
    found = _judged(docs, benchmark).filter("contaminated")
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).distinct()
    # Under aliases, columns of any name in the documents stay apart.
    own = F.col("d.doc_id").eqNullSafe(F.col("f.found_id")) & (text_key(F.col("d.text")) == F.col("f.found_key"))
    return docs.alias("d").join(found.alias("f"), own, "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document: words hit, items concerned and the verdict."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
