"""Documents that share most of their word shingles, found by joining parity sketches.

Every distinct shingle of a text flips one bit of a sketch. Shingles that two
texts share cancel out, so their sketches differ in at most as many bits as
there are shingles in only one of them. For similar sets that number is bounded
by their sizes: cut into one segment more than the bound, two sketches must
agree in a segment. An equality join on segments therefore finds every similar
pair. Sizes are grouped in bands, each with a number of segments of its own.

Groups of thousands of near copies are not paired off among themselves: each
bucket is first compared with its best-connected member. Only texts that this
leaves in different groups are then compared with each other.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleaudit.llm.components import least_reachable
from tripleaudit.llm.wordscan import blocks, freed, hash_grams, hash_runs, hash_words, mix
from tripleaudit.session import checkpointed
from tripleaudit.sources.tables import read_table

SHINGLE_WORDS = 3
#: Texts are similar if they share so many of a hundred of their shingles.
SIMILAR_PERCENT = 90

#: Ids that every executor may hold at once: about 50 MB.
BROADCAST_IDS = 1_000_000
#: 64-bit words of the sketch that tells most unlike candidates apart before their shingles are compared.
_OUTLINE_WORDS = 8
_MARKS = pa.struct(
    [("set_key", pa.binary()), ("n_shingles", pa.int64()), ("segments", pa.list_(pa.int64())), ("outline", pa.list_(pa.int64()))]
)


def most_differing(size_sum: int, percent: int) -> int:
    """How many elements at most lie in only one of two similar sets whose sizes have this sum."""
    return size_sum * (100 - percent) // (100 + percent)


@lru_cache
def size_bands(percent: int) -> tuple[list[int], list[int]]:
    """The least size of each band, and its number of segments (0 if only equal sets are similar there).

    A set's similar sets lie in its own band and the ones beside it.
    """
    starts, segments = [1], []
    while starts[-1] < 2**40:
        starts.append(starts[-1] * 100 // percent + 1)
        most = starts[-1] - 1
        bound = most_differing(most + most * 100 // percent, percent)
        segments.append(bound + 1 if bound else 0)
    return starts, segments


def parity_sketch(hashes: np.ndarray, words: int) -> np.ndarray:
    """A sketch of so many 64-bit words in which every hash has flipped one bit."""
    at = (hashes >> np.uint64(32)) % np.uint64(words) * np.uint64(64) + (hashes & np.uint64(63))
    flipped = np.bincount(at.astype(np.int64), minlength=64 * words).astype(np.uint8) & 1
    return np.packbits(flipped).view(np.uint64)


def segment_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """What a set is looked up under: each segment of its sketches for its own band and the one below."""
    starts, segments = size_bands(percent)
    band = bisect_right(starts, len(hashes)) - 1
    keys = [
        mix(parity_sketch(hashes, n) ^ mix(np.arange(n, dtype=np.uint64) + np.uint64((k + 1) << 40)))
        for k in (band, band - 1) if k >= 0 and (n := segments[k])
    ]
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. One of fewer words is one shingle, one without words has none."""
    for words in blocks(texts, lower=True):
        hashes = hash_words(words)
        grams = hash_grams(hashes, shingle)
        for first, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - first >= shingle:
                yield np.unique(grams[first : end - shingle + 1])
            else:
                yield hash_runs(hashes[first:end], np.zeros(1, dtype=int), np.full(1, end - first)) if end > first else hashes[:0]


def _marks(text: Column, shingle: int, percent: int) -> Column:
    @F.arrow_udf("set_key binary, n_shingles long, segments array<long>, outline array<long>")
    def marks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        signed = lambda keys: pa.array(keys.view(np.int64))
        for texts in freed(batches):
            rows = [
                (xxhash.xxh128_digest(own.tobytes()), len(own), segment_keys(own, percent), parity_sketch(own, _OUTLINE_WORDS))
                for own in shingle_sets(texts, shingle)
            ]
            ends = np.cumsum([0, *(len(r[2]) for r in rows)], dtype=np.int32)
            flat = lambda i: np.concatenate([np.zeros(0, dtype=np.uint64), *(r[i] for r in rows)])
            yield pa.StructArray.from_arrays(
                [
                    pa.array([r[0] for r in rows], pa.binary()),
                    pa.array([r[1] for r in rows], pa.int64()),
                    pa.ListArray.from_arrays(ends, signed(flat(2))),
                    pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * _OUTLINE_WORDS, signed(flat(3))),
                ],
                fields=list(_MARKS),
            )

    return marks(text)


def _shingles(text: Column, shingle: int) -> Column:
    """The digest of a text's shingle set and the set itself, as sorted hashes."""

    @F.arrow_udf("set_key binary, shingles array<long>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in freed(batches):
            rows = [{"set_key": xxhash.xxh128_digest(s.tobytes()), "shingles": s.view(np.int64)} for s in shingle_sets(texts, shingle)]
            yield pa.array(rows, pa.struct([("set_key", pa.binary()), ("shingles", pa.list_(pa.int64()))]))

    return shingles(text)


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and outlines of two sets allow them to be similar."""
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    differing = reduce(
        Column.__add__,
        [F.bit_count(F.col(f"{a}.outline")[i].bitwiseXOR(F.col(f"{b}.outline")[i])) for i in range(_OUTLINE_WORDS)],
    )
    return (small * 100 >= large * percent) & (differing * (100 + percent) <= (small + large) * (100 - percent))


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of sets that share enough of their shingles, which are read from the texts again."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = checkpointed(nodes.join(sets, "node").select("node", F.col("set_key").alias("own_key"), F.col("first_id").alias("own_id")))
    ids = checkpointed(wanted.select("own_id").distinct())
    # A short list of ids goes to the texts; beside a long one the texts are shuffled.
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("own_id")), "left_semi")
    found = texts.select(_shingles(F.col("text"), shingle).alias("s")).join(wanted, F.col("s.set_key") == F.col("own_key"))
    bodies = checkpointed(found.groupBy("node").agg(F.first("s.shingles").alias("shingles")))
    of = lambda end: bodies.select(F.col("node").alias(end), F.col("shingles").alias(f"of_{end}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return checkpointed(
        pairs.join(of("a"), "a").join(of("b"), "b")
        .filter(both * 100 >= (F.size("of_a") + F.size("of_b") - both) * percent)
        .select("a", "b")
    )


def _set_groups(docs: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(node, least)`` for every set that is similar to another: the least node it is linked to."""
    keyed = sets.select("node", F.explode("segments").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    members = checkpointed(keyed.join(shared, "key"))

    # The member that meets most others stands for each bucket.
    met = members.join(members.groupBy("key").agg(F.count("*").alias("n")), "key").groupBy("node").agg(F.sum("n").alias("met"))
    centres = members.join(met, "node").groupBy("key").agg(F.max(F.struct("met", "node"))["node"].alias("centre"))
    outlines = sets.select("node", "n_shingles", "outline")
    candidates = checkpointed(
        members.join(centres, "key").filter("node <> centre").select("node", "centre").distinct().alias("p")
        .join(outlines.alias("x"), F.col("p.node") == F.col("x.node"))
        .join(outlines.alias("y"), F.col("p.centre") == F.col("y.node"))
        .filter(_may_be_similar("x", "y", percent))
        .select(F.col("p.node").alias("a"), F.col("p.centre").alias("b"))
    )
    links = _verified(candidates, docs, sets, shingle, percent)

    # What the centres left apart is compared in full.
    group = least_reachable(links)
    placed = members.join(group, "node", "left").select("key", "node", F.coalesce("least", "node").alias("group"))
    mixed = placed.groupBy("key").agg(F.min("group").alias("first"), F.max("group").alias("last")).filter("first < last")
    placed = placed.join(mixed.select("key"), "key").join(centres, "key").join(outlines, "node")
    of_centre = group.select(F.col("node").alias("centre"), F.col("least").alias("main"))
    placed = checkpointed(placed.join(of_centre, "centre", "left").withColumn("main", F.coalesce("main", "centre")))
    rest = placed.filter("group <> main").alias("x").join(
        placed.alias("y"),
        (F.col("x.key") == F.col("y.key")) & (F.col("x.group") != F.col("y.group"))
        & ((F.col("y.group") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))) & _may_be_similar("x", "y", percent),
    )
    rest = checkpointed(rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    return least_reachable(links.unionByName(_verified(rest, docs, sets, shingle, percent)))


def similar_text_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: each document's group, named by its smallest ``doc_id``.

    Documents are linked if their sets of distinct lower-cased word shingles have
    a Jaccard similarity of at least ``percent`` hundredths, and belong together
    if links connect them. Null texts and those without words have no shingles and
    stay alone. A repeated row gives a repeated row; a null ``doc_id`` names a
    group only if it has no other.
    """
    marked = checkpointed(docs.select("doc_id", _marks(F.col("text"), shingle, percent).alias("m")).select("doc_id", "m.*"))
    sets = marked.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in ("n_shingles", "segments", "outline")]
    )
    sets = checkpointed(sets.withColumn("node", F.monotonically_increasing_id()))
    group = _set_groups(docs, sets, shingle, percent)
    named = sets.select("set_key", "first_id", "node").join(group, "node", "left").withColumn("least", F.coalesce("least", "node"))
    first = named.groupBy("least").agg(F.min("first_id").alias("component_id"))
    names = named.join(first, "least").select("set_key", "component_id")
    return marked.join(names, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct word shingles and group of similar texts of every document."""
    return similar_text_groups(read_table(spark, folder, "documents"))
