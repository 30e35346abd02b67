"""SimHash near-duplicates: fingerprints, links of few differing bits, and groups.

Two 64-bit fingerprints that differ in at most four bits differ in at most one
bit of some segment when they are cut into three. So each distinct fingerprint
is indexed under every segment with one bit left out; an equality join on those
variants finds every pair within reach, and the full distance verifies it
inside the join. Copies share a fingerprint and enter the join once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleaudit.llm.components import least_reachable
from tripleaudit.llm.wordarrays import text_key
from tripleaudit.llm.wordscan import LOWER, freed
from tripleaudit.session import checkpointed
from tripleaudit.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_LOWER = LOWER.tobytes()
#: For each byte value, its bits from the highest to the lowest.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_COLUMN = np.arange(8, dtype=np.int64) * 256


def simhash(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit integer; zero if it has no word.

    A bit is set if it is set in over half of the hashes of the text's word
    shingles, repeats included. A text of fewer words is one shingle.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    n = max(1, len(words) - shingle + 1)
    starts = [0, *(end[: n - 1] + 1).tolist()]
    ends = end[-n:].tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[i:j], SEED) for i, j in zip(starts, ends)]), dtype=np.uint8)
    seen = np.bincount((hashes.reshape(n, 8) + _COLUMN).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((seen @ _BITS).ravel() * 2 > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text over its lower-cased words; null and empty texts have fingerprint zero."""

    @F.arrow_udf("long")
    def simhashes(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in freed(texts):
            yield pa.array([simhash(t.as_py() or "", shingle) for t in batch], pa.int64())

    return simhashes(text)


def segments(max_distance: int) -> list[tuple[int, int]]:
    """``(lowest bit, bits)`` of the fewest segments of which one holds at most one of the differing bits."""
    n = max_distance // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def linked_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(a, b)``: pairs of the distinct ``fingerprint`` values at most ``max_distance`` bits apart, a < b.

    A pair may come once for each segment it agrees on.
    """
    parts = segments(max_distance)
    variant = lambda low, bits, out: F.struct(
        F.lit(out).alias("bit"),
        F.shiftrightunsigned("fingerprint", low)
        .bitwiseAND(F.lit((1 << bits) - 1 & ~(1 << out - low)).cast("long"))
        .alias("rest"),
    )
    index = distinct.select(
        "fingerprint",
        F.inline(F.array(*[variant(low, bits, low + i) for low, bits in parts for i in range(bits)])),
    )
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    # Equal segments agree under each of their variants; only the first of those counts.
    once = F.col("a.bit").isin([low for low, _ in parts]) | (F.getbit(differing, F.col("a.bit")) == 1)
    return a.join(
        b,
        (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(differing) <= max_distance) & once,
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def _fingerprint_groups(marked: DataFrame, max_distance: int) -> DataFrame:
    """``(fingerprint, group, component_id)``: the group of each fingerprint of ``marked`` and its smallest ``doc_id``."""
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    group = least_reachable(linked_fingerprints(distinct, max_distance))
    named = distinct.join(group, distinct["fingerprint"] == group["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("least", "fingerprint").alias("group")
    )
    first = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return checkpointed(named.join(first, "group").select("fingerprint", "group", "component_id"))


def near_duplicate_groups(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: each document's group, named by its smallest ``doc_id``.

    Documents belong together if links of at most ``max_distance`` differing bits
    connect them. Texts without words all have fingerprint zero. A repeated row
    gives a repeated row; a null ``doc_id`` names a group only if it has no other.
    """
    marked = checkpointed(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    of_fingerprint = _fingerprint_groups(marked, max_distance)
    return marked.join(of_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one left of each near-duplicate group: that with the smallest ``doc_id``.

    A null ``doc_id`` comes last; among equal ones the text's digest decides, and
    of rows that repeat both any one stays.
    """
    key = text_key(F.col("text"))
    marked = checkpointed(docs.select("doc_id", key.alias("key"), fingerprint(F.col("text")).alias("fingerprint")))
    groups = _fingerprint_groups(marked, MAX_DISTANCE).select("fingerprint", "group")
    copies = marked.join(groups, "fingerprint").groupBy("group", "doc_id", "key").agg(F.count("*").alias("n"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = copies.groupBy(F.col("group").alias("of")).agg(F.min(order).alias("first"))
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("key") == F.col("first.key"))
    judged = copies.join(first, F.col("group") == F.col("of")).select(
        F.col("doc_id").alias("own_id"), F.col("key").alias("own_key"), stays.alias("stays"), "n"
    )
    # Most documents are alone in their group; only the others are looked up.
    others = checkpointed(judged.filter("NOT stays OR n > 1"))
    # Under aliases, columns of any name in the documents stay apart.
    docs = docs.alias("d")
    own = F.col("d.doc_id").eqNullSafe(F.col("o.own_id")) & (text_key(F.col("d.text")) == F.col("o.own_key"))
    repeated = docs.join(others.filter("stays").alias("o"), own, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(others.alias("o"), own, "left_anti").unionByName(repeated)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
