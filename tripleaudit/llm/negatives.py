"""Hard negatives: for an anchor and each of its positives, the most similar vectors of other labels within a range.

Every vector is turned at random and kept as a few one-bit codes: the signs of
its components, then those of what the first code leaves over, and so on, each
with the vector's alignment to the code. Bit counts against an anchor's bit
planes estimate their inner product. By the Cauchy-Schwarz inequality the true
one lies no further away than the uncoded rest of the vector is long, times the
anchor's length. Only vectors whose interval reaches into the wanted range are
scored, in whole numbers, so nothing is missed.

Anchors meet all vectors in blocks: each pair of a block of anchors and a block
of vectors is one group of bounded size, whatever labels or values repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripleaudit.session import checkpointed
from tripleaudit.sources.tables import read_table

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: The least and the greatest score of a negative, in hundredths of the positive's.
RANGE_PERCENT = (30, 90)
#: One-bit codes of a vector, and bits of an anchor's components.
CODES = 4
PLANES = 8
#: Vectors, and anchors, that one task compares at once.
BLOCK = 4096

#: Anchors whose estimates are in memory together.
_STRIP = 64
#: Components beyond this size would overflow a score.
_LARGEST = 2.0**23


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, label, vector)``: the rows that take part, each component as ``floor(scale * x)``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Rows without an id, a
    label or a vector, and those with a component that is null, not finite or
    beyond eight million after scaling, take no part. Of rows that share an id
    the one with the least label and vector does.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < _LARGEST))
    kept = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
    rows = kept.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def rotation(width: int) -> np.ndarray:
    """An orthogonal matrix that is the same in every run; ``width`` is the length of the codes."""
    turned, _ = np.linalg.qr(np.random.default_rng(7).standard_normal((width, width)))
    return turned


def _padded(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def encode(vectors: np.ndarray, turn: np.ndarray, codes: int = CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits ``(code, row, word)``, alignments ``(code, row)`` and the length of each row's uncoded rest."""
    rest = _padded(vectors, len(turn)) @ turn
    bits, aligned = [], []
    for _ in range(codes):
        positive = rest >= 0
        bits.append(np.packbits(positive, axis=1).view(np.uint64))
        aligned.append(np.abs(rest).mean(axis=1))
        rest = rest - np.where(positive, 1.0, -1.0) * aligned[-1][:, None]
    return np.stack(bits), np.stack(aligned), np.linalg.norm(rest, axis=1)


def intervals(anchors: np.ndarray, coded: tuple, turn: np.ndarray, planes: int = PLANES) -> tuple[np.ndarray, np.ndarray]:
    """``(estimate, reach)`` of the inner product of every anchor and every coded row."""
    bits, aligned, rest = coded
    turned = _padded(anchors, len(turn)) @ turn
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**planes - 1), 1e-9)
    levels = np.rint((turned - low) / step).astype(np.int64)
    rounded = low + step * levels
    layers = [np.packbits(levels >> j & 1 != 0, axis=1).view(np.uint64) for j in range(planes)]
    estimate = np.zeros((len(anchors), len(rest)))
    coded_length = np.zeros(len(rest))
    count = lambda x: np.bitwise_count(x).sum(axis=-1, dtype=np.int32)
    for code, share in zip(bits, aligned):
        ones = sum(count(code[None] & layer[:, None]) << j for j, layer in enumerate(layers))
        inner = 2 * (low * count(code)[None] + step * ones) - rounded.sum(axis=1, keepdims=True)
        estimate += share * inner
        coded_length += share * np.sqrt(len(turn))
    length = np.linalg.norm(turned, axis=1, keepdims=True)
    reach = length * rest + np.linalg.norm(turned - rounded, axis=1, keepdims=True) * coded_length
    return estimate, reach * (1 + 1e-9) + 1e-3


def best_within(
    anchor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray, estimate: np.ndarray, reach: np.ndarray,
    least: float, most: float, n: int,
) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, scores)`` of the first ``n`` allowed vectors that score from ``least`` to ``most``, best first.

    The most promising ones are scored first. Then only those can still matter
    whose interval reaches the last place that these have taken.
    """
    open_ = np.flatnonzero(allowed & (estimate + reach >= least) & (estimate - reach <= most))
    if len(open_) > 4 * n:
        likely = np.minimum(estimate[open_], most)
        first = np.argpartition(-likely, 4 * n)[: 4 * n]
        scores = vectors[open_[first]] @ anchor
        taken = np.sort(scores[(scores >= least) & (scores <= most)])[::-1]
        if len(taken) >= n:
            open_ = open_[(estimate + reach)[open_] >= taken[n - 1]]
    scores = vectors[open_] @ anchor
    inside = (scores >= least) & (scores <= most)
    scores, found = scores[inside], ids[open_][inside]
    order = np.lexsort((found, -scores))[:n]
    return found[order], scores[order]


def _in_blocks(anchors: DataFrame, rows: DataFrame, search: Callable, width: int, schema: str) -> DataFrame:
    """``search(anchor columns, row columns)`` for every pair of a block of anchors and a block of rows."""
    n_anchors, n_rows = (max(1, -(-df.count() // BLOCK)) for df in (anchors, rows))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Anchors are rows too: under columns of their own, Spark can tell the two sides apart.
    left = anchors.toDF(*anchors.columns).select("*", block(n_anchors).alias("i"), every(n_rows).alias("j"))
    right = rows.select("*", every(n_anchors).alias("i"), block(n_rows).alias("j"))
    turn = rotation(width)

    def compare(own: pa.Table, others: pa.Table) -> pa.Table:
        return search(own, others, turn)

    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(compare, schema)


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors of a table as rows of whole numbers; shorter ones end in zeros."""
    column = table["vector"].combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(sizes), width), dtype=np.int64)
    found[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return found


def _search(anchors: pa.Table, rows: pa.Table, turn: np.ndarray, wanted: Callable, names: list[str]) -> pa.Table:
    """Rows of ``wanted(place, anchor id)`` for each anchor: ``(key, same label, least, most, n)`` to look for."""
    found = {name: [np.zeros(0, dtype=np.int64)] for name in names}
    if len(anchors) and len(rows):
        own, others = _matrix(anchors, len(turn)), _matrix(rows, len(turn))
        own_ids, ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        own_labels, labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
        coded = encode(others, turn)
        for strip in range(0, len(own), _STRIP):
            estimates, reaches = intervals(own[strip : strip + _STRIP], coded, turn)
            for k, (estimate, reach) in enumerate(zip(estimates, reaches), strip):
                same = labels == own_labels[k]
                for key, alike, least, most, n in wanted(k):
                    allowed = same & (ids != own_ids[k]) if alike else ~same
                    near, scores = best_within(own[k], others, ids, allowed, estimate, reach, least, most, n)
                    columns = (np.full(len(near), own_ids[k]), *(np.full(len(near), part) for part in key), near, scores)
                    for name, values in zip(names, columns, strict=True):
                        found[name].append(values)
    return pa.table({name: np.concatenate(values).astype(np.int64) for name, values in found.items()})


def first_positives(anchors: DataFrame, rows: DataFrame, width: int, n: int = POSITIVES) -> DataFrame:
    """``(anchor_id, positive_id, positive_score)``: the ``n`` best other rows of each anchor's label."""
    names = ["anchor_id", "positive_id", "positive_score"]

    def search(own: pa.Table, others: pa.Table, turn: np.ndarray) -> pa.Table:
        return _search(own, others, turn, lambda k: [((), True, -np.inf, np.inf, n)], names)

    found = _in_blocks(anchors, rows, search, width, "anchor_id long, positive_id long, positive_score long")
    return _ranked(found, ["anchor_id"], "positive", n).drop("rank")


def _ranked(found: DataFrame, keys: list[str], what: str, n: int) -> DataFrame:
    """The best ``n`` rows of each key over all blocks, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.col(f"{what}_score").desc(), f"{what}_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    range_percent: tuple[int, int] = RANGE_PERCENT,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` is a table of ``whole_vectors``; ``is_anchor`` a condition on it.
    Scores are inner products, where shorter vectors count as ending in zeros;
    the higher comes first, and among equal ones the smaller id. For each anchor
    and each of its best ``positives`` of the same label come the first
    ``negatives`` of other labels that score within ``range_percent`` of the
    positive. A negative positive score has no such range and gives no rows.
    """
    rows = checkpointed(vectors.select("vec_id", "label", "vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // 64) * 64
    anchors = rows.filter(is_anchor)
    pairs = checkpointed(first_positives(anchors, rows, width, positives))
    of_anchor = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")
    )
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    low, high = range_percent

    def search(own: pa.Table, others: pa.Table, turn: np.ndarray) -> pa.Table:
        ids, scores = own["positive_ids"].to_pylist(), own["positive_scores"].to_pylist()
        wanted = lambda k: [
            ((i, s), False, -(-low * s // 100), high * s // 100, negatives) for i, s in zip(ids[k], scores[k]) if s >= 0
        ]
        return _search(own, others, turn, wanted, names)

    found = _in_blocks(anchors.join(of_anchor, "vec_id"), rows, search, width, ", ".join(f"{name} long" for name in names))
    return _ranked(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with the labels of every seventh replaced by the next one."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", shifted), F.col("vec_id") % 100 == 0)
