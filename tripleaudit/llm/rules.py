"""Quality rules as a ledger of failure bits, in Spark's own functions throughout.

Every rule is evaluated once per document. The ledger keeps one bit per failed
rule and the measurements behind it; a policy is a mask over those bits. So a new
version of a policy, or the question which rule costs how many documents, is
answered from the ledger with bitwise operations, without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleaudit.llm.wordarrays import bound, covered, gram_hashes, spaced_words
from tripleaudit.sources.tables import read_table

#: Words of the windows that count as repeated if a text has them twice.
REPEAT_WORDS = 5

#: Each rule's failure, stated on the measurements. A rule's place is its bit: add new ones at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}

#: The rules that each version of the policy applies.
POLICIES = {
    "1": ("few_words", "repeated_words"),
    "2": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _repeated(words: Column) -> Column:
    """How many words lie in a window that the text has twice or more."""

    def counted(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bound(placed, lambda p: F.filter(p, lambda x, j: (
            F.coalesce(F.when(j > 0, F.get(p, j - 1)["h"]) == x["h"], F.lit(False))
            | F.coalesce(F.get(p, j + 1)["h"] == x["h"], F.lit(False))
        )))
        spans = F.transform(twice, lambda x: F.struct((x["i"] + 1).alias("first"), (x["i"] + REPEAT_WORDS).alias("last")))
        # Most texts repeat no window; only the others are sorted.
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(F.array_sort(spans))).otherwise(0)

    return bound(gram_hashes(words, REPEAT_WORDS), counted)


def ledger(docs: DataFrame) -> DataFrame:
    """``(doc_id, failures, measurements...)``: the failed rules' bits of every document.

    Words are runs of anything but ASCII white space. A null text is measured like
    an empty one; repeated rows stay repeated.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select("doc_id", text.alias("text"), spaced_words(F.col("text")).alias("words")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("text", r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        bound(lines, lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        )).alias("lines"),
        _repeated(F.col("words")).cast("long").alias("n_repeat_words"),
    ).select("*", "lines.*").drop("lines")
    bits = [F.when(F.expr(failure), 1 << bit).otherwise(0).cast("long") for bit, failure in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]))


def kept(failures: Column, version: str = "2") -> Column:
    """Whether a document passes every rule of a policy."""
    return failures.bitwiseAND(F.lit(mask(POLICIES[version]))) == 0


def ablations(entries: DataFrame, version: str = "2") -> DataFrame:
    """``(rule, n_failed, n_only)``: the documents each rule of a policy rejects, and those it alone rejects."""
    bits = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version]))).alias("bits")
    counts = entries.groupBy(bits).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[version]])
    return (
        counts.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failures and the current policy's verdict of every document."""
    base = F.lit(mask(POLICIES["1"]))
    return ledger(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failures").bitwiseAND(base) != 0).alias("base_failed"),
        kept(F.col("failures")).alias("kept"),
        "failures",
    )
