"""Words and word n-grams of texts as array expressions, for queries that stay in Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What lies between words of ASCII letters, digits and any characters beyond ASCII.
BETWEEN_LETTERS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: What lies between words of anything but ASCII white space.
BETWEEN_SPACED = r"[\x20\x09-\x0D]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` and its lambdas name it."""
    return F.transform(F.array(value), use)[0]


def text_key(text: Column) -> Column:
    """A digest that tells rows apart whose ids are equal or null; never null itself."""
    return F.coalesce(F.unhex(F.sha2(text.cast("binary"), 256)), F.lit(b""))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is."""
    return F.translate(text, _UPPER, _LOWER)


def letter_words(text: Column) -> Column:
    """The lower-cased words of a text; a null text has none."""
    return _words(lower_ascii(text), BETWEEN_LETTERS)


def spaced_words(text: Column) -> Column:
    """The words of a text between white space; a null text has none."""
    return _words(text, BETWEEN_SPACED)


def _words(text: Column, between: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def starts(size: Column, n: Column | int) -> Column:
    """1, 2, ... up to the last place where ``n`` of ``size`` elements fit; empty if none does."""
    n = n if isinstance(n, Column) else F.lit(n)
    return F.when(size >= n, F.sequence(F.lit(1), (size - n + 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def gram_hash(words: Column, start: Column, n: int) -> Column:
    """The hash of the ``n`` words from ``start`` (1 is the first) on."""
    return F.xxhash64(*[F.get(words, start + (k - 1)) for k in range(n)])


def gram_hashes(words: Column, n: int) -> Column:
    """The hash of each run of ``n`` words, in order."""
    return F.transform(starts(F.size(words), n), lambda i: gram_hash(words, i, n))


def word_count(text: Column) -> Column:
    """How many words of letters, digits and characters beyond ASCII a text has."""
    return F.size(_words(text, BETWEEN_LETTERS)).cast("long")


def covered(spans: Column) -> Column:
    """How many places the ``(first, last)`` spans cover, given in order of their first place from 1 on."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["last"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(done["end"], s["first"] - 1))).alias("n"),
        ),
        lambda done: done["n"],
    )
