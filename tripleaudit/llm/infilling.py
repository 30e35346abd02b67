"""Fill-in-the-middle training texts: parts change places, so that a model learns to write what lies between.

One regular expression match over the whole text captures every unit (a run of
letters, or any other single character). The ends of the captures give the
number of units and both cuts at once. Where the cuts fall depends only on the
document's id, so a repeated or resumed run gives the same texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleaudit.llm.wordscan import freed
from tripleaudit.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred texts, so many stay as they are; of a hundred others, so many begin with their suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

_UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
_PARTS = pa.struct(
    [("output", pa.string()), ("form", pa.string()), ("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
)


def draws(doc_id: Column) -> Column:
    """Four numbers below 2^32 that depend on the id alone; a null id draws like an empty one."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def rearrange(text: str, drawn: list[int], plain_percent: int, suffix_first_percent: int) -> tuple:
    """``(output, form, n, prefix_chars, middle_chars)`` of one text and its four numbers."""
    ends = _UNITS.fullmatch(text).ends(1)
    n = len(ends)
    if not n or drawn[2] % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, "plain", n, None, None
    first, last = (ends[k - 1] if k else 0 for k in sorted(h % (n + 1) for h in drawn[:2]))
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:last], SUFFIX + text[last:]
    suffix_first = drawn[3] % 100 < suffix_first_percent
    output = suffix + prefix + middle if suffix_first else prefix + suffix + middle
    return output, "spm" if suffix_first else "psm", n, first, last - first


def infilling(
    text: Column, drawn: Column, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> Column:
    """A struct of the rearranged ``output``, its ``form``, ``n`` units, and the characters of prefix and middle.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    or ``plain``. Plain texts are unchanged and have no parts: a share of all, the
    empty ones, and those that contain a mark themselves. A null text is empty.
    """

    @F.arrow_udf("output string, form string, n long, prefix_chars long, middle_chars long")
    def parts(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, numbers in freed(columns):
            rows = (
                rearrange(t.as_py() or "", h.as_py(), plain_percent, suffix_first_percent) for t, h in zip(texts, numbers)
            )
            yield pa.array((dict(zip(_PARTS.names, row)) for row in rows), _PARTS, size=len(texts))

    return parts(text, drawn)


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged, read back from the output and its form alone."""
    split = lambda text, mark: (F.substring_index(text, mark, 1), F.substr(text, F.length(F.substring_index(text, mark, 1)) + 4))
    rest, middle = split(F.substr(output, F.lit(4)), MIDDLE)
    prefix, suffix = split(rest, SUFFIX)
    suffix_first, prefix_second = split(rest, PREFIX)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(prefix, middle, suffix))
        .otherwise(F.concat(prefix_second, middle, suffix_first))
    )


def infilled_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, output, form, n, prefix_chars, middle_chars)``, one row per document.

    Repeated rows give repeated rows; further columns are ignored, whatever their names.
    """
    return docs.select("doc_id", infilling(F.col("text"), draws(F.col("doc_id"))).alias("parts")).select("doc_id", "parts.*")


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Units, form, parts and digests of every document made into a fill-in-the-middle text, and read back."""
    made = infilled_documents(read_table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
