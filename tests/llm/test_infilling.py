"""Fill-in-the-middle texts against a plain loop, and read back."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tripleaudit.llm import infilling

# Made-up texts, some of which quote the marks or end in half of one.
TEXTS = [None, "", "a", "<", "one two, drei", "Zoë 😀\n\r\n<", "a<P>b", "<S", "x <M> y", "<<", "ab<c<S<", " ", "long words " * 30_000]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return text, "plain", len(units), None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


def test_texts_are_cut_by_their_ids_and_read_back(spark):
    rows = [(k * len(TEXTS) + i, text, "x", "y") for k in range(12) for i, text in enumerate(TEXTS)]
    rows += [(None, "no id", "x", "y"), (5, TEXTS[5], "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, parts string")
    made = infilling.infilled_documents(docs)
    found = made.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    key = lambda row: (row[0] is None, row[0] or 0)
    for row, (doc_id, text, *_) in zip(sorted(found, key=key), sorted(rows, key=key), strict=True):
        assert (row.output, row.form, row.n, row.prefix_chars, row.middle_chars) == expected(doc_id, text)
        assert row.back == (text or "")
    assert infilling.infilled_documents(docs.limit(0)).count() == 0
