"""Secrets in texts, with the parts of one credential linked to each other.

Some parts give themselves away: assignments to password-like names, access key
ids, long hexadecimal strings. Others look like anything else on their own: a
bare 40-character key, a user name, a service address. Such weak candidates are
joined to the parts around them on their distance within a paragraph, and only
those beside a part that completes them to a credential are reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleaudit.llm.wordscan import freed
from tripleaudit.sources.tables import read_table

#: Characters between the parts of one credential, at most.
REACH = 400
REPLACEMENT = "[secret]"

#: Kinds that count on their own, in the order they are listed at equal starts.
#: Pattern, the group whose length counts, and its least length.
STRONG = {
    "assign": (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Kinds that need a complementary part near by, and the kinds that complement them.
WEAK = {
    "key": (re.compile(r"(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"), ("access", "user", "endpoint")),
    "user": (re.compile(r"""\b(?ai:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}"""), ("assign", "hex", "key")),
    "endpoint": (re.compile(r"\b[a-z][a-z0-9+]{1,15}://[\w.-]+(?::\d+)?"), ("assign", "hex", "key")),
}
KINDS = [*STRONG, *WEAK]
SPANS = "array<struct<kind: string, start: int, end: int>>"

_PARAGRAPH = re.compile(r"\n[\x20\t\r]*\n")


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret in code points, by start and then by kind."""
    possible = _possible(text)
    parts = {
        kind: [m.span() for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least] if possible[kind] else []
        for kind, (pattern, group, least) in STRONG.items()
    }
    taken = _merged(sorted(s for spans in parts.values() for s in spans))
    for kind, (pattern, _) in WEAK.items():
        spans = (m.span() for m in pattern.finditer(text)) if possible[kind] else ()
        parts[kind] = [s for s in spans if not _overlaps(s, taken)]
    found = [(kind, *span) for kind in STRONG for span in parts[kind]]
    if any(parts[kind] for kind in WEAK):
        breaks = [m.start() for m in _PARAGRAPH.finditer(text)]
        for kind, (_, complements) in WEAK.items():
            found += [(kind, *s) for s in parts[kind] if any(_near(s, parts[c], breaks) for c in complements)]
    return sorted(found, key=lambda part: (part[1], KINDS.index(part[0])))


def _possible(text: str) -> dict[str, bool]:
    """Whether a text has what each kind cannot do without; far cheaper to tell than its pattern."""
    assigns = "=" in text or ":" in text
    longest = max(map(len, text.split()), default=0)
    return {
        "assign": assigns, "access": "AKIA" in text, "hex": longest >= 32,
        "key": longest >= 40, "user": assigns, "endpoint": "://" in text,
    }


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping ones made one, so that the last one before a place also reaches furthest."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start < merged[-1][1]:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _overlaps(span: tuple[int, int], others: list[tuple[int, int]]) -> bool:
    at = bisect_left(others, (span[1],))
    return at > 0 and others[at - 1][1] > span[0]


def _near(span: tuple[int, int], others: list[tuple[int, int]], breaks: list[int]) -> bool:
    """Whether the part before or behind a span lies within reach and in the same paragraph."""
    at = bisect_left(others, span)
    return any(
        max(a[0] - span[1], span[0] - a[1]) <= REACH and bisect_left(breaks, a[0]) == bisect_left(breaks, span[0])
        for a in others[max(0, at - 1) : at + 1]
    )


def redact(text: str) -> str:
    """The text with every secret, or run of overlapping ones, replaced."""
    kept, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            kept += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def secret_spans(text: Column) -> Column:
    """The secrets of each text as an array of spans; null and empty texts have none."""

    @F.arrow_udf(SPANS)
    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in freed(texts):
            yield pa.array(
                [[dict(zip(("kind", "start", "end"), part)) for part in find_secrets(t.as_py() or "")] for t in batch], kind
            )

    return spans(text)


def redacted(text: Column) -> Column:
    """Each text with its secrets replaced; a null text stays null."""

    @F.arrow_udf("string")
    def without_secrets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in freed(texts):
            yield pa.array([None if (s := t.as_py()) is None else redact(s) for t in batch], pa.string())

    return without_secrets(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the spans of the secrets in every document."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    strong = F.filter("found", lambda s: s["kind"].isin(*STRONG))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, STRONG), F.sha2(listed(strong).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )
