"""N-Triples parsing: term keys, escapes, skipped and malformed lines, and a text round trip."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripleaudit.functions import terms as T
from tripleaudit.sources import ntriples as NT

XSD = "http://www.w3.org/2001/XMLSchema#"

LINES = [
    (1, '<http://a.example/s> <http://a.example/p> "plain" .'),
    (2, '<http://a.example/s> <http://a.example/p> "Hello"@EN-gb .'),
    (3, f'<http://a.example/s> <http://a.example/p> "x"^^<{XSD}string> .'),
    (4, '_:b0 <http://a.example/p> "tab\\there \\"q\\" back\\\\nslash" .\r'),
    (5, '<http://a.example/s>\t<http://a.example/p>\t<http://a.example/o>.'),
    (6, '   # an indented comment'),
    (7, ''),
    (8, '<http://a.example/s> <http://a.example/p> "no dot"'),
    (9, '"lit" <http://a.example/p> <http://a.example/o> .'),
    (10, '<http://a.example/s> <http://a.example/p> "hash # and <b> inside" . # trailing'),
    (11, '<http://a.example/s> <http://a.example/p> "\\u00e9\\U0001F600\\ud83d\\ude00" .'),
    (12, '<http://a.example/s> <http://a.example/p> <http://a.example/with space> .'),
    (13, f'<http://a.example/s> <http://a.example/p> "12"^^<{XSD}long> .'),
    (14, '<http://a.example/s> <http://a.example/p> "unclosed .'),
    (15, '<http://a.example/s> <http://a.example/p> _:x1  .'),
    (16, '<http://a.example/s> <http://a.example/p> "x" . # a comment\u2028with a line separator'),
    (17, '<http://a.example/s> <http://a.example/p> "x" .\u2028'),
    (18, '<http://a.example/s> <http://a.example/p> "x\u2028\x85y" .'),
    (19, "_:b1<http://a.example/\\u0070><http://a.example/\\u003E>."),
]


def parsed(spark):
    lines = spark.createDataFrame(LINES, "line_id long, value string")
    return {r.line_id: r for r in NT.parse_lines(lines).collect()}


def test_no_control_character_stands_in_an_iri(spark):
    barred = [*map(chr, range(0x21)), *'<>"{}|^`\\']
    lines = [(i, f"<http://a.example/{c}x> <http://a.example/p> <http://a.example/o> .") for i, c in enumerate([*barred, "\x7f", "\u00e9", "~"])]
    found = NT.parse_lines(spark.createDataFrame(lines, "line_id long, value string")).filter("status = 'valid'")
    assert {r.line_id for r in found.collect()} == {len(barred), len(barred) + 1, len(barred) + 2}


def test_states(spark):
    rows = parsed(spark)
    skipped = {i for i, r in rows.items() if r.status == "skipped"}
    malformed = {i for i, r in rows.items() if r.status == "malformed"}
    assert skipped == {6, 7}
    assert malformed == {8, 9, 12, 14, 17}


def test_term_keys(spark):
    rows = parsed(spark)
    assert rows[1].object == '"plain"'
    assert rows[2].object == '"Hello"@en-gb' and rows[2].object_lang_raw == "EN-gb"
    assert rows[3].object == '"x"'
    assert rows[4].subject == "_:b0"
    assert rows[4].object == '"tab\there "q" back\\nslash"'
    assert rows[5].object == "http://a.example/o" and rows[5].object_kind == "iri"
    assert rows[10].object == '"hash # and <b> inside"'
    assert rows[11].object == '"é\U0001F600\U0001F600"'
    assert rows[13].object == f'"12"^^<{XSD}long>'
    assert rows[15].object == "_:x1" and rows[15].object_kind == "bnode"
    assert (rows[19].subject, rows[19].predicate, rows[19].object) == ("_:b1", "http://a.example/p", "http://a.example/>")
    assert rows[16].object == '"x"' and rows[18].object == '"x\u2028\x85y"'


def test_fail_on_malformed(spark):
    lines = spark.createDataFrame(LINES, "line_id long, value string")
    try:
        NT.scan_lines(lines, on_error="fail").collect()
    except Exception as err:
        assert "malformed N-Triples line" in str(err)
    else:
        raise AssertionError("a malformed line must fail the scan")


def test_every_line_in_exactly_one_state(spark):
    lines = spark.createDataFrame(LINES, "line_id long, value string").withColumn(
        "file_name", F.lit("f")).withColumn("line_no", F.col("line_id").cast("int"))
    valid = NT.scan_lines(lines).count()
    quarantined = NT.quarantine_lines(lines).count()
    assert valid + quarantined + 2 == len(LINES)


def test_text_round_trip(spark, scratch):
    # Made-up texts with every character that needs escaping.
    texts = ['a "quoted" \\ backslash', "new\nline\r\ttab", "\\n stays", "emoji \U0001F600 é", "# <not an iri>", "\u2028\x85\x0b"]
    triples = spark.createDataFrame(
        [(f"http://a.example/d/{i}", "http://a.example/text", '"' + t + '"', "literal") for i, t in enumerate(texts)],
        "subject string, predicate string, object string, object_kind string",
    )
    path = os.path.join(scratch, "nt")
    NT.write_ntriples(triples, path)
    back = NT.read_ntriples(spark, path, on_error="fail")
    lexical, _, _ = T.key_parts(F.col("object"))
    got = sorted(r[0] for r in back.select(lexical).collect())
    assert got == sorted(texts)


def test_terms_with_barred_characters_read_back(spark, scratch):
    # Made-up IRIs that could only be landed with escapes.
    keys = ["http://a.example/a b", 'http://a.example/<"{|}^`\\>\n', "http://a.example/é", f'"x"^^<{XSD}a b>']
    rows = [("http://a.example/s\t", "http://a.example/p p", key, "any") for key in keys]
    path = os.path.join(scratch, "nt")
    NT.write_ntriples(spark.createDataFrame(rows, "subject string, predicate string, object string, object_kind string"), path)
    back = NT.read_ntriples(spark, path, on_error="fail").collect()
    assert sorted((r.subject, r.predicate, r.object) for r in back) == sorted(r[:3] for r in rows)


def test_lines_of_one_predicate_are_told_without_parsing(spark):
    """No statement is lost, however its IRIs are escaped, and most other lines are left out."""
    more = [
        (101, '<http://a.example/s> <http://a.example/\\u0070> "x" .'), (102, '_:b <http://a.example/\\U00000070> "x" .'),
        (103, '<http://a.example/s> <http://a.example/q> "\\u0070" .'), (104, '<http://a.example/s> <http://a.example/pp> "x" .'),
    ]
    lines = spark.createDataFrame(LINES + more, "line_id long, value string")
    of_p = lambda rows: {r.line_id for r in NT.scan_lines(rows).filter("predicate = 'http://a.example/p'").collect()}
    told = lines.filter(NT.may_state("http://a.example/p"))
    assert {101, 102} <= of_p(lines) == of_p(told)
    assert not {103, 104} & {r.line_id for r in told.collect()}
