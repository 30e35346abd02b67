"""Column expressions for the N-Triples 1.1 term syntax.

Everything here builds native Spark expressions (regular expressions, string
functions and higher-order array functions), so parsing stays inside the JVM
and is fused into whole-stage code generation with the scan that feeds it.

Term keys
---------
Every RDF term is identified by one canonical string, its *key*:

* an IRI is its text without angle brackets, escapes decoded;
* a blank node is ``_:`` followed by its label;
* a literal is its decoded lexical form in double quotes, followed by
  ``@`` and the lower-cased language tag, or by ``^^<datatype>``; the
  ``xsd:string`` suffix is dropped because RDF 1.1 equates it with a plain
  literal.

The first character of a key therefore tells its kind: ``"`` for a literal,
``_`` for a blank node, anything else for an IRI (IRIs are absolute, so they
start with a scheme letter).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

XSD = "http://www.w3.org/2001/XMLSchema#"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
XSD_STRING = XSD + "string"
RDF_LANG_STRING = RDF + "langString"
RDF_TYPE = RDF + "type"

KIND_IRI = "iri"
KIND_BNODE = "bnode"
KIND_LITERAL = "literal"

# ---------------------------------------------------------------------------
# Grammar of N-Triples 1.1 (W3C Recommendation, 2014), written as Java
# regular expressions.  Repetitions over alternations are possessive so the
# matcher never backtracks into them: a 200,000-character literal with tens of
# thousands of escapes is matched iteratively instead of recursively.
# ---------------------------------------------------------------------------
_HEX = "[0-9A-Fa-f]"
UCHAR = rf"\\u{_HEX}{{4}}|\\U{_HEX}{{8}}"
ECHAR = r"""\\[tbnrf"'\\]"""

# IRIREF: '<' ([^#x00-#x20<>"{}|^`\] | UCHAR)* '>', and absolute (a scheme).
# Java tests a class of single characters in one step, which halves the time of a
# match; a range such as \x00-\x20 would be a test of its own for every character.
_CONTROLS = "".join(rf"\x{code:02x}" for code in range(0x21))
_IRI_CHARS = rf"""[^{_CONTROLS}<>"{{}}|^`\\]*+"""
IRIREF = (
    r"<(?:[A-Za-z][A-Za-z0-9+.\-]*+:)"
    rf"""{_IRI_CHARS}(?:(?:{UCHAR}){_IRI_CHARS})*+>"""
)

# PN_CHARS_BASE, PN_CHARS_U and PN_CHARS of the N-Triples grammar.
_PN_CHARS_BASE = (
    r"A-Za-z\x{00C0}-\x{00D6}\x{00D8}-\x{00F6}\x{00F8}-\x{02FF}"
    r"\x{0370}-\x{037D}\x{037F}-\x{1FFF}\x{200C}-\x{200D}\x{2070}-\x{218F}"
    r"\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}"
    r"\x{10000}-\x{EFFFF}"
)
_PN_CHARS_U = _PN_CHARS_BASE + "_:"
_PN_CHARS = _PN_CHARS_U + r"\-0-9\x{00B7}\x{0300}-\x{036F}\x{203F}-\x{2040}"
BLANK_NODE = rf"_:[{_PN_CHARS_U}0-9](?:[{_PN_CHARS}.]*[{_PN_CHARS}])?"

LANGTAG = r"@[A-Za-z]++(?:-[A-Za-z0-9]++)*+"
_TEXT_CHARS = r'[^"\\\n\r]*+'
STRING_LITERAL = rf'"{_TEXT_CHARS}(?:(?:{ECHAR}|{UCHAR}){_TEXT_CHARS})*+"'
LITERAL = rf"{STRING_LITERAL}(?:\^\^{IRIREF}|{LANGTAG})?"

SUBJECT = rf"(?:{IRIREF}|{BLANK_NODE})"
PREDICATE = IRIREF
OBJECT = rf"(?:{IRIREF}|{BLANK_NODE}|{LITERAL})"

_WS = r"[ \t]*+"
# One statement per (trimmed) line; a comment may follow the final dot. Only
# \n and \r end a line here, so neither `.` nor `$` will do: for them, Unicode
# separators such as U+2028 end one too.
STATEMENT = rf"^{SUBJECT}{_WS}{PREDICATE}{_WS}({OBJECT}){_WS}\.(?:{_WS}#[^\n\r]*+)?\z"

SUBJECT_TERM = rf"^{SUBJECT}\z"
PREDICATE_TERM = rf"^{PREDICATE}\z"
OBJECT_TERM = rf"^{OBJECT}\z"

# White space trimmed from both ends of a landed line.
LINE_SPACE = " \t\r\n\f\u000b"

# One escape sequence or one run of ordinary characters.  A surrogate pair
# written as two \u escapes is one token so that it decodes to one character.
_ESCAPE_TOKEN = (
    rf"(\\u[dD][89abAB]{_HEX}{{2}}\\u[dD][c-fC-F]{_HEX}{{2}}"
    rf"|\\U{_HEX}{{8}}|\\u{_HEX}{{4}}|{ECHAR}|[^\\]++|\\)"
)

_SIMPLE_ESCAPES = {
    "\\t": "\t",
    "\\b": "\b",
    "\\n": "\n",
    "\\r": "\r",
    "\\f": "\f",
    '\\"': '"',
    "\\'": "'",
    "\\\\": "\\",
}


def _decode_token(tok: Column) -> Column:
    """Decode one token produced by ``_ESCAPE_TOKEN``."""
    hex8 = F.substring(tok, 3, 8)
    code8 = F.conv(hex8, 16, 10).cast("bigint")
    hex4 = F.substring(tok, 3, 4)
    code4 = F.conv(hex4, 16, 10).cast("int")
    replacement = F.lit("�")
    long_escape = F.when(
        (code8 <= 0x10FFFF) & ~code8.between(0xD800, 0xDFFF),
        F.decode(F.unhex(hex8), "UTF-32"),
    ).otherwise(replacement)
    short_escape = F.when(
        ~code4.between(0xD800, 0xDFFF), F.decode(F.unhex(hex4), "UTF-16BE")
    ).otherwise(replacement)
    pair = F.decode(
        F.unhex(F.concat(F.substring(tok, 3, 4), F.substring(tok, 9, 4))), "UTF-16BE"
    )
    out = F.when(~tok.startswith("\\"), tok)
    out = out.when(tok.startswith("\\U"), long_escape)
    out = out.when(tok.startswith("\\u") & (F.length(tok) == 12), pair)
    out = out.when(tok.startswith("\\u"), short_escape)
    for esc, char in _SIMPLE_ESCAPES.items():
        out = out.when(tok == esc, F.lit(char))
    return out.otherwise(tok)


def unescape(text: Column) -> Column:
    """Decode N-Triples escapes (ECHAR and UCHAR) in a string column.

    Strings without a backslash, the vast majority, are returned untouched
    without tokenising them.
    """
    tokens = F.regexp_extract_all(text, F.lit(_ESCAPE_TOKEN), 1)
    decoded = F.array_join(F.transform(tokens, _decode_token), "")
    return F.when(F.instr(text, "\\") == 0, text).otherwise(decoded)


def term_kind(raw: Column) -> Column:
    """Kind of a term written in N-Triples syntax."""
    return (
        F.when(raw.startswith("<"), F.lit(KIND_IRI))
        .when(raw.startswith("_:"), F.lit(KIND_BNODE))
        .when(raw.startswith('"'), F.lit(KIND_LITERAL))
    )


def key_kind(key: Column) -> Column:
    """Kind of a term key (see module docstring)."""
    return (
        F.when(key.startswith('"'), F.lit(KIND_LITERAL))
        .when(key.startswith("_:"), F.lit(KIND_BNODE))
        .otherwise(F.lit(KIND_IRI))
    )


def same_kind(kind: Column) -> Column:
    """The kind that rows of one key share, as an aggregate of numbers: one of strings would sort all rows."""
    numbered = F.when(kind == KIND_LITERAL, 3).when(kind == KIND_IRI, 2).when(kind == KIND_BNODE, 1)
    shared = F.max(numbered)
    return F.when(shared == 3, KIND_LITERAL).when(shared == 2, KIND_IRI).when(shared == 1, KIND_BNODE)


def literal_suffix(raw: Column) -> Column:
    """The text after the closing quote of a literal: '', '@tag' or '^^<dt>'."""
    return F.substring_index(raw, '"', -1)


def _substr(col: Column, pos: Column | int, length: Column | int) -> Column:
    pos_c = pos if isinstance(pos, Column) else F.lit(pos)
    len_c = length if isinstance(length, Column) else F.lit(length)
    return F.substr(col, pos_c, len_c)


def literal_parts(raw: Column, suffix: Column | None = None) -> tuple[Column, Column, Column]:
    """Split a literal written in N-Triples syntax.

    Returns ``(lexical, raw_lang, datatype)``: the decoded lexical form, the
    language tag as written (or null) and the decoded datatype IRI (or null).
    """
    suffix = literal_suffix(raw) if suffix is None else suffix
    lex_len = F.length(raw) - F.length(suffix) - F.lit(2)
    lexical = unescape(_substr(raw, 2, lex_len))
    raw_lang = F.when(suffix.startswith("@"), _substr(suffix, 2, F.length(suffix)))
    datatype = F.when(
        suffix.startswith("^^<"), unescape(_substr(suffix, 4, F.length(suffix) - 4))
    )
    return lexical, raw_lang, datatype


def literal_key(lexical: Column, lang: Column, datatype: Column) -> Column:
    """Key of a literal from its decoded parts (lang may be in any case)."""
    suffix = (
        F.when(lang.isNotNull(), F.concat(F.lit("@"), F.lower(lang)))
        .when(datatype.isNull() | (datatype == XSD_STRING), F.lit(""))
        .otherwise(F.concat(F.lit("^^<"), datatype, F.lit(">")))
    )
    return F.concat(F.lit('"'), lexical, F.lit('"'), suffix)


def iri_key(raw: Column) -> Column:
    """Key of an IRI written as ``<...>``."""
    return unescape(_substr(raw, 2, F.length(raw) - 2))


def subject_key(raw: Column) -> Column:
    """Key of a subject term (an IRI or a blank node)."""
    return F.when(raw.startswith("<"), iri_key(raw)).otherwise(raw)


def term_key(raw: Column, suffix: Column | None = None) -> Column:
    """Key of a term written in N-Triples syntax (assumed valid).

    ``suffix`` may pass a precomputed ``literal_suffix(raw)``.
    """
    suffix = literal_suffix(raw) if suffix is None else suffix
    lexical, raw_lang, datatype = literal_parts(raw, suffix)
    quoted = _substr(raw, 1, F.length(raw) - F.length(suffix))
    # Without escapes, most literals are their own keys.
    return (
        F.when(raw.startswith("<"), iri_key(raw))
        .when(raw.startswith("_:"), raw)
        .when(F.contains(raw, F.lit("\\")), literal_key(lexical, raw_lang, datatype))
        .when(suffix.startswith("@"), F.concat(quoted, F.lower(suffix)))
        .when(suffix == f"^^<{XSD_STRING}>", quoted)
        .otherwise(raw)
    )


def key_parts(key: Column) -> tuple[Column, Column, Column]:
    """Decode a literal *key* into ``(lexical, lang, datatype)``.

    ``datatype`` is the full IRI, ``xsd:string`` for plain literals and
    ``rdf:langString`` for tagged ones.  All three are null for IRIs and blank
    nodes.
    """
    is_lit = key.startswith('"')
    suffix = F.substring_index(key, '"', -1)
    lexical = _substr(key, 2, F.length(key) - F.length(suffix) - 2)
    lang = F.when(suffix.startswith("@"), _substr(suffix, 2, F.length(suffix)))
    datatype = (
        F.when(suffix.startswith("^^<"), _substr(suffix, 4, F.length(suffix) - 4))
        .when(suffix.startswith("@"), F.lit(RDF_LANG_STRING))
        .otherwise(F.lit(XSD_STRING))
    )
    return (
        F.when(is_lit, lexical),
        F.when(is_lit, lang),
        F.when(is_lit, datatype),
    )


def escape_literal_text(text: Column) -> Column:
    """Escape a string so it can be written inside N-Triples double quotes.

    Backslash, double quote, newline and carriage return must be escaped; tabs
    and the remaining control characters are escaped too for readability.
    """
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, esc in (('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"),
                      ("\b", "\\b"), ("\f", "\\f")):
        out = F.replace(out, F.lit(char), F.lit(esc))
    return out


def escape_iri_text(iri: Column) -> Column:
    """Escape what N-Triples doesn't allow between angle brackets; most IRIs need nothing."""
    barred = r'[\x00-\x20<>"{}|^`\\]'
    escaped = F.transform(
        F.split(iri, ""),
        lambda c: F.when(c.rlike(barred), F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(c)), 4, "0"))).otherwise(c),
    )
    return F.when(iri.rlike(barred), F.array_join(escaped, "")).otherwise(iri)


def key_to_ntriples(key: Column) -> Column:
    """Write a term key back in N-Triples syntax."""
    lexical, lang, datatype = key_parts(key)
    lit = F.concat(
        F.lit('"'),
        escape_literal_text(lexical),
        F.lit('"'),
        F.when(lang.isNotNull(), F.concat(F.lit("@"), lang))
        .when(datatype == XSD_STRING, F.lit(""))
        .otherwise(F.concat(F.lit("^^<"), escape_iri_text(datatype), F.lit(">"))),
    )
    return (
        F.when(key.startswith('"'), lit)
        .when(key.startswith("_:"), key)
        .otherwise(F.concat(F.lit("<"), escape_iri_text(key), F.lit(">")))
    )
