"""N-Triples sources: landed line tables, text files, and the quarantine.

A landed line is in exactly one of three states:

* ``skipped`` - empty after trimming white space, or a comment (``#``);
* ``valid``   - exactly one N-Triples 1.1 statement (a comment may follow);
* ``malformed`` - anything else.

``parse_lines`` adds the state and, for valid lines, the term keys of the
statement.  It is a pure projection, so it fuses with the scan that feeds it
and Catalyst prunes whatever a caller does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import terms as T

STATUS_VALID = "valid"
STATUS_MALFORMED = "malformed"
STATUS_SKIPPED = "skipped"

TRIPLE_COLUMNS = ("subject", "predicate", "object", "object_kind")


def _with_status(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_line`` (trimmed), ``_obj`` (raw object or '') and ``status``.

    Each expensive expression is its own projection step and referenced by
    name afterwards: Catalyst does not merge projections that would repeat a
    regular expression, so every regex runs once per line.
    """
    value = F.col(value_col)
    trimmed = lines.select("*", F.btrim(value, F.lit(T.LINE_SPACE)).alias("_line"))
    line = F.col("_line")
    skipped = value.isNull() | (line == "") | line.startswith("#")
    with_obj = trimmed.select(
        "*", F.when(~skipped, F.regexp_extract(line, T.STATEMENT, 1)).alias("_obj")
    )
    obj = F.col("_obj")
    status = (
        F.when(obj.isNull(), F.lit(STATUS_SKIPPED))
        .when(obj != "", F.lit(STATUS_VALID))
        .otherwise(F.lit(STATUS_MALFORMED))
    )
    # A parse barrier: ``spark_partition_id`` is non-deterministic, so the
    # optimizer keeps filters on parsed columns (a predicate, a status) above
    # this projection instead of inlining the whole regular-expression parse
    # into each pushed-down condition.  It is always >= 0.
    status = F.when(F.spark_partition_id() >= 0, status)
    return with_obj.select("*", status.alias("status"))


def malformed_reason(line: Column) -> Column:
    """A short human-readable reason why a trimmed line is not a statement."""
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    escaped_quotes = F.length(line) - F.length(F.replace(line, F.lit('\\"'), F.lit("")))
    return (
        F.when(line.startswith('"'), F.lit("literal in subject position"))
        .when(~line.endswith("."), F.lit("missing final dot"))
        .when(((quotes - escaped_quotes / 2) % 2) == 1, F.lit("unclosed quote"))
        .when(
            F.length(line) - F.length(F.replace(line, F.lit("<"), F.lit("")))
            != F.length(line) - F.length(F.replace(line, F.lit(">"), F.lit(""))),
            F.lit("unclosed or broken IRI"),
        )
        .when(line.rlike(r"<[^>]*\s[^>]*>"), F.lit("white space inside an IRI"))
        .otherwise(F.lit("not a single N-Triples statement"))
    )


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``status`` and the statement's term keys to a table of lines.

    Added columns: ``status`` (valid / malformed / skipped), ``subject``,
    ``predicate``, ``object``, ``object_kind`` and ``object_lang_raw`` (the
    language tag exactly as written).  Term columns are null unless the line
    is valid.
    """
    staged = _with_status(lines, value_col)
    valid = F.col("status") == STATUS_VALID
    iri_subject = F.col("_line").startswith("<")
    # No term before the object has `<` or `>` inside, so a valid line needs no second match.
    head = F.when(iri_subject, F.substring_index("_line", ">", 2)).otherwise(F.substring_index("_line", ">", 1))
    heads = staged.select(
        "*",
        F.when(valid, head).alias("_head"),
        F.when(valid, T.literal_suffix(F.col("_obj"))).alias("_suffix"),
    )
    subject = F.when(iri_subject, F.ltrim(F.substring_index("_head", ">", 1), F.lit("<")))
    heads = heads.select(
        "*",
        subject.otherwise(F.rtrim(F.substring_index("_head", "<", 1), F.lit(" \t"))).alias("_subj"),
        F.substring_index("_head", "<", -1).alias("_pred"),
    )
    keyed = heads.select(
        "*",
        T.unescape(F.col("_subj")).alias("subject"),
        T.unescape(F.col("_pred")).alias("predicate"),
        F.when(valid, T.term_key(F.col("_obj"), F.col("_suffix"))).alias("object"),
        T.term_kind(F.col("_obj")).alias("object_kind"),
        F.when(F.col("_suffix").startswith("@"), F.substr("_suffix", F.lit(2))).alias(
            "object_lang_raw"
        ),
    )
    return keyed.drop("_line", "_obj", "_head", "_subj", "_pred", "_suffix")


def may_state(predicate: str) -> Column:
    """Whether a landed line can be a statement with this predicate: it has the IRI, or one with escapes.

    Far cheaper than parsing, so queries on one predicate filter lines by it first.
    """
    value = F.col("value")
    return value.contains(f"<{predicate}>") | value.rlike(r"<[^>\\]*+\\[uU]")


def _enforce(parsed: DataFrame, on_error: str) -> DataFrame:
    """Keep the valid lines; fail on the first malformed one unless dropping."""
    status = F.col("status")
    if on_error == "drop":
        return parsed.filter(status == STATUS_VALID)
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'drop'")
    # raise_error is evaluated inside the filter, on the executors, while the
    # lines stream past: no extra pass over the data is needed.
    check = F.when(
        status == STATUS_MALFORMED,
        F.raise_error(F.concat(F.lit("malformed N-Triples line: "), F.substring("value", 1, 200))),
    ).otherwise(status == STATUS_VALID)
    return parsed.filter(check)


def scan_lines(
    lines: DataFrame,
    on_error: str = "drop",
    keep: tuple[str, ...] = ("line_id",),
) -> DataFrame:
    """Triples of a landed-lines table: one row per valid line, duplicates kept.

    ``lines`` needs a ``value`` column; the columns named in ``keep`` are
    carried through in front of the triple.
    """
    parsed = _enforce(parse_lines(lines), on_error)
    return parsed.select(*keep, *TRIPLE_COLUMNS)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Landed lines that are not valid statements, with a reason."""
    staged = _with_status(lines)
    return staged.filter(F.col("status") == STATUS_MALFORMED).select(
        "line_id", "file_name", "line_no", "value", malformed_reason(F.col("_line")).alias("reason")
    )


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a file, folder or glob of text files as ``(file_name, value)`` lines.

    ``wholetext`` is off, so large files are split across tasks; each line
    keeps the path of the file it came from.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )


def read_ntriples(
    spark: SparkSession,
    path: str | list[str],
    on_error: str = "fail",
    scope_bnodes: bool = False,
) -> DataFrame:
    """Read N-Triples text into ``(subject, predicate, object, object_kind)``.

    ``on_error='fail'`` fails the job on a malformed line; ``'drop'`` skips it.
    With ``scope_bnodes`` blank-node labels are qualified by their file, so
    ``_:b0`` in two files is two nodes.
    """
    triples = scan_lines(read_text_lines(spark, path), on_error, keep=("file_name",))
    if scope_bnodes:
        triples = scope_blank_nodes(triples)
    return triples.select(*TRIPLE_COLUMNS)


def scope_blank_nodes(triples: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Qualify blank-node keys by the file they were read from."""

    def scoped(col: str) -> Column:
        c = F.col(col)
        return F.when(c.startswith("_:"), F.concat(c, F.lit("@"), F.col(file_col))).otherwise(c)

    return triples.withColumn("subject", scoped("subject")).withColumn(
        "object", F.when(F.col("object_kind") == T.KIND_BNODE, scoped("object")).otherwise(F.col("object"))
    )


def ntriples_lines(triples: DataFrame) -> DataFrame:
    """Render triples of term keys back to N-Triples text, one ``value`` per row."""
    return triples.select(
        F.concat_ws(
            " ",
            T.key_to_ntriples(F.col("subject")),
            T.key_to_ntriples(F.col("predicate")),
            T.key_to_ntriples(F.col("object")),
            F.lit("."),
        ).alias("value")
    )


def write_ntriples(triples: DataFrame, path: str) -> None:
    """Write triples as N-Triples text files, in parallel, failing if ``path`` exists."""
    ntriples_lines(triples).write.mode("errorifexists").text(path)


def write_quarantine(lines: DataFrame, path: str) -> None:
    """Write the malformed lines, with their reasons, as a Parquet table at ``path``."""
    quarantine_lines(lines).write.mode("errorifexists").parquet(path)
