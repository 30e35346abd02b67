"""Triple-store exports: one row per exported quad, terms in N-Triples syntax.

Each term is trimmed and must then be exactly one N-Triples term of the kind
its position allows; rows with a null or broken term are set aside.  The
named graph is ignored, so a statement held in two graphs (or exported
twice) is one triple.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import terms as T

_SPACE = " \t\r\n"


def _checked(quads: DataFrame) -> DataFrame:
    s = F.btrim(F.col("subject"), F.lit(_SPACE))
    p = F.btrim(F.col("predicate"), F.lit(_SPACE))
    o = F.btrim(F.col("object"), F.lit(_SPACE))
    staged = quads.select("*", s.alias("_s"), p.alias("_p"), o.alias("_o"))
    s, p, o = F.col("_s"), F.col("_p"), F.col("_o")
    reason = (
        F.when(s.isNull() | p.isNull() | o.isNull(), F.lit("null term"))
        .when(~s.rlike(T.SUBJECT_TERM), F.lit("subject is not an IRI or blank node"))
        .when(~p.rlike(T.PREDICATE_TERM), F.lit("predicate is not an IRI"))
        .when(~o.rlike(T.OBJECT_TERM), F.lit("object is not an N-Triples term"))
    )
    return staged.select("*", reason.alias("reason"))


def quads_triples(quads: DataFrame) -> DataFrame:
    """Accepted rows as triples, repeats kept, with the raw language tag.

    Columns: ``subject, predicate, object, object_kind, object_lang_raw``.
    """
    ok = _checked(quads).filter(F.col("reason").isNull())
    suffix = T.literal_suffix(F.col("_o"))
    lit = F.col("_o").startswith('"')
    return ok.select(
        T.subject_key(F.col("_s")).alias("subject"),
        T.iri_key(F.col("_p")).alias("predicate"),
        T.term_key(F.col("_o")).alias("object"),
        T.term_kind(F.col("_o")).alias("object_kind"),
        F.when(lit & suffix.startswith("@"), F.substr(suffix, F.lit(2))).alias("object_lang_raw"),
    )


def scan_quads(quads: DataFrame) -> DataFrame:
    """One row per distinct accepted statement: ``subject, predicate, object, object_kind``."""
    return (
        quads_triples(quads)
        .select("subject", "predicate", "object", "object_kind")
        .dropDuplicates(["subject", "predicate", "object"])
    )


def rejected_quads(quads: DataFrame) -> DataFrame:
    """Rows set aside, with every field as exported and a reason."""
    return _checked(quads).filter(F.col("reason").isNotNull()).drop("_s", "_p", "_o")


def write_rejected(quads: DataFrame, path: str) -> None:
    """Write the rejected rows as a Parquet table, failing if ``path`` exists."""
    rejected_quads(quads).write.mode("errorifexists").parquet(path)
