"""Ordinary tables from a graph: which columns each class has, of which types, and the tables themselves."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import terms as T
from .profiles import decode_terms

#: The typed value columns of decoded terms, by the type that a table column gets.
TYPED = {
    "bigint": "long_value", "decimal(20,0)": "decimal_value", "double": "double_value", "boolean": "bool_value", "date": "date_value",
}


def class_values(edges: DataFrame) -> DataFrame:
    """``(class, member, predicate, value, ...)``: the distinct statements of every class's members but their types.

    The typed values of ``decode_terms`` follow. A member of two classes counts in both.
    """
    members = edges.filter((F.col("predicate") == T.RDF_TYPE) & (F.col("dst_kind") == T.KIND_IRI)).select(
        F.col("src").alias("member"), F.col("dst").alias("class")
    ).distinct()
    said = edges.filter(F.col("predicate") != T.RDF_TYPE).select(F.col("src").alias("member"), "predicate", F.col("dst").alias("value")).distinct()
    terms = decode_terms(said.select("value").distinct(), "value").withColumnRenamed("node", "value")
    rows = members.join(said, "member", "left").join(terms.select("value", "lexical", *TYPED.values()), "value", "left")
    return rows.select("class", "member", "predicate", "value", "lexical", *TYPED.values())


def class_columns(values: DataFrame) -> DataFrame:
    """``(class, predicate, n_members, n_filled, many_valued, column_type)`` of every property of a class's members.

    ``column_type`` is a type that every value has, or else string.
    """
    per_member = values.groupBy("class", "predicate", "member").agg(
        F.count("value").alias("n"), *[F.count(c).alias(c) for c in TYPED.values()]
    )
    sizes = per_member.select("class", "member").distinct().groupBy("class").agg(F.count("*").alias("n_members"))
    summed = per_member.filter("predicate IS NOT NULL").groupBy("class", "predicate").agg(
        F.count("*").alias("n_filled"), (F.max("n") > 1).alias("many_valued"), F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in TYPED.values()]
    )
    fits = F.coalesce(*[F.when(F.col(c) == F.col("n"), F.lit(kind)) for kind, c in TYPED.items()], F.lit("string"))
    return summed.join(sizes, "class").select("class", "predicate", "n_members", "n_filled", "many_valued", fits.alias("column_type"))


def _names(iris: list[str]) -> dict[str, str]:
    """A short name for each IRI: what follows its last ``/`` or ``#``, numbered where that repeats, whatever the case."""
    names: dict[str, str] = {}
    for iri in sorted(iris):
        short = re.sub(r"\W", "_", re.split(r"[/#]", iri)[-1]) or "value"
        name, n = short, 1
        while name.lower() in {"member", *(x.lower() for x in names.values())}:
            n += 1
            name = f"{short}_{n}"
        names[iri] = name
    return names


def write_class_tables(values: DataFrame, columns: DataFrame, root: str) -> dict[str, str]:
    """Write the tables of every class below ``root``; returns the folder of each class.

    ``<class>/members`` has a row per member, with a typed column per single-valued
    property; ``<class>/<property>`` lists the values of a many-valued one. Only the
    classes and their columns, which the ontology bounds, pass through the driver.
    """
    listed: dict[str, list] = {}
    for row in columns.collect():
        listed.setdefault(row["class"], []).append(row)
    folders = {}
    for cls, name in _names(list(listed)).items():
        own = values.filter(F.col("class") == cls)
        typed = lambda row: F.col(TYPED[row.column_type]) if row.column_type in TYPED else F.coalesce("lexical", "value")
        names = _names([row.predicate for row in listed[cls]])
        single = [F.max(F.when(F.col("predicate") == r.predicate, typed(r))).alias(names[r.predicate]) for r in listed[cls] if not r.many_valued]
        folders[cls] = f"{root}/{name}"
        (own.groupBy("member").agg(*single) if single else own.select("member").distinct()).write.parquet(f"{folders[cls]}/members")
        for row in listed[cls]:
            if row.many_valued:
                own.filter(F.col("predicate") == row.predicate).select("member", typed(row).alias("value")).write.parquet(f"{folders[cls]}/{names[row.predicate]}")
    return folders
