"""Typed records: the statements about one kind of entity as one row each, ready for analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import terms as T
from ..functions import xsd as X
from ..session import checkpointed

#: Columns that a post's own statements fill with one value each.
POST_VALUES = ("author", "text", "lang", "posted_at", "repost_count", "favourite_count", "is_truncated")


def _only(value: Column) -> Column:
    """The group's value if all that are not null agree, else null."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def post_records(edges: DataFrame, vocab: str) -> DataFrame:
    """One row per IRI typed ``Post``: author, text, language, time, counts, position, hashtags and mentions.

    ``edges`` may repeat statements; blank nodes must be told apart by file. A
    property without a valid value, or with several different ones, is null.
    Posts are one aggregation; only the few coordinate nodes need a join.
    """
    lexical, _, datatype = T.key_parts(F.col("dst"))
    is_iri, is_literal = F.col("dst_kind") == T.KIND_IRI, F.col("dst_kind") == T.KIND_LITERAL
    iris = {"author": "hasUser", "hashtag": "hasHashtag", "mention": "mentions"}
    forms = {"text": "hasText", "lang": "hasLang"}
    typed = {
        "posted_at": ("hasTimeStampMs", lambda *form: X.epoch_millis_timestamp(X.unsigned_long_value(*form))),
        "repost_count": ("hasRepostCount", X.long_value),
        "favourite_count": ("hasFavouriteCount", X.long_value),
        "is_truncated": ("isTruncated", X.bool_value),
        "latitude": ("lat", X.double_value),
        "longitude": ("long", X.double_value),
    }
    has = lambda name: F.col("predicate") == vocab + name
    # Each statement fills one column at most; the others stay null and cost next to nothing.
    names = ["hasCoordinates", *iris.values(), *forms.values(), *(name for name, _ in typed.values())]
    facts = checkpointed(edges.filter(F.col("predicate").isin(T.RDF_TYPE, *(vocab + name for name in names))).select(
        F.col("src").alias("node"),
        (is_iri & (F.col("predicate") == T.RDF_TYPE) & (F.col("dst") == vocab + "Post")).alias("is_post"),
        F.when(has("hasCoordinates") & ~is_literal, F.col("dst")).alias("place"),
        *(F.when(has(name) & is_iri, F.col("dst")).alias(column) for column, name in iris.items()),
        *(F.when(has(name) & is_literal, lexical).alias(column) for column, name in forms.items()),
        *(F.when(has(name) & is_literal, read(lexical, datatype)).alias(column) for column, (name, read) in typed.items()),
    ))

    posts = (
        facts.filter(~F.col("node").startswith("_:"))
        .groupBy(F.col("node").alias("post"))
        .agg(
            F.max("is_post").alias("is_post"),
            *(_only(F.col(c)).alias(c) for c in POST_VALUES),
            F.array_sort(F.collect_set("hashtag")).alias("hashtags"),
            F.array_sort(F.collect_set("mention")).alias("mentions"),
        )
        .filter("is_post")
    )
    places = (
        facts.filter("latitude IS NOT NULL OR longitude IS NOT NULL")
        .select(F.col("node").alias("place"), "latitude", "longitude").distinct()
    )
    located = (
        facts.filter("place IS NOT NULL").select(F.col("node").alias("post"), "place").distinct()
        .join(places, on="place")
        .groupBy("post").agg(*(_only(F.col(c)).alias(c) for c in ("latitude", "longitude")))
    )
    return posts.join(located, on="post", how="left").select("post", *POST_VALUES, "latitude", "longitude", "hashtags", "mentions")
