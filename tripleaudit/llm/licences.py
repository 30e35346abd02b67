"""License phrases, notices and whole license texts in documents by diagonal voting, in Spark's own functions throughout.

Each word pair of a document that also stands in a template votes for the
diagonal on which the two align: its place in the document less its place in the
template. A phrase is found where one diagonal has every vote. A notice or text may
have words changed, added or left out, which moves the rest to a diagonal near by;
such neighbours are merged. The merged span is then verified: its words are aligned
with the template's by edit distance, one letter standing for each different word.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripleaudit.llm.license_texts import TEXTS
from tripleaudit.llm.wordarrays import BETWEEN_LETTERS, bound, gram_hash, letter_words, starts, text_key, word_count
from tripleaudit.session import checkpointed
from tripleaudit.sources.tables import read_table

#: Phrases that name a license, found word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of license texts and notices, found with small changes too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
    "licensed under the apache license version 2 0": "apache-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl-text",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
}
#: Diagonals at most so far apart belong to one alignment.
NEIGHBOURS = 2
#: Share of a notice's or text's word pairs that must have voted, and of its words that must align.
NOTICE_SHARE = 0.7
#: Votes of a diagonal, as a share of the template's word pairs, below which they are chance.
CHANCE_SHARE = 0.03
#: Stands for words that no vote confirms.
UNKNOWN = "-"


def _templates(spark: SparkSession) -> DataFrame:
    """One row for each word pair of each template, under a thousand.

    ``letters`` spells the template with one letter for each different word; ``letter``
    and ``next_letter`` are those of the pair. The longest pairs are ``telling``: so many
    that a find, which may lack a few pairs, has one of them.
    """
    texts = [(" ".join(re.split(BETWEEN_LETTERS, text.lower())).strip(), label) for label, text in TEXTS.items()]
    rows = []
    for i, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items(), *texts]):
        words = text.split()
        letter = {word: chr(0x4E00 + k) for k, word in enumerate(dict.fromkeys(words))}
        spelt = "".join(letter[word] for word in words)
        pairs = list(zip(words, words[1:]))
        missing = 0 if text in PHRASES else len(pairs) - math.ceil(NOTICE_SHARE * len(pairs))
        telling = sorted(pairs, key=lambda pair: -len("".join(pair)))[: missing + 1]
        rows += [
            (i, label, len(pairs), text in PHRASES, spelt, at, *pair, letter[pair[0]], letter[pair[1]], pair in telling)
            for at, pair in enumerate(pairs)
        ]
    return spark.createDataFrame(
        rows,
        "template int, label string, pairs int, is_phrase boolean, letters string, at int, one string, two string, "
        "letter string, next_letter string, telling boolean",
    )


def _diagonals(docs: DataFrame) -> DataFrame:
    """The votes of each text for each template, by diagonal: which pairs ``seen``, where, and the words they confirm."""
    templates = _templates(docs.sparkSession).withColumn("pair", F.xxhash64("one", "two"))
    longer = F.when(F.length("one") > F.length("two"), F.col("one")).otherwise(F.col("two"))
    telling = [row[0] for row in templates.filter("telling").select(longer).distinct().collect()]
    worded = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), letter_words(F.col("text")).alias("words"))
    # A find has at least one telling pair; a document without the longer word of any has no votes worth joining.
    # Each vote carries its own two words: the whole array would be copied into every row.
    pair = lambda i: F.struct(
        gram_hash(F.col("words"), i, 2).alias("pair"), F.get("words", i - 1).alias("word"), F.get("words", i).alias("next_word")
    )
    voting = F.when(F.arrays_overlap("words", F.lit(telling)), F.transform(starts(F.size("words"), 2), pair))
    votes = (
        worded.select("doc_id", "text_key", F.posexplode(voting).alias("place", "vote"))
        .select("doc_id", "text_key", "place", "vote.*")
        .join(F.broadcast(templates), "pair")
        .filter((F.col("word") == F.col("one")) & (F.col("next_word") == F.col("two")))
    )
    confirmed = F.when(~F.col("is_phrase"), F.struct("place", "letter", "next_letter"))
    template = ["template", "label", "pairs", "is_phrase", "letters"]
    # A repeated row votes again for the same pairs: sets count them once.
    return votes.groupBy("doc_id", "text_key", *template, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("seen"), F.min("place").alias("first"), (F.max("place") + 1).alias("last"),
        F.collect_set(confirmed).alias("confirmed"),
    )


def _aligned_share(letters: Column, confirmed: Column, first: Column, last: Column) -> Column:
    """The share of a template's words that agree with the document's words from ``first`` to ``last``, in order."""
    entry = lambda place, letter: F.struct(place.alias("place"), letter.alias("letter"))
    known = F.array_distinct(
        F.flatten(F.transform(confirmed, lambda v: F.array(entry(v.place, v.letter), entry(v.place + 1, v.next_letter))))
    )
    spelt = lambda words: F.array_join(F.transform(F.sequence(first, last), lambda i: F.coalesce(words[i], F.lit(UNKNOWN))), "")
    return 1 - F.levenshtein(letters, bound(F.map_from_entries(known), spelt)) / F.length(letters)


def license_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, label, is_phrase, first, last, share)``: what was found, by word places from 0.

    ``share`` is the part of the template's words that agree: 1 for phrases.
    Each text is searched by itself, also if its ``doc_id`` is null or that of another;
    rows that repeat both give their finds once. The votes are written once and read for both kinds of finds.
    """
    diagonals = checkpointed(_diagonals(docs))
    n = F.size("seen")
    phrases = diagonals.filter(F.col("is_phrase") & (n == F.col("pairs"))).withColumn("share", F.lit(1.0))
    order = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEIGHBOURS, F.lit(True))
    merged = (
        diagonals.filter(~F.col("is_phrase") & (n >= CHANCE_SHARE * F.col("pairs")))
        .withColumn("apart", apart.cast("int"))
        .withColumn("alignment", F.sum("apart").over(order))
        .groupBy("doc_id", "text_key", "template", "label", "pairs", "is_phrase", "letters", "alignment")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("n"), F.min("first").alias("first"),
            F.max("last").alias("last"), F.flatten(F.collect_list("confirmed")).alias("confirmed"),
        )
        # Votes from all over a long alignment are no notice: the span must be about as long as the template.
        .filter((F.col("n") >= NOTICE_SHARE * F.col("pairs")) & (F.col("last") - F.col("first") <= 1.5 * F.col("pairs") + 1))
        .withColumn("share", _aligned_share(*map(F.col, ("letters", "confirmed", "first", "last"))))
        .filter(F.col("share") >= NOTICE_SHARE)
    )
    columns = ["doc_id", "text_key", "label", "is_phrase", "first", "last", "share"]
    return phrases.select(columns).unionByName(merged.select(columns))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases, labels and the best score of every document.

    A null text has no words. Each row has the finds of its own text, also if its ``doc_id`` is repeated or null.
    """
    docs = read_table(spark, folder, "documents")
    phrase = F.col("is_phrase")
    labels = lambda chosen: F.array_join(F.array_sort(F.collect_set(chosen)), ",")
    found = license_spans(docs).groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first"))).cast("long").alias("last_word"),
        labels(F.when(phrase, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    counted = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), word_count(F.col("text")).alias("n_words"))
    own = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    joined = counted.join(found, own, "left").drop("text_key", "found_id", "found_key")
    return joined.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
