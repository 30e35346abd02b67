"""The whole chain of stages over a small made-up corpus with odd rows and clashing column names."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from tripleaudit.llm import bpe, credentials

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, own_id long, own_key string, found_id long, round_trip string, stays int"


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    prose = lambda n=60: " ".join(rng.choice(vocabulary) for _ in range(n))
    insult = lambda: f"{prose(20)} you blockhead {prose(20)}"
    # Labelled texts for the classifier, every other one an insult.
    texts = {i: insult() if i % 2 else prose() for i in range(600)}
    item, access = prose(13), "AKIA" + "ABCDEFGH" * 2
    odd = [
        (1_000, prose()), (1_001, f"{item} {prose(20)}"), (1_002, f"{prose()} {access}"), (1_003, None), (1_004, ""), (1_005, prose(20_000)),
        (None, prose()), (None, insult()), (None, item), (0, texts[0]), (1_006, texts[0]),
    ]
    rows = [(i, t, "en", "web", len(t or ""), i, t, i, "kept", 1) for i, t in [*texts.items(), *odd]]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        done = stage(spark, docs, scratch)
        assert name == "tokens" or done.columns == docs.columns, name
        done.write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
    codec = bpe.ForcedBoundaryCodec(bpe.read_definition())
    found = sorted((r.doc_id is None, r.doc_id or 0, codec.decode(r.token_ids)) for r in docs.collect())
    # Null and empty texts have one fingerprint, so the first of them stays; copies leave one row.
    kept = [(i, t) for i, t in texts.items() if i % 2 == 0] + [odd[0], (1_002, odd[2][1].replace(access, credentials.REPLACEMENT)), (1_003, ""), odd[5]]
    assert found == sorted([(False, i, t) for i, t in kept] + [(True, 0, odd[6][1])])
    assert docs.filter("restored").count() == docs.count() and all(np.frombuffer(r.token_ids, "<u4").size == r.n_tokens for r in docs.collect())


def test_an_empty_corpus_stays_empty(spark, scratch):
    for name, columns in (("documents", COLUMNS), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
