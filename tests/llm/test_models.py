"""The classifiers learn from labelled rows and are judged on rows held out from them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripleaudit.llm import quality, toxicity


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up prose: a tenth insults, another tenth is junk; with null and empty texts and labels."""
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    docs, labels = [], []
    for i in range(1_500):
        text = [rng.choice(vocabulary) for _ in range(60)]
        toxic, junk = i % 10 == 1, i % 10 == 2
        if toxic:
            text[rng.randrange(60)] = rng.choice(["blockhead", "numbskull"])
        text = " ".join(f"{w.upper()}!!" if junk else w for w in text)
        docs.append((i, text))
        labels.append((i, int(not junk), int(toxic)))
    docs += [(1_500, None), (1_501, ""), (None, "text without id")]
    labels += [(1_500, None, None), (1_501, 1, 0), (None, 1, 1)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


@pytest.mark.parametrize("name, module", [("toxic", toxicity), ("quality", quality)])
def test_held_out_accuracy(spark, tables, tmp_path, name, module):
    docs, labels = tables
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    query = toxicity.document_toxicity if name == "toxic" else quality.document_quality
    found = query(spark, str(tmp_path))
    assert found.count() == docs.count()
    assert found.filter("score IS NULL OR score < 0 OR score > 1").count() == 0
    rows = found.join(labels, "doc_id").filter("held_out").select("predicted", name).collect()
    assert len(rows) > 200
    assert sum(p == y for p, y in rows) > 0.97 * len(rows)


def test_no_labels_score_alike(tables):
    docs, labels = tables
    assert toxicity.toxicity_model(docs, labels.limit(0))[2] == 0.0
    assert len(quality.quality_model(docs, labels.limit(0)).weights)


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_share_of_good_texts_needs_no_bad_labels(share):
    rng = np.random.default_rng(4)
    good = lambda n: rng.uniform(0.2, 0.6, (n, len(quality.SIGNALS)))
    bad = lambda n: rng.uniform(0.4, 0.8, (n, len(quality.SIGNALS)))
    trusted, unlabelled = good(2_000), np.concatenate([good(int(4_000 * share)), bad(4_000 - int(4_000 * share))])
    halves = rng.random(len(trusted)) < 0.5, rng.random(len(unlabelled)) < 0.5
    assert abs(quality.estimated_prior(trusted, unlabelled, halves) - share) < 0.05
    assert quality.estimated_prior(trusted[:0], unlabelled, (halves[0][:0], halves[1])) == 0.5


def test_ftrl_step_follows_its_formula():
    model = toxicity.FtrlProximal(3, alpha=0.5, beta=1.0, l1=0.1, l2=2.0)
    z, n, w = np.zeros(4), np.zeros(4), np.zeros(4)
    for features, label in [([0, 2], 1), ([0], 0), ([1, 2], 1), ([0, 1, 2], 0)]:
        model.learn(np.array(features), label)
        on = [*features, 3]
        slope = 1 / (1 + np.exp(-sum(w[i] for i in on))) - label
        for i in on:
            z[i] += slope - (np.sqrt(n[i] + slope**2) - np.sqrt(n[i])) / 0.5 * w[i]
            n[i] += slope**2
            w[i] = 0 if abs(z[i]) <= 0.1 else -(z[i] - np.sign(z[i]) * 0.1) / ((1 + np.sqrt(n[i])) / 0.5 + 2)
    assert np.allclose(model.weights(), w)
