"""Groups of similar texts against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tripleaudit.llm import setjoin


def brute_force(texts):
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in texts}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of all lengths with exact copies, and copies with more and more changes."""
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(60))
    found = [None, "", " \n\t", "One", "one", "one two", "ONE two", "one two three", " "]
    for n in (8, 11, 12, 13, 21, 40, 90, 200, 700):
        base = [word() for _ in range(n)]
        chain = base
        for k in range(12):
            found.append(" ".join(edited(rng, base, k * n // 150)))
            chain = edited(rng, chain, max(1, n // 70))
            found.append("  ".join(chain).upper() if k % 3 else "\n".join(chain))
        found += [" ".join(base[:-1]), " ".join(base[1:]), " ".join([*base, "more"])]
    found.append(" ".join(word() for _ in range(40_000)))
    found.append(found[-1] + " end")
    order = list(range(len(found)))
    rng.shuffle(order)
    return dict(zip(order, found))


def test_groups_equal_a_comparison_of_all_pairs(spark, texts):
    rows = [(i, t, 0, "x") for i, t in texts.items()] + [(None, "nobody has these five words", 0, "x"), (7, texts[7], 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int, set_key string")
    found = setjoin.similar_text_groups(docs).collect()
    assert len(found) == len(rows)
    expected = brute_force(texts) | {None: (3, None)}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert len({c for _, c in expected.values()}) < len(expected) - 50
    assert setjoin.similar_text_groups(docs.limit(0)).count() == 0


def test_similar_sets_agree_in_a_segment():
    rng = np.random.default_rng(1)
    for size in (9, 10, 18, 19, 60, 300, 2_000):
        for _ in range(40):
            own = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            swapped = int(rng.integers(0, size // 9 + 2))
            other = np.unique(np.concatenate([own[swapped:], rng.integers(0, 2**63, int(rng.integers(0, swapped + 1)), dtype=np.uint64)]))
            if 100 * len(np.intersect1d(own, other)) >= 90 * len(np.union1d(own, other)) and swapped:
                assert len(np.intersect1d(setjoin.segment_keys(own, 90), setjoin.segment_keys(other, 90)))
