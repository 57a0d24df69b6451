"""Periodic runs against a comparison of every pair of words."""

import hashlib
import random

import numpy as np
import pytest

from roadlens.llm import periodic_runs


def all_runs(words, least=12):
    """(start, length, period) from the definition."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for k in range(len(words) - q + 1):
            if k == len(words) - q or words[k] != words[k + q]:
                if k - start + q >= max(least, 2 * q):
                    found.setdefault((start, k + q - start), q)
                start = k + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def periodic_text(rng, n, vocabulary):
    """A made-up text with parts that come again, some of them periodic inside."""
    words = []
    while len(words) < n:
        block = [rng.choice(vocabulary) for _ in range(rng.randrange(1, max(2, n // 4)))]
        if rng.random() < 0.4:
            block = block[:3] * rng.randrange(1, 9) + block[:1]
        words += block * rng.choice([1, 1, 2, 2, 3]) + block[: rng.randrange(len(block))]
    return words[:n]


@pytest.mark.parametrize("seeds", [4, 0, 1000])
def test_every_run_is_found(monkeypatch, seeds):
    monkeypatch.setattr(periodic_runs, "SEEDS", seeds)  # 0: fixed places only, 1000: minima only
    rng = random.Random(seeds)
    for turn in range(60):
        n, vocabulary = rng.choice([0, 1, 11, 12, 40, 200, 600]), list(range(rng.choice([1, 2, 3, 50])))
        words = periodic_text(rng, n, vocabulary) if turn % 5 else [rng.choice(vocabulary) for _ in range(n)]
        found = periodic_runs.find_runs(np.array([*words, -1], np.int64), n)
        assert [(s, e - s, q) for s, e, q in zip(*(c.tolist() for c in found))] == all_runs(words)


def test_runs_stay_within_documents_and_texts_collapse(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "la " * 11, "la " * 12, "é b\t" * 9 + "end", "same words here", "same words here"]
    texts += [" ".join(map(str, periodic_text(rng, n, range(4)))) for n in (30, 300, 900)] + ["x y z " * 30_000]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.with_runs(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts[:-1]):
        words = (text or "").split()
        runs = all_runs(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(r) for r in found[k].runs] == runs
        assert found[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert [tuple(r) for r in found[len(texts) - 1].runs] == [(0, 90_000, 3)] and found[len(texts) - 1].collapsed == "x y z"
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0


def test_digests_name_the_longest_run(spark):
    text = "a b " * 7 + "c " * 14 + "d"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = (r[1:] for r in periodic_runs.run_digests(periodic_runs.with_runs(docs)).orderBy("doc_id").collect())
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert first == (2, 0, 14, 2, 7000, digest("0,14,2\n14,14,1\n"), digest("a b c d"))
    assert second == (0, None, None, None, None, digest(""), digest(""))
