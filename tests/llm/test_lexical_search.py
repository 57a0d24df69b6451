"""Lexical search against the scores of all documents."""

import math
import random
import re
from collections import Counter

import pytest

from roadlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    """(item, rank, doc_id, score) by scoring every document for every item."""
    held = [(d, Counter(terms(t))) for d, t in docs]
    held = [(d, c) for d, c in held if c]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted, out = {}, set()
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    for item, own in wanted.items():
        scores = []
        for doc, c in held:
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("slices, text_at_once", [(1 << 13, 4 << 20), (64, 50)])
def test_ranks_match_scores_of_all_documents(spark, monkeypatch, slices, text_at_once):
    monkeypatch.setattr(lexical_search, "SLICES", slices)  # few slices: most terms seem present
    monkeypatch.setattr(lexical_search, "TEXT_AT_ONCE", text_at_once)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 70)
    rng = random.Random(1)
    words = ["Été", "x1", "KELVIN", "the", "and", "naïve"] + [f"w{k}" for k in range(200)]
    text = lambda n: rng.choice([" ", "--", ", "]).join(rng.choice(words[: rng.choice([6, 40, 206])]) for _ in range(n))
    docs = [(k, text(rng.choice([0, 1, 5, 30, 200]))) for k in range(400)] + [(400 + k, "the same Copy w7") for k in range(60)]
    docs += [(500, None), (501, "!?"), (None, "w7 w8"), (7, "w7 repeated id"), (502, text(20_000)), (503, "w9 " * 40)]
    items = [(1, "w7 THE été"), (2, None), (3, "nothing here"), (4, ""), (None, "w9 w10 copy"), (5, text(300)), (6, "w1"), (6, "w2 w1"), (6, "w2 w1")]
    found = lexical_search.best_documents(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int"), 20)
    assert {tuple(r) for r in found.collect()} == ranked(docs, items, 20)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.best_documents(some.limit(0), items).count() == 0
    assert lexical_search.best_documents(some, items.limit(0)).count() == 0


def test_bounds_are_never_below_scores():
    rng = random.Random(2)
    texts = [[rng.choice(b"abcdefgh").to_bytes() * rng.randrange(1, 4) for _ in range(rng.choice([1, 9, 80]))] for _ in range(50)]
    corpus = lexical_search.Corpus(50, sum(map(len, texts)), {})
    block = lexical_search.Block(list(range(50)), texts, corpus)
    weights = {b"a": 3, b"bb": 500, b"ccc": 20, b"none": 9}
    held = block.holding(lexical_search.np.array([hash(t) for t in weights]))
    bound = sum(gain * (lexical_search.np.array(list(weights.values())) @ seeming) for gain, seeming in zip(block.gains, held))
    assert all(bound[k] >= block.score(k, weights) for k in range(50))
