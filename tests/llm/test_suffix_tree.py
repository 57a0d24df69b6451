"""The suffix tree against a plain one that holds all contexts in dictionaries, on small made-up texts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from roadlens.llm import suffix_tree
from roadlens.llm.suffix_tree import DEPTH, FINE, GAIN, PRIOR

SCHEMA = "doc_id long, text string, taught boolean"


def plain_tree(rows):
    """Counts of all runs of tokens in taught texts, and the contexts that are states."""
    texts = [[*(text or "").lower().split(), None] for _, text, taught in rows if taught]
    runs = Counter(tuple(t[a:b]) for t in texts for b in range(1, len(t) + 1) for a in range(max(0, b - DEPTH - 1), b))
    words = {run: n for run, n in runs.items() if len(run) == 1}
    room = sum(words.values()) + 0.5 * (len(words) + 1)
    gains = defaultdict(int)
    for text in texts:
        for k, word in enumerate(text):
            shorter = (runs[(word,)] + 0.5) / room
            for depth in range(1, min(k, DEPTH) + 1):
                context = tuple(text[k - depth : k])
                if runs[context] > 1:
                    longer = (runs[(*context, word)] - 1 + PRIOR * shorter) / (runs[context] - 1 + PRIOR)
                    gains[context] += round(FINE * math.log2(longer / shorter))
                    shorter = longer
    return runs, room, {context for context, gain in gains.items() if gain >= GAIN * FINE}


def chance(tree, before, word):
    runs, room, states = tree
    p = (runs[(word,)] + 0.5) / room
    for depth in range(1, min(len(before), DEPTH) + 1):
        context = tuple(before[-depth:])
        if context in states:
            p = (runs[(*context, word)] + PRIOR * p) / (runs[context] + PRIOR)
    return p


def made_up(n, seed=8):
    rng = random.Random(seed)
    words = [a + b for a in "bcdfgh" for b in ("a", "en", "ira")]
    phrases = [" ".join(rng.choices(words, k=6)) for _ in range(n // 4)]
    texts = [" ".join(rng.choice([rng.choice(phrases), rng.choice(words), "x after-x", "Y after-y"]) for _ in range(15)) for _ in range(n)]
    return [(k, text, k % 4 > 0) for k, text in enumerate(texts)]


@pytest.mark.parametrize("part", [1 << 20, 50])
def test_scores_match_a_plain_tree(spark, monkeypatch, part):
    monkeypatch.setattr(suffix_tree, "PART", part)
    rows = [*made_up(60), (100, None, False), (101, "", True), (102, " \n", None), (103, "never seen before", False), (104, "ba " * 3000, True), (104, "ba", False)]
    tree = plain_tree(rows)
    assert {len(s) for s in tree[2]} == {1, 2, 3}
    found = suffix_tree.score_texts(spark.createDataFrame(rows, SCHEMA), "taught").collect()
    expected = []
    for doc, text, _ in rows:
        text = [*(text or "").lower().split(), None]
        known = [tree[0][(w,)] for w in text]
        expected.append((doc, len(text), sum(n > 0 for n in known), sum(math.log10((n + 0.5) / tree[1]) for n in known),
                         sum(math.log10(chance(tree, text[:k], w)) for k, w in enumerate(text))))
    for row, right in zip(sorted(found, key=lambda r: (r.doc_id, r.n_tokens)), sorted(expected)):
        assert (row.doc_id, row.n_tokens, row.n_known) == right[:3]
        assert (row.base_score, row.score) == pytest.approx(right[3:], rel=1e-9)
    assert len(found) == len(rows)


def test_chances_add_up_and_more_text_gives_more_states():
    tree = plain_tree(made_up(60))
    words = [run[0] for run in tree[0] if len(run) == 1]
    for before in (["x"], ["Y", "after-y"], list(next(s for s in tree[2] if len(s) == 3))):
        assert sum(chance(tree, before, w) for w in [*words, "unknown"]) == pytest.approx(1)
    assert len(plain_tree(made_up(600))[2]) > 5 * len(tree[2])


def test_a_text_seen_before_scores_higher(spark):
    rows = [(k, " ".join(f"w{random.Random(k).randrange(10**6)}x{j}" for j in range(40)), True) for k in range(20)]
    again = [(k + 100, text, True) for k, text, _ in rows[:5]]
    scored = {r.doc_id: r for r in suffix_tree.score_texts(spark.createDataFrame(rows + again, SCHEMA), "taught").collect()}
    assert min(scored[k].score - scored[k].base_score for k in range(5)) > 20 > max(scored[k].score - scored[k].base_score for k in range(5, 20))


def test_nothing_taught_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", False), (2, None, None)], SCHEMA)
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in suffix_tree.score_texts(docs, "taught").collect()} == {(1, 3, 0, 0), (2, 1, 0, 0)}
    assert suffix_tree.score_texts(docs.limit(0), "taught").collect() == []


def test_hashes_and_answers_are_shuffled_once(spark):
    """Each round reads what earlier ones have sent where it lies: seven shuffles write, and none of them for a union."""
    scored = suffix_tree.score_texts(spark.createDataFrame(made_up(60), SCHEMA), "taught")
    scored.collect()
    plan = scored._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    written = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    assert len({line.split("plan_id=")[1] for line in written}) == 7 and "Union" in plan
