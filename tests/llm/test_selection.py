"""Decontamination, language, URL rules, near duplicates, mixing and embeddings on small made-up rows."""

import math
import random

import pytest

from roadlens.llm import decontaminate, language, mixing, near_dup, neighbours, url_filter

WORDS = [a + b for a in "bcdfghklm" for b in ("a", "en", "ira", "ost", "ulen")]


def prose(rng, n, words=WORDS):
    return " ".join(rng.choice(words) for _ in range(n))


def test_benchmark_words_are_counted_once_and_exactly(spark):
    rng = random.Random(2)
    item, short = prose(rng, 20), "Two words"
    items = spark.createDataFrame([(1, item), (10, item), (2, short), (3, None), (4, "--")], "item_id long, text string")
    docs = [(1, f"{prose(rng, 9)} {item.upper()}!"), (2, " ".join(item.split()[:12])), (3, f"{prose(rng, 60)} two, WORDS"), (4, None), (5, ""), (None, item)]
    found = {r.doc_id: r[1:] for r in decontaminate.judged(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert found == {1: (29, 20, ["1", "10"], True), 2: (12, 0, [], False), 3: (62, 2, ["2"], False), 4: (0, 0, [], False),
                     5: (0, 0, [], False), None: (20, 20, ["1", "10"], True)}
    clashing = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, n_hit int, hit_id int")
    assert sorted(str(r.doc_id) for r in decontaminate.decontaminated(clashing, items).collect()) == ["2", "3", "4", "5"]
    assert decontaminate.judged(clashing, items.limit(0)).where("n_hit > 0").count() == 0


def test_languages_are_told_apart_and_empty_texts_are_not(spark):
    rng = random.Random(3)
    own = {"en": ["the", "with", "that", "shell"], "de": ["und", "schon", "nicht", "zwei"], "fr": ["les", "que", "était", "eaux"], "es": ["los", "que", "niño", "está"]}
    rows = [(k, prose(rng, 30, own[lang]), lang, 1.0) for k, lang in enumerate(list(own) * 20)]
    docs = spark.createDataFrame([*rows, (90, None, "en", 1.0), (91, "12 %", "fr", 1.0), (92, "", None, 1.0)], "doc_id long, text string, lang string, score double")
    judged = language.identify_languages(docs, language.fit_language_model(docs.where("doc_id < 40"))).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 90 else "und") and 0 <= r.score <= 1 for r in judged)
    assert {r.lang_pred for r in language.identify_languages(docs, language.fit_language_model(docs.limit(0))).collect()} == {"und"}


def test_aliases_follow_rules_and_allowing_wins(spark):
    link = '<html><link href="http://b.com/x" rel="canonical"></html>'
    pages = [(1, "http://bad.com/a", None), (2, "https://www.bad.com/a.html?x=1", None), (3, "http://c.com/1", link), (4, "http://b.com/x/", None),
             (5, "http://d.com/", '<meta http-equiv="refresh" content="0; url=http://b.com/x">'), (6, None, None), (7, "no scheme", ""), (8, "http://good.bad.com/ok/1#f", "")]
    rules = spark.createDataFrame([("bad.com", "/", "block"), ("good.bad.com", "/ok", "allow"), ("c.com", "/", "block")], "host string, path string, action string")
    verdict = lambda rules: {r.page_id: r.verdict for r in url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert verdict(rules) == {1: "block", 2: "block", 3: "block", 4: "block", 5: "block", 6: "allow", 7: "allow", 8: "allow"}
    allowed = rules.union(spark.createDataFrame([("d.com", "/", "allow")], rules.schema))
    assert {k: v for k, v in verdict(allowed).items() if k in (3, 4, 5)} == {3: "block", 4: "allow", 5: "allow"}


def test_only_linked_pages_are_aliases(spark):
    refresh = lambda url: f"<meta http-equiv=refresh content=\"0; url='{url}'\">"
    pages = [(1, "http://a.com/item?id=1", refresh("http://bad.com/x")), (2, "http://a.com/item?id=2", ""), (3, "http://a.com/item?id=1#top", ""),
             (4, "http://a.com/docs/old", refresh("new.html")), (5, "http://a.com/docs/new", refresh("//bad.com")), (6, "http://a.com/new", "")]
    rules = spark.createDataFrame([("bad.com", "", "block")], "host string, path string, action string")
    judged = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {r.page_id for r in judged.where("verdict = 'block'").collect()} == {1, 3, 4, 5} and judged.count() == 6


@pytest.mark.parametrize("together", [2000, 7])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(near_dup, "TOGETHER", together)
    rng = random.Random(4)
    texts = ["", None, " \n", "one", "One", "one two", "one two", prose(rng, 3000)]
    for _ in range(3):
        base = prose(rng, 60).split()
        for _ in range(15):
            copy = list(base)
            for k in rng.sample(range(60), rng.randrange(4)):
                copy[k] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [{tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} - {()} for w in ((t or "").lower().split() for t in texts)]
    expected = list(range(len(texts)))
    for a, s in enumerate(sets):
        for b in range(a):
            if s and 100 * len(s & sets[b]) >= 85 * len(s | sets[b]) and expected[a] != expected[b]:
                old, new = max(expected[a], expected[b]), min(expected[a], expected[b])
                expected = [new if x == old else x for x in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dup.near_duplicates(docs, 3, 0.85).collect()}
    assert found == {k: (len(s), e) for k, (s, e) in enumerate(zip(sets, expected))}


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(6)
    rows = [(k, " ".join("w" * rng.randrange(1, 40)), rng.choice(["a", "a", "a", "b", None])) for k in range(600)] + [(900, None, "b"), (901, "", "only empty")]
    placed = mixing.with_places(spark.createDataFrame(rows, "doc_id long, text string, source string"), mixing.F.array("source"))
    runs = []
    for _ in range(2):
        plan, sizes, targets = mixing.mixing_plan(placed, mixing.ranked_weights)
        runs.append({r.doc_id: (r.source, r.size, r.uses) for r in mixing.with_uses(placed, plan).collect()})
    assert runs[0] == runs[1] and len(runs[0]) == len(rows) and math.isclose(sum(targets.values()), sum(sizes.values()))
    for source, target in targets.items():
        assert abs(sum(size * uses for s, size, uses in runs[0].values() if s == source) - target) <= 2
    assert max(uses for _, _, uses in runs[0].values()) <= 3


def test_flow_shares_documents_of_several_sources():
    taken = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 150, "b": 60})
    assert taken == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert mixing.source_targets({"a": 10, "b": 90}, {"a": 9, "b": 1}, 100) == {"a": 30.0, "b": 70.0}


def test_embedding_links_match_all_pairs(spark):
    rng = random.Random(7)
    vectors = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(40)]
    vectors += [[x + rng.gauss(0, 0.15) for x in v] for v in vectors[:5] for _ in range(12)] + [vectors[0], [2 * x for x in vectors[1]]]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    unit = [[x / math.hypot(*v) for x in v] for v in vectors]
    close = [[b for b, w in enumerate(unit) if b != a and sum(x * y for x, y in zip(v, w)) >= 0.95] for a, v in enumerate(unit)]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in neighbours.embedding_duplicates(rows).collect()}
    assert [found[k].n_links for k in range(len(found))] == [len(c) for c in close] + [0, 0, 0, 0, 1, 1]
    assert all(found[a].component_id == found[b].component_id <= min(a, b) for a, c in enumerate(close) for b in c)


def directions(centres, own, weight):
    """Unit vectors near ``centres``: each with ``weight`` of its centre and the rest in ``own`` directions."""
    return [[math.sqrt(weight) * x for x in c] + [math.sqrt(1 - weight) * x for x in o] for c, o in zip(centres, own)]


def test_links_between_tight_clusters_are_kept(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "AUDITED", 0)  # as in a large table, where the audit meets neither cluster
    each, across = 45, 0.96 / 0.99
    axes = [[float(j == k) for j in range(2 * each)] for k in range(2 * each)]
    vectors = directions([[1.0, 0.0]] * each + [[across, math.sqrt(1 - across**2)]] * each, axes, 0.99)
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert {(r.n_links, r.component_id) for r in neighbours.embedding_duplicates(rows).collect()} == {(2 * each - 1, 0)}


def test_pairs_in_a_crowded_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "AUDITED", 0)
    monkeypatch.setattr(neighbours, "TOGETHER", 30)
    axes = [[float(j == k) for j in range(240)] for k in range(240)]
    own = [[0.5 * x + math.sqrt(0.75) * y for x, y in zip(axes[k], axes[120 + k // 2])] for k in range(120)]
    rows = spark.createDataFrame(list(enumerate(directions([[1.0]] * 120, own, 0.84))), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.embedding_duplicates(rows).collect()}
    assert found == {k: (1, k - k % 2) for k in range(120)}
