"""Personal data against its plain patterns, and disclosing words on made-up records."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from roadlens.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    total = 0
    for k, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + k % 2)
        total += value // 10 + value % 10
    return total % 10 == 0


def by_patterns(text):
    keep = {
        "email": lambda t, d: True,
        "ip": lambda t, d: all(int(p) <= 255 for p in t.split(".")),
        "card": lambda t, d: 14 <= len(d) <= 19 and luhn(d),
        "phone": lambda t, d: 10 <= len(d) <= 15,
    }
    found = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if keep[kind](m[0], re.sub("[^0-9]", "", m[0]))]
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "Z_", "@", "b.c", ".", "-", " ", "+", "1", "25", "256", "0", "(", ")", "é", "٣", "4111 1111 1111 1111", "10.0.0.1", "+49 30 1234567", "x@y.org"]), max_size=25).map("".join))
def test_spans_are_those_of_the_plain_patterns(text):
    assert personal_data.entities(text) == by_patterns(text)


def test_long_texts_take_time_in_proportion():
    text = "a" * 300_000 + " " + "7" * 300_000 + " " + "1.1 " * 100_000 + "@" * 1000
    assert personal_data.entities(text) == []


def test_words_that_give_an_entity_away_go_everywhere(spark):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in "bdfgk" for b in ("an", "el", "is", "or", "um")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    # Made-up records: Quillon is only named beside one address; "mail" stands beside all of them.
    rows = [f"{prose(20)} Quillon mail q.{k % 2}@example.org {prose(12)}".replace(f"q.{k % 2}", "q.n") for k in range(6)]
    rows += [f"{prose(20)} mail other{k}@example.org {prose(12)}" for k in range(30)]
    rows += [f"{prose(9)} copied Zephyrine hidden@example.org same end"[-60:]] * 40  # copies are no evidence
    rows += [prose(40) for _ in range(60)] + ["quillon, once more", None, "", "!"]
    docs = spark.createDataFrame([(k if k else None, t, 1, "x") for k, t in enumerate(rows)], "doc_id long, text string, spans int, terms string")
    disclosing = {r.term: r.left for r in personal_data.disclosing_words(docs).collect()}
    assert set(disclosing) == {"quillon"} and 0 < disclosing["quillon"] < 1
    found = {r.doc_id: r for r in personal_data.sanitised(docs, personal_data.disclosing_words(docs)).collect()}
    assert len(found) == len(rows) and {r.terms for r in found.values()} == {"x"}
    alone = found[len(rows) - 4]
    assert [tuple(s) for s in alone.spans] == [("term", 0, 7)] and alone.clean == "[word], once more"
    assert " [word] mail [email] " in found[1].clean and " [word] mail [email] " in found[None].clean
    assert found[len(rows) - 3].clean is None and found[len(rows) - 2].clean == "" and found[len(rows) - 1].spans == []
    assert found[50].clean.endswith("Zephyrine [email] same end")
    empty = docs.limit(0)
    assert personal_data.sanitised(empty, personal_data.disclosing_words(empty)).count() == 0


def test_digest_lists_all_spans(spark):
    docs = spark.createDataFrame([(1, "é x@y.org 10.0.0.1"), (2, None)], "doc_id long, text string")
    words = spark.createDataFrame([("é", 0.0)], "term string, left double")
    first, second = personal_data.span_digests(personal_data.sanitised(docs, words)).orderBy("doc_id").collect()
    import hashlib
    assert first[:5] == (1, 1, 1, 0, 0) and first.spans == "term:0:1,email:2:9,ip:10:18"
    assert first.base_sha256 == hashlib.sha256(b"email:2:9,ip:10:18").hexdigest() and second[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
