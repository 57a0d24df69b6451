"""Personal data in texts, and the words that give it away.

Email addresses, IP addresses, card and phone numbers are found by their form. They
are the protected entities. A word that stands near an entity may tell it as well as
the entity itself: a customer number, a rare name. How well is estimated from the
whole corpus:

* The surprise of an entity is ``-log2 p(entity)``, in documents. Once a word is
  known, ``-log2 p(entity | word)`` bits are left of it; the rest is told. Only
  documents with the word within ``REACH`` words of the entity count for the latter.
* A word that tells at least ``TOLD`` bits and leaves at most ``LEFT`` discloses the
  entity. It is replaced by the kind of word it is, and removed if it leaves next to nothing.
* Copies of one passage are no evidence: the word and the entity must meet in at least
  ``SURROUNDINGS`` passages that differ around the entity.

A disclosing word is treated in every document, with or without the entity.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from roadlens.llm.common import unused_name
from roadlens.llm.decontaminate import words_of
from roadlens.sources.workspace import settled

KINDS = ["email", "ip", "card", "phone", "term"]
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

#: Words on each side of an entity that may give it away.
REACH = 8
#: Bits of surprise that a disclosing word tells at least and leaves at most, and that one to be removed leaves.
TOLD, LEFT, NOTHING_LEFT = 3.0, 1.0, 0.2
#: Different passages in which a word and an entity must meet.
SURROUNDINGS = 3
#: Words, or documents with disclosing words, that are broadcast and not shuffled, at most.
BROADCAST_ROWS = 100_000

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Places of email addresses, leftmost first. Going from @ to @ takes time in
    proportion to the text, also where long runs of letters have no @."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in a text, by start, then kind."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 14 <= len(digits_of(m[0])) <= 19 and passes_luhn(digits_of(m[0]))]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def entity_key(kind: str, written: str) -> str:
    """The same for all ways to write an address or number."""
    return f"{kind}:{written.lower() if kind in ('email', 'ip') else digits_of(written)}"


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with spaces in place of the spans."""
    parts, at = [], 0
    for _, start, end in spans:
        if end > at:
            parts += [text[at:start], " " * (end - max(start, at))]
            at = end
    return "".join([*parts, text[at:]])


def meetings(text: str) -> dict[tuple[str, str | None], str]:
    """(entity, word near it) -> words around the entity, where the two first meet, and
    (entity, None) for the entity itself. Words inside personal data don't count."""
    spans, found = entities(text), {}
    rest = masked(text, spans)
    for kind, start, end in spans:
        key = entity_key(kind, text[start:end])
        found[key, None] = ""
        # REACH words fit here, unless they are no real words.
        before = [m[0].translate(LOWER) for m in WORD.finditer(rest, max(0, start - 40 * REACH), start)][-REACH:]
        after = [m[0].translate(LOWER) for m in WORD.finditer(rest, end, end + 40 * REACH)][:REACH]
        for word in before + after:
            found.setdefault((key, word), " ".join(before + after))
    return found


def _small(rows: DataFrame) -> DataFrame:
    """The same rows, to be broadcast if they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def disclosing_words(docs: DataFrame, told: float = TOLD, left: float = LEFT, surroundings: int = SURROUNDINGS) -> DataFrame:
    """(term, left): the words, A-Z in lower case, that disclose a protected entity in
    the column text, with the bits that they leave of it."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*key, around) for text in batch.column("text").to_pylist() if text for key, around in meetings(text).items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in range(3)], ["entity", "term", "around"])

    # Passages are summed up first, so an entity in very many documents is spread over tasks.
    passages = (docs.select("text").mapInArrow(meet, "entity string, term string, around string")
                .groupBy("entity", "term", F.xxhash64("around").alias("around")).agg(F.count("*").alias("n")))
    counts = settled(passages.groupBy("entity", "term").agg(F.sum("n").alias("n"), F.count("*").alias("passages"))
                     .where((F.col("passages") >= surroundings) | F.col("term").isNull()))
    near = counts.where("term is not null").select("entity", "term", F.col("n").alias("both"))
    entity = counts.where("term is null").select("entity", F.col("n").alias("carriers"))
    # Counted before they are joined: common words stand near many entities and in most documents.
    holding = docs.select(F.explode(F.array_distinct(words_of(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("holders"))
    given = near.join(holding, "term").join(entity, "entity").withColumn("left", -F.log2(F.col("both") / F.col("holders")))
    surprise = -F.log2(F.col("carriers") / F.lit(max(docs.count(), 1)))
    return given.where((F.col("left") <= left) & (surprise - F.col("left") >= told)).groupBy("term").agg(F.min("left").alias("left"))


def sanitised(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``docs`` with ``spans``, the places of personal data and of the disclosing
    ``words`` (term, left) in the column text, in characters and in order, and
    ``clean``, the text with all of them generalised or removed. Columns of these names
    are replaced.

    Personal data becomes its kind, such as [email]; a word becomes [word] or [number].
    Where spans overlap, the first stands for all. A null text has no spans and stays
    null. Rows may share a doc_id or have none."""
    docs = docs.drop("spans", "clean")
    held = docs.select("doc_id", F.explode(F.array_distinct(words_of(F.col("text")))).alias("term")).join(_small(settled(words)), "term")
    terms, key = unused_name(docs, "terms"), unused_name(docs, "held_by")
    per_doc = _small(settled(held.groupBy(F.col("doc_id").alias(key)).agg(F.map_from_entries(F.collect_set(F.struct("term", "left"))).alias(terms))))
    joined = docs.join(per_doc, F.col("doc_id").eqNullSafe(F.col(key)), "left").drop(key)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_cleaned(text, dict(own or ())) for text, own in zip(batch.column("text").to_pylist(), batch.column(terms).to_pylist())]
            kept = batch.drop_columns([terms])
            spans = pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans, _ in found], SPANS_ARROW)
            yield pa.RecordBatch.from_arrays([*kept.columns, spans, pa.array([text for _, text in found], pa.string())], [*kept.schema.names, "spans", "clean"])

    return joined.mapInArrow(clean, StructType([*docs.schema.fields, StructField("spans", SPANS), StructField("clean", StringType())]))


def _cleaned(text: str | None, terms: dict[str, float]) -> tuple[list[tuple[str, int, int]], str | None]:
    if text is None:
        return [], None
    spans, left = entities(text), {}
    if terms:
        for m in WORD.finditer(masked(text, spans)):
            bits = terms.get(m[0].translate(LOWER))
            if bits is not None:
                spans.append(("term", *m.span()))
                left[m.start()] = bits
        spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts.append(text[at:start])
            if kind != "term":
                parts.append(f"[{kind}]")
            elif left[start] > NOTHING_LEFT:
                parts.append("[number]" if text[start:end].isdigit() else "[word]")
        at = max(at, end)
    return spans, "".join([*parts, text[at:]])


def span_digests(found: DataFrame) -> DataFrame:
    """Per document of ``sanitised``: spans of each kind of personal data, a digest of
    these, and all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:-1]]
    base = listed(F.filter("spans", lambda s: s.kind != "term"))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
