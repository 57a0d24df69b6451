"""Benchmark decontamination: find test passages inside training documents.

Every benchmark item is cut into windows of ``window`` consecutive words (an
item with fewer words is one window), and the windows' hashes form a set that is
broadcast while it stays under ``BROADCAST_WINDOWS`` rows and shuffled beyond
that. Documents are scanned word by word: only where a window's longest word
stands, the window around it is hashed and looked up, and a hit counts only when
the words themselves are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import ascii_lower, split_words
from roadlens.sources.workspace import settled

#: What separates words: ASCII but letters and digits. Capitals do, too, so lower-case the text first.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same for text that still has its capitals.
CASED_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13
#: About 1 GB of window rows; a larger benchmark is joined by shuffling.
BROADCAST_WINDOWS = 4_000_000


def words_of(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def word_count(text: Column) -> Column:
    return F.size(split_words(text, CASED_SEPARATORS)).cast("long")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document with benchmark words: doc_id, n_hit (words inside
    any occurrence of a window) and items (ids of the items that occur, sorted
    as strings).

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored. Null or wordless texts neither hit nor are hit. Documents are
    told apart by doc_id (null is an id like any other): repeated rows of one
    text give the same result as one row.
    """
    known = settled(_test_windows(items, window))
    places = known.select("longest", "offset", "size").distinct()
    if known.count() <= BROADCAST_WINDOWS:
        known, places = F.broadcast(known), F.broadcast(places)
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    scanned = words.select("doc_id", "words", F.posexplode("words").alias("at", "longest")).join(places, "longest")
    begun = scanned.withColumn("pos", F.col("at") - F.col("offset")).where("pos >= 0 and pos + size <= size(words)")
    seen = F.slice("words", F.col("pos") + 1, F.col("size"))
    hits = (begun.withColumn("hash", F.xxhash64(seen)).join(known.drop("longest", "offset"), ["hash", "size"])
            .where(seen == F.col("test_words")))
    covered = F.flatten(F.collect_set(F.sequence("pos", F.col("pos") + F.col("size") - 1)))
    return hits.groupBy("doc_id").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("items"))


def judged(docs: DataFrame, items: DataFrame, window: int = WINDOW, min_share: float = 0.05) -> DataFrame:
    """Every document's doc_id, n_words, n_hit, items and ``contaminated``: at
    least one hit word, and hits making up ``min_share`` of its words."""
    found = contamination(docs, items, window).withColumnRenamed("doc_id", "hit_id")
    counted = docs.select("doc_id", word_count(F.col("text")).alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * min_share)).alias("contaminated"))


def decontaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, min_share: float = 0.05) -> DataFrame:
    """``docs`` without the contaminated documents."""
    found = contamination(docs, items, window).withColumnRenamed("doc_id", "hit_id")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["hit_id"]) & (found["n_hit"] >= word_count(docs["text"]) * min_share), "left_anti")


def _test_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows of the items: test_words, size, hash, the longest word
    with its offset, and found, the ids of the items that hold it."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    words = words.withColumn("size", F.least(F.size("words"), F.lit(window)))
    starts = words.select("item_id", "words", "size", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("pos"))
    cut = starts.select("item_id", "size", F.slice("words", F.col("pos") + 1, F.col("size")).alias("test_words"))
    longest = F.array_max(F.transform("test_words", lambda w, k: F.struct(F.length(w).alias("length"), w.alias("word"), k.alias("offset"))))
    return (cut.groupBy("size", "test_words").agg(F.array_compact(F.collect_set("item_id")).alias("found"))
            .withColumn("longest", longest)
            .select("size", "test_words", "found", F.xxhash64("test_words").alias("hash"), "longest.offset", F.col("longest.word").alias("longest")))
