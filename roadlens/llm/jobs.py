"""The text operators applied to a folder of tables.

Each function takes (spark, tables_dir) and returns one row per input row with
digests of what the operator made, so that two runs or two versions can be
compared without comparing texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import decontaminate, language, lexical_search, mixing, near_dup, neighbours, personal_data, repeats, suffix_tree, url_filter
from roadlens.sources.tables import read_table

#: Hosts and paths to block or allow; the longest rule that fits an address decides.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of each document, from the checksum of its id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, and whether they make it contaminated."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return decontaminate.judged(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that never sees a quarter of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.fit_language_model(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_filter.judge_pages(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    placed = mixing.with_places(docs, F.array("source")).drop("text")
    plan, sizes, targets = mixing.mixing_plan(placed, mixing.ranked_weights)
    per_source = spark.createDataFrame([(s, int(sizes[s]), float(targets[s])) for s in sizes], "name string, source_size long, target double")
    used = mixing.with_uses(placed, plan)
    return used.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("name")), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose runs of three words are to 85 % the same."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_dup.near_duplicates(docs, words=3, similarity=0.85).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document in passages of 50 that an earlier document has."""
    def digest(table: pa.Table, spans: dict) -> pa.Table:
        rows = []
        for doc, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist()):
            data, own = (text or "").encode(), spans.get(doc, [])
            kept = hashlib.sha256(b"".join(repeats.outside(data, own))).hexdigest()
            rows.append({"doc_id": doc, "n_bytes": len(data), "n_removed": sum(b - a for a, b in own), "n_spans": len(own), "kept_sha256": kept})
        return pa.Table.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.apply_to_repeats(docs, repeats.BYTES, digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document in passages of 13 that an earlier document has."""
    def digest(table: pa.Table, spans: dict) -> pa.Table:
        rows = []
        for doc, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist()):
            words, own = (text or "").encode().split(), spans.get(doc, [])
            kept = [w for part in repeats.outside(words, own) for w in part]
            rows.append({"doc_id": doc, "n_words": len(words), "n_removed": sum(b - a for a, b in own), "kept_sha256": hashlib.sha256(b" ".join(kept)).hexdigest()})
        return pa.Table.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.apply_to_repeats(docs, repeats.WORDS, digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a suffix tree that four fifths of them taught."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = suffix_tree.score_texts(docs.withColumn("taught", fold(F.col("doc_id"), 5) != 1), "taught")
    return scored.withColumn("held_out", fold(F.col("doc_id"), 5) == 1)


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that point in nearly the same direction."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.embedding_duplicates(vectors).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def benchmark_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return lexical_search.best_documents(docs, items, 50)


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the words that give it away."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return personal_data.span_digests(personal_data.sanitised(docs, personal_data.disclosing_words(docs)))
