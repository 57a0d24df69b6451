"""Ranked lexical search of every document for a set of queries, over bit-sliced signatures.

Each document has a row of bits, a Bloom signature of its terms. The rows of a few
thousand documents are kept by column: a slice has one bit of all of them. Where all
slices of a term are set, the document seems to hold the term, and it may do so
wrongly, but never seems to lack one that it holds. Terms that occur at least 2, 4,
8, ... times are entered for each such level, too. So the sum of the query's weighted
slices, level by level, is an upper bound of each document's score, and only documents
whose bound reaches the worst of the best found so far are scored exactly.

Each task keeps its best documents for every query while it reads its part of the
table once; the best of all tasks are ranked at the end.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from roadlens.llm.hashing import STEP, U64, mix
from roadlens.sources.workspace import settled

#: Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Slices of a signature, and how many of them a term sets.
SLICES, HASHES = 1 << 13, 3
#: Levels of a term's frequency: at least 1, 2, 4, 8 and 16 occurrences.
LEVELS = 5
#: Documents, and bytes of their texts, that are searched together.
BLOCK_DOCS, BLOCK_BYTES = 2048, 4 << 20
#: Bytes of query texts that are sent to each task; a larger set of queries takes several passes.
TEXT_AT_ONCE = 4 << 20


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def term_score(tf: int, length_factor: int) -> int:
    """What each unit of a term's weight counts in a document that holds it ``tf`` times."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * length_factor)


class Corpus(NamedTuple):
    """Documents with a term, all their terms, and the documents that hold each query term."""

    documents: int
    terms: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))

    def length_factor(self, n_terms: int) -> int:
        """About 100 for a document of average length, 50 for a very short one."""
        return 50 + 50 * n_terms * self.documents // self.terms


def measured(docs: DataFrame, wanted: frozenset[bytes]) -> Corpus:
    """Statistics of all documents. The result has a number for each wanted term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        holding: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                documents += bool(words)
                terms += len(words)
                holding.update(wanted.intersection(words))
        found = [(None, documents, terms), *((term, n, 0) for term, n in holding.items())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.binary(), pa.int64(), pa.int64()))], ["term", "n", "terms"])

    rows = docs.select("text").mapInArrow(count, "term binary, n long, terms long").groupBy("term").agg(F.sum("n"), F.sum("terms")).collect()
    sums = {r[0] if r[0] is None else bytes(r[0]): (r[1], r[2]) for r in rows}
    documents, terms = sums.pop(None, (0, 0))
    return Corpus(documents, terms, {term: n for term, (n, _) in sums.items()})


class Block:
    """Some documents with their signatures, stored by slice."""

    def __init__(self, ids: list, texts: list[list[bytes]], corpus: Corpus):
        self.ids, self.counts = ids, [Counter(words) for words in texts]
        self.factors = [corpus.length_factor(len(words)) for words in texts]
        bits = np.zeros((SLICES, len(ids)), bool)
        hashes = np.fromiter((hash(term) for counts in self.counts for term in counts), np.int64)
        times = np.fromiter((n for counts in self.counts for n in counts.values()), np.int64)
        doc = np.repeat(np.arange(len(ids)), [len(counts) for counts in self.counts])
        for level in range(LEVELS):
            often = times >= 1 << level
            for at in slice_numbers(hashes[often], level):
                bits[at, doc[often]] = True
        self.slices = np.packbits(bits, axis=1)
        # What a unit of weight gains at most from each level to the next, for each document.
        most = [0, *((2 << level) - 1 for level in range(LEVELS - 1))]
        steps = np.array([[term_score(tf, f) for tf in most] + [1_000_000] for f in self.factors], np.float64)
        self.gains = np.diff(steps.reshape(-1, LEVELS + 1), axis=1).T

    def holding(self, hashes: np.ndarray) -> np.ndarray:
        """(level, term, document): whether the document seems to hold the term so often."""
        found = [np.bitwise_and.reduce([self.slices[at] for at in slice_numbers(hashes, level)]) for level in range(LEVELS)]
        return np.unpackbits(np.stack(found), axis=2, count=len(self.ids))

    def score(self, doc: int, weights: dict[bytes, int]) -> int:
        held, factor = self.counts[doc], self.factors[doc]
        return sum(w * term_score(held[term], factor) for term, w in weights.items() if term in held)


def slice_numbers(hashes: np.ndarray, level: int) -> list[np.ndarray]:
    seeds = (np.arange(1, HASHES + 1, dtype=U64) + U64(HASHES * level)) * STEP
    return [(mix(hashes.astype(U64) + seed) % U64(SLICES)).astype(np.int64) for seed in seeds]


def search_block(block: Block, queries: list[dict[bytes, int]], best: list[list[tuple]], k: int) -> None:
    """Put the block's documents into ``best``, for each query a heap of up to ``k``
    (score, -id, id) with the worst first."""
    for weights, heap in zip(queries, best):
        if not weights:
            continue
        seeming = block.holding(np.fromiter(map(hash, weights), np.int64, len(weights)))
        weight = np.fromiter(weights.values(), np.float64, len(weights))
        bound = sum(gain * (weight @ held) for gain, held in zip(block.gains, seeming))
        for doc in np.argsort(-bound, kind="stable").tolist():
            if bound[doc] <= 0 or (len(heap) == k and bound[doc] < heap[0][0]):
                break
            if len(heap) == k and (bound[doc], -block.ids[doc]) < heap[0][:2]:
                continue
            score = block.score(doc, weights)
            entry = (score, -block.ids[doc], block.ids[doc])
            if score > 0 and len(heap) < k:
                heapq.heappush(heap, entry)
            elif score > 0 and entry > heap[0]:
                heapq.heapreplace(heap, entry)


def blocks_of(batches: Iterator[pa.RecordBatch], corpus: Corpus) -> Iterator[Block]:
    """Documents that hold terms, in blocks of a bounded size; a longer text comes alone."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            words = terms_of(text.as_py())
            if not words or doc_id is None:
                continue
            length = len(text.as_buffer())
            if ids and (len(ids) == BLOCK_DOCS or size + length > BLOCK_BYTES):
                yield Block(ids, texts, corpus)
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(words)
            size += length
    if ids:
        yield Block(ids, texts, corpus)


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """For each item of ``queries`` (item_id, text) its ``k`` highest-scoring rows of
    ``docs`` (doc_id, text): item_id, rank from 1, doc_id and score.

    A query's terms count once each; the more seldom a term is among the documents,
    the more it weighs, and each further occurrence in a document adds less, less so in
    long ones. Equal scores are ranked by doc_id. Documents without any of the terms
    are left out, so an item may have fewer rows, or none: such as one whose text is
    null or has no term. Rows that share an item_id (null is one, too) are one item
    with the terms of all. Rows of ``docs`` count as documents even if they repeat one;
    those without a doc_id count in the statistics, but are not ranked."""
    spark = docs.sparkSession
    items = queries.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // TEXT_AT_ONCE + 1
    items = settled(items.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts))))
    kind = StructType([StructField("item", queries.schema["item_id"].dataType), StructField("doc_id", docs.schema["doc_id"].dataType)]).add("score", "long")
    found = spark.createDataFrame([], kind)
    for part in range(parts):
        rows = items.where(F.col("part") == part).collect()
        found = found.union(_best_of_tasks(docs, [(r["item_id"], frozenset(terms_of(r["text"]))) for r in rows], k, kind))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(F.col("item").alias("item_id"), "rank", "doc_id", "score")


def _best_of_tasks(docs: DataFrame, items: list[tuple], k: int, kind: StructType) -> DataFrame:
    corpus = measured(docs, frozenset().union(*(terms for _, terms in items)))
    queries = [{term: corpus.weight(term) for term in sorted(terms) if corpus.holding.get(term)} for _, terms in items]
    names = [name for name, _ in items]
    schema = to_arrow_schema(kind)
    shared = docs.sparkSession.sparkContext.broadcast((corpus._replace(holding={}), names, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, names, queries = shared.value
        best: list[list[tuple]] = [[] for _ in queries]
        for block in blocks_of(batches, corpus):
            search_block(block, queries, best, k)
        rows = [{"item": name, "doc_id": doc, "score": score} for name, heap in zip(names, best) for score, _, doc in heap]
        yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select("doc_id", "text").mapInArrow(search, kind)
