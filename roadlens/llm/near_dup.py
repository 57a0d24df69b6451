"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

A document's set holds its distinct runs of words. Documents with equal sets are
one from the start. For the others, bands of minimum hashes find candidates; the
candidates' packed low bits, corrected for chance, rule out most pairs; and exact
set sizes decide the rest. Only links that join two groups are written, so a
large group of copies costs as many links as it has members, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.hashing import U64, hash_runs, hash_words, in_batches, mix
from roadlens.operators.components import connected_components
from roadlens.sources.workspace import settled

#: Minimum hashes in a band. Unrelated texts share a band by chance with similarity ** ROWS.
ROWS = 5
#: Chance that a pair just at the threshold shares no band.
MISS = 1e-6
#: Low bits kept of each minimum.
BITS = 2
#: Candidates compared in one task; larger groups are split.
TOGETHER = 2000


def n_bands(similarity: float) -> int:
    return max(1, math.ceil(math.log(MISS) / math.log(1 - min(similarity, 0.999) ** ROWS)))


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words, A-Z in
    lower case. A shorter text is one run; a text without words has none."""
    for begin, end in in_batches(texts):
        found = hash_words(texts[begin:end], lower=True)
        runs = hash_runs(found.hashes, words)
        for a, b in zip(found.first[:-1], found.first[1:]):
            yield np.unique(runs[a : b - words + 1]) if b - a >= words else hash_runs(found.hashes[a:b], b - a) if b > a else runs[:0]


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """``count`` minimum hashes of a set, 32 bits each."""
    seeds = mix(np.arange(1, 2 * count + 1, dtype=U64)).astype(np.uint32)
    factor, offset = seeds[:count] | np.uint32(1), seeds[count:]
    low = (shingles >> U64(32)).astype(np.uint32)
    parts = [(low[k : k + 512] * factor[:, None] + offset[:, None]).min(axis=1) for k in range(0, len(low), 512)]
    return np.min(parts, axis=0)


def pack_low_bits(values: np.ndarray) -> bytes:
    return np.packbits((values[:, None] >> np.arange(BITS, dtype=np.uint32) & 1).astype(np.uint8)).tobytes()


def estimated_similarity(one: np.ndarray, others: np.ndarray, count: int) -> np.ndarray:
    """Similarity of packed signatures (rows of bytes): the share of equal
    minima, less the equal ones to expect by chance."""
    differ = np.unpackbits(one ^ others, axis=1)[:, : count * BITS].reshape(len(others), count, BITS).any(axis=2)
    return (1 - differ.mean(axis=1) - 2.0**-BITS) / (1 - 2.0**-BITS)


def signatures(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """doc_id, n_shingles, same (a hash of the whole set) and bands (hashes;
    none for an empty set)."""
    bands = n_bands(similarity)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, least = [], [], np.zeros((batch.num_rows, bands * ROWS), np.uint32)
            for k, s in enumerate(shingle_sets([(t or "").encode() for t in batch.column("text").to_pylist()], words)):
                sizes.append(len(s))
                same.append(int((s * (s >> U64(32) | U64(1))).sum(dtype=U64).astype(np.int64)))
                if len(s):
                    least[k] = minima(s, bands * ROWS)
            keys = [row if size else [] for row, size in zip(_band_keys(least), sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n_shingles long, same long, bands array<long>")


def _band_keys(least: np.ndarray) -> np.ndarray:
    """A hash for each band of each row of minima."""
    rows = least.reshape(len(least), -1, ROWS).astype(U64)
    total = np.arange(1, rows.shape[1] + 1, dtype=U64)
    for k in range(ROWS):
        total = mix(total * U64(31) + rows[:, :, k])
    return total.astype(np.int64)


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    Documents are linked when the shared part of their shingle sets is at least
    ``similarity`` of the union; component_id is the smallest doc_id that links
    lead to. Texts without words, and rows without a doc_id, are linked with
    nothing (component_id: their own doc_id). Rows that repeat a doc_id count as
    one document.
    """
    signed = settled(signatures(docs, words, similarity))
    with_words = signed.where("n_shingles > 0 and doc_id is not null")
    first = with_words.groupBy("n_shingles", "same").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    first = settled(first)
    copies = with_words.join(first.drop("bands"), ["n_shingles", "same"]).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    keys = first.select("first", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("first").alias("hub"), F.max("first").alias("last")).where("hub < last")
    groups = connected_components(keys.join(hubs, "key").where("first <> hub").select(F.col("first").alias("a"), F.col("hub").alias("b")))
    links = _confirmed_links(docs, groups, words, similarity)
    components = connected_components(copies.union(links)).withColumnRenamed("node", "doc_id")
    return signed.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of each component."""
    found = near_duplicates(docs, words, similarity).where("doc_id <> component_id").select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(found, docs["doc_id"] == found["dropped"], "left_anti")


def _confirmed_links(docs: DataFrame, groups: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links (a, b) that connect what is similar within each group of candidates
    (node, component).

    A group is compared in parts of about ``TOGETHER`` documents, then what has
    not joined the group's largest cluster is compared with every part. So any
    two similar documents end up connected, and the work for a group of any size
    grows with its members times those that stay apart."""
    bands = n_bands(similarity)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets([t.encode() for t in batch.column("text").to_pylist()], words)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("component"), pa.array(sets, pa.binary())], ["node", "component", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = groups.join(docs.select(F.col("doc_id").alias("node"), "text").where("text is not null"), "node").select("node", "component", "text")
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / TOGETHER).alias("parts"))
    split = groups.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    members = settled(texts.mapInArrow(shingle, f"node {kind}, component {kind}, shingles binary").join(split.drop("component"), "node"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(joining_links(group, similarity, bands * ROWS), columns=["a", "b"])

    pairs = f"a {kind}, b {kind}"
    within = settled(members.withColumn("late", F.lit(False)).groupBy("component", "part").applyInPandas(compare, pairs))
    large = members.where("parts > 1")
    if large.isEmpty():
        return within
    clusters = connected_components(within).withColumnRenamed("component", "cluster")
    placed = large.join(clusters, "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    sizes = placed.groupBy("component", "cluster").count()
    largest = sizes.groupBy("component").agg(F.max_by("cluster", F.struct("count", "cluster")).alias("largest"))
    apart = placed.join(largest, "component").where("cluster <> largest").withColumn("batch", F.pmod(F.xxhash64("node", F.lit(1)), "parts"))
    batches = apart.select("component", "batch", "parts").distinct()
    columns = ["component", "part", "batch", "node", "shingles", "late"]
    late = apart.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumn("late", F.lit(True)).select(columns)
    early = large.join(batches.select("component", "batch"), "component").withColumn("late", F.lit(False)).select(columns)
    across = late.union(early).groupBy("component", "part", "batch").applyInPandas(compare, pairs)
    return within.union(settled(across))


def joining_links(group: pd.DataFrame, similarity: float, count: int) -> list[tuple]:
    """Pairs of similar members (columns node, shingles, late), as many as it
    takes to connect all that are. If any are late, only those are compared with the rest."""
    group = group.sort_values(["late", "node"], ascending=[False, True]).drop_duplicates("node")
    nodes, sets = group["node"].to_list(), [np.frombuffer(s, U64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    packed = np.frombuffer(b"".join(pack_low_bits(minima(s, count)) for s in sets), np.uint8).reshape(len(sets), -1)
    # Five standard errors of the estimate below the threshold.
    share = similarity + (1 - similarity) * 2.0**-BITS
    least = similarity - 5 * math.sqrt(share * (1 - share) / count) / (1 - 2.0**-BITS)
    cluster, links, marked = np.arange(len(sets)), [], np.zeros(ids.max() + 1, bool)
    turns = int(group["late"].sum()) or len(sets)
    for k in range(turns):
        open_ = np.flatnonzero(cluster != cluster[k])
        open_ = open_[(open_ > k) & (np.minimum(sizes[open_], sizes[k]) >= similarity * np.maximum(sizes[open_], sizes[k]) - 1)]
        open_ = open_[estimated_similarity(packed[k], packed[open_], count) >= least] if len(open_) else open_
        if not len(open_):
            continue
        own = ids[starts[k] : starts[k] + sizes[k]]
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[ids[starts[j] : starts[j] + sizes[j]]]) for j in open_])
        marked[own] = False
        # In whole numbers where the threshold is a whole percentage, so that ties count.
        for j in open_[1e6 * shared >= round(1e6 * similarity) * (sizes[open_] + sizes[k] - shared)]:
            if cluster[j] != cluster[k]:
                links.append((nodes[k], nodes[j]))
                cluster[cluster == cluster[j]] = cluster[k]
    return links
