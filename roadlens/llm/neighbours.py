"""Near-duplicate embeddings by refining a neighbour graph (NN-descent).

Random hyperplanes put vectors into buckets, whose members are compared to give
every vector its first neighbours. Then neighbours of neighbours are compared, round
by round, as long as that finds better ones. A list that is full of links may hide
more of them, so it gets longer each round. Lists only choose what is compared next:
a link that has no place in one still counts. An audit compares a few vectors with all
others and asks for more buckets if links are missing. The links found connect the
vectors into groups; inside a group every pair is counted, in blocks, so that the
number of links is exact however many there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.components import connected_components
from roadlens.sources.workspace import settled

#: Neighbours in a list at first.
NEIGHBOURS = 8
#: Vectors in a part; larger buckets and groups are taken in parts, every two of which are compared.
TOGETHER = 1000
#: Neighbours this much below the threshold still lead to others.
MARGIN = 0.1
MAX_ROUNDS = 4
#: Longest list; groups with more links than that are counted in blocks at the end.
MOST_NEIGHBOURS = 32
#: Vectors in the audit, the share of their links that must be found, and attempts.
AUDITED, RECALL, ATTEMPTS = 100, 0.999, 4


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, size, vector): components as 64-bit floats of a vector of length 1.
    Vectors that are null, zero or hold null or non-finite components are left out."""
    value = F.col("embedding").cast("array<double>")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(value, lambda x: x != 0)

    def scale(table):
        for batch in table:
            rows = [np.array(v) for v in batch.column("value").to_pylist()]
            rows = [v / np.abs(v).max() for v in rows]
            packed = pa.array([(v / np.linalg.norm(v)).tobytes() for v in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([len(v) for v in rows], pa.int32()), packed], ["vec_id", "size", "vector"])

    return vectors.where(fine & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), value.alias("value")).mapInArrow(
        scale, "vec_id long, size int, vector binary")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some of the links in a symmetric matrix that connect all that the whole matrix connects."""
    parent, fresh = np.full(len(linked), -1), np.ones(len(linked), bool)
    for start in np.flatnonzero(linked.any(axis=1)):
        reached = np.array([start] if fresh[start] else [], np.int64)
        fresh[reached] = False
        while len(reached):
            steps = linked[reached] & fresh
            new = np.flatnonzero(steps.any(axis=0))
            parent[new] = reached[steps[:, new].argmax(axis=0)]
            fresh[new] = False
            reached = new
    child = np.flatnonzero(parent >= 0)
    return child, parent[child]


def _bucket_neighbours(points: DataFrame, n: int, threshold: float, seed: int) -> DataFrame:
    """(a, b, cosine) of the best neighbours within buckets, and of links that connect
    all that the bucket's links do, for enough tables of buckets that two linked
    vectors miss each other in all with a chance of 1e-4."""
    bits = max(1, math.ceil(math.log2(max(n, 2) / 300)))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    tables = math.ceil(math.log(1e-4) / math.log(1 - together))

    def place(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                planes = np.random.default_rng([seed, int(size)]).standard_normal((int(size), tables * bits))
                side = (_matrix(own.column("vector")) @ planes > 0).reshape(own.num_rows, tables, bits)
                code = side @ (1 << np.arange(bits, dtype=np.int64)) + (np.arange(tables, dtype=np.int64) << bits)
                for t in range(tables):
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array(code[:, t])], [*own.schema.names, "bucket"])

    def compare(table: pa.Table) -> pa.Table:
        ids, x = table["vec_id"].to_numpy(), _matrix(table["vector"])
        near = x @ x.T
        np.fill_diagonal(near, -1)
        best = np.argsort(-near, axis=1, kind="stable")[:, :NEIGHBOURS]
        chosen = np.zeros(near.shape, bool)
        np.put_along_axis(chosen, best, np.take_along_axis(near, best, axis=1) >= threshold - MARGIN, axis=1)
        chosen[spanning_links(near >= threshold)] = True
        a, b = np.nonzero(chosen)
        return pa.table({"a": ids[a], "b": ids[b], "cosine": near[a, b]})

    placed = points.mapInArrow(place, "vec_id long, size int, vector binary, bucket long")
    counts = placed.groupBy("size", "bucket").agg(F.ceil(F.count("*") / TOGETHER).alias("parts"))
    split = placed.join(counts, ["size", "bucket"]).withColumn("part", F.pmod(F.xxhash64("vec_id", "bucket"), "parts"))
    # A part goes to a task with each other part of its bucket, so that all pairs of the bucket meet.
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda x: (x != F.col("part")) | (F.col("parts") == 1))
    met = split.withColumn("other", F.explode(others)).select(
        "vec_id", "size", "vector", "bucket", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))
    return met.groupBy("size", "bucket", "x", "y").applyInArrow(compare, "a long, b long, cosine double")


def _best(found: DataFrame, threshold: float, most: int) -> tuple[DataFrame, DataFrame]:
    """The best ``NEIGHBOURS`` of each vector, and up to ``most`` if they are links;
    and (a, b) of the links beyond these."""
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    link = F.col("cosine") >= threshold
    ranked = found.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("rank", rank)
    listed = (F.col("rank") <= NEIGHBOURS) | ((F.col("rank") <= most) & link)
    ranked = settled(ranked.select("a", "b", "cosine", listed.alias("listed")).where(F.col("listed") | link))
    return ranked.where("listed").drop("listed"), ranked.where("not listed").select("a", "b")


def _cosines(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """(a, b, cosine) of pairs of vectors of the same size."""
    def multiply(batches):
        for batch in batches:
            x = [[np.frombuffer(v, np.float64) for v in batch.column(c).to_pylist()] for c in ("va", "vb")]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array([float(u @ v) for u, v in zip(*x)], pa.float64())], ["a", "b", "cosine"])

    one = points.select(F.col("vec_id").alias("a"), F.col("size").alias("sa"), F.col("vector").alias("va"))
    two = points.select(F.col("vec_id").alias("b"), F.col("size").alias("sb"), F.col("vector").alias("vb"))
    return pairs.join(one, "a").join(two, "b").where("sa = sb").select("a", "b", "va", "vb").mapInArrow(multiply, "a long, b long, cosine double")


def found_links(points: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """(a, b) of every link in ``found`` or met while comparing neighbours of
    neighbours until the lists get no better."""
    (graph, links), before = _best(found, threshold, NEIGHBOURS), None
    for k in range(1, MAX_ROUNDS + 1):
        both = graph.select("a", "b").union(graph.select("b", "a")).distinct()
        # A vector in very many lists passes on its own neighbours only, so that pairs stay in proportion.
        near = graph.select(F.col("a").alias("b"), F.col("b").alias("c"))
        pairs = both.join(near, "b").where("a <> c").select("a", F.col("c").alias("b")).distinct().join(graph, ["a", "b"], "left_anti")
        new = _cosines(pairs, points).where(F.col("cosine") >= threshold - MARGIN)
        graph, more = _best(graph.union(new), threshold, min(NEIGHBOURS << k, MOST_NEIGHBOURS))
        links = links.union(more)
        now = graph.agg(F.count("*"), F.round(F.sum("cosine"), 6)).first()
        if now == before or not now[0]:
            break
        before = now
    return links.union(graph.where(F.col("cosine") >= threshold).select("a", "b"))


def _missed(points: DataFrame, groups: DataFrame, threshold: float, seed: int) -> tuple[DataFrame, float]:
    """Links of the audited vectors to other groups, and the share of their links
    found. Each ``seed`` audits other vectors."""
    sample = points.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(AUDITED).toArrow()
    ids, sizes = sample["vec_id"].to_numpy(), sample["size"].to_numpy()
    rows = [np.frombuffer(v, np.float64) for v in sample["vector"].to_pylist()]

    def compare(batches):
        for batch in batches:
            own = batch.column("vec_id").to_numpy()
            for size in np.unique(sizes):
                fits = batch.column("size").to_numpy() == size
                if fits.any():
                    x = _matrix(batch.column("vector").filter(pa.array(fits)))
                    asked = np.flatnonzero(sizes == size)
                    a, b = np.nonzero(np.stack([rows[k] for k in asked]) @ x.T >= threshold)
                    pair = ids[asked[a]], own[fits][b]
                    apart = pair[0] != pair[1]
                    yield pa.RecordBatch.from_arrays([pa.array(p[apart]) for p in pair], ["a", "b"])

    links = points.mapInArrow(compare, "a long, b long")
    in_group = links.join(groups.toDF("a", "ga"), "a", "left").join(groups.toDF("b", "gb"), "b", "left")
    judged = settled(in_group.select("a", "b", F.coalesce(F.col("ga") == F.col("gb"), F.lit(False)).alias("found")))
    total, hits = judged.agg(F.count("*"), F.count_if("found")).first()
    return judged.where("not found").select("a", "b"), hits / total if total else 1.0


def embedding_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """vec_id, n_links (other vectors with a cosine of ``threshold`` or more) and
    component_id (the smallest vec_id that links lead to) of every row.

    ``vectors`` has vec_id and embedding. Vectors without a direction (see
    ``unit_vectors``) or id link with nothing; vectors of different sizes neither."""
    all_points = settled(unit_vectors(vectors))
    same = all_points.groupBy("size", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    same = settled(same)
    points = same.select(F.col("first").alias("vec_id"), "size", "vector")
    n, links = points.count(), None
    for attempt in range(ATTEMPTS):
        close = found_links(points, _bucket_neighbours(points, n, threshold, attempt), threshold)
        links = close if links is None else links.union(close)
        groups = settled(connected_components(links))
        missed, recall = _missed(points, groups, threshold, attempt)
        if recall < 1:
            links = links.union(missed)
            groups = settled(connected_components(links))
        if recall >= RECALL:
            break
    counted = _count_in_groups(same.withColumnRenamed("first", "vec_id").join(groups.withColumnRenamed("node", "vec_id"), "vec_id"), threshold)
    copies = same.select("size", "vector", "first", "copies")
    linked = (all_points.join(copies, ["size", "vector"]).join(counted.withColumnRenamed("vec_id", "first"), "first", "left")
              .join(groups.withColumnRenamed("node", "first"), "first", "left")
              .select(F.col("vec_id").alias("id"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component")).distinct())
    return vectors.select("vec_id").join(linked, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", F.col("vec_id").cast("long")).alias("component_id"))


def _count_in_groups(members: DataFrame, threshold: float) -> DataFrame:
    """(vec_id, others): copies of other vectors that each is linked with. Every
    part of a group meets every other part in a task of its own."""
    def count(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        if not mine.num_rows or not theirs.num_rows:
            return pa.table({"vec_id": pa.array([], pa.int64()), "others": pa.array([], pa.int64())})
        ids, other = mine["vec_id"].to_numpy(), theirs["vec_id"].to_numpy()
        near = (_matrix(mine["vector"]) @ _matrix(theirs["vector"]).T >= threshold) & (ids[:, None] != other)
        return pa.table({"vec_id": ids, "others": near @ theirs["copies"].to_numpy()})

    def spread(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias(name)

    parts = members.groupBy("component").agg(F.ceil(F.count("*") / TOGETHER).alias("parts"))
    split = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    columns = ["component", "vec_id", "vector", "copies"]
    mine = split.select(*columns, F.col("part").alias("x"), spread("y"))
    theirs = split.select(*columns, F.col("part").alias("y"), spread("x")).toDF(*columns, "y", "x")
    keys = ["component", "x", "y"]
    return mine.groupBy(keys).cogroup(theirs.groupBy(keys)).applyInArrow(count, "vec_id long, others long").groupBy("vec_id").agg(F.sum("others").alias("others"))
