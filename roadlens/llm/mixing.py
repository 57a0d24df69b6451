"""Mixing sources to target weights, with documents that belong to several.

Documents are summed up by membership pattern (the set of sources they belong
to). A min-cost flow routes each pattern's words to the sources' quotas: the
first use of a document is free, each repetition costs more than the last, so
repetition spreads evenly and only where a quota needs it. Seeded hashes then
pick the documents, and reruns pick the same ones.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.common import split_words
from roadlens.sources.workspace import settled

#: Uses of one document at most; the cost of each use of a word.
USE_COSTS = (0, 1, 3)
#: Distinct membership patterns that are planned at once on the driver.
MAX_PATTERNS = 100_000
#: A pattern's words are summed in 2 ** RANGE_BITS ranges of places to find where its share ends.
RANGE_BITS = 12
#: Documents added one by one to a pattern's share once the next in line would exceed it.
FILLERS = 3


def source_targets(sizes: dict, weights: dict, total: float, most: float = len(USE_COSTS)) -> dict:
    """Words for each source: ``total`` shared by weight, none above ``most``
    times the source's size; what is cut off is shared again by weight."""
    targets, free, left = {}, {s for s in sizes if weights[s] > 0}, float(total)
    while free:
        share = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * share > most * sizes[s]}
        if not full:
            targets |= {s: weights[s] * share for s in free}
            break
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def route(patterns: dict[tuple, int], quotas: dict, costs: tuple = USE_COSTS) -> dict[tuple, int]:
    """Words to take from each pattern: the cheapest flow that fills the quotas
    as far as the patterns reach. ``patterns`` maps tuples of sources to words."""
    begin, end = ("begin",), ("end",)
    room, cost, near = {}, {}, {}

    def arc(a, b, capacity, price):
        # Parallel arcs of one pattern differ by price, so the middle node keeps them apart.
        room[a, b], room[b, a] = capacity, 0
        cost[a, b], cost[b, a] = price, -price
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)

    for pattern, words in patterns.items():
        for use, price in enumerate(costs):
            arc(begin, ("use", pattern, use), words, price)
            arc(("use", pattern, use), ("pattern", pattern), words, 0)
        for source in pattern:
            arc(("pattern", pattern), ("source", source), words * len(costs), 0)
    for source, quota in quotas.items():
        arc(("source", source), end, round(quota), 0)
    while True:
        best, before, queue, queued = {begin: 0}, {}, deque([begin]), {begin}
        while queue:
            a = queue.popleft()
            queued.discard(a)
            for b in near.get(a, ()):
                if room[a, b] > 0 and best[a] + cost[a, b] < best.get(b, float("inf")):
                    best[b], before[b] = best[a] + cost[a, b], a
                    if b not in queued:
                        queue.append(b)
                        queued.add(b)
        if end not in best:
            break
        path, b = [], end
        while b != begin:
            path.append((before[b], b))
            b = before[b]
        moved = min(room[step] for step in path)
        for a, b in path:
            room[a, b] -= moved
            room[b, a] += moved
    return {p: sum(room[("use", p, use), begin] for use in range(len(costs))) for p in patterns}


def with_places(docs: DataFrame, sources: Column, seed: int = 0) -> DataFrame:
    """``docs`` with size (words), pattern (the sorted ``sources`` of the
    document, a null standing for a missing one) and place, a seeded random
    number that only depends on doc_id."""
    return docs.withColumns({"size": F.size(split_words(F.col("text"))).cast("long"), "pattern": F.array_sort(F.array_distinct(sources)),
                             "place": F.xxhash64(F.lit(seed), F.col("doc_id"))})


def mixing_plan(placed: DataFrame, weigh: Callable[[set], dict]) -> tuple[DataFrame, dict, dict]:
    """How often to use which documents: (plan, source sizes, source targets).

    ``weigh`` gives each source its weight. The plan has a row per pattern:
    every document is used ``uses`` times, and once more if its place is before
    ``stop`` or among ``extras``, the largest documents that fit into what is
    still missing then.
    """
    docs = settled(placed.select("pattern", "size", "place").withColumn("range", F.shiftright("place", 64 - RANGE_BITS)))
    rows = docs.groupBy("pattern").agg(F.sum("size").alias("words")).limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} membership patterns: group the sources more coarsely")
    patterns = {tuple(r["pattern"]): r["words"] for r in rows}
    sources = {s for p in patterns for s in p}
    sizes = {s: sum(words for p, words in patterns.items() if s in p) for s in sources}
    targets = source_targets(sizes, weigh(sources), sum(patterns.values()))
    taken = route(patterns, targets)
    uses = {p: taken[p] // words if words else 0 for p, words in patterns.items()}
    wanted = docs.sparkSession.createDataFrame(
        [(list(p), int(uses[p]), int(taken[p] - uses[p] * words)) for p, words in patterns.items()],
        "pattern array<string>, uses int, missing long")

    # Find the range of places in which the missing words run out, then the place.
    earlier = Window.partitionBy("pattern").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    edges = (docs.groupBy("pattern", "range").agg(F.sum("size").alias("words"))
             .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
             .join(F.broadcast(wanted), "pattern").where("before <= missing and missing < before + words"))
    so_far = Window.partitionBy("pattern").orderBy("place")
    ends = (docs.join(F.broadcast(edges.select("pattern", "range", "before", "missing")), ["pattern", "range"])
            .withColumn("sum", F.col("before") + F.sum("size").over(so_far)).groupBy("pattern")
            .agg(F.min(F.when(F.col("sum") > F.col("missing"), F.col("place"))).alias("stop"),
                 (F.first("missing") - F.coalesce(F.max(F.when(F.col("sum") <= F.col("missing"), F.col("sum"))), F.first("before"))).alias("rest")))
    ends = settled(ends.withColumn("extras", F.array().cast("array<long>")))
    for _ in range(FILLERS):
        left = docs.join(F.broadcast(ends), "pattern").where("place >= stop and size > 0 and size <= rest and not array_contains(extras, place)")
        filler = left.groupBy("pattern").agg(F.max(F.struct("size", "place")).alias("filler"))
        ends = settled(ends.join(filler, "pattern", "left").select(
            "pattern", "stop", (F.col("rest") - F.coalesce("filler.size", F.lit(0))).alias("rest"),
            F.array_compact(F.array_append("extras", F.col("filler.place"))).alias("extras")))
    return wanted.join(ends, "pattern", "left").select("pattern", "uses", "stop", "extras"), sizes, targets


def with_uses(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """``placed`` with ``uses``, the times that the mix takes each document. The
    plan has a row per membership pattern, so it is broadcast."""
    plan = plan.select(F.col("pattern").alias("planned"), F.col("uses").alias("base"), "stop", "extras")
    once_more = F.coalesce((F.col("place") < F.col("stop")) | F.array_contains("extras", F.col("place")), F.lit(False))
    return (placed.join(F.broadcast(plan), F.col("pattern").eqNullSafe(F.col("planned")), "left")
            .withColumn("uses", F.coalesce("base", F.lit(0)) + once_more.cast("int")).drop("planned", "base", "stop", "extras"))


def ranked_weights(sources: set, cycle: tuple = (5, 2, 1)) -> dict:
    """Weights for sources in code-point order, null last, repeating ``cycle``."""
    return {s: cycle[k % len(cycle)] for k, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}
