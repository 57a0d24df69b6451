"""Periodic runs of words: stretches in which the same words come again and again.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that holds its period at least twice and can't be longer.

1. Lags below ``SHORTEST`` are scanned directly: words are compared with those
   ``q`` places on.
2. Longer periods are sought on scales that double. In a run of period ``q``, each
   window of up to ``q`` words comes again ``q`` words later, and so does the
   smallest hash in it. So equal minima at a fitting distance are the seeds of a
   scale. Where a text of few words has too many of them, fixed places stand in for
   the minima: every ``q``-th word, compared with the next, meets each run, too.
3. Each seed is extended both ways as far as the words agree. Names for all runs of
   1, 2, 4, ... words, equal for equal runs, make this a few comparisons and exact.

Time and memory grow with the number of words times its logarithm, however a text
repeats itself. Every document is searched by itself, in the task that reads it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from roadlens.llm.hashing import U64, mix

#: Periods under this are found by direct comparison.
SHORTEST = 8
#: Seeds of a scale for each word, at most; a scale with more is seeded at fixed places.
SEEDS = 4
#: Words of short texts that are searched together; a longer text is searched alone.
TOGETHER = 1 << 16
LEAST_WORDS = 12

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


class Runs(NamedTuple):
    """Runs as columns: first word, word after the last, and period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def find_runs(words: np.ndarray, longest: int, least: int = LEAST_WORDS) -> Runs:
    """Every run of at least ``least`` words in a row of whole numbers, in order of
    start and period. Periods go up to half of ``longest``, the length of the
    longest text in the row; texts are set apart by numbers that occur once."""
    n = len(words)
    names = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    found = [_lag_scan(words, lag) for lag in range(1, min(SHORTEST, longest // 2 + 1))]
    scale = SHORTEST
    while 1 << len(names) <= longest // 2:
        names.append(_doubled(names[-1], 1 << (len(names) - 1)))
    while scale <= longest // 2:
        seeds = _minima_seeds(names[(scale // 4).bit_length() - 1], scale // 4, scale)
        at, lag = _fixed_seeds(n, scale) if seeds is None else seeds
        new = ~_in_known_run(found, at, lag, scale)
        found.append(_extended(names, at[new], lag[new]))
        scale *= 2
    start, end, period = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 3
    fits = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[fits], end[fits], period[fits]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # Multiples of a period hold over the same stretch; the smallest names the run.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return Runs(start[order], end[order], period[order])


def _doubled(names: np.ndarray, length: int) -> np.ndarray:
    """Names for runs twice as long as the ``length`` words that ``names`` tell apart.
    Runs past the end have no name."""
    if len(names) <= length:
        return np.empty(0, np.int32)
    both = names[:-length].astype(np.int64) * (int(names.max()) + 1) + names[length:]
    return np.unique(both, return_inverse=True)[1].astype(np.int32)


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _lag_scan(words: np.ndarray, lag: int) -> Runs:
    """Stretches in which each word equals the one ``lag`` places on."""
    start, end = _stretches(words[:-lag] == words[lag:])
    return Runs(start, end + lag, np.full(len(start), lag))


def _minima_seeds(names: np.ndarray, length: int, scale: int) -> tuple[np.ndarray, np.ndarray] | None:
    """(place, lag) of equal window minima from ``scale`` to twice ``scale`` words apart;
    None when they are too many. A window has ``scale`` words, and its minimum is that
    of the hashes of its runs of ``length`` words, the first on a tie."""
    width = scale - length + 1
    if len(names) < width:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # The hash decides, then the place: minima are unique, so each window names one.
    best = ((mix(names.astype(U64) + U64(1)) >> U64(32)) << U64(32)) | np.arange(len(names), dtype=U64)
    done = 1
    while done < width:
        step = min(done, width - done)
        best = np.minimum(best[:-step], best[step:])
        done += step
    chosen = (best[np.append(True, best[1:] != best[:-1])] & U64(0xFFFFFFFF)).astype(np.int64)
    own = names[chosen]
    by_name = np.lexsort((chosen, own))
    key = own[by_name].astype(np.int64) * (4 * len(names) + 1) + chosen[by_name]
    low, high = np.searchsorted(key, key + scale), np.searchsorted(key, key + 2 * scale)
    each = high - low
    if each.sum() > SEEDS * len(names):
        return None
    at = np.repeat(np.arange(len(key)), each)
    other = np.arange(len(at)) - np.repeat(np.cumsum(each) - each, each) + low[at]
    place = chosen[by_name]
    return place[at], place[other] - place[at]


def _fixed_seeds(n: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Every ``lag``-th place, for each lag from ``scale`` to twice ``scale``."""
    lags = [np.arange(0, n - lag, lag) for lag in range(scale, min(2 * scale, n))]
    return np.concatenate(lags or [np.empty(0, np.int64)]), np.repeat(np.arange(scale, scale + len(lags)), [len(x) for x in lags])


def _in_known_run(found: list[Runs], at: np.ndarray, lag: np.ndarray, scale: int) -> np.ndarray:
    """Whether a seed's lag is a multiple of the period of a run around it that is
    already found: the seed would lead to the same stretch again."""
    start, end, period = (np.concatenate(c) for c in zip(*found))
    long = np.flatnonzero(end - start > np.maximum(scale, 2 * period - 1))
    if not len(long):
        return np.zeros(len(at), bool)
    # Of the same stretch with several periods, the smallest comes last.
    long = long[np.lexsort((-period[long], start[long]))]
    last = np.searchsorted(start[long], at, side="right") - 1
    run = long[np.maximum(last, 0)]
    return (last >= 0) & (at + lag + period[run] <= end[run]) & (lag % period[run] == 0)


def _extended(names: list[np.ndarray], at: np.ndarray, lag: np.ndarray) -> Runs:
    """The stretch around each seed in which words ``lag`` apart are equal."""
    right, left = at.copy(), at.copy()
    for forward in (True, False):
        edge = right if forward else left
        # From long runs to short ones. The longest names may fit more than once.
        for level in [len(names) - 1, *range(len(names) - 1, -1, -1)]:
            length, known, open_ = 1 << level, names[level], np.arange(len(at))
            while len(open_):
                begin = edge[open_] if forward else edge[open_] - length
                inside = (begin >= 0) & (begin + lag[open_] < len(known))
                begin, open_ = begin[inside], open_[inside]
                same = known[begin] == known[begin + lag[open_]]
                open_ = open_[same]
                edge[open_] += length if forward else -length
                if level < len(names) - 1:
                    break
    start, end, period = left, right + lag, lag
    kept = end - start >= 2 * period
    return Runs(start[kept], end[kept], period[kept])


def _search(texts: list[list[bytes]]) -> list[tuple[Runs, np.ndarray]]:
    """For each text's words: its runs, and which words are repetitions in a run."""
    numbers = defaultdict(count().__next__)
    sizes = np.array([len(words) for words in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    row = np.empty(int(sizes.sum()) + len(texts), np.int64)
    for k, words in enumerate(texts):
        row[begins[k] : begins[k] + sizes[k]] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        row[begins[k] + sizes[k]] = -1 - k
    runs = find_runs(row, int(sizes.max(initial=0)))
    change = np.zeros(len(row) + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.end, -1)
    repeated = np.cumsum(change[:-1]) > 0
    cuts = np.searchsorted(runs.start, np.append(begins, len(row)))
    return [(Runs(runs.start[a:b] - begin, runs.end[a:b] - begin, runs.period[a:b]), repeated[begin : begin + size])
            for a, b, begin, size in zip(cuts, cuts[1:], begins, sizes)]


def _in_turn(texts: list[list[bytes]]) -> Iterator[list[int]]:
    """Numbers of texts that are searched together, short ones with short ones."""
    group, size = [], 0
    for k in sorted(range(len(texts)), key=lambda k: len(texts[k])):
        if group and size + len(texts[k]) > TOGETHER:
            yield group
            group, size = [], 0
        group.append(k)
        size += len(texts[k])
    if group:
        yield group


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, the periodic runs of at least 12 words in the column
    text (start, length and period in words, by start and period), and ``collapsed``,
    the text's words joined by one space without those that repeat a run's first
    period. Columns of these names are replaced.

    Words stand between ASCII white space and are compared as written. A null or
    empty text has no runs and collapses to an empty one."""
    docs = docs.drop("runs", "collapsed")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text.as_py() or "").encode().split() for text in batch.column("text")]
            runs, collapsed = [None] * len(texts), [None] * len(texts)
            for group in _in_turn(texts):
                for k, (own, repeated) in zip(group, _search([texts[k] for k in group])):
                    runs[k] = [{"start": s, "length": e - s, "period": q} for s, e, q in zip(*(c.tolist() for c in own))]
                    words = texts[k] if not runs[k] else [w for w, gone in zip(texts[k], repeated.tolist()) if not gone]
                    collapsed[k] = b" ".join(words).decode()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(runs, RUN_ARROW), pa.array(collapsed, pa.string())], [*batch.schema.names, "runs", "collapsed"])

    return docs.mapInArrow(search, StructType([*docs.schema.fields, StructField("runs", RUNS), StructField("collapsed", StringType())]))


RUN_ARROW = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document of ``with_runs``: the number of runs, the longest one (the first on
    a tie) with how often it holds its period, and digests of the runs and the
    collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("faster"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.faster")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.faster")).cast("long").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
