"""Repeated passages across documents: find them everywhere, keep the first.

A passage counts from ``length`` units (bytes or words) on; of two documents that
share one, that of the larger doc_id loses it. The search avoids comparing every
position with every other:

1. Anchors. In any window of ``length`` units, the run of ``run`` units with the
   smallest hash is an anchor. Equal windows have equal anchors, so a repeated
   passage shows as an anchor that several documents have.
2. Fragments. Only around such anchors, the text is cut out and sent to the
   partition that the anchor names. What a block of documents can settle by itself
   is settled there first: of equal fragments, only the first document's travels.
3. Each partition finds its repeats exactly, for bytes by the common-prefix
   intervals of a suffix array (``suffix_array``) and for words by matching against
   suffix automata (``automaton``). Fragments of a very common anchor
   would not fit there together: they are cut into their windows of ``length``
   units, and each window goes to a partition of its own, where equal ones meet.

Documents are dealt out in blocks of a few megabytes by a hash of doc_id, and the
blocks are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens.llm.automaton import repeats_in_words
from roadlens.llm.common import unused_name
from roadlens.llm.hashing import BASE, U64, UNBASE, hash_runs, hash_words, in_batches, mix, powers
from roadlens.llm.suffix_array import repeats_in_bytes

#: Bytes of text in a block, and for each partition that looks for shared anchors or settles fragments.
BLOCK, ANCHOR_PART, FRAGMENT_PART = 4 << 20, 48 << 20, 16 << 20
#: An anchor with more fragments than this has them sent as single windows.
CROWD = 5000
#: Bytes that are sent of an anchor's hash. Chance matches only cost time.
KEY_BYTES = 5
SPANS = "block long, docs binary, starts binary, ends binary"


class Unit(NamedTuple):
    """What passages are made of. ``settle`` gets documents, first units, texts and
    anchors of fragments, and ``length``; it returns spans (document, first unit,
    last unit + 1) that an earlier document has."""

    length: int
    run: int
    cut: Callable
    settle: Callable


def cut_bytes(texts: list[bytes], run: int) -> tuple:
    """(hashes of runs, first unit of each text, start and end of each unit, all bytes)."""
    data = b"".join(texts)
    codes = mix((np.arange(256, dtype=U64) + U64(1)) * U64(BASE))[np.frombuffer(data, np.uint8)]
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(codes * powers(len(data), BASE), out=sums[1:])
    hashes = mix((sums[run:] - sums[:-run]) * powers(max(len(sums) - run, 0), UNBASE)) if len(data) >= run else sums[:0]
    at = np.arange(len(data) + 1)
    return hashes, np.cumsum([0] + [len(t) for t in texts]), at[:-1], at[1:], data


def cut_words(texts: list[bytes], run: int) -> tuple:
    words = hash_words(texts, lower=False)
    return hash_runs(words.hashes, run), words.first, words.start, words.end, words.data


def _sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = best(x[:-step], x[step:])
        done += step
    return x


def anchors_in(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the smallest of some ``width`` neighbours."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    least = _sliding(np.minimum, hashes, width)
    padded = np.concatenate([np.zeros(width - 1, U64), least, np.zeros(width - 1, U64)])
    return np.flatnonzero(_sliding(np.maximum, padded, width) == hashes)


class Fragments(NamedTuple):
    """Anchors of a batch: key, number of the text, and the units and bytes around it.
    Fragments with the same ``meet`` are compared."""

    key: np.ndarray
    meet: np.ndarray
    text: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    whole: np.ndarray
    data: bytes


def fragments(texts: list[bytes], unit: Unit, crowded: np.ndarray = np.empty(0, U64)) -> Iterator[tuple[int, Fragments]]:
    """For each batch of texts, its first text's number and the fragments of all
    windows: ``length`` units from the anchor on and what may stand before it.
    Anchors with a key in ``crowded`` have a fragment for each of their windows."""
    width = unit.length - unit.run + 1
    for begin, end in in_batches(texts):
        hashes, first, start, stop, data = unit.cut(texts[begin:end], unit.run)
        at = anchors_in(hashes, width)
        text = np.searchsorted(first, at, side="right") - 1
        low, high = np.maximum(first[text], at - width + 1), np.minimum(first[text + 1], at + unit.length)
        fits = (high - low >= unit.length) & (at + unit.run <= first[text + 1])
        at, text, low, high = (x[fits] for x in (at, text, low, high))
        single = np.isin(_keys(hashes[at]), crowded)
        if single.any():
            n = np.where(single, high - low - unit.length + 1, 1)
            at, text, low, high, single = (np.repeat(x, n) for x in (at, text, low, high, single))
            low = low + np.arange(len(low)) - np.repeat(np.cumsum(n) - n, n)
            high = np.where(single, low + unit.length, high)
            # A window belongs to the anchor with its smallest hash.
            own = ~single | (_sliding(np.minimum, hashes, width)[low] == hashes[at])
            at, text, low, high, single = (x[own] for x in (at, text, low, high, single))
        # A hash of the whole fragment, in which the place of each run counts.
        sums = np.concatenate([[U64(0)], np.cumsum(mix(hashes) * powers(len(hashes), BASE))])
        last = high - unit.run
        whole = mix(mix((sums[last + 1] - sums[low]) * powers(len(sums), UNBASE)[low]) + hashes[at] * U64(3) + (high - low).astype(U64))
        yield begin, Fragments(hashes[at], np.where(single, whole, hashes[at]), text, low - first[text], start[low], stop[high - 1], whole, data)


def _keys(found: np.ndarray) -> np.ndarray:
    """The part of a hash that is sent, as a number; its other bits choose the partition."""
    return found & U64((1 << 8 * KEY_BYTES) - 1)


def _pack(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // KEY_BYTES, 8), np.uint8)
    wide[:, :KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, KEY_BYTES)
    return wide.view("<u8").ravel()


def _squeeze(data: bytes) -> bytes:
    """Zstandard after the data's size. Text and small numbers take half the room
    that the shuffle's own fast compression leaves them."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _expand(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _numbers(columns: Iterable[bytes]) -> np.ndarray:
    """Squeezed whole numbers of several rows, one after the other."""
    return np.frombuffer(b"".join(map(_expand, columns)), np.int64)


def _by(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(part, its rows of each column), in order."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(part)]):
        if b > a:
            yield int(part[a]), *(c[order[a:b]] for c in columns)


def _table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _texts(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts of the rows that have both, each document once."""
    rows = dict(sorted((i, t) for i, t in zip(table["doc_id"].to_pylist(), table["text"].to_pylist()) if i is not None and t is not None))
    return np.array(list(rows), np.int64), [t.encode() for t in rows.values()]


def apply_to_repeats(docs: DataFrame, unit: Unit, finish: Callable, schema: StructType | str) -> DataFrame:
    """What ``finish`` makes of the documents of a block (an Arrow table) and the
    repeated passages in them: doc_id -> sorted, separate spans of units."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_blocks, n_anchor, n_fragment = (max(least, size // b) for b in (BLOCK, ANCHOR_PART, FRAGMENT_PART))
    crowd = CROWD
    dealt = unused_name(docs, "block")
    blocks = docs.withColumn(dealt, F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))).repartition(dealt)
    texts_only = blocks.select("doc_id", "text", F.col(dealt).alias("block"))
    asked = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("once", pa.binary()), ("often", pa.binary()), ("counts", pa.binary())])

    def ask(table: pa.Table) -> pa.Table:
        """The block's anchors: those of one document, and those that more have, with
        the number of their fragments."""
        _, texts = _texts(table)
        found = [(f.key, f.text + begin) for begin, f in fragments(texts, unit) if len(f.key)]
        if not found:
            return _table([], asked)
        key, text = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((text, key))
        key, text = key[order], text[order]
        start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        often = np.maximum.reduceat(text, start) > np.minimum.reduceat(text, start)
        count = np.diff(np.append(start, len(key)))
        part = (key[start] >> U64(40)) % U64(n_anchor)
        block = table["block"][0].as_py()
        return _table(((p, block, _pack(k[~o]), _pack(k[o]), _squeeze(np.concatenate([n[~o], n[o]]).tobytes())) for p, k, o, n in _by(part, _keys(key[start]), often, count)), asked)

    answered = pa.schema([("block", pa.int64()), ("shared", pa.binary()), ("crowded", pa.binary())])

    def answer(table: pa.Table) -> pa.Table:
        """For each block, those of its anchors that several documents have, and which
        of these have more than ``crowd`` fragments."""
        blocks_, keys, often, counts = [], [], [], []
        for row in table.to_pylist():
            for name in ("once", "often"):
                keys.append(_unpack(row[name]))
                blocks_.append(np.full(len(keys[-1]), row["block"]))
                often.append(np.full(len(keys[-1]), name == "often"))
            counts.append(_numbers([row["counts"]]))
        keys, blocks_, often, counts = (np.concatenate(x) for x in (keys, blocks_, often, counts))
        order = np.argsort(keys, kind="stable")
        keys, blocks_, often, counts = keys[order], blocks_[order], often[order], counts[order]
        start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        count = np.diff(np.append(start, len(keys)))
        shared = np.repeat((count > 1) | np.logical_or.reduceat(often, start), count)
        crowded = np.repeat(np.add.reduceat(counts, start) > crowd, count)
        return _table(((b, _pack(k), _pack(k[c])) for b, k, c in _by(blocks_[shared], keys[shared], crowded[shared])), answered)

    anchors = texts_only.groupBy("block").applyInArrow(ask, "part long, block long, once binary, often binary, counts binary")
    shared = anchors.groupBy("part").applyInArrow(answer, "block long, shared binary, crowded binary")
    sent = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("docs", pa.binary()), ("starts", pa.binary()), ("ends", pa.binary()), ("anchors", pa.binary()), ("texts", pa.binary())])

    def send(table: pa.Table, wanted: pa.Table) -> pa.Table:
        """Fragments around shared anchors, with ``ends`` counted in their joined texts;
        spans that the block can tell are repeats have no texts, and ``ends`` in units."""
        ids, texts = _texts(table)
        keys = np.unique(np.concatenate([_unpack(x) for x in wanted["shared"].to_pylist()] or [np.empty(0, U64)]))
        if not len(keys) or not texts:
            return _table([], sent)
        crowded = np.unique(np.concatenate([_unpack(x) for x in wanted["crowded"].to_pylist()]))
        block, found, pieces = wanted["block"][0].as_py(), [], []
        for begin, f in fragments(texts, unit, crowded):
            own = np.flatnonzero(np.isin(_keys(f.key), keys))
            found.append((f.meet[own], f.text[own] + begin, f.first[own], f.whole[own]))
            pieces += [f.data[a:b] for a, b in zip(f.start[own].tolist(), f.end[own].tolist())]
        key, text, first, whole = (np.concatenate(x) for x in zip(*found))
        _, same = np.unique(whole, return_inverse=True)
        earliest = np.full(same.max(initial=-1) + 1, len(ids))
        np.minimum.at(earliest, same, text)
        later = text > earliest[same]
        rows = []
        for part, k, t, s, n in _by((key >> U64(40)) % U64(n_fragment), key, text, first, np.arange(len(key))):
            new = ~later[n]
            if new.any():
                own = [pieces[j] for j in n[new].tolist()]
                ends = np.cumsum([len(x) for x in own])
                rows.append((part, block, *(_squeeze(x.tobytes()) for x in (ids[t[new]], s[new], ends)), _pack(k[new]), _squeeze(b"".join(own))))
        if later.any():
            units = np.array([unit_count(pieces[j], unit) for j in np.flatnonzero(later).tolist()])
            rows.append((block % n_fragment, block, *(_squeeze(x.tobytes()) for x in (ids[text[later]], first[later], first[later] + units)), None, None))
        return _table(rows, sent)

    def settle(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [(r["block"], r["docs"], r["starts"], r["ends"]) for r in rows if r["texts"] is None]
        rows = [r for r in rows if r["texts"] is not None]
        if rows:
            texts, home = [], {}
            for r in rows:
                joint, ends = _expand(r["texts"]), _numbers([r["ends"]]).tolist()
                texts += [joint[a:b] for a, b in zip([0, *ends], ends)]
                home |= dict.fromkeys(_numbers([r["docs"]]).tolist(), r["block"])
            docs_, starts = (_numbers(r[c] for r in rows) for c in ("docs", "starts"))
            keys = _unpack(b"".join(r["anchors"] for r in rows))
            spans = np.array(unit.settle(docs_, starts, texts, keys, unit.length), np.int64).reshape(-1, 3)
            at = np.array([home[d] for d in spans[:, 0].tolist()], np.int64)
            out += [(b, *(_squeeze(np.ascontiguousarray(s[:, k]).tobytes()) for k in range(3))) for b, s in _by(at, spans)]
        return _table(out, pa.schema([("block", pa.int64()), ("docs", pa.binary()), ("starts", pa.binary()), ("ends", pa.binary())]))

    pieces = texts_only.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        send, "part long, block long, docs binary, starts binary, ends binary, anchors binary, texts binary")
    spans = pieces.groupBy("part").applyInArrow(settle, SPANS)

    def conclude(table: pa.Table, found: pa.Table) -> pa.Table:
        columns = [_numbers(found[c].to_pylist()) for c in ("docs", "starts", "ends")]
        return finish(table.drop_columns(dealt), {d: joined(s, e) for d, s, e in _by(*columns)})

    return blocks.groupBy(dealt).cogroup(spans.groupBy("block")).applyInArrow(conclude, schema)


def unit_count(piece: bytes, unit: Unit) -> int:
    return len(piece) if unit.cut is cut_bytes else len(piece.split())


def joined(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The same places as separate spans in order."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
    return list(zip(starts[new].tolist(), ends[np.append(new[1:], len(ends)) - 1].tolist()))


def outside(data: bytes | list, spans: list[tuple[int, int]]) -> list:
    """What lies before, between and after the spans."""
    cuts = [0, *(x for s in spans for x in s), len(data)]
    return [data[a:b] for a, b in zip(cuts[::2], cuts[1::2])]


BYTES = Unit(50, 24, cut_bytes, repeats_in_bytes)
WORDS = Unit(13, 5, cut_words, repeats_in_words)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages of 50 bytes or more cut out of the column text; documents
    of which nothing but white space is left go.

    A character of which a passage covers only some bytes is kept. Null texts and
    rows without a doc_id stay as they are and repeat nothing; rows that share a
    doc_id must share their text."""
    def finish(table: pa.Table, spans: dict) -> pa.Table:
        texts = []
        for doc, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist()):
            if text is not None and doc in spans:
                data = text.encode()
                whole = [(_boundary(data, a, 1), _boundary(data, b, -1)) for a, b in spans[doc]]
                text = b"".join(outside(data, [s for s in whole if s[0] < s[1]])).decode()
                text = text if text.strip() else None
                texts.append((text, text is not None))
            else:
                texts.append((text, True))
        table = table.set_column(table.schema.get_field_index("text"), "text", pa.array([t for t, _ in texts], pa.string()))
        return table.filter(pa.array([k for _, k in texts], pa.bool_()))

    return apply_to_repeats(docs, BYTES, finish, docs.schema)


def _boundary(data: bytes, at: int, step: int) -> int:
    """The nearest place from ``at`` on where a character starts."""
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at += step
    return at
