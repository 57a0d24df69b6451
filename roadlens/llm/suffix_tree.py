"""Scoring texts with a probabilistic suffix tree over all words of a corpus.

A context is the run of up to ``DEPTH`` words before a word. It becomes a state of
the tree if it foretells what follows better than the next shorter context does:
each time it occurs, the next word is predicted from its other occurrences, and
the bits gained over the shorter context must sum up to ``GAIN``. So a state needs
two occurrences at least, and a larger corpus has more states. The next-word
distribution of a state is smoothed with that of its parent, the longest shorter
state, and the root's is that of the word counts. A word is predicted from the
longest state before it.

Words, contexts and states are kept nowhere as a whole. Blocks of documents tell
the hashes of their runs of words to the partitions that the hashes name, which add
up and answer:

1. how often each word and pair of words occurs;
2. how often longer runs occur, if all pairs before their last word occur twice;
3. how many bits each context gains, which decides on the states.

Then each block scores its documents. A row carries the sorted hashes that a block
has for one partition, packed to some three bytes each. They are sent once: gains
and answers come in the order of the hashes that were sent before, and every round
reads earlier messages and answers where the shuffles left them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.hashing import U64, hash_runs, hash_words, in_batches

#: Words in the longest context.
DEPTH = 3
#: Bits that a context must gain to become a state.
GAIN = 8
#: Weight of the parent's distribution, in observations.
PRIOR = 4.0
#: Gains are added up in these parts of a bit, as integers, so that their order does not count.
FINE = 2
END = U64(0x5EED)
#: Bytes of text in a block, and words whose runs one partition adds up.
BLOCK, PART = 8 << 20, 1 << 20
MESSAGE = "block long, sought int, part long, n int, hashes binary, sums binary"


class Tokens(NamedTuple):
    """Words of several texts, each text followed by an end: hashes and the text of each token."""

    word: np.ndarray
    text: np.ndarray


class Corpus(NamedTuple):
    """Number of tokens and of distinct tokens that are taught, and how many first
    bits of a hash name its partition."""

    total: int
    distinct: int
    part_bits: int

    def width(self, sought: int) -> int:
        """Bits of a hash that are sent: for words so many that no two are alike, and
        for runs so many that at most one in 4000 meets another by chance."""
        return min(64, self.total.bit_length() * 2 + 8 if sought == 1 else self.total.bit_length() + 12)


def tokens(texts: list[bytes]) -> Tokens:
    parts = [_tokens(texts[a:b], a) for a, b in in_batches(texts)] or [_tokens([], 0)]
    return Tokens(*map(np.concatenate, zip(*parts)))


def _tokens(texts: list[bytes], number: int) -> Tokens:
    words = hash_words(texts, lower=True)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    ends = words.first[1:]
    return Tokens(np.insert(words.hashes, ends, END), np.insert(text, ends, np.arange(len(texts))) + number)


def pack(numbers: np.ndarray) -> bytes:
    """Integers with their first bytes together, then their second ones, ..., compressed."""
    return pa.compress(np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel()


def fold_sign(numbers: np.ndarray) -> np.ndarray:
    """0, -1, 1, -2, ... as 0, 1, 2, 3, ..., so that small negative numbers pack well, too."""
    return numbers << 1 ^ numbers >> 63


def unfold_sign(folded: np.ndarray) -> np.ndarray:
    return folded >> 1 ^ -(folded & 1)


def before(values: np.ndarray, k: int = 1) -> np.ndarray:
    """The value ``k`` places earlier; 0 at the first places."""
    return np.concatenate([np.zeros(min(k, len(values)), values.dtype), values[:-k]])


def distinct(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of ``width`` bits, and the number of each hash among
    them. Where hash and place fit into 64 bits together, one plain sort does."""
    bits = len(hashes).bit_length()
    if width + bits > 64 or not len(hashes):
        return np.unique(hashes, return_inverse=True)
    both = np.sort(hashes << U64(bits) | np.arange(len(hashes), dtype=U64))
    ordered = both >> U64(bits)
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    number = np.empty(len(hashes), np.int64)
    number[(both & U64((1 << bits) - 1)).view(np.int64)] = np.cumsum(new) - 1
    return ordered[new], number


class Block:
    """The texts of a block, with what the partitions have answered so far."""

    def __init__(self, table: pa.Table, corpus: Corpus, answers: pa.Table | None = None, longest: int = 0):
        """``longest``: length of the longest runs whose counts were answered."""
        self.number, self.corpus = table["block"][0].as_py(), corpus
        self.doc_id = table["doc_id"].combine_chunks().flatten()
        self.found = tokens([text for packed, sizes in zip(table["texts"].to_pylist(), table["sizes"].to_pylist()) for text in unpack_texts(packed, sizes)])
        self.taught = table["taught"].combine_chunks().flatten().to_numpy(zero_copy_only=False)[self.found.text]
        self.hashes = {1: self.found.word}
        self.answers: dict[int, list[dict]] = {}
        for row in sorted(answers.to_pylist(), key=lambda r: r["part"]) if answers else []:
            self.answers.setdefault(row["sought"], []).append(row)
        self.counts: dict[int, np.ndarray] = {}
        #: The places whose runs were sent, and the number of each one's hash among those sent.
        self.sent: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in range(1, longest + 1):
            hashes, asked = self.sought(length)
            self.sent[length] = asked, self.distinct(length, hashes[asked])[1]
            self.counts[length] = self.answer(length, length, self.taught)

    def runs(self, length: int) -> np.ndarray:
        """Hash of the ``length`` tokens that end at each place."""
        if length not in self.hashes:
            self.hashes[length] = np.concatenate([np.zeros(min(length - 1, len(self.found.word)), U64), hash_runs(self.found.word, length)])
        return self.hashes[length]

    def whole(self, length: int) -> np.ndarray:
        """Whether each place's text has ``length`` tokens up to there."""
        return before(self.found.text + 1, length - 1) == self.found.text + 1 if length > 1 else np.ones(len(self.found.text), bool)

    def distinct(self, sought: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = self.corpus.width(sought)
        return distinct(hashes >> U64(64 - width), width)

    def answer(self, sought: int, length: int, otherwise: np.ndarray) -> np.ndarray:
        """What was answered for the run of ``length`` tokens that ends at each place, or
        ``otherwise`` if it was not sent."""
        asked, at = self.sent[length]
        answers = otherwise.astype(np.int64)
        answers[asked] = np.concatenate([np.empty(0, np.int64), *(unpack(r["sums"], r["n"]) for r in self.answers.get(sought, []))])[at]
        return answers

    def sought(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Runs of ``length`` words, and which can matter: the context before the last
        word can only occur twice if all pairs in it do."""
        asked = self.whole(length)
        if length > 2:
            asked = asked & (self.counts[2] > 0)
            for k in range(1, length - 1):
                asked = asked & (before(self.counts[2], k) > 1)
        return self.runs(length), asked

    def known(self, depth: int) -> np.ndarray:
        """Whether the ``depth`` words before each place occur twice or more."""
        return self.whole(depth + 1) & (before(self.counts[depth]) > 1)

    def root(self) -> np.ndarray:
        return (self.counts[1] + 0.5) / (self.corpus.total + 0.5 * (self.corpus.distinct + 1))

    def messages(self, sought: int, hashes: np.ndarray, values: np.ndarray) -> Iterator[dict]:
        """The sum of ``values`` for each distinct hash, one row for each partition."""
        own, at = self.distinct(sought, hashes)
        sums = np.bincount(at, weights=values, minlength=len(own))
        part = (own >> U64(self.corpus.width(sought) - self.corpus.part_bits)).astype(np.int64) if self.corpus.part_bits else np.zeros(len(own), np.int64)
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else np.zeros(1, np.int64)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield {"block": self.number, "sought": sought, "part": int(part[a]), "n": b - a,
                   "hashes": pack(np.diff(own[a:b], prepend=U64(0)).view(np.int64)), "sums": pack(sums[a:b])}

    def ask_counts(self, lengths: range) -> Iterator[dict]:
        for length in lengths:
            hashes, asked = self.sought(length)
            yield from self.messages(length, hashes[asked], self.taught[asked])

    def ask_gains(self) -> Iterator[dict]:
        """Bits that each context gains over the next shorter one, every taught
        word being predicted from all occurrences but its own."""
        shorter = self.root()
        for depth in range(1, DEPTH + 1):
            longer = shorter.copy()
            use = self.known(depth) & self.taught
            longer[use] = (self.counts[depth + 1][use] - 1 + PRIOR * shorter[use]) / (before(self.counts[depth])[use] - 1 + PRIOR)
            # A context is the run that ends one place before the word it foretells.
            gains = np.append(np.rint(FINE * np.log2(longer / shorter))[1:], 0)
            asked, at = self.sent[depth]
            sums, begin = fold_sign(np.bincount(at, weights=gains[asked]).astype(np.int64)), 0
            for row in self.answers.get(depth, []):
                yield row | {"sums": pack(sums[begin : begin + row["n"]])}
                begin += row["n"]
            shorter = longer

    def scores(self) -> pa.Table:
        chance = self.root()
        by_text = lambda x: np.bincount(self.found.text, weights=x, minlength=len(self.doc_id))
        base, depth_used = by_text(np.log10(chance)), np.zeros(len(chance))
        for depth in range(1, DEPTH + 1):
            state = np.flatnonzero(self.known(depth) & (before(self.answer(-depth, depth, np.zeros(len(chance)))) > 0))
            chance[state] = (self.counts[depth + 1][state] + PRIOR * chance[state]) / (before(self.counts[depth])[state] + PRIOR)
            depth_used[state] = depth
        return pa.table({
            "doc_id": self.doc_id, "n_tokens": by_text(np.ones(len(chance))).astype(np.int64), "n_known": by_text(self.counts[1] > 0).astype(np.int64),
            "train_tokens": np.full(len(self.doc_id), self.corpus.total, np.int64), "base_score": base, "score": by_text(np.log10(chance)),
            "mean_depth": by_text(depth_used) / by_text(np.ones(len(chance)))})


def _texts(column: pa.ChunkedArray) -> list[bytes]:
    return [(t or "").encode() for t in column.to_pylist()]


def unpack_texts(packed: bytes, sizes: list[int]) -> Iterator[bytes]:
    data, begin = pa.decompress(packed, sum(sizes), "zstd", asbytes=True) if sum(sizes) else b"", 0
    for size in sizes:
        yield data[begin : begin + size]
        begin += size


def in_blocks(docs: DataFrame, learn: str, n_blocks: int) -> DataFrame:
    """Documents dealt out to blocks by a hash of doc_id; a row has the documents
    that a batch of rows has for one block, their texts compressed together."""
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column("block").to_numpy()
            order = np.argsort(block, kind="stable")
            cuts = np.flatnonzero(np.diff(block[order], prepend=-1, append=-1)).tolist()
            for a, b in zip(cuts[:-1], cuts[1:]):
                own = batch.take(pa.array(order[a:b]))
                texts = _texts(own.column("text"))
                yield pa.RecordBatch.from_arrays([
                    pa.array([int(block[order[a]])]), pa.array([own.column("doc_id").to_pylist()], pa.list_(own.column("doc_id").type)),
                    pa.array([own.column("taught").to_pylist()], pa.list_(pa.bool_())), pa.array([[len(t) for t in texts]], pa.list_(pa.int32())),
                    pa.array([pa.compress(b"".join(texts), "zstd", asbytes=True)], pa.binary())], ["block", "doc_id", "taught", "sizes", "texts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("taught"), F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block"))
    return dealt.mapInArrow(bundle, f"block long, doc_id array<{kind}>, taught array<boolean>, sizes array<int>, texts binary").repartition("block")


def _message_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("sought", pa.int32()), ("part", pa.int64()), ("n", pa.int32()), ("hashes", pa.binary()), ("sums", pa.binary())]))


def _over_all_blocks(rows: list[dict], values: list[np.ndarray]) -> list[np.ndarray]:
    """The sums of ``values`` over all blocks, for each row in the order of its hashes."""
    hashes = np.concatenate([np.cumsum(unpack(r["hashes"], r["n"]).view(U64)) for r in rows])
    at = distinct(hashes, int(hashes.max()).bit_length())[1]
    return np.split(np.bincount(at, weights=np.concatenate(values))[at], np.cumsum([r["n"] for r in rows])[:-1])


def add_up(table: pa.Table) -> pa.Table:
    """Answer every block of a partition with the counts of its hashes in all blocks."""
    rows = table.to_pylist()
    sums = _over_all_blocks(rows, [unpack(r["sums"], r["n"]) for r in rows])
    return _message_table([r | {"hashes": None, "sums": pack(s)} for r, s in zip(rows, sums)])


def choose_states(table: pa.Table) -> pa.Table:
    """Tell every block of a partition which of its hashes are states. Rows without
    hashes are the gains of those that the same block has sent before."""
    rows = table.to_pylist()
    gains = {r["block"]: r["sums"] for r in rows if r["hashes"] is None}
    rows = [r for r in rows if r["hashes"] is not None] if gains else []
    sums = _over_all_blocks(rows, [unfold_sign(unpack(gains[r["block"]], r["n"])) for r in rows]) if rows else []
    return _message_table([r | {"sought": -r["sought"], "hashes": None, "sums": pack(s >= GAIN * FINE)} for r, s in zip(rows, sums)])


def corpus_size(taught: DataFrame, size: int) -> Corpus:
    """Tokens and distinct tokens of all texts, which have ``size`` bytes."""
    part_bits = (size // (PART * 8)).bit_length()
    width = min(64, size.bit_length() * 2)

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _texts(batch.column("text"))
            for a, b in in_batches(texts, BLOCK):
                word, n = np.unique(tokens(texts[a:b]).word >> U64(64 - width), return_counts=True)
                part = (word >> U64(width - part_bits)).astype(np.int64) if part_bits else np.zeros(len(word), np.int64)
                cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
                yield from pa.Table.from_pylist([
                    {"part": int(part[a]), "total": int(n[a:b].sum()), "n": b - a, "hashes": pack(np.diff(word[a:b], prepend=U64(0)).view(np.int64))}
                    for a, b in zip(cuts[:-1], cuts[1:])]).to_batches()

    def count(table: pa.Table) -> pa.Table:
        words = [np.cumsum(unpack(h, n).view(U64)) for h, n in zip(table["hashes"].to_pylist(), table["n"].to_pylist())]
        return pa.table({"total": [sum(table["total"].to_pylist())], "distinct": [len(np.unique(np.concatenate(words)))]})

    counted = taught.select("text").mapInArrow(words_of, "part long, total long, n long, hashes binary").groupBy("part").applyInArrow(count, "total long, distinct long")
    total, different = counted.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    return Corpus(total, different, (total // PART).bit_length())


def score_texts(docs: DataFrame, learn: str) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score and mean_depth of every row.

    The tree learns from the rows whose boolean column ``learn`` is true.
    ``base_score`` is the log10 probability by word counts alone, ``score`` by the
    tree, and ``mean_depth`` the mean length of the states that predicted the
    tokens. A null text is empty and has only its end; rows that share a doc_id are
    scored one by one."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    corpus = corpus_size(docs.where(learn), size)
    n_blocks = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BLOCK)
    blocks = in_blocks(docs, learn, n_blocks)

    def with_answers(answers: DataFrame, step, schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(step, schema)

    def answered(messages: DataFrame, step) -> DataFrame:
        return messages.groupBy("sought", "part").applyInArrow(step, MESSAGE).repartition("block")

    # Dealt out before they are united, messages and answers are shuffled once for all rounds.
    short = blocks.groupBy("block").applyInArrow(
        lambda table: _message_table(list(Block(table, corpus).ask_counts(range(1, 3)))), MESSAGE).repartition("sought", "part")
    answers = answered(short, add_up)
    longer = with_answers(
        answers, lambda table, told: _message_table(list(Block(table, corpus, told, 2).ask_counts(range(3, DEPTH + 2)))), MESSAGE).repartition("sought", "part")
    answers = answers.union(answered(longer, add_up))
    gains = with_answers(
        answers, lambda table, told: _message_table(list(Block(table, corpus, told, DEPTH + 1).ask_gains())), MESSAGE).repartition("sought", "part")
    answers = answers.union(answered(short.union(longer).union(gains), choose_states))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_answers(answers, lambda table, told: Block(table, corpus, told, DEPTH + 1).scores(),
                        f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double, mean_depth double")
