"""Matching statistics against suffix automata of reference texts."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from itertools import groupby

import numpy as np


class SuffixAutomaton:
    """Every substring of the sequences added so far, in space that grows with their length."""

    def __init__(self) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.size = [0]

    def _state(self, size: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _split(self, source: int, unit: Hashable, target: int) -> int:
        """A state of its own for the shorter strings of ``target`` that continue ``source``."""
        copy = self._state(self.size[source] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while source >= 0 and self.next[source].get(unit) == target:
            self.next[source][unit] = copy
            source = self.link[source]
        return copy

    def add(self, sequence: Sequence[Hashable]) -> None:
        last = 0
        for unit in sequence:
            known = self.next[last].get(unit)
            if known is not None:
                last = known if self.size[known] == self.size[last] + 1 else self._split(last, unit, known)
                continue
            new, at = self._state(self.size[last] + 1, 0, {}), last
            while at >= 0 and unit not in self.next[at]:
                self.next[at][unit] = new
                at = self.link[at]
            if at >= 0:
                target = self.next[at][unit]
                self.link[new] = target if self.size[target] == self.size[at] + 1 else self._split(at, unit, target)
            last = new

    def matches(self, sequence: Sequence[Hashable], least: int) -> list[tuple[int, int]]:
        """(from, to) of the longest known string that ends at each place, if it has ``least`` units."""
        found, state, length = [], 0, 0
        for end, unit in enumerate(sequence, 1):
            while state and unit not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            if unit in self.next[state]:
                state, length = self.next[state][unit], length + 1
                if length >= least:
                    found.append((end - length, end))
        return found


def repeats_in_words(docs: np.ndarray, starts: np.ndarray, texts: list[bytes], anchors: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Spans (document, first word, last word + 1) of at least ``least`` words that
    also occur in a fragment of a smaller document.

    The fragments of each anchor are one reference shard. They stream past its
    automaton in order of their documents: first matched against the earlier
    ones, then added."""
    spans: list[tuple[int, int, int]] = []
    first_of: dict[tuple, int] = {}
    shards: dict[int, list[tuple[int, int, tuple]]] = {}
    docs_, starts_, keys = docs.tolist(), starts.tolist(), anchors.tolist()
    for k in np.argsort(docs, kind="stable").tolist():
        words = tuple(texts[k].split())
        # Equal fragments: the first document keeps its own, the others lose theirs.
        if first_of.setdefault(words, docs_[k]) < docs_[k]:
            spans.append((docs_[k], starts_[k], starts_[k] + len(words)))
        else:
            shards.setdefault(keys[k], []).append((docs_[k], starts_[k], words))
    for shard in shards.values():
        if shard[0][0] == shard[-1][0]:
            continue
        reference = SuffixAutomaton()
        for doc, own in groupby(shard, key=lambda row: row[0]):
            own = list(own)
            spans += [(doc, start + a, start + b) for _, start, words in own for a, b in reference.matches(words, least)]
            for _, _, words in own:
                reference.add(words)
    return spans
