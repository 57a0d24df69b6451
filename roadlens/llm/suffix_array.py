"""Maximal repeats from the common-prefix intervals of an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def maximal_repeats(common: np.ndarray, left: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, from, to) of each maximal repeat in a suffix array: ``common`` has
    the length of the prefix that each suffix shares with the one before, ``left``
    the unit before each suffix (0: none or unknown).

    The scan keeps the open intervals on a stack. An interval is a repeat that
    can't be longer to the right; it is maximal if its suffixes also differ in
    what stands before them, so that it can't be longer to the left."""
    n = len(left)
    # A change of the left unit between neighbours, counted up, tells whether an interval has two.
    changes = np.cumsum(np.concatenate([[0], (left[1:] != left[:-1]) | (left[1:] == 0) | (left[:-1] == 0)])).tolist()
    stack: list[tuple[int, int]] = []
    for k, shared in enumerate([*common[1:].tolist(), 0], 1):
        begin = k - 1
        while stack and stack[-1][0] > shared:
            length, begin = stack.pop()
            if changes[k - 1] > changes[begin]:
                yield length, begin, k
        if shared >= least and (not stack or stack[-1][0] < shared):
            stack.append((shared, begin))
    assert n == 0 or not stack


def repeats_in_bytes(docs: np.ndarray, starts: np.ndarray, texts: list[bytes], anchors: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Spans (document, from, to) of at least ``least`` bytes that also occur in a
    fragment of a smaller document. Equal strings are only sought among fragments
    with the same anchor."""
    spans, first_of = [], {}
    order = np.argsort(docs, kind="stable").tolist()
    docs_, starts_, keys = docs.tolist(), starts.tolist(), anchors.tolist()
    left_over: dict[int, list[int]] = {}
    for k in order:
        # Equal fragments: the first document keeps its own, the others lose theirs.
        first = first_of.setdefault(texts[k], docs_[k])
        if first < docs_[k]:
            spans.append((docs_[k], starts_[k], starts_[k] + len(texts[k])))
        else:
            left_over.setdefault(keys[k], []).append(k)
    kept = [k for group in left_over.values() if len(group) > 1 for k in group]
    for at in range(0, len(kept), 20_000):  # anchors that are cut apart here meet again below
        end = at + 20_000
        while end < len(kept) and keys[kept[end]] == keys[kept[end - 1]]:
            end += 1
        begin = at
        while 0 < begin < len(kept) and keys[kept[begin]] == keys[kept[begin - 1]]:
            begin += 1
        if begin < end:
            spans += _compare(kept[begin:end], docs, starts, texts, least)
    return spans


def _compare(rows: list[int], docs: np.ndarray, starts: np.ndarray, texts: list[bytes], least: int) -> list[tuple[int, int, int]]:
    sizes = np.array([len(texts[k]) for k in rows])
    width = int(sizes.max())
    # No byte of UTF-8 is 255, so one more fits and leaves 0 for the end of a fragment.
    text = np.frombuffer(b"".join(texts[k].ljust(width, b"\xff") for k in rows), np.uint8).reshape(len(rows), width) + np.uint8(1)
    padded = np.hstack([text, np.zeros((len(rows), width), np.uint8)])
    row, offset = np.nonzero(np.arange(width) + least <= sizes[:, None])
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)[row, offset]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    row, offset, suffixes = row[order], offset[order], suffixes[order]
    differs = (suffixes[1:] != suffixes[:-1]) | (suffixes[1:] == 0)
    common = np.concatenate([[0], np.where(differs.any(axis=1), differs.argmax(axis=1), width)])
    left = np.where(offset > 0, text[row, offset - 1], 0)
    doc, begin = docs[rows][row], starts[rows][row] + offset
    # Stretches of suffixes that share enough; those with one left unit only have no maximal repeat.
    stretch = np.cumsum(common < least)
    varied = np.zeros(stretch[-1] + 1, bool)
    varied[stretch[1:][(stretch[1:] == stretch[:-1]) & ((left[1:] != left[:-1]) | (left[1:] == 0) | (left[:-1] == 0))]] = True
    chosen = np.flatnonzero(varied[stretch])
    common, left, doc, begin = common[chosen], left[chosen], doc[chosen], begin[chosen]
    spans = []
    for length, low, high in maximal_repeats(common, left, least):
        own = doc[low:high]
        later = np.flatnonzero(own > own.min()) + low
        spans += zip(doc[later].tolist(), begin[later].tolist(), (begin[later] + length).tolist())
    return spans
