"""Hashes of bytes, words and runs of words for whole batches of texts, in NumPy.

Texts are put end to end and hashed in a few passes over all bytes, which costs
some nanoseconds a byte. The hashes have 64 bits and only depend on content.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

U64 = np.uint64
STEP = U64(0x9E3779B97F4A7C15)
#: Texts are taken together up to about so many bytes; a longer text comes alone.
BATCH_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _codes(lower: bool) -> np.ndarray:
    """A number for each byte value: 0 for white space; with ``lower``, A-Z count as a-z."""
    code = mix((np.arange(256, dtype=U64) + U64(1)) * STEP) | U64(1)
    code[[9, 10, 11, 12, 13, 32]] = 0
    if lower:
        code[65:91] = code[97:123]
    return code


def powers(n: int, base: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    if n > len(_KNOWN_POWERS.get(base, ())):
        out = np.full(max(n, BATCH_BYTES + 4096), base, U64)
        out[:1] = 1
        _KNOWN_POWERS[base] = np.multiply.accumulate(out)
    return _KNOWN_POWERS[base][:n]


#: The longest run of powers computed so far, for each base.
_KNOWN_POWERS: dict[int, np.ndarray] = {}


BASE = 0xD6E8FEB86659FD93
UNBASE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of several texts: their hashes, the bytes they take in ``data`` (from
    ``start`` to ``end``), and the number of each text's first word, with the
    number of words at the end."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: bytes


def hash_words(texts: list[bytes], lower: bool) -> Words:
    """Words between white space, equal hashes for equal words."""
    data = b"\n".join([*texts, b""]) or b"\n"
    codes = _codes(lower)[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], codes != 0])))
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(codes * powers(len(data), BASE), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * powers(len(data), UNBASE)[start])
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(hashes, start, end, np.searchsorted(start, begins), data)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring hashes."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, U64)
    total = np.full(n, length, U64)
    for k, factor in enumerate(powers(length + 1, int(STEP))[1:]):
        total += hashes[k : k + n] * factor
    return mix(total)


def in_batches(texts: list[bytes], most: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """(from, to) of neighbouring texts that are short enough together."""
    begin = size = 0
    for k, text in enumerate(texts):
        if k > begin and size + len(text) > most:
            yield begin, k
            begin, size = k, 0
        size += len(text)
    if begin < len(texts):
        yield begin, len(texts)
