"""Words and word windows of many texts at once, as numpy arrays of 64-bit hashes.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return. A word's hash comes from running sums over the bytes, so no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_RNG = np.random.Generator(np.random.PCG64(20240501))
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended as needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> np.ndarray:
        while len(cls.up) < n:
            size = len(cls.up)
            cls.up = np.concatenate([cls.up, cls.up * np.uint64(pow(_BASE, size, 2**64))])
            cls.down = np.concatenate([cls.down, cls.down * np.uint64(pow(_BASE, -size, 2**64))])
        return cls.up[:n]


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that their order looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts: byte positions, hash and text number of each, in order."""

    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    #: words per text
    count: np.ndarray
    #: all texts' bytes, each text followed by a line feed, and where each text starts
    data: np.ndarray
    offset: np.ndarray
    #: running sums from which any range of bytes gets its hash
    total: np.ndarray

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges from ``start`` to ``stop``."""
        return mixed_bits((self.total[stop] - self.total[start]) * _Powers.down[start])

    def per_text(self, marked: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        return np.add.reduceat(marked, self.offset, dtype=np.int64) if len(self.offset) else np.zeros(0, np.int64)


def scan(texts: list[bytes]) -> Words:
    size = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    offset = np.cumsum(size) - size
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = ~_SPACE[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, stop = edge[::2], edge[1::2]
    up = _Powers.to(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up, out=total[1:])
    text = np.searchsorted(offset, start, "right") - 1
    words = Words(start, stop, start, text, np.bincount(text, minlength=len(texts)), data, offset, total)
    words.hash = words.hashes(start, stop)
    return words


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within one text, and the number of each run's first word."""
    n = len(words.hash) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(n, np.uint64)
    for k in range(width):
        value = value * _STEP + words.hash[k : k + n]
    first = np.flatnonzero(words.text[:n] == words.text[width - 1 :])
    return mixed_bits(value[first]), first


def groups(texts: list[bytes], limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of about ``limit`` bytes each, to bound the arrays made at once."""
    begin = size = 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield begin, k + 1
            begin, size = k + 1, 0
    if begin < len(texts):
        yield begin, len(texts)
