"""Word hashing for whole texts, vectorised over their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words and word windows get 64-bit hashes that are the
same on every machine, so they can be compared across tasks.
"""

from __future__ import annotations

import numpy as np

_BREAKS = np.zeros(256, bool)
_BREAKS[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a one-to-one scramble)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_BYTE = _BYTE.copy()
_FOLDED_BYTE[65:91] = _BYTE[97:123]


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, kept and grown."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            steps = np.full(size, self.base, np.uint64)
            back = np.full(size, self.inverse, np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.multiply.accumulate(steps), np.multiply.accumulate(back)
        return self.up, self.down


_LETTERS, _WORDS = _Powers(0x9E3779B97F4A7C15), _Powers(0xD6E8FEB86659FD93)


def _sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=out[1:])
    return out


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which words start and end."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _BREAKS[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, fold: bool = False) -> np.ndarray:
    """A hash for each word, in order; `fold` takes A-Z as a-z."""
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _LETTERS.upto(len(data))
    sums = _sums((_FOLDED_BYTE if fold else _BYTE)[np.frombuffer(data, np.uint8)] * up[: len(data)])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` consecutive words (none if there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _WORDS.upto(len(words))
    sums = _sums(words * up[: len(words)])
    return mix((sums[size:] - sums[:n]) * down[:n])


def shingles(data: bytes, size: int, fold: bool = True) -> np.ndarray:
    """The distinct word shingles of a text, sorted. A text with fewer words
    has its whole word sequence as one shingle; a text without words has none."""
    words = word_hashes(data, fold)
    return np.unique(window_hashes(words, min(size, max(len(words), 1))))
