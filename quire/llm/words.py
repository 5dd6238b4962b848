"""Hashes of words, word windows and byte windows, computed with numpy.

Words are runs of bytes other than the ASCII white space characters, in UTF-8.
All hashes are sums of powers of an odd number modulo 2**64, so the hash of any
stretch is the difference of two prefix sums; ``mixed`` then spreads their bits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = x + np.uint64((seed * BASE + 0x632BE59BD9B4E019) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(256, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 2**64)
    up, down = (np.full(size, x, np.uint64) for x in (BASE, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i up to ``n``; kept for texts of usual length."""
    size = 1 << max(17, n.bit_length())
    return _powers_to(size) if size <= 1 << 22 else _powers_to.__wrapped__(size)


def stretch_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``text[start:end]``."""
    data = np.frombuffer(text, np.uint8)
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def byte_windows(text: bytes, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive bytes."""
    starts = np.arange(max(0, len(text) - size + 1))
    return stretch_hashes(text, starts, starts + size)


def word_edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where every word starts and ends."""
    space = np.ones(len(text) + 2, bool)
    space[1:-1] = _SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of every word, in order."""
    return stretch_hashes(text, *word_edges(text))


def word_windows(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of every ``size`` consecutive words, given the words' hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    words = mixed(words, seed) if seed else words
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total *= np.uint64(BASE)
        total += words[j : j + n]
    return mixed(total, seed)


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def covered(marked: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a marked window of ``size`` places."""
    change = np.zeros(total + 1, np.int64)
    starts = np.flatnonzero(marked)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0
