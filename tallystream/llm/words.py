"""Word and shingle hashes for work inside tasks.

Words are runs of characters other than ASCII white space, with A-Z lower-cased. They are
hashed to 64 bits; a shingle's hash is a polynomial over its words' hashes.
"""

from __future__ import annotations

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """Hash of every word of a text, in order: a polynomial over its bytes, for all words at once."""
    data = np.frombuffer(text.encode().lower() if text else b"", np.uint8)
    inside = np.concatenate([[False], ~_BLANK[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    starts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(), _FACTOR), dtype=np.uint64)
    place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    values = (data[inside[1:-1]] + np.uint64(1)) * powers[place]
    return mixed(np.add.reduceat(values, starts))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; a shorter text is one shingle of its own length."""
    n = len(words)
    if n == 0:
        return words
    size = min(size, n)
    total = np.full(n - size + 1, size, np.uint64)
    for i in range(size):
        total = total * _FACTOR + words[i : n - size + 1 + i]
    return mixed(total)
