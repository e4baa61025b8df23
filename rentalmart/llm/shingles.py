"""Hashes of the words and word shingles of a text, computed for a whole text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
_MASK = (1 << 64) - 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, for positions below ``size``."""
    return tuple(np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, x, np.uint64))))
                 for x in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, and the bytes of the UTF-8 text where each starts and ends.

    Words are runs without ASCII white space; the letters A to Z count as a to z.
    """
    data = np.frombuffer(text.encode().lower(), np.uint8)
    in_word = np.zeros(len(data) + 2, np.int8)
    in_word[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.diff(in_word)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    powers, inverses = _powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), starts, ends


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in order."""
    n = max(0, len(words) - size + 1)
    powers, inverses = _powers(1 << max(16, len(words).bit_length()))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:len(words)], out=sums[1:])
    return mix((sums[size:size + n] - sums[:n]) * inverses[:n] + np.uint64(size))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words, ascending; of all words if there are fewer."""
    words = word_hashes(text or "")[0]
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words
