"""Words of a text as hashes, computed over the whole text at once."""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Bytes that belong to words: ASCII letters and digits, and all of non-ASCII characters.
_IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(base: int, factor: np.uint64, length: int) -> np.ndarray:
    """Powers of ``factor`` up to ``length``, remembered per worker up to a million."""
    if len(_powers[base]) < length:
        made = np.full(max(length, 1 << 16), factor)
        made[0] = 1
        made = np.multiply.accumulate(made)
        if length > 1 << 20:
            return made
        _powers[base] = made
    return _powers[base]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def find_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of a lower-cased text belong to words, and where each word starts."""
    inside = _IN_WORD[data]
    before = np.concatenate(([False], inside[:-1]))
    return inside, np.flatnonzero(inside & ~before)


def hash_words(data: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word that :func:`find_words` found."""
    if not len(starts):
        return np.empty(0, np.uint64)
    weighted = np.where(inside, data.astype(np.uint64) + np.uint64(1), np.uint64(0)) * _power(0, ODD, len(data))[: len(data)]
    return mixed(np.add.reduceat(weighted, starts) * _power(1, INVERSE, len(data))[starts])


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    return hash_words(data, *find_words(data))
