"""Vectorised hashing of words and word shingles, for use inside Arrow batches.

Words are runs of bytes other than space and tab to carriage return, with A-Z
in lower case. A word's hash is a polynomial over random byte values, taken
from prefix sums, so a whole piece of text is hashed by a few array operations.
"""

from __future__ import annotations

import numpy as np

PIECE = 1 << 20  # bytes hashed at once; pieces end at white space
_RNG = np.random.default_rng(20240301)
_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        table = np.full(max(n, PIECE + 4096), base, dtype=np.uint64)
        table[0] = 1
        known = _powers[base] = np.multiply.accumulate(table)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit hash."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _piece_hashes(piece: np.ndarray) -> np.ndarray:
    word = np.concatenate(([False], ~_SPACE[piece], [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(piece) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[piece] * _power_table(_BASE, len(piece)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(piece) + 1)[starts])


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), dtype=np.uint8)
    found, start = [], 0
    while start < len(data):
        end = start + PIECE
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        found.append(_piece_hashes(data[start:end]))
        start = end
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text
    is one shingle as a whole, and a text without words has none."""
    h = word_hashes(text)
    if not len(h):
        return h
    width = min(words, len(h))
    total = h[:len(h) - width + 1].copy()
    for k in range(1, width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + h[k:len(h) - width + 1 + k]
    return np.unique(mix(total + np.uint64(width)))
