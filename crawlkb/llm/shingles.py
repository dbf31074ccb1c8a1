"""Word shingles of a text as 64-bit hashes, computed on whole arrays of bytes."""

from __future__ import annotations

import numpy as np

WORDS = 5  # words per shingle

_rng = np.random.default_rng(5)
_BYTE = _rng.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _rng.integers(1, 2**63, WORDS, np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _word_hashes(text: str) -> np.ndarray:
    """A hash for each word in turn: its bytes' values, each weighted by its place in the word."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = ~_SPACE[data]
    edge = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    letters = data[inside]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(mix(_BYTE[letters] + place.astype(np.uint64) * _STEP), first) + lengths.astype(np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text of fewer than five words has one shingle, all of its words; a text
    without words, or null, has none.
    """
    words = _word_hashes(text or "")
    if len(words) < WORDS:
        return mix(np.array([(words * _PLACE[: len(words)]).sum() + np.uint64(len(words))], np.uint64)) if len(words) else words
    n = len(words) - WORDS + 1
    total = np.full(n, WORDS, np.uint64)
    for i in range(WORDS):
        total += words[i : i + n] * _PLACE[i]
    return np.unique(mix(total))
