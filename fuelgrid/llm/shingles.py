"""Hashed words and word shingles of a text, computed with numpy over the text's bytes.

Words are the runs of bytes other than white space (0x20 and 0x09 to 0x0D), with A-Z lower-cased.
A word's hash is a polynomial over its bytes modulo 2**64, taken for all words of a text at once
from one running sum. Equal words have equal hashes on every machine; with 64 bits, unequal ones
practically never do.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_MULTIPLIER = 0x9E3779B97F4A7C13
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_CHUNK = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit changes about half of the output bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_BYTE_VALUES[[32, *range(9, 14)]] = 0
_IS_WORD = _BYTE_VALUES != 0


def _powers(base: int) -> np.ndarray:
    out = np.full(_CHUNK, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_MULTIPLIER)
_INVERSES = _powers(pow(_MULTIPLIER, -1, 1 << 64))


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse for positions below `size`, a chunk at a time."""
    if size <= _CHUNK:
        return _POWERS[:size], _INVERSES[:size]
    steps = np.arange(-(-size // _CHUNK))
    ups = np.array([pow(_MULTIPLIER, int(s) * _CHUNK, 1 << 64) for s in steps], dtype=np.uint64)
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    downs = np.array([pow(inverse, int(s) * _CHUNK, 1 << 64) for s in steps], dtype=np.uint64)
    return (ups[:, None] * _POWERS).ravel()[:size], (downs[:, None] * _INVERSES).ravel()[:size]


def word_hashes(text: bytes) -> np.ndarray:
    """The hash of each word of a UTF-8 text, in order."""
    data = np.frombuffer(text.translate(_LOWER), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    inside = np.zeros(len(data) + 2, dtype=bool)
    _IS_WORD.take(data, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    ups, downs = _power_table(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES.take(data) * ups, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * downs[starts])


def combine(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of `width` consecutive words, in order."""
    if len(words) < width:
        return np.empty(0, dtype=np.uint64)
    n = len(words) - width + 1
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = (total + words[k : k + n]) * np.uint64(_MULTIPLIER)
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text, sorted; a text with fewer words has one, its whole sequence.

    A null text or one without words has no shingle.
    """
    words = word_hashes(text or b"")
    if not len(words):
        return words
    return distinct(combine(words, min(width, len(words))))
