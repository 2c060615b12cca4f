"""Hashes of all words and word runs of many texts at once, in numpy.

Texts are joined into one byte array. Prefix sums of a polynomial over the bytes give the hash
of every word, and the same over words gives rolling (Karp-Rabin) hashes of word runs.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that separate words: white space only, or everything in ASCII but letters and digits.
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = {int(b): np.ones(1, np.uint64) for b in (BASE, INVERSE)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """Powers 0..n-1 of ``base`` modulo 2^64."""
    known = _powers[int(base)]
    if len(known) < n:
        known = np.concatenate([[np.uint64(1)], np.full(max(n, 1 << 16) - 1, base)]).cumprod(dtype=np.uint64)
        _powers[int(base)] = known
    return known[:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str | None], separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin (one more than texts).

    A-Z count as a-z. None has no words.
    """
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    joined = np.frombuffer(b"\n".join([*data, b""]) or b"\n", np.uint8)
    inside = ~separators[joined]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((LOWER[joined].astype(np.uint64) + np.uint64(1)) * _power(BASE, len(joined)), out=sums[1:])
    words = scramble((sums[ends] - sums[starts]) * _power(INVERSE, len(joined))[starts])
    begins = np.cumsum([0, *(len(d) + 1 for d in data)])
    return words, np.searchsorted(starts, begins)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; the last ``length`` - 1 words have none."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * WORD_BASE + words[k : k + n]
    return scramble(total)


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of the ``length`` values from each on, in time that doesn't grow with ``length``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(BASE, len(values)), out=sums[1:])
    return (sums[length:] - sums[:-length]) * _power(INVERSE, len(values))[: len(values) - length + 1]
