"""Words and word shingles of many texts at once, as numpy arrays."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# A-Z to a-z, all other bytes as they are
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# space, tab, line feed, vertical tab, form feed, carriage return
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, the row of each word, and its last byte's position.

    ``data`` holds the texts end to end and ``offsets`` where each begins.  A word is a run of
    bytes other than ASCII white space; only A-Z are lower-cased.
    """
    letter = ~SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    begins[cuts] |= letter[cuts]
    starts = np.flatnonzero(begins)
    # a polynomial over the bytes: the sum of a word's terms, scaled back to the word's start
    terms = (LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)) * letter
    hashes = np.add.reduceat(terms, starts) * _powers(_INVERSE, len(data))[starts] if len(starts) else np.zeros(0, np.uint64)
    ends = letter.copy()
    ends[:-1] &= ~letter[1:] | begins[1:]
    return mix(hashes), np.searchsorted(offsets, starts, "right") - 1, np.flatnonzero(ends)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of ``width`` words of each text, sorted, and the bounds of each text's set.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    words, rows, _ = word_hashes(data, offsets)
    n = len(offsets) - 1
    count = np.bincount(rows, minlength=n)
    first = np.cumsum(count) - count
    made = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(n), made)
    at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(made) - made, made)
    value = np.zeros(len(row), np.uint64)
    for k in range(width):
        there = k < count[row]
        word = np.where(there, words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else 0, 0).astype(np.uint64)
        value = mix(value * np.uint64(0xC2B2AE3D27D4EB4F) + word + there.astype(np.uint64))
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    value, row = value[new], row[new]
    return value, np.searchsorted(row, np.arange(n + 1))
