"""Simple-8b: integers packed into 64-bit words, each with as many as its widest one allows."""

from __future__ import annotations

import numpy as np

# How many values a word holds under each selector; the word's 60 low bits are shared among them.
COUNTS = [60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3]
WIDTHS = [60 // n for n in COUNTS]
# This value marks one that is too wide; the real values follow in a list of their own.
ESCAPE = (1 << WIDTHS[-1]) - 1


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed words, and the escaped values in order.  ``values`` are unsigned 32-bit integers."""
    wide = values >= ESCAPE
    small = np.where(wide, ESCAPE, values).astype(np.uint64)
    n = len(values)
    bits = np.ceil(np.log2(small.astype(np.float64) + 1)).astype(np.uint8)
    widest, fits, span = bits.copy(), np.full(n, len(COUNTS) - 1, np.int64), 1
    for selector in range(len(COUNTS) - 1, -1, -1):
        while span < COUNTS[selector]:
            step = min(span, COUNTS[selector] - span)
            widest[: max(n - step, 0)] = np.maximum(widest[: max(n - step, 0)], widest[step:])
            span += step
        fits[widest <= WIDTHS[selector]] = selector
    following = (np.arange(n) + np.array(COUNTS)[fits]).tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = following[at]
    starts = np.array(starts, np.int64)
    words = fits[starts].astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([small, np.zeros(COUNTS[0], np.uint64)])
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        own = np.flatnonzero(fits[starts] == selector)
        for k in range(count):
            words[own] |= padded[starts[own] + k] << np.uint64(k * width)
    return words, values[wide]


def decode(words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that :func:`encode` packed."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array(COUNTS)[selectors]
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint32)
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        own = np.flatnonzero(selectors == selector)
        for k in range(count):
            out[starts[own] + k] = (words[own] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    out = out[:n]
    out[out == ESCAPE] = escaped
    return out
