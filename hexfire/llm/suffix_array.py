"""Suffix arrays and common prefixes of one bounded shard of bytes, in numpy."""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray, kind: str) -> np.ndarray:
    """The eight bytes from each position on as one number (zeros after the end)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), kind, padded, strides=(1,)).astype(np.uint64)


def _sorted(keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """``keys``, which are at most ``most``, in order, and their positions, ties by position."""
    bits = len(keys).bit_length()
    if most.bit_length() + bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # one sort of key and position together is much faster than a sort of positions
    both = keys.astype(np.uint64)
    both <<= np.uint64(bits)
    both |= np.arange(len(keys), dtype=np.uint64)
    both.sort()
    return both >> np.uint64(bits), (both & np.uint64((1 << bits) - 1)).astype(np.int64)


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes, ordered by at least their first ``depth`` bytes.

    Larsson-Sadakane refinement: suffixes ordered by h bytes are ordered by 2h bytes by taking the
    rank of the suffix h bytes on as second key.  Suffixes alone in their group are never touched
    again.  Also returns the h at which each suffix parted from the one before it in the order: they
    share at least h bytes and fewer than 2h (``depth`` or more bytes if they never parted).
    """
    n, h = len(data), 5
    first = words_at(data, ">u8") >> np.uint64(64 - 8 * h)
    ranked, order = _sorted(first, (1 << 8 * h) - 1)
    new = np.ones(n, bool)
    new[1:] = ranked[1:] != ranked[:-1]
    rank = np.zeros(n + 1, np.int32 if n < 1 << 31 else np.int64)  # a group's rank is its first slot, from 1; 0 is the end of the data
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    rank[n] = 0
    parted = np.where(new, 0, depth)  # by slot
    slots = np.arange(n)
    while h < depth:
        alone = new & np.append(new[1:], True)
        slots, old = slots[~alone], new[~alone]
        if not len(slots):
            break
        suffix = order[slots]
        group = np.cumsum(old)
        key = group * (n + 1) + rank[np.minimum(suffix + h, n)]
        key, by_key = _sorted(key, int(group[-1] + 1) * (n + 1))
        suffix = suffix[by_key]
        order[slots] = suffix
        new = np.ones(len(slots), bool)
        new[1:] = key[1:] != key[:-1]
        rank[suffix] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))] + 1
        parted[slots[new & ~old]] = h
        h *= 2
    by_suffix = np.zeros(n, np.int64)
    by_suffix[order] = parted
    return order, by_suffix


def shares(data: np.ndarray, order: np.ndarray, parted: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` bytes with the one before it in ``order``.

    Only suffixes that parted between half of ``length`` and twice that are in question.  Their
    common prefixes are counted by Kasai's rule in strides: a suffix that begins d bytes after another
    shares at most d bytes fewer with its own neighbour, so a position starts from what the position
    before it has found, first over wide strides and then between them.  A position that reached
    ``length`` says nothing about the next one, since the order is arbitrary beyond its depth.
    """
    n = len(data)
    words = words_at(data, "<u8")
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.minimum(parted, length)
    in_question = (parted < length) & (2 * parted > length) & (before >= 0)
    step = 16
    at = np.flatnonzero(in_question[::step]) * step
    while step:
        while len(at):
            here, there = at + shared[at], before[at] + shared[at]
            inside = np.minimum(n - here, n - there)
            differ = words[np.minimum(here, n - 1)] ^ words[np.minimum(there, n - 1)]
            lowest = differ & (~differ + np.uint64(1))
            same = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) >> 3)
            same = np.minimum(same, np.maximum(inside, 0))
            shared[at] += same
            at = at[(same == 8) & (shared[at] < length)]
        step //= 2
        if step:
            at = np.flatnonzero(in_question[step :: 2 * step]) * 2 * step + step
            left = shared[at - step]
            shared[at] = np.maximum(shared[at], np.where(left < length, left - step, 0))
    return shared >= length
