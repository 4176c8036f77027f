"""Suffix arrays of one shard in NumPy: Larsson-Sadakane refinement and Kasai common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The order of all suffixes of a byte array; a suffix that ends first comes first.

    Larsson-Sadakane: suffixes sorted by their first h bytes are refined to 2h bytes by the rank of
    the suffix h further on, and only groups that are still tied are sorted again.
    """
    n = len(data)
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(3, np.uint64)])
    first = (padded[:n] * np.uint64(257 ** 2) + padded[1:n + 1] * np.uint64(257) + padded[2:n + 2])
    order, tied = _sorted(first, np.zeros(n, np.uint64), np.arange(n, dtype=np.uint64), 257 ** 3, 1, n)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    slots, step = np.arange(n), 3
    while True:
        starts = np.maximum.accumulate(np.where(tied, 0, slots) if len(slots) else slots)
        rank[order[slots]] = starts
        alone = ~tied & np.append(~tied[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order
        at = order[slots]
        order[slots], tied = _sorted(rank[at].astype(np.uint64),
                                     (rank[np.minimum(at + step, n)] + 1).astype(np.uint64), at.astype(np.uint64),
                                     n, n + 1, n)
        step *= 2


def _sorted(major: np.ndarray, minor: np.ndarray, at: np.ndarray, majors: int, minors: int,
            n: int) -> tuple[np.ndarray, np.ndarray]:
    """``at`` in the order of (major, minor), and where both equal those of the row before."""
    low, mid = n.bit_length(), minors.bit_length()
    if majors.bit_length() + mid + low <= 64:  # one packed key sorts several times faster than an argsort
        packed = np.sort(major << np.uint64(mid + low) | minor << np.uint64(low) | at)
        key, at = packed >> np.uint64(low), packed & np.uint64((1 << low) - 1)
        same = key[1:] == key[:-1]
    else:
        order = np.lexsort((minor, major))
        major, minor, at = major[order], minor[order], at[order]
        same = (major[1:] == major[:-1]) & (minor[1:] == minor[:-1])
    return at.astype(np.int64), np.concatenate([[False], same])


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the suffix array, the bytes shared with the suffix before it.

    Kasai's rule: when a suffix and its predecessor follow the same byte, their common prefix is one
    byte shorter than that of the suffixes one byte earlier. Only the others are compared, eight
    bytes at a time.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    here = np.arange(n)
    follows = (here > 0) & (before > 0)
    follows[follows] = data[here[follows] - 1] == data[before[follows] - 1]
    compared = np.flatnonzero(~follows)
    shared = np.zeros(n, np.int64)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    words = np.ndarray(n + 8, "<u8", padded, strides=(1,))  # the eight bytes from each position on
    at, other = compared[before[compared] >= 0], before[compared[before[compared] >= 0]]
    length = np.zeros(len(at), np.int64)
    while len(at):
        differ = words[at + length] ^ words[other + length]
        run = np.bitwise_count((differ & -differ) - np.uint64(1)).astype(np.int64) >> 3
        length += np.minimum(run, n - np.maximum(at, other) - length)
        shared[at] = length
        on = (run == 8) & (np.maximum(at, other) + length < n)
        at, other, length = at[on], other[on], length[on]
    last = np.maximum.accumulate(np.where(follows, 0, here))
    return (shared[last] - (here - last))[order]
