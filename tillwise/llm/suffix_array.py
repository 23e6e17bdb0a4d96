"""Suffix arrays by the difference cover of 3, in numpy."""

from __future__ import annotations

import numpy as np


def names(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Order of the keys, the 1-based rank of each among the distinct ones, and their number."""
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(len(keys), np.int64)
    steps = np.concatenate(([1], (np.diff(keys[order]) != 0).astype(np.int64)))
    ranks[order] = np.cumsum(steps)
    return order, ranks, int(steps.sum())


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order.

    Takes positive numbers below 2^21, and at most 2^20 of them. Suffixes that start at
    positions 1 and 2 modulo 3 are named by their first three values, in order; while names
    repeat, the string of names is sorted the same way. Each other suffix is one value and a
    sorted suffix, so those are sorted next, and the two orders are merged."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: tuple(text[i:])), np.int64)
    s = np.concatenate((text.astype(np.int64), np.zeros(3, np.int64)))
    # One position past the end keeps the last triple of class 1 apart from those of class 2.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate((ones, twos))
    order, ranks, distinct = names((s[sampled] << 42) | (s[sampled + 1] << 21) | s[sampled + 2])
    if distinct < len(sampled):
        order = suffix_array(ranks)
    order = sampled[order]
    rank = np.zeros(n + 3, np.int64)
    rank[order] = np.arange(1, len(order) + 1)

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort((s[rest] << 21) | rank[rest + 1], kind="stable")]
    order = order[order < n]
    first, second = order[order % 3 == 1], order[order % 3 == 2]
    # Where each other suffix falls among the sampled ones, one class at a time.
    before = np.searchsorted((s[first] << 21) | rank[first + 1], (s[rest] << 21) | rank[rest + 1])
    pair = lambda at: (s[at] << 42) | (s[at + 1] << 21) | rank[at + 2]
    before += np.searchsorted(pair(second), pair(rest))
    merged = np.empty(n, np.int64)
    places = before + np.arange(len(rest))
    taken = np.zeros(n, bool)
    taken[places] = True
    merged[places] = rest
    merged[~taken] = order
    return merged


def equal_prefixes(data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Whether the `length` (8 or more) bytes at each left and right position are the same."""
    packed = np.lib.stride_tricks.sliding_window_view(data, 8)
    eight = np.ascontiguousarray(packed).view(np.uint64)[:, 0]
    same = np.ones(len(left), bool)
    for k in [*range(0, length - 8, 8), length - 8]:
        same &= eight[left + k] == eight[right + k]
    return same
