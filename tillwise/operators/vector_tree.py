"""Exact search for the largest dot products, without scoring every candidate.

Candidates are dealt into shells by their length, the longest first, as no candidate can score
above its own length times the query's. A query that has k good scores from one shell mostly needs
none of the shorter ones, however many there are.

Within a shell, candidates are split into halves, again and again, along the direction in which they
differ most. Each part knows its smallest and largest coordinates, so no candidate in it can score
above a bound that takes one product to compute. A batch of queries visits the large parts one
after the other; only queries whose bound reaches their k-th best score so far go on, to the
small parts inside whose own bound does too.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Candidates in the smallest parts, about.
LEAF = 24
#: A large part is split so many times into halves.
INSIDE = 3
#: Candidates in the first shell; each further one has so many times as many.
SHELL, GROWTH = 4096, 4
#: Candidates whose lengths differ by less than this share are not dealt into shells.
ALIKE = 0.1
#: Longest candidates that every query meets first.
LONGEST = 512
#: From this share of open small parts on, a large part is scored as a whole, which is faster.
DENSE = 0.04
#: Numbers that are held at once, about.
MOST_NUMBERS = 16_000_000


def halves(vectors: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray, tuple, tuple]:
    """The order of one shell's candidates (as given within the smallest parts), where each smallest
    part starts in it (and the end), and the largest and smallest coordinates of the large and of
    the smallest parts."""
    n = len(vectors)
    depth = max(0, (n // leaf).bit_length() - 1)
    order = np.arange(n)
    for level in range(depth):
        edges = np.arange((2 << level) + 1) * n // (2 << level)
        for start, middle, end in zip(edges[:-1:2], edges[1::2], edges[2::2]):
            own = order[start:end]
            part = vectors[own]
            widest = part[:, np.argmax(part.var(axis=0))]
            order[start:end] = own[np.argpartition(widest, middle - start)]
    starts = np.arange((1 << depth) + 1) * n // (1 << depth)
    for start, end in zip(starts[:-1], starts[1:]):
        order[start:end].sort()
    sorted_vectors = vectors[order]
    small = np.maximum.reduceat(sorted_vectors, starts[:-1]), np.minimum.reduceat(sorted_vectors, starts[:-1])
    firsts = np.arange(0, 1 << depth, 1 << min(depth, INSIDE))
    large = np.maximum.reduceat(small[0], firsts), np.minimum.reduceat(small[1], firsts)
    return order, starts, large, small


def build(vectors: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, tuple]:
    """The order of the candidates, and the tree: that order, the shells (the length of the longest
    candidate in each, and its parts), and the longest candidates."""
    n = len(vectors)
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    by_length = np.argsort(-lengths, kind="stable")
    edges = [0, n]
    if lengths[by_length[-1]] < (1 - ALIKE) * lengths[by_length[0]]:
        while edges[-2] + SHELL * GROWTH ** (len(edges) - 2) < n:
            edges.insert(-1, edges[-2] + SHELL * GROWTH ** (len(edges) - 2))
    order, shells = np.empty(n, np.int64), []
    for start, end in zip(edges[:-1], edges[1:]):
        own = np.sort(by_length[start:end])
        inner, starts, large, small = halves(vectors[own], leaf)
        order[start:end] = own[inner]
        shells.append((lengths[by_length[start]], start + starts, large, small))
    return order, (order, shells, vectors[by_length[:LONGEST]])


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Dot products along the last axis, added up in one order: equal vectors score the same."""
    return (queries * vectors).sum(axis=-1)


def search(queries: np.ndarray, vectors: np.ndarray, tree: tuple, k: int, key, tie: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of `queries`, row of `vectors`) that hold each query's k best candidates by
    `key`, which turns scores into integers; scores more than `tie` apart never have equal keys.

    `vectors` are in the tree's order. Of equal keys, those of candidates given first are best."""
    given, shells, longest = tree
    m = len(queries)
    if m > 1 and m * len(shells[0][2][0]) > MOST_NUMBERS:
        halves = [search(queries[s], vectors, tree, k, key, tie) for s in (slice(0, m // 2), slice(m // 2, m))]
        return np.concatenate((halves[0][0], halves[1][0] + m // 2)), np.concatenate((halves[0][1], halves[1][1]))
    k = min(k, len(vectors))
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    signed = bool(minus.any())

    def bound(rows, high, low):
        most = high @ plus[rows].T
        return most + low @ minus[rows].T if signed else most

    # Sums of the same products may differ in their last digits.
    lengths = np.linalg.norm(queries, axis=1)
    slack = tie + 1e-12 * lengths * shells[0][0]
    least = np.full(m, -np.inf)
    # The longest candidates score well with many queries, and give them a first score to beat.
    if len(longest) >= k:
        least = np.partition(queries @ longest.T, len(longest) - k, axis=1)[:, len(longest) - k] - slack
    best = np.full((m, k), -np.inf)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def visit(own, at, starts, small, inside):
        """Score what may be among the best of the queries `own` in a large part."""
        parts = slice(at * inside, (at + 1) * inside)
        open_ = bound(own, small[0][parts], small[1][parts]).T >= least[own, None]
        some = open_.any(axis=1)
        own, open_ = own[some], open_[some]
        if not len(own):
            return
        begin, end = starts[at * inside], starts[(at + 1) * inside]
        dense = open_.mean() > DENSE
        i, part = np.nonzero(open_)
        sizes = np.diff(starts[at * inside : (at + 1) * inside + 1])[part]
        if len(own) > 1 and (len(own) * (end - begin) if dense else sizes.sum() * queries.shape[1]) > MOST_NUMBERS:
            return [visit(half, at, starts, small, inside) for half in (own[: len(own) // 2], own[len(own) // 2 :])]
        if dense:
            scores = queries[own] @ vectors[begin:end].T
            i, j = np.nonzero(scores >= least[own, None])
            scores, j = scores[i, j], begin + j
        else:
            j = np.arange(sizes.sum()) + np.repeat(starts[at * inside + part] - np.cumsum(sizes) + sizes, sizes)
            i = np.repeat(i, sizes)
            scores = np.einsum("ij,ij->i", queries[own[i]], vectors[j])
            good = scores >= least[own[i]]
            i, j, scores = i[good], j[good], scores[good]
        if not len(i):
            return
        if len(own) > 1 and len(i) * queries.shape[1] > MOST_NUMBERS:
            return [visit(half, at, starts, small, inside) for half in (own[: len(own) // 2], own[len(own) // 2 :])]
        # No more than the k best of one part, by their keys.
        order = np.lexsort((given[j], -key(products(queries[own[i]], vectors[j])), i))
        i, j, scores = i[order], j[order], scores[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        good = place < k
        i, j, scores, place = i[good], j[good], scores[good], place[good]
        found.append((own[i], j, scores))
        rows, new = np.unique(i, return_inverse=True)
        merged = np.full((len(rows), 2 * k), -np.inf)
        merged[:, :k] = best[own[rows]]
        merged[new, k + place] = scores
        merged.partition(k, axis=1)
        best[own[rows]] = merged[:, k:]
        least[own[rows]] = np.maximum(least[own[rows]], merged[:, k:].min(axis=1) - slack[own[rows]])

    def promising(bounds, starts, inside):
        """Raise the score to beat of each query by the part of the first shell that promises most."""
        first, most = np.zeros(m, np.int64), bounds[0].copy()
        for at in range(1, len(bounds)):
            first[bounds[at] > most] = at
            np.maximum(most, bounds[at], out=most)
        order = np.argsort(first, kind="stable")
        cuts = np.flatnonzero(np.diff(first[order], prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            block = vectors[starts[first[order[a]] * inside] : starts[(first[order[a]] + 1) * inside]]
            for own in np.array_split(order[a:b], 1 + (b - a) * len(block) // MOST_NUMBERS):
                if len(block) >= k:
                    least[own] = np.maximum(least[own], np.partition(queries[own] @ block.T, len(block) - k, axis=1)[:, len(block) - k] - slack[own])

    for nth, (reach, starts, large, small) in enumerate(shells):
        inside = (len(starts) - 1) // len(large[0])
        going = np.flatnonzero(lengths * reach >= least) if nth else np.arange(m)
        for asking in np.array_split(going, max(1, -(-len(going) * len(large[0]) // MOST_NUMBERS))):
            bounds = bound(asking, *large)
            if not nth:
                promising(bounds, starts, inside)
            # Parts with the largest coordinates first: they raise the scores to beat for the others.
            for at in np.argsort(-np.linalg.norm(large[0], axis=1), kind="stable") if len(asking) else ():
                own = asking[bounds[at] >= least[asking]]
                if len(own):
                    visit(own, at, starts, small, inside)
    i, j, scores = (np.concatenate(column) for column in zip(*found))
    good = scores >= least[i]
    return i[good], j[good]
