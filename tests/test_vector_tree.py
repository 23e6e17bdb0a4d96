"""The tree finds what scoring every candidate finds, and reads few candidates for it."""

from __future__ import annotations

import numpy as np

from tillwise.operators import vector_tree
from tillwise.operators.topk import _exact_key, _rounded_key


class Counted:
    """Vectors that count how many of them are read."""

    def __init__(self, vectors):
        self.vectors, self.read = vectors, 0

    def __len__(self):
        return len(self.vectors)

    def __getitem__(self, part):
        self.read += len(self.vectors[part])
        return self.vectors[part]


def _best(queries, vectors, k, key):
    """The k best rows of `vectors` by key, ties by their order, for each query."""
    keys = np.stack([key(vector_tree.products(q, vectors)) for q in queries])
    return np.argsort(-keys, axis=1, kind="stable")[:, :k]


def test_same_candidates_as_scoring_all():
    random = np.random.default_rng(2)
    cases = [random.gamma(0.3, 1, (3000, 10)), random.normal(size=(3000, 6)), random.integers(-1, 2, (3000, 4)).astype(float), np.ones((500, 3)), random.normal(size=(3, 2))]
    for vectors in cases:
        queries = np.concatenate((vectors[:150] * random.choice([1, 1e-7], (min(150, len(vectors)), 1)), np.zeros((2, vectors.shape[1]))))
        order, tree = vector_tree.build(vectors, leaf=20)
        for key, tie in ((_exact_key, 0.0), (_rounded_key, 2e-6)):
            rows, cols = vector_tree.search(queries, vectors[order], tree, 7, key, tie)
            keys = key(vector_tree.products(queries[rows], vectors[order][cols]))
            ranked = np.lexsort((order[cols], -keys, rows))
            for row, wanted in enumerate(_best(queries, vectors, 7, key)):
                assert order[cols[ranked[rows[ranked] == row]]][:7].tolist() == wanted.tolist()


def test_few_candidates_are_read():
    """Ten times the candidates must not mean ten times the work for a query."""
    random = np.random.default_rng(3)
    read = []
    for n in (10_000, 100_000):
        vectors = random.gamma(0.3, 1, (n, 10))
        order, tree = vector_tree.build(vectors)
        counted = Counted(vectors[order])
        for query in random.gamma(0.3, 1, (40, 1, 10)):
            vector_tree.search(query, counted, tree, 5, _exact_key)
        read.append(counted.read / 40)
    assert read[1] < 0.1 * 100_000 and read[1] < 5 * read[0]


def test_large_catalogue_costs_little_more():
    """The parts that are read get smaller as fast as the candidates grow."""
    random = np.random.default_rng(3)
    read = []
    for n in (10_000, 100_000):
        vectors = random.gamma(0.3, 1, (n, 10))
        order, tree = vector_tree.build(vectors)
        counted = Counted(vectors[order])
        for query in random.gamma(0.3, 1, (40, 1, 10)):
            vector_tree.search(query, counted, tree, 5, _exact_key)
        read.append(counted.read / 40)
    assert read[1] < 1.3 * read[0]


def test_short_candidates_are_not_read():
    """Without outliers, the best candidates are still among the longest ones."""
    random = np.random.default_rng(4)
    read = []
    for n in (20_000, 200_000):
        vectors = random.exponential(0.3, (n, 10)) * (random.random((n, 10)) > 0.36)
        order, tree = vector_tree.build(vectors)
        counted = Counted(vectors[order])
        for query in random.exponential(0.3, (40, 1, 10)):
            vector_tree.search(query, counted, tree, 5, _exact_key)
        read.append(counted.read / 40)
    assert read[1] < 1.3 * read[0], read
