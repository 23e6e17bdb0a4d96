"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tillwise.llm.jaccard_join import one_of_each_group, similar_documents
from tillwise.llm.links import components


def groups_by_all_pairs(rows, size, percent):
    """doc_id, number of shingles and smallest linked doc_id, by comparing every pair."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    least = [doc_id for doc_id, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                b = sets[j]
                if a and b and 100 * len(a & b) >= percent * len(a | b) and least[i] != least[j]:
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    return sorted((doc_id, len(s), m) for (doc_id, _), s, m in zip(rows, sets, least))


def made_up_texts(seed):
    """Originals, chains of edited copies, exact copies, and a sentence that many texts share."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    line = rnd.choices(vocabulary, k=12)
    texts = []
    for _ in range(25):
        words = rnd.choices(vocabulary, k=rnd.choice([1, 3, 4, 9, 40, 120]))
        if rnd.random() < 0.6:
            words += line
        for _ in range(rnd.choice([1, 1, 2, 7])):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rnd.choice([0, 1, 1, 2])):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
    rnd.shuffle(texts)
    return [*enumerate(texts), (9001, None), (9002, ""), (9003, " \t\n"), (9004, "Same TEXT here"), (9005, "same text\nhere")]


@pytest.mark.parametrize("seed,size,percent", [(1, 4, 85), (2, 4, 85), (3, 5, 80), (4, 2, 60)])
def test_groups_equal_those_of_all_pairs(spark, seed, size, percent):
    rows = made_up_texts(seed)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert sorted(map(tuple, found)) == groups_by_all_pairs(rows, size, percent)


def test_odd_tables(spark):
    """Empty table, repeated rows, null ids and columns named like the operator's own."""
    schema = "doc_id long, text string, key string, n int, root string"
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0
    text = "one two three four five six"
    rows = [(3, text, "k", 1, "r"), (3, text, "k", 1, "r"), (None, text, None, None, None), (5, text, None, 2, "x"), (6, None, None, None, None)]
    table = spark.createDataFrame(rows, schema)
    assert sorted(similar_documents(table).collect(), key=str) == sorted([(3, 2, 3), (3, 2, 3), (None, 2, 3), (5, 2, 3), (6, 0, 6)], key=str)
    assert sorted(one_of_each_group(table).collect(), key=str) == sorted([rows[0], rows[1], rows[2], rows[4]], key=str)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2), (2, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 130)}, 2: 2, 3: 2}
