"""Ranked search against scores of every document, computed term by term."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillwise.llm import search
from tillwise.llm.queries import benchmark_search
from tillwise.llm.search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_every_document(documents, queries, most):
    counted = [(i, Counter(terms_of(text))) for i, text in documents if i is not None]
    total, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    out = []
    for q, text in queries:
        ranked = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * total // max(length, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * having[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text) if t in c)
            if score > 0:
                ranked.append((-score, i))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


def test_equals_scores_of_every_document(spark, monkeypatch):
    rnd = random.Random(3)
    word = lambda: rnd.choice(["the", "The", f"w{int(rnd.expovariate(0.05))}", "größe", "Größe", "ÉTÉ", "x_y", "你好"])
    text = lambda n: rnd.choice([" ", ", ", "-"]).join(word() for _ in range(n))
    rows = [(i, text(rnd.choice([1, 5, 30, 100]))) for i in range(250)]
    rows += [(i, rows[3][1]) for i in range(-60, 0)]  # ties
    rows += [(300, None), (301, ""), (302, "?! ."), (None, "w1 w2"), (303, "long " * 20000 + "w1"), (5, rows[5][1])]
    queries = [(i, text(12)) for i in range(8)] + [(8, rows[3][1]), (9, None), (10, ""), (11, "unseen words"), (12, "w1 w1 w2"), (None, "w1")]
    documents = spark.createDataFrame([(*r, 1, "") for r in rows], "doc_id long, text string, id int, score string").repartition(4)
    wanted = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int")
    found = rank_documents(documents, wanted, 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == by_every_document(rows, [q for q in queries if q[0] is not None], 20)
    monkeypatch.setattr(search, "QUERIES", 4)
    assert sorted(map(tuple, rank_documents(documents, wanted, 20).collect())) == sorted(map(tuple, found.collect()))
    assert rank_documents(documents.limit(0), wanted).count() == 0
    assert rank_documents(documents, wanted.limit(0)).count() == 0


@pytest.mark.parametrize("postings,front", [(1 << 20, 64), (300, 64), (300, 1), (1, 1)])
def test_small_segments_find_the_same(monkeypatch, postings, front):
    """One task's search, over equal documents with ids in any order."""
    monkeypatch.setattr(search, "SEGMENT_POSTINGS", postings)
    monkeypatch.setattr(search, "FRONT", front)
    rnd = random.Random(9)
    ids = rnd.sample(range(1000), 120)
    rows = [Counter(rnd.choice([[0, 1, 2], [3], [int(rnd.expovariate(0.2)) % 12 for _ in range(8)]])) for _ in ids]
    batch = pa.RecordBatch.from_pydict({"id": ids, "n": [9] * 120, "terms": [list(c) for c in rows], "counts": [list(c.values()) for c in rows]})
    wanted = [(q, np.unique([q % 12, q % 5, 3]), np.unique([q % 12, q % 5, 3]) * 7 + 1) for q in range(30)]
    (found,) = search.searcher(wanted, 12, 120, 1080, 10)([batch])
    expected = []
    for q, own, weights in wanted:
        score = lambda c: sum(int(w) * (10**9 * c[t] // (1000 * c[t] + 1200)) for t, w in zip(own.tolist(), weights) if t in c)
        expected += [(q, i, -s) for s, i in sorted((-score(c), i) for i, c in zip(ids, rows) if score(c))[:10]]
    assert list(zip(*(column.to_pylist() for column in found.columns))) == expected


def test_benchmark_items_in_a_table(spark, data_root):
    read = lambda name: list(map(tuple, spark.read.parquet(f"{data_root}/odd/{name}.parquet").select({"documents": "doc_id", "benchmark": "item_id"}[name], "text").collect()))
    assert sorted(map(tuple, benchmark_search(spark, f"{data_root}/odd").collect())) == by_every_document(read("documents"), read("benchmark"), 20)
