"""Hard negatives against all pairs, with ties, repeated keys and unusable vectors."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
import pytest

from tillwise.llm import hard_negatives
from tillwise.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, anchor string"


def by_all_pairs(rows, anchors, scale=256):
    known = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = min(known.get(i, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(scale * x) for x in vector]) for i, (label, vector) in known.items()}
    out = []
    for a in filter(anchors, whole):
        label, vector = whole[a]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in whole.items() if i != a and len(v) == len(vector))
        for p, positive in [(-s, i) for s, i in ranked if whole[i][0] == label][:5]:
            near = [(-s, i) for s, i in ranked if whole[i][0] != label and 80 * p <= -100 * s <= 100 * p][:5]
            out += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


def test_equals_all_pairs(spark):
    rnd = random.Random(8)
    eighths = lambda: [rnd.randrange(-8, 12) / 8 for _ in range(4)]
    common = [0.5, 0.25, -0.5, 1.0]
    rows = [(i, common if i % 3 == 0 else eighths(), rnd.choice([0, 0, 0, 1, 2]), "x", "y") for i in range(-50, 350)]
    rows += [(400, None, 1, "", ""), (None, common, 1, "", ""), (401, common, None, "", ""), (402, [1.0, None, 0.0, 0.0], 1, "", "")]
    rows += [(403, [float("nan"), 0.0, 0.0, 0.0], 1, "", ""), (404, [float("inf"), 0.0, 0.0, 0.0], 1, "", "")]
    rows += [rows[7], (10, eighths(), 2, "", ""), (500, [1.0, 2.0], 1, "", ""), (510, [1.0, 1.0], 1, "", ""), (511, [1.0, 1.0], 2, "", ""), (520, [], 1, "", "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == by_all_pairs(rows, lambda i: i % 10 == 0)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("cells", [1 << 21, 500, 1])
def test_blocks_scored_in_parts(monkeypatch, cells):
    monkeypatch.setattr(hard_negatives, "CELLS", cells)
    rnd = random.Random(2)
    rows = [(i, [rnd.randrange(-4, 9) / 8 for _ in range(3)], rnd.randrange(3)) for i in range(150)]
    table = pa.table({"id": [r[0] for r in rows], "vector": pa.array([r[1] for r in rows]), "label": [r[2] for r in rows]})
    keys = hard_negatives.candidates(table.slice(0, 40), table, 256, 5, 5, 0.8)
    batches = [pa.record_batch([pa.array(part, pa.binary())], ["key"]) for part in np.array_split(np.array(sorted(map(bytes, keys)), object), 7)]
    found = [row for b in hard_negatives.windows(5, 5, 80, 100)(batches) for row in zip(*(c.to_pylist() for c in b.columns))]
    assert sorted(found) == by_all_pairs(rows, lambda i: i < 40)


def test_real_vectors_in_many_blocks(spark, data_root, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    found = mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == by_all_pairs(rows, lambda i: i % 20 == 0)
    windows = defaultdict(int)
    for r in found:
        windows[r.anchor_id, r.positive_id] += 1
    assert windows and max(windows.values()) <= 5
