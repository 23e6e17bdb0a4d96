"""Blocked top-k against brute force, and split properties."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from tillwise.operators.topk import COSINE, DOT, top_k


def _brute(q, c, k, measure, exclude_self):
    out = []
    for qi, qv in q:
        scored = []
        for ci, cv in c:
            if exclude_self and qi == ci:
                continue
            a, b = np.array(qv, float), np.array(cv, float)
            s = a @ b if measure == DOT else a @ b / np.linalg.norm(a) / np.linalg.norm(b)
            scored.append((-round(s, 6), ci, s))
        scored.sort()
        out += [(qi, r + 1, ci, s) for r, (_, ci, s) in enumerate(scored[:k])]
    return sorted(out)


def test_top_k_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(7)
    # Coarse values make many exact ties, which must break by the smaller id.
    q = [(int(i), rng.integers(0, 3, 4).astype(float).tolist()) for i in range(37)]
    c = [(int(i), rng.integers(0, 3, 4).astype(float).tolist()) for i in range(5, 60)]
    c = [(i, v) for i, v in c if any(v)]
    qdf = spark.createDataFrame(q, "id long, vec array<double>")
    cdf = spark.createDataFrame(c, "id long, vec array<double>")
    for measure, excl, limit in ((DOT, False, 0), (COSINE, True, 0), (DOT, False, 1 << 20), (COSINE, True, 1 << 20)):
        qq = [(i, v) for i, v in q if any(v)] if measure == COSINE else q
        qd = qdf.filter(F.exists("vec", lambda x: x != 0)) if measure == COSINE else qdf
        got = sorted(tuple(r) for r in top_k(qd, cdf, 4, measure, excl, 5, 7, broadcast_limit=limit).collect())
        want = _brute(qq, c, 4, measure, excl)
        assert [g[:3] for g in got] == [w[:3] for w in want]
        assert np.allclose([g[3] for g in got], [w[3] for w in want])


def test_unknown_queries_give_no_rows(spark):
    c = spark.createDataFrame([(1, [1.0, 0.0])], "id long, vec array<double>")
    q = spark.createDataFrame([], "id long, vec array<double>")
    assert top_k(q, c, 3).count() == 0


def test_approximate_neighbours_keep_the_rules_and_recall(spark, data_root):
    from tillwise.plans import related

    d = f"{data_root}/sf0.01"
    exact, approx = {}, {}
    for r in related.related_products_all(spark, d).collect():
        exact.setdefault(r.query_id, []).append((r.product_id, round(r.similarity, 6)))
    for r in related.approx_similar_products(spark, d).collect():
        approx.setdefault(r.query_id, []).append((r.rank, r.product_id, r.similarity))
    vectors = {int(r.product_id): np.array(r.vector) for r in spark.read.parquet(f"{d}/product_vectors.parquet").collect()}
    recalls = []
    for q, want in exact.items():
        got = sorted(approx.get(q, []))
        assert got, q
        assert [g[0] for g in got] == list(range(1, len(got) + 1)) and len(got) <= 5
        ids = [g[1] for g in got]
        assert q not in ids and len(set(ids)) == len(ids)
        for _, p, s in got:
            a, b = vectors[q], vectors[p]
            assert abs(s - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-9
        sims = {round(g[2], 6) for g in got}
        recalls.append(sum(1 for p, s in want if p in ids or s in sims) / len(want))
    assert sum(recalls) / len(recalls) >= 0.9


def test_global_numbering_is_dense_and_ordered(spark):
    from tillwise.operators.ordering import number_rows

    df = spark.range(20000).select((F.col("id") % 977).alias("k"), F.col("id")).repartition(7)
    rows = number_rows(df, [F.col("k"), F.col("id")], partitions=6).collect()
    assert sorted(r.position for r in rows) == list(range(1, 20001))
    ordered = sorted(rows, key=lambda r: r.position)
    assert all((a.k, a.id) < (b.k, b.id) for a, b in zip(ordered, ordered[1:]))


def test_exact_ranking_separates_tiny_scores(spark):
    """Scores that differ by less than 1e-6 keep their order, negative ones too."""
    from tillwise.operators.topk import top_k

    queries = spark.createDataFrame([(1, [1.0]), (2, [-1.0])], "id long, vec array<double>")
    items = spark.createDataFrame([(i, [v]) for i, v in enumerate([2e-7, 5e-7, -3e-7, 0.0])], "id long, vec array<double>")
    for limit in (1 << 20, 0):
        found = {(r.query_id, r["rank"]): r.item_id for r in top_k(queries, items, 4, exact=True, broadcast_limit=limit).collect()}
        assert [found[1, k] for k in range(1, 5)] == [1, 0, 3, 2]
        assert [found[2, k] for k in range(1, 5)] == [2, 3, 0, 1]


def test_numbers_stay_dense_over_many_wide_rows(spark):
    from tillwise.operators.ordering import number_rows

    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    found = number_rows(rows, [F.col("k")], partitions=20)
    assert found.agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()[:] == (1_000_000, 1, 1_000_000)


def test_blocked_top_k_joins_on_block_numbers(spark, capsys):
    rows = spark.range(300).select("id", F.array(F.rand(1), F.rand(2)).alias("vec"))
    top_k(rows, rows, 3, query_block=50, candidate_block=50, broadcast_limit=0).explain()
    plan = capsys.readouterr().out
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
