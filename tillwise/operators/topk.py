"""Exact top-k over a query x candidate score matrix, without one row per pair.

Scoring every customer against every product (or every product against the whole
vocabulary) is a cross product far too large to materialise as rows. Both sides are
packed into blocks of bounded size (an array of (id, vector) per block). Each query
block meets each candidate block once through an equi-join on the candidate block id;
the pair is scored as one matrix product inside an Arrow task, and only the k best per
query leave the task. A window then keeps the k best per query across candidate blocks.

When the candidates are small (their count times the vector length, checked against a
byte limit), they are broadcast once instead, as a tree that leads each query past most of
them, and every query partition is scored in place; otherwise both sides are blocked and shuffled on the block id.

Ranking: scores are computed in double; scores equal when rounded to 6 places are
ties, broken by the smaller candidate id.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tillwise.operators import vector_tree

# The scoring code runs in executors' Python workers; ship it by value so the
# workers need numpy and pyarrow, but not this package, installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOT = "dot"
COSINE = "cosine"

# Rows per block: a 1024 x 4096 block pair scores into 32 MB of doubles.
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
# Candidate blocks are broadcast below this many bytes of vector data.
BROADCAST_BYTES = 256 * 1024 * 1024
# Query sides below this many bytes of vector data are spread over all cores first.
SPREAD_BYTES = 256 * 1024 * 1024
# So few queries are scored where they lie.
FEW_QUERIES = 64

_OUT = "query_id long, item_id long, score double, skey long, rank int"


def _rounded_key(scores: np.ndarray) -> np.ndarray:
    """Scores rounded half away from zero to 6 places, as integers (x 1e6)."""
    return (np.sign(scores) * np.floor(np.abs(scores) * 1e6 + 0.5)).astype(np.int64)


def _exact_key(scores: np.ndarray) -> np.ndarray:
    """The scores' own order as integers, for rankings without a tie rule."""
    bits = (scores + 0.0).view(np.int64)
    return np.where(bits < 0, np.iinfo(np.int64).max - (bits & np.iinfo(np.int64).max) + np.iinfo(np.int64).min, bits)


def _unpack(block: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    ids = block.field("id").to_numpy(zero_copy_only=False).astype(np.int64)
    vecs = block.field("vec")
    n = len(ids)
    if n == 0:
        return ids, np.zeros((0, 0))
    flat = vecs.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if flat.size % n:
        raise ValueError("vectors in one table must all have the same length")
    return ids, flat.reshape(n, flat.size // n)


def _block_top_k(q_ids, q, c_ids, c, k: int, measure: str, exclude_self: bool, exact: bool = False):
    if measure == COSINE:
        q = q / np.linalg.norm(q, axis=1, keepdims=True)
        c = c / np.linalg.norm(c, axis=1, keepdims=True)
    scores = q @ c.T
    key = _exact_key(scores) if exact else _rounded_key(scores)
    valid = np.ones(scores.shape, dtype=bool)
    if exclude_self:
        valid &= q_ids[:, None] != c_ids[None, :]
    low = np.iinfo(np.int64).min
    key = np.where(valid, key, low)
    cn = scores.shape[1]
    kk = min(k, cn)
    if kk < cn:
        threshold = np.partition(key, cn - kk, axis=1)[:, cn - kk]
    else:
        threshold = key.min(axis=1)
    rows, cols = np.nonzero((key >= threshold[:, None]) & valid)
    order = np.lexsort((cols, -key[rows, cols], rows))  # candidates are sorted by id
    rows, cols = rows[order], cols[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") + 1
    keep = rank <= kk
    rows, cols, rank = rows[keep], cols[keep], rank[keep]
    return q_ids[rows], c_ids[cols], scores[rows, cols], key[rows, cols], rank.astype(np.int32)


def _scorer(k: int, measure: str, exclude_self: bool, exact: bool = False):
    def run(batches):
        for batch in batches:
            qs, cs = batch.column("q"), batch.column("c")
            for i in range(batch.num_rows):
                q_ids, q = _unpack(qs[i].values)
                c_ids, c = _unpack(cs[i].values)
                if len(q_ids) == 0 or len(c_ids) == 0:
                    continue
                qi, ci, s, sk, r = _block_top_k(q_ids, q, c_ids, c, k, measure, exclude_self, exact)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(qi), pa.array(ci), pa.array(s), pa.array(sk), pa.array(r)],
                    names=["query_id", "item_id", "score", "skey", "rank"],
                )

    return run


def _route_blocks(df: DataFrame, block: int, name: str, sort: bool) -> DataFrame:
    """Pack rows into blocks of about `block` rows within each route.

    Per-route sizes come from a small aggregate (one row per route)."""
    sizes = df.groupBy("route").agg(F.count(F.lit(1)).alias("_n"))
    sized = df.join(sizes, "route")
    subs = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block))).cast("long")
    keyed = sized.select("route", F.pmod(F.xxhash64("id"), subs).alias(name), F.struct("id", "vec").alias("e"))
    grouped = keyed.groupBy("route", name).agg(F.collect_list("e").alias("b"))
    return grouped.select("route", (F.array_sort("b") if sort else F.col("b")).alias("b"))


def _best_of_blocks(pairs: DataFrame, k: int, measure: str, exclude_self: bool, exact: bool) -> DataFrame:
    """Score pairs of blocks (q, c) and keep the best k of each query over all of them."""
    scored = pairs.mapInArrow(_scorer(k, measure, exclude_self, exact), _OUT)
    best = Window.partitionBy("query_id").orderBy(F.col("skey").desc(), F.col("item_id").asc())
    merged = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return merged.select("query_id", "rank", "item_id", "score")


def top_k_routed(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    measure: str = DOT,
    exclude_self: bool = False,
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
    broadcast_candidates: bool = False,
    exact: bool = False,
) -> DataFrame:
    """Best k per query among the candidates sharing one of its routes.

    Both sides carry a `route` column (an int); a query may appear under several routes.
    Blocks are formed per route and joined on it, so only same-route pairs are scored.
    """
    cb = _route_blocks(candidates, candidate_block, "_cb", sort=True).withColumnRenamed("b", "c")
    qb = _route_blocks(queries, query_block, "_qb", sort=False).withColumnRenamed("b", "q")
    if broadcast_candidates:
        cb = F.broadcast(cb)
    return _best_of_blocks(qb.join(cb, "route").select("q", "c"), k, measure, exclude_self, exact)


def _broadcast_scorer(cands, k: int, measure: str, exclude_self: bool, exact: bool = False):
    """Find the best of the broadcast candidates for Arrow batches of queries. The tree leads
    each query past most of them (see `vector_tree`)."""
    key_of = _exact_key if exact else _rounded_key

    def run(batches):
        c_ids, c, tree, same_id = cands.value
        # A query's own id is found and then left out.
        wanted = k + same_id if exclude_self else k
        for batch in batches:
            n = batch.num_rows
            if n == 0 or len(c_ids) == 0:
                continue
            ids = batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
            vec = batch.column("vec").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            q = vec.reshape(n, vec.size // n)
            if measure == COSINE:
                q = q / np.linalg.norm(q, axis=1, keepdims=True)
            rows, cols = vector_tree.search(q, c, tree, wanted, key_of, 0.0 if exact else 2e-6)
            if exclude_self:
                other = ids[rows] != c_ids[cols]
                rows, cols = rows[other], cols[other]
            scores = vector_tree.products(q[rows], c[cols])
            key = key_of(scores)
            order = np.lexsort((c_ids[cols], -key, rows))
            rows = rows[order]
            rank = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") + 1
            best = rank <= k
            rows, order, rank = rows[best], order[best], rank[best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array(c_ids[cols[order]]), pa.array(scores[order]), pa.array(key[order]), pa.array(rank.astype(np.int32))],
                names=["query_id", "item_id", "score", "skey", "rank"],
            )

    return run


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    measure: str = DOT,
    exclude_self: bool = False,
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
    broadcast_limit: int = BROADCAST_BYTES,
    exact: bool = False,
) -> DataFrame:
    """Best k candidates per query: (query_id, rank, item_id, score).

    `queries` and `candidates` have columns id (bigint, unique) and vec (array of
    float or double, one length per table). Rank runs 1..k, best first; fewer rows
    when fewer candidates exist. With `exact`, the unrounded scores decide, and only equal
    ones are ties. The result is that of scoring every candidate for every query.

    When the candidates' vector data is below `broadcast_limit` bytes (checked with a count),
    they are broadcast once and each query partition is scored where it lies: no
    shuffle at all. Otherwise both sides are packed into blocks, and joined on the number of
    the candidates' block.
    """
    # One job counts both sides.
    size = [F.count(F.lit(1)).alias("n"), F.coalesce(F.max(F.size("vec")), F.lit(1)).alias("d")]
    sides = candidates.agg(F.lit(0).alias("side"), *size).unionAll(queries.agg(F.lit(1).alias("side"), *size)).collect()
    stats, asked = sorted(sides, key=lambda row: row["side"])
    if stats["n"] * stats["d"] * 8 <= broadcast_limit:
        spark = queries.sparkSession
        rows = candidates.select("id", F.col("vec").cast("array<double>").alias("vec")).toArrow()  # bounded by the size check above
        c_ids = rows["id"].to_numpy().astype(np.int64)
        order = np.argsort(c_ids, kind="stable")
        c = rows["vec"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(c_ids), -1) if len(c_ids) else np.zeros((0, 0))
        c_ids, c = c_ids[order], c[order]
        if measure == COSINE:
            c = c / np.linalg.norm(c, axis=1, keepdims=True)
        order, tree = vector_tree.build(c) if len(c_ids) else (slice(None), None)
        same_id = int(np.unique(c_ids, return_counts=True)[1].max(initial=0))
        cands = spark.sparkContext.broadcast((c_ids[order], c[order], tree, same_id))
        q = queries.select("id", F.col("vec").cast("array<double>").alias("vec"))
        # A small query side (by count) is spread over all cores before scoring, unless a task
        # or two score it faster; a large one already has many partitions.
        if FEW_QUERIES < asked["n"] and asked["n"] * stats["d"] * 8 <= SPREAD_BYTES:
            q = q.repartition(spark.sparkContext.defaultParallelism)
        scored = q.mapInArrow(_broadcast_scorer(cands, k, measure, exclude_self, exact), _OUT)
        return scored.select("query_id", "rank", "item_id", "score")
    # Every block of queries visits every block of candidates, by the number of the latter.
    candidate_blocks = max(1, -(-stats["n"] // candidate_block))
    query_blocks = max(1, -(-asked["n"] // query_block))
    packed = F.collect_list(F.struct("id", "vec"))
    cb = candidates.groupBy(F.pmod(F.xxhash64("id"), F.lit(candidate_blocks)).alias("block")).agg(F.array_sort(packed).alias("c"))
    qb = queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("_qb")).agg(packed.alias("q"))
    visits = qb.select("q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(candidate_blocks - 1).cast("long"))).alias("block"))
    return _best_of_blocks(visits.join(cb, "block").select("q", "c"), k, measure, exclude_self, exact)
