"""Related products from embedding vectors: cosine nearest neighbours.

Vectors come keyed by the embedding vocabulary token (the product id as text); they are
read as integers once, here. All-zero vectors carry no direction and are ignored on
both sides.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.vectors import is_zero
from tillwise.operators.topk import COSINE, top_k, top_k_routed

# The list-probing code runs in executors' Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def product_vectors(vectors: DataFrame) -> DataFrame:
    """(product_id bigint, vector) with the vocabulary token cast to an integer id."""
    return vectors.select(F.col("product_id").try_cast("bigint").alias("product_id"), "vector").filter(
        F.col("product_id").isNotNull()
    )


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Integer-keyed vectors without the all-zero ones, as (id, vec)."""
    pv = product_vectors(vectors)
    return pv.filter(~is_zero(F.col("vector"))).select(F.col("product_id").alias("id"), F.col("vector").alias("vec"))


def similar_products(vectors: DataFrame, query_ids: DataFrame | None = None, n: int = 5, exact: bool = False) -> DataFrame:
    """Top-n most similar other products for each query product (all when query_ids is None).

    `query_ids` has a product_id column; ids without a usable vector give no rows.
    Similarities equal at 6 places are ties, won by the smaller product id, unless `exact`.
    """
    cands = usable_vectors(vectors)
    if query_ids is None:
        queries = cands
    else:
        wanted = query_ids.select(F.col("product_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
        queries = cands.join(wanted, "id", "left_semi")
    out = top_k(queries, cands, n, COSINE, exclude_self=True, exact=exact)
    return out.select("query_id", "rank", F.col("item_id").alias("product_id"), F.col("score").alias("similarity"))


def _unit(vec):
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda a, x: a + x * x))
    return F.transform(vec, lambda x: x / norm)


def _probe_lists(points: DataFrame, centres, probes: int) -> DataFrame:
    """(id, vec, route) with one row per probed list: the `probes` nearest centres."""
    c = np.asarray(centres, dtype=np.float64)

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            x = batch.column("vec").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)
            sims = x @ c.T
            p = min(probes, c.shape[0])
            near = np.argsort(-sims, axis=1, kind="stable")[:, :p]
            rows = np.repeat(np.arange(n), p)
            ids = batch.column("id").to_numpy(zero_copy_only=False)[rows]
            vec = batch.column("vec").take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(ids), vec, pa.array(near.ravel().astype(np.int32))], names=["id", "vec", "route"])

    return points.mapInArrow(run, "id long, vec array<double>, route int")


def approx_similar_products(vectors: DataFrame, n: int = 5, lists: int | None = None, probes: int | None = None, seed: int = 3) -> DataFrame:
    """Approximate top-n cosine neighbours for every usable vector (an inverted-file index).

    Unit vectors are grouped into about sqrt(N) lists by k-means; each product is a
    candidate only in its nearest list, and each query searches its `probes` nearest
    lists. Similarities reported are the exact cosines of the pairs found.
    """
    unit = usable_vectors(vectors).select("id", _unit(F.col("vec")).alias("vec")).cache()
    count = unit.count()
    if count == 0:
        return unit.sparkSession.createDataFrame([], "query_id long, rank int, product_id long, similarity double")
    lists = lists or max(1, round(math.sqrt(count)))
    probes = probes or max(3, math.ceil(0.2 * lists))
    est = KMeans(k=lists, maxIter=10, seed=seed, featuresCol="f", predictionCol="route")
    model = est.fit(unit.select(array_to_vector("vec").alias("f")))
    centres = [list(c) for c in model.clusterCenters()]  # the index: lists x dimensions, bounded by sqrt(N)
    unit.unpersist()  # the search below re-reads the vectors in one pass
    homes = _probe_lists(unit, centres, 1)
    queries = _probe_lists(unit, centres, probes)
    out = top_k_routed(queries, homes, n, COSINE, exclude_self=True)
    return out.select("query_id", "rank", F.col("item_id").alias("product_id"), F.col("score").alias("similarity"))
