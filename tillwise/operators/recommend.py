"""Customer recommendations from factor tables: scoring pairs and ranking products.

Factor tables are ordinary DataFrames (customer_factors: contact_id, features;
product_factors: product_id, features), whether saved earlier or just fitted, so the
same operators serve nightly exports, till requests and evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.vectors import dot
from tillwise.operators.topk import DOT, top_k


def score_pairs(interactions: DataFrame, customer_factors: DataFrame, product_factors: DataFrame) -> DataFrame:
    """Interaction rows with prediction = customer features . product features (double).

    Rows whose customer or product has no factors are dropped (inner joins); Spark's
    adaptive execution broadcasts a factor table when it turns out small and splits a
    skewed customer (such as the anonymous one) when it does not.
    """
    cf = customer_factors.select(F.col("contact_id").alias("user_id"), F.col("features").alias("_uf"))
    pf = product_factors.select(F.col("product_id").alias("item_id"), F.col("features").alias("_pf"))
    joined = interactions.join(cf, "user_id", "inner").join(pf, "item_id", "inner")
    return joined.select(
        "sale_date_date", "user_id", "item_id", "quantity", dot(F.col("_uf"), F.col("_pf")).alias("prediction")
    )


def recommend(customer_factors: DataFrame, product_factors: DataFrame, n: int = 5, exact: bool = False) -> DataFrame:
    """Top-n products per customer by dot product; bought products are not excluded.

    Scores equal at 6 places are ties, won by the smaller product id, unless `exact`."""
    q = customer_factors.select(F.col("contact_id").alias("id"), F.col("features").alias("vec"))
    c = product_factors.select(F.col("product_id").alias("id"), F.col("features").alias("vec"))
    out = top_k(q, c, n, DOT, exact=exact)
    return out.select(F.col("query_id").alias("user_id"), "rank", "item_id", "score")


def recommend_for(customers: DataFrame, customer_factors: DataFrame, product_factors: DataFrame, n: int = 3, exact: bool = False) -> DataFrame:
    """Top-n for chosen customers only: restrict the factor table first, then rank.

    `customers` has a contact_id column; nulls, repeats and customers without factors
    are fine (they simply give no rows).
    """
    wanted = customers.select("contact_id").filter(F.col("contact_id").isNotNull()).distinct()
    chosen = customer_factors.join(wanted, "contact_id", "left_semi")
    return recommend(chosen, product_factors, n, exact)


def ranked_lists(recs: DataFrame) -> DataFrame:
    """(user_id, recommended) with items in rank order."""
    grouped = recs.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", "item_id"))).alias("_r"))
    return grouped.select("user_id", F.transform("_r", lambda e: e["item_id"]).alias("recommended"))
