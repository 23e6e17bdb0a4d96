"""Factors for customers the recommender was not trained on, with its products held fixed.

The recommender's own loss, for one customer and fixed products, is a small quadratic function.
Its parts are sums over products and purchases, which Spark adds up; only the minimum over
non-negative factors is found customer by customer.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The solver runs in executors' Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def least_non_negative(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises x'ax - 2b'x, for a positive definite `a` (active sets: free the
    factor that promises most, step back where one would fall below 0)."""
    x, free = np.zeros(len(b)), np.zeros(len(b), bool)
    tolerance = 1e-12 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(30 * len(b)):
        slope = b - a @ x
        if free.all() or slope[~free].max() <= tolerance:
            break
        free[np.flatnonzero(~free)[slope[~free].argmax()]] = True
        while True:
            best = np.zeros(len(b))
            best[free] = np.linalg.solve(a[np.ix_(free, free)], b[free])
            low = free & (best <= 0)
            if not low.any():
                x = best
                break
            step = (x[low] / (x[low] - best[low])).min()
            x = x + step * (best - x)
            free &= x > 1e-15
            x[~free] = 0
    return x


def fold_in(purchases: DataFrame, product_factors: DataFrame, reg: float = 0.1) -> DataFrame:
    """(contact_id, features) for each user_id of purchases(user_id, item_id), from what they
    bought; a repeated row is a purchase of its own.

    Products without factors do not count, and a customer with no others has no row."""
    products = product_factors.select(F.col("product_id").alias("item_id"), F.col("features").cast("array<double>").alias("y"))
    size = products.select(F.max(F.size("y"))).first()[0] or 0
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    squares = F.array(*(F.sum(F.col("y")[i] * F.col("y")[j]) for i, j in pairs)).cast("array<double>")
    whole = products.agg(squares.alias("squares")).first()["squares"]  # of all products: one small matrix
    # Purchases of one product by one customer weigh together.
    counted = purchases.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).cast("double").alias("n")).join(products, "item_id")
    weighed = F.array(*(F.sum(F.col("n") * F.col("y")[i] * F.col("y")[j]) for i, j in pairs)).cast("array<double>")
    sums = F.array(*(F.sum(F.col("n") * F.col("y")[i]) for i in range(size))).cast("array<double>")
    known = counted.groupBy("user_id").agg(F.sum("n").alias("n"), weighed.alias("squares"), sums.alias("sums"))

    def run(batches):
        upper = tuple(np.array(pairs, int).reshape(-1, 2).T)
        for batch in batches:
            rows = len(batch)
            squares = batch["squares"].flatten().to_numpy().reshape(rows, -1) + np.array(whole)
            own = np.zeros((rows, size, size))
            own[:, upper[0], upper[1]] = own[:, upper[1], upper[0]] = squares
            own += (reg * batch["n"].to_numpy())[:, None, None] * np.eye(size)
            wanted = 2 * batch["sums"].flatten().to_numpy().reshape(rows, -1)
            found = [least_non_negative(a, b) for a, b in zip(own, wanted)]
            yield pa.RecordBatch.from_arrays([batch["user_id"], pa.array(found, pa.list_(pa.float64()))], ["contact_id", "features"])

    return known.mapInArrow(run, "contact_id long, features array<double>")
