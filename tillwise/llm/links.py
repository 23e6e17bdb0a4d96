"""Groups of linked rows, and the work tables that long jobs keep between their steps."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from tillwise.sources.storage import work_path


def keep(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the cluster's shared work folder and read them back.

    Later steps then start from the files: nothing upstream runs twice, and a lost executor
    takes no finished work with it."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """From links(a, b) of longs, each linked node with the smallest node it can reach:
    node, root.

    Alternates two steps until nothing changes, in about log(longest path) rounds: every node
    points its larger neighbours to its smallest one, then its smaller ones likewise. Each
    round keeps at most as many links as there were, and hubs are reduced with partial
    aggregates before any shuffle."""

    def point(both: DataFrame, smaller: bool) -> DataFrame:
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("_a"), F.least("least", "a").alias("least"))
        moved = both.join(least, F.col("a") == F.col("_a")).where("b <= a" if smaller else "b > a").select(F.col("b").alias("x"), "least")
        # A node that hands its neighbours on stays linked to its own smallest one.
        own = least.select(F.col("_a").alias("x"), "least")
        out = moved.unionByName(own) if smaller else moved.unionByName(own.where("least < x"))
        return out.where("x <> least").select(F.col("x").alias("a"), F.col("least").alias("b")).distinct()

    now = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        large = point(now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b"))), smaller=False)
        now = keep(point(large, smaller=True), "links")
        # Equal sums of hashed links mean that a round changed nothing.
        summary = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(now.select("b", "b").distinct().toDF("node", "root"))
        state = summary
