"""Numbering rows in a global order without funnelling them through one task.

A window with `orderBy` and no `partitionBy` sorts every row in a single task. Here the
rows are range-partitioned on the sort key instead, numbered inside each partition, and
shifted by the row counts of the partitions before them (a table with one row per
partition, small enough to broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.storage import work_path


def number_rows(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based `name` column following `order`; ties get distinct numbers."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # Range boundaries are sampled anew whenever a plan runs, so the partitioned rows are
    # written once, and both the counts and the numbers come from the files.
    path = work_path(spark, "numbered")
    local.write.parquet(path)
    local = spark.read.schema(local.schema).parquet(path)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start = F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = local.join(F.broadcast(offsets), "_part").select(
        "*", (F.col("_offset") + F.col("_mono") - start + 1).cast("int").alias(name)
    )
    return numbered.drop("_part", "_mono", "_offset")
