"""Write-once outputs for micro-batches, so a restarted stream neither loses nor doubles rows.

A micro-batch may run again after a failure (Structured Streaming replays it from its
checkpoint). Each output is therefore written under a fresh folder and then committed
by creating a marker named after its key (for example the batch id); a replay finds the
marker and skips the write. Readers read only committed folders. Nothing is deleted:
an attempt that failed before its marker was written is simply never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.sources.storage import filesystem, touch

_SEP = "__"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def committed(spark: SparkSession, root: str) -> dict[str, str]:
    """key -> data folder, for every committed key under root."""
    fs, jpath = filesystem(spark, f"{root}/_commits")
    if not fs.exists(jpath):
        return {}
    out: dict[str, str] = {}
    for status in sorted(fs.listStatus(jpath), key=lambda s: str(s.getPath().getName())):
        key, _, folder = str(status.getPath().getName()).partition(_SEP)
        out.setdefault(key, f"{root}/data/{folder}")
    return out


def write_once(df: DataFrame, root: str, key: str, partition_by: list[str] | None = None) -> bool:
    """Write df as the output for key unless key is already committed; True if written.

    With `partition_by`, all attempts share one partitioned folder (`root/data`), each
    under its own `_attempt=<folder>` partition, so readers can prune by partition."""
    spark = df.sparkSession
    if key in committed(spark, root):
        return False
    folder = f"{key}-{uuid.uuid4().hex[:12]}"
    if partition_by:
        # Rebalance on the partition columns: few files per partition, and adaptive
        # execution splits a partition that holds a large share of the rows.
        tagged = df.withColumn("_attempt", F.lit(folder)).hint("rebalance", *partition_by)
        tagged.write.mode("append").partitionBy(*partition_by, "_attempt").parquet(f"{root}/data")
    else:
        df.write.mode("errorifexists").parquet(f"{root}/data/{folder}")
    touch(spark, f"{root}/_commits/{key}{_SEP}{folder}")
    return True


@contextmanager
def unsorted_writes(spark: SparkSession, most_files: int = 16) -> Iterator[None]:
    """Partitioned writes keep this many files open in a task, and sort only the rows that come
    once it has more partitions. By default Spark sorts all rows of a task first."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, most_files)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def write_each_once(df: DataFrame, root: str, keys: str) -> list[str]:
    """Write the rows of every new key in the column `keys` at once, and commit key by key.

    Returns the new keys. Their rows lie apart, so read_committed finds them as if each had
    been written by itself."""
    spark = df.sparkSession
    known = committed(spark, root)
    new = sorted(row[0] for row in df.select(keys).distinct().collect() if row[0] not in known)
    if new:
        run = uuid.uuid4().hex[:12]
        tagged = df.where(F.col(keys).isin(new)).withColumn("part", F.concat_ws("-", keys, F.lit(run)))
        with unsorted_writes(spark):
            tagged.write.mode("append").partitionBy("part").parquet(f"{root}/data")
        for key in new:
            touch(spark, f"{root}/_commits/{key}{_SEP}part={key}-{run}")
    return new


def read_committed_partitioned(spark: SparkSession, root: str, schema) -> DataFrame:
    """Committed attempts of a partitioned root (see write_once), as one DataFrame."""
    attempts = [(p.rsplit("/", 1)[-1],) for p in committed(spark, root).values()]
    if not attempts:
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField("_attempt", T.StringType(), True)])
    df = spark.read.schema(full).parquet(f"{root}/data")
    # A join, as a stream has more attempts every day: a filter would have to name them all.
    return df.join(spark.createDataFrame(attempts, "_attempt string"), "_attempt", "left_semi").select(*schema.fieldNames())


def read_committed(spark: SparkSession, root: str, schema, keys=None) -> DataFrame:
    folders = [p for k, p in committed(spark, root).items() if keys is None or k in keys]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
