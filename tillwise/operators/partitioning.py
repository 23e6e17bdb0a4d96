"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_small(df: DataFrame) -> DataFrame:
    """Spread a DataFrame with fewer partitions than the cluster has cores.

    A scan cannot split a Parquet row group, so a small file of one or two large row
    groups is read by one or two tasks, leaving the rest of the cluster idle during
    costly per-row work (parsing, scoring). Such an input is necessarily small, so a
    round-robin shuffle of it is cheap; inputs that already yield enough splits (any
    large table) are returned unchanged.

    Meant for plans that read files without a shuffle: counting the partitions of a
    plan with a join or an aggregation would run its earlier stages.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
