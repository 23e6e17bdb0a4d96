"""Where jobs write, and how they publish results without deleting anything.

Work tables go under the cluster's shared checkpoint folder (`spark.checkpoint.dir`),
never a machine-local temporary folder. Published results (exports, models) are written
as new versions under a root path; a version becomes visible only once a commit marker
is written after it is complete, so readers never see a half-written result and no
earlier version is ever removed by this library.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

_COMMITS = "_commits"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write work tables")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's work tables, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tillwise-work/{name}-{uuid.uuid4().hex}"


def keep(df, name: str):
    """Write df to a fresh work folder and read it back: later steps start from the files, so
    nothing upstream runs twice and a lost executor takes no finished work with it."""
    path = f"{work_path(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def touch(spark: SparkSession, path: str) -> None:
    fs, jpath = filesystem(spark, path)
    fs.create(jpath, False).close()


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version names under a root, oldest first."""
    fs, jpath = filesystem(spark, f"{root.rstrip('/')}/{_COMMITS}")
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def new_version(spark: SparkSession, root: str, overwrite: bool) -> str:
    """Name a new version under root; refuse an existing root unless overwriting."""
    if not overwrite and path_exists(spark, root):
        raise FileExistsError(f"{root} already exists; pass overwrite=True to publish a new version")
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, root: str, version: str) -> None:
    touch(spark, f"{root.rstrip('/')}/{_COMMITS}/{version}")


def open_run(spark: SparkSession, root: str, overwrite: bool) -> str:
    """The folder for a job of several steps: that of a run which did not end, or a new one.

    A root with an ended run, or with anything else, is refused unless overwriting. A run ends
    with commit_version on its folder's name; readers find the last ended one."""
    root = root.rstrip("/")
    fs, begun = filesystem(spark, f"{root}/_begun")
    names = sorted(str(s.getPath().getName()) for s in fs.listStatus(begun)) if fs.exists(begun) else []
    ended = committed_versions(spark, root)
    if names and names[-1] not in ended:
        return f"{root}/{names[-1]}"
    run = new_version(spark, root, overwrite)
    touch(spark, f"{root}/_begun/{run}")
    return f"{root}/{run}"


def latest_version_path(spark: SparkSession, root: str) -> str:
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return f"{root.rstrip('/')}/{versions[-1]}"


def publish_table(df, root: str, overwrite: bool = False, partition_by: list[str] | None = None) -> str:
    """Write df as a new Parquet version of the table at root; visible once complete."""
    spark = df.sparkSession
    version = new_version(spark, root, overwrite)
    path = f"{root.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit_version(spark, root, version)
    return path


def read_published(spark: SparkSession, root: str):
    return spark.read.parquet(latest_version_path(spark, root))
