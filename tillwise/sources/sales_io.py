"""Reading and writing clean sales tables, as Parquet or as headered CSV.

Clean sales are read with their declared schema (no type inference pass over the
data); a CSV header is checked against the expected column names before rows are read.
Writes publish a new version under the given root and never overwrite the raw export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.schemas import CLEAN_SALES
from tillwise.sources.storage import commit_version, latest_version_path, new_version, publish_table


def write_sales(df: DataFrame, root: str, fmt: str = "parquet", overwrite: bool = False) -> str:
    """Publish clean sales under root; CSV gets a header row and no index column."""
    if fmt == "parquet":
        return publish_table(df, root, overwrite)
    if fmt != "csv":
        raise ValueError(f"unsupported format: {fmt}")
    spark = df.sparkSession
    version = new_version(spark, root, overwrite)
    path = f"{root.rstrip('/')}/{version}"
    df.write.mode("errorifexists").option("header", True).csv(path)
    commit_version(spark, root, version)
    return path


def read_sales(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Clean sales with declared types from a table path or a published root."""
    try:
        path = latest_version_path(spark, path)
    except FileNotFoundError:
        pass
    if fmt == "parquet":
        return spark.read.schema(CLEAN_SALES).parquet(path)
    header = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
    if header != CLEAN_SALES.fieldNames():
        raise ValueError(f"unexpected clean sales header: {header}")
    return spark.read.schema(CLEAN_SALES).option("header", True).option("enforceSchema", False).csv(path)
