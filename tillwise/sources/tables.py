"""Reading the chain's tables from a folder of Parquet files, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; known tables use their declared schema instead of the footer."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
