"""Reading raw till exports by column name.

An export carries at least the eight known columns, in any order, possibly with extra
ones; its files may differ in both. The first header is checked before any row is read, so
an export without a column fails at once with its name. A later Parquet file that lacks one
fails the job when its rows are read. CSV files are read by their own headers.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators.partitioning import spread_small
from tillwise.sources.schemas import EXPORT_ROW_COLUMN, RAW_SALES, RAW_SALES_COLUMNS

#: Stands in a required column for all rows of a Parquet file that has no such column.
NO_COLUMN = "\x00no such column"
#: The required columns with that default, and the exporter's row number, null where absent.
PARQUET_EXPORT = T.StructType(
    [T.StructField(c, T.StringType(), True, {"EXISTS_DEFAULT": f"'{NO_COLUMN}'"}) for c in RAW_SALES_COLUMNS]
    + [T.StructField(EXPORT_ROW_COLUMN, T.LongType(), True)]
)


class MissingColumnsError(ValueError):
    """A raw export lacks one or more of the required columns."""


def check_header(columns: list[str]) -> None:
    missing = [c for c in RAW_SALES_COLUMNS if c not in columns]
    if missing:
        raise MissingColumnsError(f"raw sales export lacks column(s): {', '.join(missing)}")


def required(name: str) -> Column:
    """A column read with PARQUET_EXPORT; fails on rows of a file that lacks it."""
    missing = F.raise_error(F.lit(f"a file of the raw sales export lacks column: {name}"))
    return F.when(F.col(name) == NO_COLUMN, missing).otherwise(F.col(name)).alias(name)


def _csv_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files of a CSV export, grouped by header line. The driver gets one path a file."""
    known = F.lit(False)
    for name in RAW_SALES_COLUMNS:
        known = known | F.col("value").contains(name)
    lines = spark.read.text(path).where("_metadata.file_block_start = 0")
    headers = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.first(F.when(known, F.col("value")), True).alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [[unquote(f) for f in row["files"]] for row in groups.orderBy("files").collect()]


def read_raw_sales(
    spark: SparkSession, path: str, fmt: str = "parquet", keep_row_number: bool = False, source_file: str | None = None
) -> DataFrame:
    """The eight raw columns as text, repeats and nulls kept; extra columns ignored.

    With `keep_row_number`, the exporter's row number column is kept too (null where a file
    has none), as cleaning uses it to label rejected lines. With `source_file`, a column of
    that name holds each line's file path (taken at the scan, before any shuffle).
    """
    extra = [F.col("_metadata.file_path").alias(source_file)] if source_file else []
    number = [EXPORT_ROW_COLUMN] if keep_row_number else []
    if fmt == "parquet":
        check_header(spark.read.parquet(path).columns)  # footer only, no rows are read
        df = spark.read.schema(PARQUET_EXPORT).parquet(path)
        return spread_small(df.select(*map(required, RAW_SALES_COLUMNS), *number, *extra))
    if fmt != "csv":
        raise ValueError(f"unsupported export format: {fmt}")
    parts = []
    for files in _csv_files_by_header(spark, path) or [[path]]:
        df = spark.read.option("header", True).option("inferSchema", False).csv(files)
        check_header(df.columns)
        row = F.col(EXPORT_ROW_COLUMN) if EXPORT_ROW_COLUMN in df.columns else F.lit(None)
        number = [row.cast("long").alias(EXPORT_ROW_COLUMN)] if keep_row_number else []
        parts.append(df.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SALES.fields], *number, *extra))
    return spread_small(reduce(DataFrame.unionAll, parts))
