"""Merging raw exports into the clean sales table without doubling re-delivered lines.

An export file is identified by a fingerprint of its content (an order-independent sum
of row hashes, including the exporter's row number, which restarts in every file), so
the same export delivered again, under any file name, has the same identity. Clean
lines are stored with their export id and exporter row number (for tracing; the row
number alone is not unique, as an export may repeat a line) and are committed once per
export: merging an export that is already in the table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators.cleaning import clean_sales
from tillwise.sources.raw_sales import read_raw_sales
from tillwise.sources.schemas import CLEAN_SALES, EXPORT_ROW_COLUMN, RAW_SALES_COLUMNS
from tillwise.streaming.commits import read_committed, write_each_once

CLEAN_WITH_KEY = T.StructType(
    list(CLEAN_SALES.fields)
    + [T.StructField("export_id", T.StringType(), True), T.StructField("export_row", T.LongType(), True)]
)


def export_fingerprints(raw: DataFrame) -> DataFrame:
    """(file, export_id) per source file of the export: row count and hash sum."""
    row_hash = F.xxhash64(*[F.col(c) for c in RAW_SALES_COLUMNS], F.col(EXPORT_ROW_COLUMN)).cast("decimal(38,0)")
    per_file = raw.groupBy(F.col("_file")).agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("h"))
    return per_file.select("_file", F.concat_ws("-", F.col("n").cast("string"), F.col("h").cast("string")).alias("export_id"))


def upsert_export(spark: SparkSession, export_path: str, table_root: str) -> list[str]:
    """Merge every file of an export into the table; returns the export ids written."""
    raw = read_raw_sales(spark, export_path, keep_row_number=True, source_file="_file")
    # One row per file. Files with the same content are one export: the first of them counts.
    files = export_fingerprints(raw).groupBy("export_id").agg(F.min("_file").alias("_file"))
    lines = raw.join(F.broadcast(files), "_file").withColumnRenamed(EXPORT_ROW_COLUMN, "export_row")
    clean = clean_sales(lines, carry=("export_id", "export_row"))
    return write_each_once(clean.select(*CLEAN_WITH_KEY.fieldNames()), table_root, "export_id")


def clean_sales_table(spark: SparkSession, table_root: str) -> DataFrame:
    return read_committed(spark, table_root, CLEAN_WITH_KEY)
