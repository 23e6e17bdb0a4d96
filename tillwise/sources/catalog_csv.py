"""The product catalogue as the chain delivers it: CSV with a header line.

Names stand in double quotes, with quotes inside them doubled, and may hold commas, line
breaks and backslashes. A field without quotes and text is a null name; two quotes are an
empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.sources.raw_sales import MissingColumnsError
from tillwise.sources.schemas import PRODUCT_CATALOG

#: Read in place of a field without text, so that it differs from an empty text in quotes. Text
#: files cannot hold it.
NO_TEXT = "\x00"
#: One character is its own escape: quotes are doubled, and backslashes are plain text.
FORMAT = {"quote": '"', "escape": '"', "nullValue": NO_TEXT, "emptyValue": "", "multiLine": True, "encoding": "UTF-8"}


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue rows (product_id, name), repeats kept and names character for character.

    Columns are found by the header's names, in any order, and others are ignored. The files
    of one delivery share a header. A missing column fails before any row is read; an id that
    is not a number fails when its row is. Each file is read by one task, as a record can go
    over many lines: a catalogue grows with the products, not with the sales."""
    header = spark.read.options(**FORMAT).option("header", True).csv(path).columns
    missing = [name for name in PRODUCT_CATALOG.fieldNames() if name not in header]
    if missing:
        raise MissingColumnsError(f"product catalogue lacks column(s): {', '.join(missing)}")
    schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
    rows = spark.read.options(**FORMAT, header=True, enforceSchema=False, mode="FAILFAST").schema(schema).csv(path)
    return rows.select(F.trim("product_id").cast("bigint").alias("product_id"), "name")
