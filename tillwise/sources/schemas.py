"""Declared schemas of the tables the jobs read, so no read infers types."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns of a raw till export, in export order.
RAW_SALES_COLUMNS = (
    "sale_date_date",
    "contact_id",
    "shop_id",
    "product_id",
    "product_sub_category_id",
    "product_category_id",
    "brand_id",
    "quantity",
)
# Ids among them, in the order in which cleaning reports the first bad value.
ID_COLUMNS = RAW_SALES_COLUMNS[1:7]
# Row number written by the exporting tool; restarts in every export file.
EXPORT_ROW_COLUMN = "__index_level_0__"

RAW_SALES = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_SALES_COLUMNS])

CLEAN_SALES = T.StructType(
    [T.StructField("sale_date_date", T.TimestampNTZType(), True)]
    + [T.StructField(c, T.LongType(), True) for c in ID_COLUMNS]
    + [T.StructField("quantity", T.DoubleType(), True)]
)

PRODUCT_CATALOG = T.StructType(
    [T.StructField("product_id", T.LongType(), True), T.StructField("name", T.StringType(), True)]
)
PRODUCT_VECTORS = T.StructType(
    [
        T.StructField("product_id", T.StringType(), True),
        T.StructField("vector", T.ArrayType(T.DoubleType(), True), True),
    ]
)
PRODUCT_FACTORS = T.StructType(
    [
        T.StructField("product_id", T.LongType(), True),
        T.StructField("features", T.ArrayType(T.FloatType(), True), True),
    ]
)
CUSTOMER_FACTORS = T.StructType(
    [
        T.StructField("contact_id", T.LongType(), True),
        T.StructField("features", T.ArrayType(T.FloatType(), True), True),
    ]
)
TILL_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
        T.StructField("shop_id", T.LongType(), True),
        T.StructField("contact_id", T.LongType(), True),
        T.StructField("product_id", T.LongType(), True),
    ]
)

TABLE_SCHEMAS = {
    "product_catalog": PRODUCT_CATALOG,
    "product_vectors": PRODUCT_VECTORS,
    "product_factors": PRODUCT_FACTORS,
    "customer_factors": CUSTOMER_FACTORS,
    "till_requests": TILL_REQUESTS,
}
