"""Catalogue jobs: display names and lookups for till requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import catalog
from tillwise.plans import common
from tillwise.sources.catalog_csv import read_catalog_csv


def clean_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.clean_product_names(common.table(spark, tables_dir, "product_catalog"))


def product_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.product_name_lookup(common.table(spark, tables_dir, "till_requests"), common.names(spark, tables_dir))


def products_by_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.products_by_ids(common.table(spark, tables_dir, "till_requests"), common.names(spark, tables_dir))


def load_catalog_csv(spark: SparkSession, delivery: str) -> DataFrame:
    """The catalogue of a CSV delivery, with display names."""
    return catalog.clean_product_names(read_catalog_csv(spark, delivery))


# ---------------------------------------------------------------------------------------
# DuckDB statements of what these jobs return, over views named after the tables.

CLEAN_PRODUCT_NAMES_SQL = r"SELECT product_id, regexp_replace(name, '\([0-9]+\) ', '', 'g') AS name FROM product_catalog"
PRODUCT_NAMES_SQL = f"SELECT DISTINCT product_id, name FROM ({CLEAN_PRODUCT_NAMES_SQL}) c"
PRODUCT_NAME_LOOKUP_SQL = (
    f"SELECT r.request_id, r.product_id, n.name FROM till_requests r JOIN ({PRODUCT_NAMES_SQL}) n ON r.product_id = n.product_id"
)
PRODUCTS_BY_IDS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY product_id, name ASC NULLS FIRST) AS INTEGER) AS position, product_id, name "
    f"FROM ({PRODUCT_NAMES_SQL}) n WHERE product_id IN (SELECT product_id FROM till_requests WHERE product_id IS NOT NULL)"
)
