"""Inputs shared by the jobs, derived from the raw tables by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.catalog import product_names
from tillwise.operators.cleaning import clean_sales
from tillwise.operators.interactions import recent_rows, split_recent_weeks, to_basket_lines, to_interactions
from tillwise.sources.raw_sales import read_raw_sales
from tillwise.sources.storage import keep
from tillwise.sources.tables import read_table, table_path


def raw_sales(spark: SparkSession, tables_dir: str, keep_row_number: bool = False) -> DataFrame:
    return read_raw_sales(spark, table_path(tables_dir, "pharmacy_sales"), keep_row_number=keep_row_number)


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_sales(raw_sales(spark, tables_dir))


def kept_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean sales as a table of their own, for jobs that read them more than once: the
    export is parsed only here."""
    return keep(clean(spark, tables_dir), "clean_sales")


def interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_interactions(clean(spark, tables_dir))


def recent_of(sales: DataFrame, weeks: int = 15) -> DataFrame:
    """Interactions of the recent weeks of clean sales."""
    return recent_rows(split_recent_weeks(to_interactions(sales), weeks))


def recent_interactions(spark: SparkSession, tables_dir: str, weeks: int = 15) -> DataFrame:
    """Both the search for the largest week and its rows read the kept clean table."""
    return recent_of(kept_sales(spark, tables_dir), weeks)


def basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_basket_lines(clean(spark, tables_dir))


def names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_names(read_table(spark, tables_dir, "product_catalog"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)
