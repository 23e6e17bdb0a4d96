"""Customer splits, baskets and purchase histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import baskets as basket_ops
from tillwise.operators import cooccurrence, splits
from tillwise.operators.cleaning import clean_sales
from tillwise.operators.interactions import to_basket_lines
from tillwise.plans import common
from tillwise.plans.sales import BASKET_LINES_SQL, CLEAN_SALES_SQL, CUSTOMER_INTERACTIONS_SQL, ORDERED_LINES_SQL, RECENT_INTERACTIONS_SQL
from tillwise.sources.schemas import EXPORT_ROW_COLUMN
from tillwise.sources.storage import keep


def split_interaction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent-week interactions tagged train or test, about 90/10, seed 3."""
    return splits.split_rows(common.recent_interactions(spark, tables_dir), (0.9, 0.1), 3, ("train", "test"))


def split_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.split_customers(common.clean(spark, tables_dir), (0.9, 0.1), 5)


def customer_split_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.attach_customer_side(common.basket_lines(spark, tables_dir), (0.9, 0.1), 5)


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = customer_split_sales(spark, tables_dir)
    return lines.groupBy("side").agg(
        F.count_distinct("contact_id").alias("customers"), F.count(F.lit(1)).alias("rows")
    )


def purchase_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket_ops.purchase_history(common.interactions(spark, tables_dir))


def recent_purchase_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket_ops.purchase_history(common.recent_interactions(spark, tables_dir))


def build_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket_ops.build_baskets(common.basket_lines(spark, tables_dir))


def baskets_in_till_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets whose products keep the order of the export's row numbers."""
    raw = common.raw_sales(spark, tables_dir, keep_row_number=True)
    lines = to_basket_lines(clean_sales(raw, carry=(EXPORT_ROW_COLUMN,)), carry=(EXPORT_ROW_COLUMN,))
    return basket_ops.build_ordered_baskets(lines, EXPORT_ROW_COLUMN)


def split_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and validation baskets. A basket belongs to one customer and a side is a
    function of the customer, so the baskets are built once (one shuffle) and each is
    tagged with its customer's side; the same as building each side separately."""
    built = basket_ops.build_baskets(common.basket_lines(spark, tables_dir))
    side = splits.customer_side(F.col("contact_id"), (0.9, 0.1), 5)
    return built.select(side.alias("side"), *built.columns)


def basket_cooccurrence_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products most often in the same basket as each product."""
    sets = cooccurrence.product_sets(common.basket_lines(spark, tables_dir))
    return cooccurrence.most_together(cooccurrence.pair_counts(sets), 5)


def basket_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which product is likely to join a basket, given everything already in it."""
    sets = cooccurrence.product_sets(common.basket_lines(spark, tables_dir)).select("products")
    return cooccurrence.basket_rules(keep(sets, "product_sets"))


# ---------------------------------------------------------------------------------------
# DuckDB statements of what these jobs return, over views named after the tables.

_SIDE_SQL = "CASE WHEN ('0x' || substr(md5('5:' || CAST(contact_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.9 THEN 'train' ELSE 'validation' END"
SPLIT_CUSTOMERS_SQL = f"SELECT contact_id, {_SIDE_SQL} AS side FROM (SELECT DISTINCT contact_id FROM ({CLEAN_SALES_SQL}) c) d"
CUSTOMER_SPLIT_SALES_SQL = f"SELECT *, {_SIDE_SQL} AS side FROM ({BASKET_LINES_SQL}) b"
SPLIT_SIZES_SQL = f"SELECT side, count(DISTINCT contact_id) AS customers, count(*) AS rows FROM ({CUSTOMER_SPLIT_SALES_SQL}) s GROUP BY side"
PURCHASE_HISTORY_SQL = (
    "SELECT user_id, list(item_id ORDER BY item_id) AS items, CAST(count(*) AS INTEGER) AS n_items "
    f"FROM ({CUSTOMER_INTERACTIONS_SQL}) i GROUP BY user_id"
)
RECENT_PURCHASE_HISTORY_SQL = (
    "SELECT user_id, list(item_id ORDER BY item_id) AS items, CAST(count(*) AS INTEGER) AS n_items "
    f"FROM ({RECENT_INTERACTIONS_SQL}) i GROUP BY user_id"
)
BUILD_BASKETS_SQL = (
    "SELECT order_id, sale_date, shop_id, contact_id, list(product_id ORDER BY md5(order_id || ':' || product_id), product_id) AS products, "
    "CAST(count(*) AS INTEGER) AS n_products FROM (SELECT *, strftime(sale_date, '%Y-%m-%d') || '_' || CAST(shop_id AS VARCHAR) || '_' || "
    f"CAST(contact_id AS VARCHAR) AS order_id FROM ({BASKET_LINES_SQL}) b) k GROUP BY order_id, sale_date, shop_id, contact_id"
)
BASKETS_IN_TILL_ORDER_SQL = (
    "SELECT strftime(day, '%Y-%m-%d') || '_' || shop_id || '_' || contact_id AS order_id, day AS sale_date, shop_id, contact_id, "
    "list(CAST(product_id AS VARCHAR) ORDER BY place, product_id) AS products, CAST(count(*) AS INTEGER) AS n_products "
    f"FROM ({ORDERED_LINES_SQL}) l GROUP BY day, shop_id, contact_id"
)
SPLIT_BASKETS_SQL = f"SELECT {_SIDE_SQL} AS side, * FROM ({BUILD_BASKETS_SQL}) b"
_ROW_COLS = ("sale_date_date", "user_id", "item_id", "quantity", "week_of_year")
_ROW_TEXT = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '\\N')" for c in _ROW_COLS)
SPLIT_INTERACTION_ROWS_SQL = (
    "SELECT sale_date_date, user_id, item_id, quantity, week_of_year, CASE WHEN ('0x' || substr(md5('3:' || "
    f"{_ROW_TEXT} || '#' || CAST(copy AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.9 THEN 'train' ELSE 'test' END AS side "
    f"FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(_ROW_COLS)}) AS copy FROM ({RECENT_INTERACTIONS_SQL}) r) t"
)
_SETS_SQL = f"SELECT DISTINCT sale_date, shop_id, contact_id, CAST(product_id AS BIGINT) AS p FROM ({BASKET_LINES_SQL}) l"
BASKET_COOCCURRENCE_TOP_SQL = (
    f"WITH s AS ({_SETS_SQL}), t AS (SELECT a.p AS query_id, b.p AS product_id, count(*) AS baskets FROM s a "
    "JOIN s b USING (sale_date, shop_id, contact_id) WHERE a.p <> b.p GROUP BY a.p, b.p), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY baskets DESC, product_id) AS n FROM t) "
    "SELECT query_id, CAST(n AS INTEGER) AS rank, product_id, baskets FROM r WHERE n <= 5"
)
