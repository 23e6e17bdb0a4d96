"""Related-product jobs on saved embedding vectors, and answering till requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.catalog import attach_names
from tillwise.operators.similarity import approx_similar_products as approx_op
from tillwise.operators.similarity import similar_products as similar_op
from tillwise.operators.similarity import usable_vectors
from tillwise.operators.till import answer_requests, shop_favourites
from tillwise.plans import common
from tillwise.plans.catalog import PRODUCT_NAMES_SQL
from tillwise.plans.recommendations import RECOMMEND_FOR_REQUESTED_CUSTOMERS_SQL
from tillwise.plans.sales import CLEAN_SALES_SQL
from tillwise.sources.storage import keep


def similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest products for every product scanned at a till, in one batch."""
    return similar_op(common.table(spark, tables_dir, "product_vectors"), common.table(spark, tables_dir, "till_requests"), 5)


def similar_products_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    named = attach_names(similar_products(spark, tables_dir), common.names(spark, tables_dir), "product_id", "inner")
    return named.select("query_id", "rank", "product_id", "name", F.round("similarity", 6).alias("similarity"))


def related_products_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest products for the whole vocabulary against the whole vocabulary."""
    return similar_op(common.table(spark, tables_dir, "product_vectors"), None, 5)


def approx_similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate five nearest products for the whole vocabulary (inverted-file search)."""
    return approx_op(common.table(spark, tables_dir, "product_vectors"), 5)


def till_recommendations(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Two separate named lists per request: for the customer and for the scanned product."""
    return answer_requests(
        common.table(spark, tables_dir, "till_requests"),
        common.table(spark, tables_dir, "customer_factors"),
        common.table(spark, tables_dir, "product_factors"),
        common.table(spark, tables_dir, "product_vectors"),
        common.names(spark, tables_dir),
        n,
    )


def unanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and sources with an empty list, and why, so the till can fall back."""
    requests = common.table(spark, tables_dir, "till_requests").select("request_id", "contact_id", "product_id")
    known_customers = common.table(spark, tables_dir, "customer_factors").select("contact_id", F.lit(True).alias("_known"))
    known_products = usable_vectors(common.table(spark, tables_dir, "product_vectors")).select(
        F.col("id").alias("product_id"), F.lit(True).alias("_known")
    )
    answered = till_recommendations(spark, tables_dir).select("request_id", "source").distinct().withColumn("_answered", F.lit(True))

    def reasons(source: str, key: str, known: DataFrame) -> DataFrame:
        rows = requests.select("request_id", key).join(known, key, "left")
        rows = rows.join(answered.filter(F.col("source") == source).drop("source"), "request_id", "left")
        reason = (
            F.when(F.col(key).isNull(), "missing_id")
            .when(F.col("_known").isNull(), "not_in_model")
            .when(F.col("_answered").isNull(), "no_named_result")
        )
        return rows.select("request_id", F.lit(source).alias("source"), reason.alias("reason")).filter(F.col("reason").isNotNull())

    return reasons("customer", "contact_id", known_customers).unionByName(reasons("product", "product_id", known_products))


def fallback_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three well-selling products of the shop for every request left without an answer."""
    unanswered = unanswered_requests(spark, tables_dir).select("request_id").distinct()
    requests = common.table(spark, tables_dir, "till_requests").join(unanswered, "request_id", "left_semi")
    return shop_favourites(keep(requests, "unanswered"), common.kept_sales(spark, tables_dir), common.names(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# DuckDB statements of what these jobs return, over views named after the tables.

_USABLE = (
    "SELECT TRY_CAST(product_id AS BIGINT) AS id, vector FROM product_vectors WHERE TRY_CAST(product_id AS BIGINT) IS NOT NULL "
    "AND list_max(list_transform(vector, lambda x: abs(x))) > 0"
)
_SCANNED = "WHERE q.id IN (SELECT product_id FROM till_requests WHERE product_id IS NOT NULL)"


def _similar_sql(where: str, n: int) -> str:
    cos = "list_cosine_similarity(q.vector, c.vector)"
    return (
        "SELECT query_id, CAST(rank AS INTEGER) AS rank, product_id, similarity FROM (SELECT q.id AS query_id, c.id AS product_id, "
        f"{cos} AS similarity, row_number() OVER (PARTITION BY q.id ORDER BY round({cos}, 6) DESC, c.id) AS rank "
        f"FROM ({_USABLE}) q JOIN ({_USABLE}) c ON q.id <> c.id {where}) t WHERE rank <= {n}"
    )


SIMILAR_PRODUCTS_SQL = _similar_sql(_SCANNED, 5)
SIMILAR_PRODUCTS_WITH_NAMES_SQL = (
    f"SELECT s.query_id, s.rank, s.product_id, n.name, round(s.similarity, 6) AS similarity FROM ({SIMILAR_PRODUCTS_SQL}) s "
    f"JOIN ({PRODUCT_NAMES_SQL}) n ON s.product_id = n.product_id"
)
RELATED_PRODUCTS_ALL_SQL = _similar_sql("", 5)
TILL_RECOMMENDATIONS_SQL = (
    "WITH cust AS (SELECT r.request_id, 'customer' AS source, t.rank, t.item_id AS product_id, t.score FROM till_requests r "
    f"JOIN ({RECOMMEND_FOR_REQUESTED_CUSTOMERS_SQL}) t ON r.contact_id = t.user_id), "
    "prod AS (SELECT r.request_id, 'product' AS source, s.rank, s.product_id, s.similarity AS score FROM till_requests r "
    f"JOIN ({_similar_sql(_SCANNED, 3)}) s ON r.product_id = s.query_id) "
    "SELECT x.request_id, x.source, x.rank, x.product_id, n.name, x.score FROM (SELECT * FROM cust UNION ALL SELECT * FROM prod) x "
    f"JOIN ({PRODUCT_NAMES_SQL}) n ON x.product_id = n.product_id"
)
UNANSWERED_REQUESTS_SQL = (
    f"WITH ans AS (SELECT DISTINCT request_id, source FROM ({TILL_RECOMMENDATIONS_SQL}) t), "
    "c AS (SELECT request_id, 'customer' AS source, CASE WHEN contact_id IS NULL THEN 'missing_id' "
    "WHEN NOT EXISTS (SELECT 1 FROM customer_factors f WHERE f.contact_id = r.contact_id) THEN 'not_in_model' "
    "WHEN NOT EXISTS (SELECT 1 FROM ans a WHERE a.request_id = r.request_id AND a.source = 'customer') THEN 'no_named_result' END AS reason "
    "FROM till_requests r), "
    "p AS (SELECT request_id, 'product' AS source, CASE WHEN product_id IS NULL THEN 'missing_id' "
    f"WHEN NOT EXISTS (SELECT 1 FROM ({_USABLE}) u WHERE u.id = r.product_id) THEN 'not_in_model' "
    "WHEN NOT EXISTS (SELECT 1 FROM ans a WHERE a.request_id = r.request_id AND a.source = 'product') THEN 'no_named_result' END AS reason "
    "FROM till_requests r) "
    "SELECT * FROM c WHERE reason IS NOT NULL UNION ALL SELECT * FROM p WHERE reason IS NOT NULL"
)
FALLBACK_OFFERS_SQL = (
    f"WITH s AS (SELECT shop_id, product_id, count(*) AS n FROM ({CLEAN_SALES_SQL}) c GROUP BY shop_id, product_id), "
    f"c AS (SELECT product_id, min(name) AS name, (SELECT sum(n) FROM s WHERE s.product_id = p.product_id) AS total FROM ({PRODUCT_NAMES_SQL}) p "
    "WHERE name IS NOT NULL AND product_id IN (SELECT product_id FROM s) GROUP BY product_id), "
    f"r AS (SELECT * FROM till_requests WHERE request_id IN (SELECT request_id FROM ({UNANSWERED_REQUESTS_SQL}) u)), "
    "o AS (SELECT r.request_id, c.product_id, c.name, coalesce(s.n, 0) AS shop_lines, row_number() OVER (PARTITION BY r.request_id "
    "ORDER BY coalesce(s.n, 0) DESC, c.total DESC, c.product_id) AS rank FROM r JOIN c ON c.product_id IS DISTINCT FROM r.product_id "
    "LEFT JOIN s ON s.shop_id = r.shop_id AND s.product_id = c.product_id) "
    "SELECT request_id, CAST(rank AS INTEGER) AS rank, product_id, name, shop_lines FROM o WHERE rank <= 3"
)
