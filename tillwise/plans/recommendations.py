"""Recommendation jobs on saved factor tables: scoring, ranking, naming and evaluating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import metrics, profile
from tillwise.operators.baskets import purchase_history
from tillwise.operators.catalog import attach_names
from tillwise.operators.fold_in import fold_in
from tillwise.operators.recommend import ranked_lists, recommend, recommend_for
from tillwise.operators.recommend import score_pairs as score_op
from tillwise.plans import common
from tillwise.plans.baskets import RECENT_PURCHASE_HISTORY_SQL
from tillwise.plans.catalog import PRODUCT_NAMES_SQL
from tillwise.plans.sales import CLEAN_SALES_SQL, CUSTOMER_INTERACTIONS_SQL, RECENT_INTERACTIONS_SQL
from tillwise.sources.storage import keep, publish_table, read_published, work_path


def _factors(spark: SparkSession, tables_dir: str):
    return common.table(spark, tables_dir, "customer_factors"), common.table(spark, tables_dir, "product_factors")


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    cf, pf = _factors(spark, tables_dir)
    return score_op(common.interactions(spark, tables_dir), cf, pf)


def rmse_recent_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of saved factor scores on the recent weeks (filtered before the joins)."""
    cf, pf = _factors(spark, tables_dir)
    return metrics.rmse(score_op(common.recent_interactions(spark, tables_dir), cf, pf))


def recommend_all_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    cf, pf = _factors(spark, tables_dir)
    return recommend(cf, pf, 5)


def recommend_for_requested_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    cf, pf = _factors(spark, tables_dir)
    return recommend_for(common.table(spark, tables_dir, "till_requests"), cf, pf, 3)


def recommend_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = recommend_for_requested_customers(spark, tables_dir)
    named = attach_names(recs, common.names(spark, tables_dir), "item_id", "inner")
    return named.select("user_id", "rank", "item_id", "name", "score")


def offers_for_new_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three products for customers who bought recently but have no saved factors: theirs are
    worked out from what they bought, without training the recommender again."""
    cf, pf = _factors(spark, tables_dir)
    bought = common.recent_interactions(spark, tables_dir).where("quantity IS NOT NULL AND user_id <> -1")
    new = bought.join(cf.select(F.col("contact_id").alias("user_id")), "user_id", "left_anti")
    # Read by the count of queries and by the scoring: solve once.
    return recommend(keep(fold_in(new, pf), "new_customers"), pf, 3)


def named_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three per customer with saved factors; uncatalogued products keep a null name."""
    cf, pf = _factors(spark, tables_dir)
    named = attach_names(recommend(cf, pf, 3), common.names(spark, tables_dir), "item_id", "left")
    return named.select("user_id", "rank", "item_id", "name", "score")


def export_named_top3(spark: SparkSession, tables_dir: str, export_root: str, overwrite: bool = True) -> str:
    """Publish the nightly export as a new version; readers switch only once it is complete."""
    return publish_table(named_top3(spark, tables_dir), export_root, overwrite)


def named_top3_all_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = f"{work_path(spark, 'named_top3')}/export"
    export_named_top3(spark, tables_dir, root)
    return read_published(spark, root)


def align_history_with_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent purchases next to the recommended list, for customers having both."""
    cf, pf = _factors(spark, tables_dir)
    history = purchase_history(common.recent_interactions(spark, tables_dir))
    lists = ranked_lists(recommend(cf, pf, 5))
    return history.join(lists, "user_id", "inner").select("user_id", F.col("items").alias("actual"), "recommended")


def _quality(recent: DataFrame, customer_factors: DataFrame, product_factors: DataFrame) -> DataFrame:
    hits = metrics.list_hits(recommend(customer_factors, product_factors, 5), recent)
    return metrics.one_row_per_metric(metrics.ranking_quality(hits))


def ranking_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the recommended lists, judged by what each customer bought recently."""
    return _quality(common.recent_interactions(spark, tables_dir), *_factors(spark, tables_dir))


def ranking_metrics_reference_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roles swapped: the purchase list is scored as if it were the ranking."""
    return metrics.ranking_metrics(align_history_with_recs(spark, tables_dir), "actual", "recommended", 5)


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    recent, factors = common.recent_interactions(spark, tables_dir), _factors(spark, tables_dir)
    err = metrics.rmse(score_op(recent, *factors)).select(F.lit("rmse").alias("metric"), F.col("rmse").alias("value"))
    return metrics.round_values(err.unionByName(_quality(recent, *factors)), 5)


def popularity_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of offering the five most bought products to every recent customer."""
    sales = common.kept_sales(spark, tables_dir)
    top = profile.most_bought(sales, 5).withColumnRenamed("product_id", "item_id")
    return metrics.one_row_per_metric(metrics.ranking_quality(metrics.common_list_hits(top, common.recent_of(sales))))


# ---------------------------------------------------------------------------------------
# DuckDB statements of what these jobs return, over views named after the tables.

_DOT = "list_dot_product(CAST(c.features AS DOUBLE[]), CAST(p.features AS DOUBLE[]))"
_REQUESTED = "WHERE c.contact_id IN (SELECT contact_id FROM till_requests WHERE contact_id IS NOT NULL)"


def _top_sql(where: str, n: int) -> str:
    return (
        "SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (SELECT c.contact_id AS user_id, "
        f"p.product_id AS item_id, {_DOT} AS score, row_number() OVER (PARTITION BY c.contact_id ORDER BY round({_DOT}, 6) DESC, "
        f"p.product_id) AS rank FROM customer_factors c CROSS JOIN product_factors p {where}) t WHERE rank <= {n}"
    )


def ranking_sql(source: str, predicted: str, relevant: str) -> str:
    """Mean precision@5, NDCG@5 and MAP over the rows of `source`, one row per metric."""
    hit = "list_contains(l, x)"
    prec = f"CASE WHEN len(l) > 0 THEN len(list_filter({predicted}[1:5], lambda x: {hit})) / 5.0 ELSE 0.0 END"
    dcg = f"coalesce(list_sum(list_transform({predicted}[1:5], lambda x, i: CASE WHEN {hit} THEN 1.0 / log2(i + 1) ELSE 0.0 END)), 0.0)"
    idcg = "list_sum(list_transform(generate_series(1, least(len(l), 5)), lambda i: 1.0 / log2(i + 1)))"
    ndcg = f"CASE WHEN len(l) > 0 THEN {dcg} / {idcg} ELSE 0.0 END"
    upto = f"len(list_filter({predicted}[1:i], lambda y: list_contains(l, y)))"
    ap_sum = f"coalesce(list_sum(list_transform({predicted}, lambda x, i: CASE WHEN {hit} THEN {upto} / i ELSE 0.0 END)), 0.0)"
    ap = f"CASE WHEN len(l) > 0 THEN {ap_sum} / len(l) ELSE 0.0 END"
    return (
        f"WITH s AS (SELECT *, list_distinct({relevant}) AS l FROM ({source}) src), "
        f"a AS (SELECT avg({prec}) AS p, avg({ndcg}) AS n, avg({ap}) AS m FROM s) "
        "SELECT 'precision_at_5' AS metric, p AS value FROM a UNION ALL SELECT 'ndcg_at_5', n FROM a UNION ALL SELECT 'map', m FROM a"
    )


SCORE_PAIRS_SQL = (
    f"SELECT i.sale_date_date, i.user_id, i.item_id, i.quantity, {_DOT} AS prediction FROM ({CUSTOMER_INTERACTIONS_SQL}) i "
    "JOIN customer_factors c ON i.user_id = c.contact_id JOIN product_factors p ON i.item_id = p.product_id"
)
RMSE_RECENT_WEEKS_SQL = (
    f"SELECT sqrt(avg(power(i.quantity - {_DOT}, 2))) AS rmse, count(*) AS n FROM ({RECENT_INTERACTIONS_SQL}) i "
    "JOIN customer_factors c ON i.user_id = c.contact_id JOIN product_factors p ON i.item_id = p.product_id WHERE i.quantity IS NOT NULL"
)
RECOMMEND_ALL_CUSTOMERS_SQL = _top_sql("", 5)
RECOMMEND_FOR_REQUESTED_CUSTOMERS_SQL = _top_sql(_REQUESTED, 3)
RECOMMEND_WITH_NAMES_SQL = (
    f"SELECT r.user_id, r.rank, r.item_id, n.name, r.score FROM ({RECOMMEND_FOR_REQUESTED_CUSTOMERS_SQL}) r "
    f"JOIN ({PRODUCT_NAMES_SQL}) n ON r.item_id = n.product_id"
)
NAMED_TOP3_ALL_CUSTOMERS_SQL = (
    f"SELECT r.user_id, r.rank, r.item_id, n.name, r.score FROM ({_top_sql('', 3)}) r "
    f"LEFT JOIN ({PRODUCT_NAMES_SQL}) n ON r.item_id = n.product_id"
)
ALIGN_HISTORY_WITH_RECS_SQL = (
    f"SELECT h.user_id, h.items AS actual, r.recommended FROM ({RECENT_PURCHASE_HISTORY_SQL}) h JOIN "
    f"(SELECT user_id, list(item_id ORDER BY rank) AS recommended FROM ({RECOMMEND_ALL_CUSTOMERS_SQL}) x GROUP BY user_id) r "
    "ON h.user_id = r.user_id"
)
RANKING_METRICS_SQL = ranking_sql(ALIGN_HISTORY_WITH_RECS_SQL, "recommended", "actual")
RANKING_METRICS_REFERENCE_ORDER_SQL = ranking_sql(ALIGN_HISTORY_WITH_RECS_SQL, "actual", "recommended")
EVALUATION_REPORT_SQL = (
    f"SELECT 'rmse' AS metric, round(rmse, 5) AS value FROM ({RMSE_RECENT_WEEKS_SQL}) e UNION ALL "
    f"SELECT metric, round(value, 5) FROM ({RANKING_METRICS_SQL}) r"
)
_MOST_BOUGHT_LIST = (
    f"(SELECT list(product_id ORDER BY lines DESC, product_id) FROM (SELECT product_id, count(*) AS lines FROM ({CLEAN_SALES_SQL}) c "
    "GROUP BY product_id ORDER BY lines DESC, product_id LIMIT 5) t)"
)
POPULARITY_BASELINE_METRICS_SQL = ranking_sql(
    f"SELECT {_MOST_BOUGHT_LIST} AS predicted, items AS relevant FROM ({RECENT_PURCHASE_HISTORY_SQL}) h", "predicted", "relevant"
)
