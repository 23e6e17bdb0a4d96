"""Shaping clean sales for the two models: interactions (recommender) and basket lines
(embeddings), plus the recent-weeks cut the recommender trains on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def binarize_quantity(col):
    """Implicit feedback: any non-null quantity (0 and negatives too) is 1.0; null stays null."""
    return F.when(col.isNotNull(), F.lit(1.0))


def to_interactions(sales: DataFrame) -> DataFrame:
    """One interaction per clean line, repeats never merged, with its ISO week number."""
    return sales.select(
        "sale_date_date",
        F.col("contact_id").alias("user_id"),
        F.col("product_id").alias("item_id"),
        binarize_quantity(F.col("quantity")).alias("quantity"),
        F.weekofyear("sale_date_date").alias("week_of_year"),
    )


def to_basket_lines(sales: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean lines with the sale day as a date and the product id as a text token, and any
    columns named in `carry`."""
    return sales.select(
        F.to_date("sale_date_date").alias("sale_date"),
        "contact_id",
        "shop_id",
        F.col("product_id").cast("string").alias("product_id"),
        "quantity",
        *carry,
    )


def split_recent_weeks(interactions: DataFrame, weeks: int = 15) -> DataFrame:
    """Tag rows recent or older by week number alone, ignoring the year.

    cut = (largest week_of_year) - weeks; rows with week_of_year >= cut are recent. The
    largest week is a scalar subquery, computed once by Spark and never collected here.
    """
    cut = interactions.agg(F.max("week_of_year")).scalar() - F.lit(weeks)
    side = F.when(F.col("week_of_year") < cut, F.lit("older")).otherwise(F.lit("recent"))
    return interactions.withColumn("side", side)


def split_recent_weeks_calendar(interactions: DataFrame, weeks: int = 15) -> DataFrame:
    """Tag rows by calendar week: recent when the row's ISO week starts on or after the
    Monday `weeks` weeks before the latest week start. Correct across year ends."""
    df = interactions.withColumn("week_start", F.to_date(F.date_trunc("week", "sale_date_date")))
    cut = F.date_sub(df.agg(F.max("week_start")).scalar(), 7 * weeks)
    side = F.when(F.col("week_start") >= cut, F.lit("recent")).otherwise(F.lit("older"))
    return df.withColumn("side", side)


def recent_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("side") == "recent").drop("side")
