"""When customers bought a product first, again, or next.

All of it rests on the distinct dates on which a customer bought a product, so repeated lines
change nothing, and no group is larger than the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeat_rates(tagged: DataFrame) -> DataFrame:
    """Share of each customer's recent purchases that repeat an earlier one.

    Takes interactions with a `side`. A recent row is a repeat if its customer has any row with
    the same product on an earlier date, so only those on the first date of all are not. That
    date's recent rows come out of two aggregates, without joining rows to their past."""
    recent = F.count_if(F.col("side") == "recent")
    days = tagged.groupBy("user_id", "item_id", F.to_date("sale_date_date").alias("day")).agg(recent.alias("rows"))
    products = days.groupBy("user_id", "item_id").agg(F.sum("rows").alias("rows"), F.min_by("rows", "day").alias("first_rows"))
    customers = products.groupBy("user_id").agg(
        F.sum("rows").alias("purchases"), F.sum(F.col("rows") - F.col("first_rows")).alias("repeats")
    )
    rate = F.col("repeats") / F.col("purchases")
    return customers.where("purchases > 0").select("user_id", "purchases", "repeats", rate.alias("repeat_rate"))


def next_purchase(asked: DataFrame, sales: DataFrame) -> DataFrame:
    """The first date on or after `asked_on` on which the customer bought the product.

    `asked` has contact_id, product_id and asked_on; returns its distinct rows with
    `bought_on`, null where there is none. Both kinds of dates go into one window over the
    customer's days with the product, so no question meets every purchase."""
    keys = ["contact_id", "product_id"]
    questions = asked.select(*keys, "asked_on").distinct()
    bought = sales.join(questions.select(*keys).distinct(), keys, "left_semi")
    days = bought.select(*keys, F.to_date("sale_date_date").alias("bought_on")).distinct()
    none = F.lit(None).cast("date")
    both = questions.select(*keys, F.col("asked_on").alias("day"), "asked_on", none.alias("bought_on")).unionByName(
        days.select(*keys, F.col("bought_on").alias("day"), none.alias("asked_on"), "bought_on")
    )
    # From the latest day on, and by range, so that a purchase on the very day counts too.
    later = Window.partitionBy(*keys).orderBy(F.col("day").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("bought_on", F.min("bought_on").over(later)).where("asked_on IS NOT NULL").select(*keys, "asked_on", "bought_on")


def repurchase_dates(sales: DataFrame) -> DataFrame:
    """When each customer is due to buy a product again, by the median gap between the days on
    which they bought it.

    One row per customer and product with at least two such days; half days round up. The
    anonymous customer is not one person and is left out."""
    known = sales.where("contact_id <> -1").groupBy("contact_id", "product_id")
    days = known.agg(F.sort_array(F.collect_set(F.to_date("sale_date_date"))).alias("days")).where("size(days) > 1")
    count = F.size("days")
    gaps = F.zip_with(F.slice("days", 2, count), F.slice("days", 1, count - 1), lambda day, before: F.datediff(day, before))
    ordered = days.select("*", F.sort_array(gaps).alias("gaps"))
    lower, upper = F.floor((F.size("gaps") - 1) / 2), F.floor(F.size("gaps") / 2)
    middle = (F.get("gaps", lower.cast("int")) + F.get("gaps", upper.cast("int"))) / F.lit(2.0)
    last = F.element_at("days", -1)
    return ordered.select(
        "contact_id",
        "product_id",
        F.size("days").cast("long").alias("purchase_days"),
        last.alias("last_bought"),
        middle.alias("typical_gap"),
        F.date_add(last, F.ceil(middle).cast("int")).alias("due_on"),
    )


def request_effect(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Number of different products a customer buys on days with and without a request.

    `all` compares all days of known customers, `same_customers` the means of those who have
    days of both kinds, so that it is not busy customers against others. Everything comes from
    one row per customer."""
    asked = requests.where("contact_id <> -1").select("contact_id", F.to_date("requested_at").alias("day"), F.lit(True).alias("asked")).distinct()
    days = sales.where("contact_id <> -1").select("contact_id", F.to_date("sale_date_date").alias("day"), "product_id").distinct()
    sizes = days.groupBy("contact_id", "day").agg(F.count(F.lit(1)).alias("size")).join(asked, ["contact_id", "day"], "left")
    yes = F.col("asked").isNotNull()
    sums = [f(F.when(kind, F.col("size"))).alias(n) for kind, n1, n2 in ((yes, "days_with", "with"), (~yes, "days_without", "without")) for f, n in ((F.count, n1), (F.sum, n2))]
    customers = sizes.groupBy("contact_id").agg(*sums)
    both = (F.col("days_with") > 0) & (F.col("days_without") > 0)
    rows = []
    for name, kind in (("with", True), ("without", False)):
        number, total = F.col(f"days_{name}"), F.col(name)
        for compared, chosen in (("all", number > 0), ("same_customers", both)):
            mean = F.try_divide(F.sum(F.when(chosen, total)), F.sum(F.when(chosen, number))) if compared == "all" else F.avg(F.when(chosen, total / number))
            values = (F.count_if(chosen), F.coalesce(F.sum(F.when(chosen, number)), F.lit(0)), mean)
            rows.append(F.struct(F.lit(compared).alias("compared"), F.lit(kind).alias("asked"), *(v.alias(n) for v, n in zip(values, ("customers", "days", "mean_products")))))
    return customers.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
