"""Jobs that judge recommendations by sales, against plain Python over small tables."""

from __future__ import annotations

import itertools
import math
import random
import tempfile
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from tillwise.operators.fold_in import fold_in
from tillwise.operators.purchase_dates import next_purchase, repeat_rates

LINES = "sale_date date, shop_id long, contact_id long, product_id string"


def test_repeats_are_purchases_after_the_first_date(spark):
    at = lambda day, hour=0: datetime(2018, 12, day, hour)
    rows = [(at(1, 9), 1, 10, "recent"), (at(1, 18), 1, 10, "recent"), (at(5), 1, 10, "recent"), (at(5), 1, 11, "recent")]
    rows += [(at(2), 2, 10, "older"), (at(3), 2, 10, "recent"), (at(2), 3, 10, "older")]
    tagged = spark.createDataFrame(rows, "sale_date_date timestamp_ntz, user_id long, item_id long, side string")
    assert sorted(map(tuple, repeat_rates(tagged).collect())) == [(1, 4, 1, 0.25), (2, 1, 1, 1.0)]


def test_next_purchase_is_on_the_day_or_later(spark):
    sales = spark.createDataFrame([(1, 10, datetime(2018, 12, d, 13)) for d in (1, 4, 4, 9)] + [(2, 10, datetime(2018, 12, 5))], "contact_id long, product_id long, sale_date_date timestamp_ntz")
    days = [date(2018, 12, d) for d in (1, 2, 4, 9, 10)]
    asked = spark.createDataFrame([(1, 10, d) for d in days * 2] + [(3, 10, days[0])], "contact_id long, product_id long, asked_on date")
    found = {(r.contact_id, r.asked_on.day): r.bought_on and r.bought_on.day for r in next_purchase(asked, sales).collect()}
    assert found == {(1, 1): 1, (1, 2): 4, (1, 4): 4, (1, 9): 9, (1, 10): None, (3, 1): None}


def scores(recommended, relevant):
    """Precision at 5, NDCG at 5 and average precision of one list."""
    hits = [i for i, item in enumerate(recommended, 1) if item in relevant]
    ideal = sum(1 / math.log2(i + 1) for i in range(1, min(len(relevant), 5) + 1))
    return (
        sum(i <= 5 for i in hits) / 5,
        sum(1 / math.log2(i + 1) for i in hits if i <= 5) / ideal,
        sum(n / i for n, i in enumerate(hits, 1)) / len(relevant),
    )


def made_up_interactions(spark):
    """Thirty weeks of purchases by customers who mostly stay with their own products."""
    rnd = random.Random(12)
    start, rows = datetime(2018, 6, 4), []
    for user in range(-1, 80):
        own = [rnd.randrange(40) for _ in range(4)]
        for _ in range(rnd.choice([1, 5, 25])):
            item = rnd.choice(own) if rnd.random() < 0.7 else int(rnd.expovariate(0.2))
            rows.append((start + timedelta(hours=rnd.randrange(30 * 7 * 24)), user, item, rnd.choice([1.0, 1.0, None])))
    return rows, spark.createDataFrame(rows, "sale_date_date timestamp_ntz, user_id long, item_id long, quantity double")


def test_new_customers_factors_are_the_least_of_all(spark):
    """Against every choice of the factors that are not 0."""
    rnd = np.random.default_rng(4)
    products = {i: np.maximum(rnd.normal(0.2, 0.5, 4), 0).round(3) for i in range(12)}
    bought = {u: rnd.integers(0, 14, rnd.choice([1, 2, 9])).tolist() for u in range(40)}  # 12 and 13 have no factors
    purchases = spark.createDataFrame([(u, i) for u, items in bought.items() for i in items], "user_id long, item_id long")
    factors = spark.createDataFrame([(i, y.tolist()) for i, y in products.items()], "product_id long, features array<double>")
    found = {r.contact_id: np.array(r.features) for r in fold_in(purchases, factors).collect()}
    assert set(found) == {u for u, items in bought.items() if any(i in products for i in items)}
    for user, x in found.items():
        own = [products[i] for i in bought[user] if i in products]
        loss = lambda v: sum((v @ y) ** 2 for y in products.values()) + sum((v @ y) ** 2 - 4 * (v @ y) for y in own) + 0.1 * len(own) * (v @ v)
        a = sum(np.outer(y, y) for y in [*products.values(), *own]) + 0.1 * len(own) * np.eye(4)
        b = 2 * sum(own)
        least = loss(np.zeros(4))
        for free in (list(c) for n in range(1, 5) for c in itertools.combinations(range(4), n)):
            v = np.zeros(4)
            v[free] = np.linalg.solve(a[np.ix_(free, free)], b[free])
            if (v >= 0).all():
                least = min(least, loss(v))
        assert (x >= 0).all() and loss(x) == pytest.approx(least, abs=1e-9)
