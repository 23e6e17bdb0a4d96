"""Hand-written edge cases for the parsing, shaping and metric rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillwise.functions.names import strip_codes
from tillwise.functions.parsing import parse_id, parse_quantity, parse_sale_time
from tillwise.operators.cleaning import clean_sales, sales_rejects, sentinel_drops
from tillwise.operators.interactions import binarize_quantity, split_recent_weeks, to_interactions
from tillwise.sources.schemas import RAW_SALES


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_quantity_parsing(spark):
    assert _one(spark, parse_quantity, ["1,5", "2", "0.25", "1,234,5", "", " ", None, " -1,0 "]) == [1.5, 2.0, 0.25, None, None, None, None, -1.0]


def test_id_parsing(spark):
    assert _one(spark, parse_id, ["12", "12.0", "12.7", "x", " 7 ", "-1", "12O45", "н/д", "99999999999999999999"]) == [
        12, 12, 12, None, 7, -1, None, None, None,
    ]


def test_date_parsing(spark):
    got = _one(spark, parse_sale_time, ["2018-06-11", "2018-06-11 00:00:00", "11.06.2018", "2018-02-30", None])
    assert got == [dt.datetime(2018, 6, 11), dt.datetime(2018, 6, 11), None, None, None]


def test_code_stripping(spark):
    assert _one(spark, strip_codes, ["(12) a (3) b (4)", "(x) (1)c", None, "A (7) (8) b"]) == ["a b (4)", "(x) (1)c", None, "A b"]


def test_binarize(spark):
    assert _one(spark, binarize_quantity, [3.0, 0.0, -2.0, None], "double") == [1.0, 1.0, 1.0, None]


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SALES)


def test_sentinels_and_rejects(spark):
    # Made-up till lines for the test.
    base = ["2018-11-08", "5", "1", "10", "20", "30", "40"]
    rows = [
        tuple(base + ["-1"]),  # -1 quantity: dropped
        tuple(base + ["-2"]),  # kept
        tuple(base + ["0"]),  # kept
        tuple(base + [None]),  # missing quantity: kept with null
        tuple(["2018-11-08", "-1", "-1", "10", "20", "30", "-1", "1"]),  # -1 customer, shop, brand: kept
        tuple(["2018-11-08", "5", "1", "-1", "20", "30", "40", "1"]),  # -1 product: dropped
        tuple(["2018-11-08", "5", "1", "10", "20", "30", "40", "1,234,5"]),  # reject: quantity
        tuple(["bad", "x", "1", "10", "20", "30", "40", "1"]),  # reject: first failure is the date
        tuple([None, None, None, None, None, None, None, None]),  # reject
    ]
    raw = _raw(spark, rows)
    clean = clean_sales(raw)
    assert sorted(r.quantity if r.quantity is not None else 99 for r in clean.collect()) == [-2.0, 0.0, 1.0, 99]
    reasons = sorted(r.reason for r in sales_rejects(raw).collect())
    assert reasons == ["quantity", "sale_date_date", "sale_date_date"]
    assert clean.count() + sales_rejects(raw).count() + sentinel_drops(raw).count() == len(rows)


def test_cleaning_is_idempotent_and_accounts_for_every_row(spark, data_root):
    from tillwise.plans.common import raw_sales

    raw = raw_sales(spark, f"{data_root}/odd", keep_row_number=True)
    clean = clean_sales(raw.drop("__index_level_0__"))
    total = clean.count() + sales_rejects(raw).count() + sentinel_drops(raw.drop("__index_level_0__")).count()
    assert total == raw.count()
    assert clean.exceptAll(clean_sales(raw.drop("__index_level_0__"))).count() == 0


def test_iso_weeks_and_recent_cut(spark):
    rows = [(dt.datetime(2018, 11, 8), 1, 1, 1.0), (dt.datetime(2018, 12, 31), 1, 1, 1.0), (dt.datetime(1999, 1, 1), 1, 1, 1.0)]
    sales = spark.createDataFrame(rows, "sale_date_date timestamp_ntz, contact_id long, product_id long, quantity double")
    weeks = [r.week_of_year for r in to_interactions(sales).collect()]
    assert weeks == [45, 1, 53]
    inter = spark.createDataFrame([(w,) for w in (36, 37, 52)], "week_of_year int")
    sides = {r.week_of_year: r.side for r in split_recent_weeks(inter, 15).collect()}
    assert sides == {36: "older", 37: "recent", 52: "recent"}


def test_same_rows_helper_tolerates_float_noise():
    assert_same_rows([(1, 0.1 + 0.2)], [(1, 0.3)])


def test_ids_written_as_plain_numbers_or_otherwise(spark):
    """A cast alone would take some of these texts, which are no ids, or not trim others."""
    texts = {"12": 12, "-1": -1, "-0": 0, "012": 12, " 12\t": 12, "12.7": 12, "+12": None, "\x0012": None, "12.": None, "1e3": None, "": None, "9223372036854775807": 2**63 - 1, "9223372036854775808": None}
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").select("text", parse_id(F.col("text")).alias("id")).collect()
    assert {r["text"]: r["id"] for r in rows} == {**texts, None: None}
