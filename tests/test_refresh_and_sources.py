"""Runs that resume, all-or-nothing cleaning, and the catalogue's CSV delivery."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillwise.plans.catalog import load_catalog_csv
from tillwise.sources.raw_sales import MissingColumnsError

RAW = "sale_date_date string, contact_id string, shop_id string, product_id string, product_sub_category_id string, product_category_id string, brand_id string, quantity string"


def test_names_of_a_csv_delivery_keep_every_character(spark):
    names = ['a, "b", c', "line\nbreak\r\nand more", "back\\slash \\", '\\"', "  spaced ", "", None, "(12) (34) x", '"', "\\N", "null", "капс. 2,5мг"]
    rows = [(i, name) for i, name in enumerate(names)] + [(0, names[0])]
    quoted = lambda name: "" if name is None else '"' + name.replace('"', '""') + '"'
    folder = tempfile.mkdtemp(prefix="catalog-")
    for part in range(2):
        with open(os.path.join(folder, f"{part}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write("name,extra,product_id\n" + "".join(f"{quoted(n)},x,{i}\n" for i, n in rows[part::2]))
    found = load_catalog_csv(spark, folder)
    assert found.schema.simpleString() == "struct<product_id:bigint,name:string>"
    expected = [(i, n if i != 7 else "x") for i, n in rows]
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    with open(os.path.join(folder, "other.csv"), "w", encoding="utf-8") as file:
        file.write("product_id,title\n1,x\n")
    with pytest.raises(MissingColumnsError, match="name"):
        load_catalog_csv(spark, os.path.join(folder, "other.csv"))
