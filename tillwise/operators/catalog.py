"""Product catalogue operators: display names, lookups and attaching names to results.

Names are always attached after ranking, so a product missing from the catalogue either
keeps its rank with a null name (left join) or leaves its rank unused (inner join).
Identical catalogue rows count once; a product with two different names gives two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.names import strip_codes
from tillwise.operators.ordering import number_rows


def clean_product_names(catalog: DataFrame) -> DataFrame:
    """Catalogue rows with internal "(digits) " codes removed from the names."""
    return catalog.select("product_id", strip_codes(F.col("name")).alias("name"))


def product_names(catalog: DataFrame) -> DataFrame:
    """Distinct (product_id, display name) pairs; a null name counts as a name."""
    return clean_product_names(catalog).distinct()


def attach_names(df: DataFrame, names: DataFrame, key: str, how: str) -> DataFrame:
    """Join display names onto `df` by `key` = product_id; `how` is "inner" or "left"."""
    named = names.withColumnRenamed("product_id", "_name_key")
    return df.join(named, df[key] == named["_name_key"], how).drop("_name_key")


def product_name_lookup(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Each request's scanned product with every distinct display name it has."""
    req = requests.filter(F.col("product_id").isNotNull()).select("request_id", "product_id")
    return req.join(names, "product_id", "inner").select("request_id", "product_id", "name")


def products_by_ids(ids: DataFrame, names: DataFrame) -> DataFrame:
    """Catalogue entries whose id is in `ids` (one column, product_id), numbered by id then name."""
    wanted = ids.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    rows = names.join(wanted, "product_id", "left_semi")
    return number_rows(rows, [F.col("product_id").asc(), F.col("name").asc_nulls_first()]).select("position", "product_id", "name")
