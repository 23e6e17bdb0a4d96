"""Parsing rules for raw till exports.

Every raw field is text. These expressions turn one field into a typed value, or null
when the text does not follow the rule, so that cleaning can tell "missing" from
"malformed" without failing the job on a bad line (Spark's ANSI casts would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters stripped from both ends of every raw field.
EDGE_SPACE = " \t\r\n"
# An id: optional minus sign and digits, optionally a dot and digits ("12.0", "12.7");
# group 1 is the integer part.
ID_PATTERN = r"^(-?[0-9]+)([.][0-9]+)?$"
# A sale day "YYYY-MM-DD", optionally followed by a space and "hh:mm:ss".
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
# One decimal number, after decimal commas have become dots.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def strip_edges(col: Column) -> Column:
    """Remove surrounding white space; null stays null."""
    return F.btrim(col, F.lit(EDGE_SPACE))


def parse_id(col: Column) -> Column:
    """Integer part of an id written as digits with an optional fraction; else null.

    "12" and "12.0" give 12, "12.7" gives 12, "-1" gives -1; junk such as "12O45"
    or a value beyond 64 bits gives null. Most ids are written as the number itself, which
    a cast there and back shows. Others take one regular expression: a text that does not
    match extracts "", which no cast accepts.
    """
    number = col.try_cast("bigint")
    return F.when(number.cast("string") == col, number).otherwise(F.regexp_extract(strip_edges(col), ID_PATTERN, 1).try_cast("bigint"))


def parse_sale_time(col: Column) -> Column:
    """Zone-less timestamp from "YYYY-MM-DD[ hh:mm:ss]"; impossible dates give null."""
    return F.regexp_extract(strip_edges(col), DATE_PATTERN, 0).try_cast("timestamp_ntz")


def quantity_is_blank(col: Column) -> Column:
    """True when the quantity is missing: null, empty or only white space."""
    return F.coalesce(strip_edges(col) == "", F.lit(True))


def parse_quantity(col: Column) -> Column:
    """Decimal-comma quantity to double: "1,5" is 1.5, "1,234,5" and blanks are null."""
    text = F.translate(strip_edges(col), ",", ".")
    return F.regexp_extract(text, NUMBER_PATTERN, 0).try_cast("double")
