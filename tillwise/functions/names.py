"""Display-name rules for the product catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An internal catalogue code: "(", one or more ASCII digits, ")" and exactly one space.
CODE_PATTERN = r"\([0-9]+\) "


def strip_codes(col: Column) -> Column:
    """Remove every internal "(digits) " code anywhere in a name; nothing else changes."""
    return F.regexp_replace(col, CODE_PATTERN, "")
