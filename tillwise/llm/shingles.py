"""Word shingles as column expressions, for operators that stay within Spark SQL."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column

SHINGLE_WORDS = 5


def words(text: Column) -> Column:
    """Lower-case words between white space; none for a null, empty or blank text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")


def _each_shingle(items: Column, size: int, make) -> Column:
    """make(item, ..., item) for each run of `size` items; fewer items make one run, with nulls
    at its end."""

    def runs(a: Column) -> Column:
        starts = F.when(F.size(a) > 0, F.sequence(F.lit(0), F.greatest(F.size(a) - size, F.lit(0))))
        starts = F.coalesce(starts, F.array().cast("array<int>"))
        return F.transform(starts, lambda i: make(*[F.get(a, i + k) for k in range(size)]))

    # The outer transform binds the items to a variable, so that they are computed once a row.
    return F.transform(F.array(items), runs)[0]


def shingle_texts(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The distinct shingles of a text, as text."""
    return F.array_distinct(_each_shingle(words(text), size, lambda *run: F.concat_ws(" ", *run)))


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash from 0 to 2^63 - 1 for each shingle of a text, in order; repeats stay."""
    return _each_shingle(words(text), size, lambda *run: F.shiftrightunsigned(F.xxhash64(*run), 1))
