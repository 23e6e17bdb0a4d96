"""Cleaning raw till lines into typed sales, with a quarantine for unparseable lines.

One narrow pass (a projection and a filter, no shuffle) types every field. A line with
a null or malformed date or id, or a non-empty quantity that is not a number, is a
reject and carries the name of its first bad column. Of the parsed lines, those the
chain marks invalid with -1 in quantity, product, sub-category or category are dropped;
-1 in customer, shop or brand is legitimate and kept. Every input line therefore ends
up in exactly one of: clean rows, rejects, -1 drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.parsing import parse_id, parse_quantity, parse_sale_time, quantity_is_blank
from tillwise.sources.schemas import EXPORT_ROW_COLUMN, ID_COLUMNS, RAW_SALES_COLUMNS

# Columns that make a parsed line invalid when they hold exactly -1.
SENTINEL_COLUMNS = ("quantity", "product_id", "product_sub_category_id", "product_category_id")

#: Begins the error of a line that strict cleaning stops at; its first bad column follows.
UNPARSABLE = "unparsable line:"


def _parsed(raw: DataFrame) -> DataFrame:
    """Raw columns plus typed `_p_<name>` columns and a `_qblank` flag.

    The row is rebuilt through a one-element `inline`, so the filters that follow read
    the parsed values instead of having every parse expression copied into them by
    the optimizer; each field is parsed exactly once per row.
    """
    parsed = [parse_sale_time(F.col("sale_date_date")).alias("_p_sale_date_date")]
    parsed += [parse_id(F.col(c)).alias(f"_p_{c}") for c in ID_COLUMNS]
    parsed.append(parse_quantity(F.col("quantity")).alias("_p_quantity"))
    parsed.append(quantity_is_blank(F.col("quantity")).alias("_qblank"))
    row = F.struct(*[F.col(c) for c in raw.columns], *parsed)
    return raw.select(F.inline(F.array(row)))


def _parses() -> F.Column:
    """True when the date, all ids and a non-blank quantity parse."""
    ok = F.col("_p_quantity").isNotNull() | F.col("_qblank")
    for c in RAW_SALES_COLUMNS[:7]:
        ok = ok & F.col(f"_p_{c}").isNotNull()
    return ok


def _first_failure() -> F.Column:
    checks = [(c, F.col(f"_p_{c}").isNull()) for c in RAW_SALES_COLUMNS[:7]]
    checks.append(("quantity", F.col("_p_quantity").isNull() & ~F.col("_qblank")))
    reason = F.when(checks[0][1], F.lit(checks[0][0]))
    for name, failed in checks[1:]:
        reason = reason.when(failed, F.lit(name))
    return reason


def _not_sentinel(value: int = -1) -> F.Column:
    cond = F.lit(True)
    for c in SENTINEL_COLUMNS:
        cond = cond & ~F.col(f"_p_{c}").eqNullSafe(value)
    return cond


def _clean_of(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    typed = [F.col(f"_p_{c}").alias(c) for c in RAW_SALES_COLUMNS]
    return df.filter(_parses() & _not_sentinel()).select(*typed, *carry)


def _rejects_of(df: DataFrame) -> DataFrame:
    row_number = F.col(EXPORT_ROW_COLUMN) if EXPORT_ROW_COLUMN in df.columns else F.lit(None).cast("bigint")
    return df.filter(~_parses()).select(*RAW_SALES_COLUMNS, row_number.alias(EXPORT_ROW_COLUMN), _first_failure().alias("reason"))


def clean_sales(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed, validated sales lines; rejects and -1 drops removed, repeats kept.

    Columns named in `carry` (such as a line key) are passed through unchanged."""
    return _clean_of(_parsed(raw), carry)


def clean_sales_strict(raw: DataFrame) -> DataFrame:
    """As clean_sales, but a line that cannot be parsed fails the job, naming its column."""
    parsed = _parsed(raw)
    stop = F.raise_error(F.concat(F.lit(f"{UNPARSABLE} "), _first_failure())).cast("boolean")
    typed = [F.col(f"_p_{c}").alias(c) for c in RAW_SALES_COLUMNS]
    return parsed.filter(F.when(_parses(), _not_sentinel()).otherwise(stop)).select(*typed)


def sales_rejects(raw: DataFrame) -> DataFrame:
    """Raw lines that cannot be parsed, unchanged, with the first failing column as reason."""
    return _rejects_of(_parsed(raw))


def parsed_sales(raw: DataFrame) -> DataFrame:
    """The parsed form both outputs derive from; persist it to write both in one parse."""
    return _parsed(raw)


def clean_of_parsed(parsed: DataFrame) -> DataFrame:
    return _clean_of(parsed)


def rejects_of_parsed(parsed: DataFrame) -> DataFrame:
    return _rejects_of(parsed)


def sentinel_drops(raw: DataFrame) -> DataFrame:
    """Parsed lines removed only because they carry a -1 marker (for accounting)."""
    df = _parsed(raw)
    return df.filter(_parses() & ~_not_sentinel()).select(*raw.columns)
