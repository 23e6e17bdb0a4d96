"""Shared fixtures: one local Spark session, the test tables folder, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "pharmacy_sales",
    "product_catalog",
    "product_vectors",
    "product_factors",
    "customer_factors",
    "till_requests",
)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; from TEST_DATA_DIR, no default."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-ckpt-"))
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, round(x, 5) if isinstance(x, float) else x) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-6, abs_tol: float = 1e-9) -> None:
    """Multiset equality of rows, floats compared with a tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"{ra} != {re_}"
            else:
                assert x == y, f"{ra} != {re_}"
