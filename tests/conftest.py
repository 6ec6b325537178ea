"""Shared fixtures: a local Spark session, the test-table folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from basketry.sources.tables import SCHEMAS

TABLES = ["order_facts", "partners", "vendor_products", "product_snapshots", "survey_answers", "users",
          "countries", "fx_rates", "customer_orders", "subscriptions", "incentives", "query_log"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (SparkSession.builder.master("local[8]").appName("basketry-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")


@pytest.fixture(scope="session")
def made(spark):
    """``made(name, rows)``: a raw table from rows given as dicts; what a row leaves out is NULL."""
    def build(name: str, rows: list[dict]):
        def fill(kind, value):
            if value is None or not hasattr(kind, "fields"):
                return [fill(kind.elementType, v) for v in value] if value is not None and hasattr(kind, "elementType") else value
            return tuple(fill(f.dataType, value.get(f.name)) for f in kind.fields)

        return spark.createDataFrame([fill(SCHEMAS[name], r) for r in rows], SCHEMAS[name])

    return build
