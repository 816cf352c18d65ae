"""Shared test fixtures: a local Spark session, the data folders, and a SQL comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from laborstat.session import build_session
from laborstat.sources import TABLES, table_path

# Places compared where sums of doubles may differ in the last digits of large numbers.
PLACES = {"seasonal_adjustment": 6, "earnings_mix_effect": 6}


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", "laborstat-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="laborstat-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    folder = f"{data_root()}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no folder of odd tables")
    return folder


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables of ``source_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = table_path(source_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalized(rows, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(df, source_dir: str, sql: str, ordered: bool = False, places: int = 9):
    """Assert the Spark result equals the SQL result (as a multiset, or in order)."""
    cols, expected = duck_rows(source_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    if ordered:
        assert [tuple(_norm(v, places) for v in r) for r in got] == \
            [tuple(_norm(v, places) for v in r) for r in expected]
    else:
        g, e = normalized(got, places), normalized(expected, places)
        assert g == e, f"only in Spark: {list((g - e).items())[:5]}; only in SQL: {list((e - g).items())[:5]}"
    return got
