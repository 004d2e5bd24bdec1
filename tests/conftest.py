"""Shared fixtures: one local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import shutil
import tempfile
import time
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_ROOT, "sf0.01")
SMALL = os.path.join(DATA_ROOT, "sf0.001")
ODD = os.path.join(DATA_ROOT, "odd")


def _package_zip(scratch: str) -> str:
    base = os.path.join(scratch, "flowtable_pkg")
    return shutil.make_archive(base, "zip", REPO, "flowtable")


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    os.environ["PYTHONPATH"] = os.pathsep.join(
        [REPO] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])
    session = (
        SparkSession.builder.master("local[8]")
        .appName("flowtable-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the checkpoint folder the installation names; set one only where none is set.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.addPyFile(_package_zip(scratch))
    yield session
    session.stop()


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``base_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{base_dir}/{name}')")
    return con


def _norm(value):
    """Canonical, hashable form of a result value for order-insensitive comparison."""
    if value is None or isinstance(value, (bool, int, str)):
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql) -> list[tuple]:
    rel = con.sql(sql)
    out = []
    for row in rel.fetchall():
        out.append(tuple(_norm(_duck_value(v)) for v in row))
    return out


def _duck_value(v):
    if isinstance(v, dict) and set(v.keys()) == {"key", "value"}:
        return dict(zip(v["key"], v["value"]))
    return v


def _coarse(value):
    if isinstance(value, float):
        return float(f"{value:.6g}")
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql, ordered=False):
    """Same rows as the SQL result (as multisets unless ``ordered``); doubles are compared
    with a relative tolerance of 1e-9, since summation order differs between engines."""
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: repr(_coarse(r)))
        want = sorted(want, key=lambda r: repr(_coarse(r)))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]!r} vs oracle {bad[0][1]!r}"


def assert_rows_close(got: list[tuple], want: list[tuple]) -> None:
    """Same multiset of rows, doubles within a relative tolerance of 1e-9."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got = sorted(got, key=lambda r: repr(_coarse(r)))
    want = sorted(want, key=lambda r: repr(_coarse(r)))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0][0]!r} vs {bad[0][1]!r}"


@pytest.fixture(scope="session")
def oracle():
    return duck(SF)
