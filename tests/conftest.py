"""Shared fixtures: one local Spark session, the data folders, and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["listings", "post_messages", "post_cells", "api_payloads", "tracked_communities"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("TZ", "UTC")
    session = (SparkSession.builder.master("local[4]").appName("forumlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="forumlens-test-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):  # Decimal
        return round(float(v), 9)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(got, expected, label=""):
    a, b = normalize(got), normalize(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(b)} expected; only in result: {sorted(sa - sb, key=str)[:3]}; "
            f"missing: {sorted(sb - sa, key=str)[:3]}")


def assert_matches_sql(df, sql: str, data_dir: str, label: str = ""):
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(df.collect(), expected, label)
