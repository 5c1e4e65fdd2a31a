"""Shared fixtures: one local Spark session and the folders of the stored test tables."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("located_events", "point_csv_lines", "xy_csv_lines", "gps_reports", "tile_requests", "centre_sets",
          "municipalities")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("kartta-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
    )
    session = builder.getOrCreate()
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getConf().get(
            "spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kartta-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per stored table of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}*.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 4)
        elif isinstance(v, tuple):
            v = tuple(round(x, 4) if isinstance(x, float) else x for x in v)
        out.append((v is None, v if v is not None else 0))
    return tuple((a, str(b)) if not isinstance(b, (int, float)) else (a, b) for a, b in out)


def close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-6):
    """Same multiset of rows, floats compared with a tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        assert len(x) == len(y), f"row {i}: {x} against {y}"
        assert all(close(p, q, rel, abs_tol) for p, q in zip(x, y)), f"row {i}: {x} against {y}"
