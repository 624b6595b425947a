"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("desc_lines", "meta_lines", "pca_lines", "labelled_lines", "stored_models", "embeddings")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("vectorlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vectorlab-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    cons = {}

    def connect(name: str):
        if name not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                path = os.path.join(data_dir(name), f"{t}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cons[name] = con
        return cons[name]

    return connect


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "replace") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, key_len, rel=1e-9, abs_=1e-9):
    """Compare two row lists by their first ``key_len`` columns, floats within tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: repr(r[:key_len]))
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: repr(r[:key_len]))
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        assert a[:key_len] == b[:key_len], f"keys differ: {a[:key_len]} vs {b[:key_len]}"
        assert _close(a, b, rel, abs_), f"row differs:\n  {a}\n  {b}"
