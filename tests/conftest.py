"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["restaurants", "prospects", "score_log", "band_edges"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tailcast-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tailcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck(sf: str = "sf0.01") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(table_dir(sf), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_spark(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in res.fetchall()]


def _sort_key(row, key_idx):
    return tuple((0, "") if row[i] is None else (1, row[i]) for i in key_idx)


def assert_rows_equal(left, right, key_idx=None, rel=1e-6, abs_=1e-9):
    """Compare two row lists as sets keyed by the columns at ``key_idx``."""
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if key_idx is None:
        key_idx = [i for i, v in enumerate(left[0]) if not isinstance(v, float)] if left else []
    ls = sorted(left, key=lambda r: _sort_key(r, key_idx))
    rs = sorted(right, key=lambda r: _sort_key(r, key_idx))
    for a, b in zip(ls, rs):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None) == (y is None), f"{a} vs {b}"
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), f"{a} vs {b}"
            else:
                assert x == y, f"{a} vs {b}"
