"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from pickwise.session import build_session

TABLES = ["product_feed", "rating_history", "rating_uploads", "app_log", "recent_lists",
          "neighbor_lists", "product_factors", "user_factors", "live_recs"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="pickwise-test-")
    session = build_session("pickwise-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": checkpoints,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every test table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(df, columns=None, digits: int | None = 9):
    """Sorted tuples of a Spark DataFrame with floats rounded."""
    selected = df if columns is None else df.select(*columns)
    return _normalise((tuple(r) for r in selected.collect()), digits)


def duck_rows(con, sql: str, digits: int | None = 9):
    return _normalise(con.execute(sql).fetchall(), digits)


def _normalise(records, digits):
    out = []
    for rec in records:
        out.append(tuple(_norm_value(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def _norm_value(v, digits):
    import math

    import numpy as np
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating)):
        return float(v) if digits is None else round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm_value(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x, digits) for x in v.asDict().values())
    return v


def assert_same(got, expected, tol: float = 1e-6):
    """Row lists equal up to ``tol`` on floating-point values."""
    import math
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert len(g) == len(e), (g, e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=tol, abs_tol=tol), (g, e)
            else:
                assert a == b, (g, e)
