"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from benchmart.session import build_session

STAR = ["fact_benchmark", "dim_algorithm", "dim_operation", "dim_hardware"]
PROJECT_TABLES = STAR + ["bench_raw", "bench_files", "sheet_facts", "price_files", "etl_log",
                         "dashboard_requests"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_dir(), sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", app_name="benchmart-tests", shuffle_partitions=8)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return scale_dir("sf0.001")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected):
    """Order-insensitive comparison of row lists with a float tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=lambda r: repr(tuple(
        round(x, 5) if isinstance(x, float) else x for x in r)))
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=lambda r: repr(tuple(
        round(x, 5) if isinstance(x, float) else x for x in r)))
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    for x, y in zip(a, b):
        assert _close(x, y), f"{x} != {y}"


def assert_matches_sql(df, con, sql):
    assert_same_rows([tuple(r) for r in df.collect()], con.execute(sql).fetchall())
