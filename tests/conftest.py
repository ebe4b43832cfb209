"""Shared fixtures: one local Spark session and DuckDB views over test tables.

The folder holding the sample data sets (sf0.001, sf0.01, sf0.1 and odd) comes
from the environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

FEED_TABLES = [
    "load_runs", "spot_price_feed", "day_ahead_price_feed", "production_forecast_feed", "co2_feed",
    "consumption_feed", "municipalities", "weather_payloads", "gas_fetches", "prediction_receipts",
]


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def spark():
    from gridspark.session import build_session

    work = tempfile.mkdtemp(prefix="gridspark-test-")
    session = build_session(
        "gridspark-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": work,
              "spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str):
    """A DuckDB connection with one view per feed table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in map(_norm, row))


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    """Equal as multisets; doubles compared with a relative tolerance."""
    import math

    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=_sort_key)
    e_sorted = sorted(expected, key=_sort_key)
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, e)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (a, e)
            else:
                assert x == y, (a, e)
