"""Error figures, the CSV copy and approximate quantiles on small made-up predictions."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.errors import AnalysisException

from gridspark.operators import analytics, backtests, monitoring
from gridspark.session import checkpoint_dir

ROWS = [
    ("A", dt.datetime(2024, 12, 31, 23), 1, 1.0, 0.5, 3.0, 1.1, 1.0),
    ("A", dt.datetime(2025, 1, 1), 2, 0.1 + 0.2, None, 0.1, -1e-17, 0.3),
    ("A", dt.datetime(2025, 1, 1, 1), 2, None, 1.0, 1.0, 1.0, 1.0),
    ('B, "north"', dt.datetime(2025, 3, 30, 1), 2, 2.0, 2.0, 1.0, None, None),
]


@pytest.fixture
def predictions(spark):
    return spark.createDataFrame(ROWS, backtests.PREDICTIONS_SCHEMA)


def test_exported_predictions_read_back_unchanged(spark, predictions):
    folder = f"{checkpoint_dir(spark)}/csv-{uuid.uuid4().hex}"
    backtests.export_predictions(predictions, folder)
    assert sorted(map(tuple, backtests.read_exported(spark, folder).collect()), key=str) == sorted(ROWS, key=str)
    with pytest.raises(AnalysisException):
        backtests.export_predictions(predictions, folder)


def test_errors_count_only_hours_with_price_and_forecast(predictions):
    found = {(r["price_area"], r["model"], r["year"]): (round(r["mae"], 9), r["n"])
             for r in backtests.mae_by_year(predictions).collect()}
    assert found["A", "naive", 2024] == found["A", "naive", None] == (0.5, 1)
    assert found["A", "seasonal", None] == (1.1, 2) and found["A", "seasonal", 2025] == (0.2, 1)
    assert ("A", "naive", 2025) not in found and ('B, "north"', "boosted", None) not in found


def test_approximate_quantiles_are_within_one_percent_of_rank(spark):
    scored = spark.sql("SELECT 'A' AS price_area, timestamp'2025-03-01' AS ts, double(id) AS abs_err FROM range(10001)")
    found = monitoring.approx_error_quantiles(scored).first()
    assert found["n"] == 10001 and found["month"] == dt.date(2025, 3, 1)
    assert all(abs(found[name] - 10000 * q) <= 100 for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)))
    prices = scored.selectExpr("price_area", "if(abs_err < 5000, NULL, abs_err) AS price")
    found = analytics.approx_quantiles(prices, "price", ["price_area"], {"low": 0.1, "high": 0.9}).first()
    assert found["n"] == 5001 and abs(found["low"] - 5500) <= 50 and abs(found["high"] - 9500) <= 50
