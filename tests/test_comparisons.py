"""Trends, comparisons and updates on small worked cases."""

from __future__ import annotations

import datetime as dt

from gridspark.operators import analytics, monitoring
from gridspark.operators import maintenance as mt
from gridspark.plans import dashboard, maintenance
from tests.conftest import assert_same_rows, data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_headline_changes_judge_by_direction_and_size(spark):
    summary = spark.createDataFrame(
        [("A", -0.3, -0.4, 99.8, 100.0, 7, 9), ("B", 0.0, None, 5.0, 0.0, 0, 0)],
        "price_area string, price_now double, price_prev double, co2_now double, co2_prev double, "
        "neg_last30 long, neg_prev30 long")
    found = {(r.price_area, r.figure): (r.change, r.verdict) for r in analytics.headline_changes(summary).collect()}
    assert abs(found["A", "price"][0] - 25) < 1e-9 and found["A", "price"][1] == "bad"
    assert found["A", "co2"][1] == "unchanged" and found["A", "negative_hours"] == (-2.0, None)
    assert found["B", "price"] == (None, None) and found["B", "co2"] == (None, None)


def test_a_year_ago_is_the_same_month_only(spark):
    monthly = spark.createDataFrame(
        [(7, dt.date(2024, 1, 1), 2.0), (7, dt.date(2025, 1, 1), 3.0), (7, dt.date(2025, 2, 1), 4.0)],
        "municipality_code long, month date, gwh double")
    found = {r.month: (r.gwh_prev, r.change_pct) for r in analytics.consumption_trend_yoy(monthly).collect()}
    assert found == {dt.date(2024, 1, 1): (None, None), dt.date(2025, 1, 1): (2.0, 50.0), dt.date(2025, 2, 1): (None, None)}


def test_gaps_count_hours_before_and_quarters_after_the_cutover(spark):
    at = [dt.datetime(2025, 9, 30, 21), dt.datetime(2025, 9, 30, 21, 15), dt.datetime(2025, 10, 1, 0, 30)]
    df = spark.createDataFrame([("A", t) for t in at], "series string, ts timestamp")
    found = rows(mt.series_gaps(df, "t", mt.FULL_HOUR, "2025-10-01T00:00:00"))
    assert found == [("t", "A", dt.datetime(2025, 9, 30, 22), dt.datetime(2025, 10, 1, 0, 30), 4)]


def test_versions_are_compared_on_shared_hours_only(spark):
    t = [dt.datetime(2025, 3, 1, h) for h in range(3)]
    receipts = spark.createDataFrame(
        [(t[0], "A", "2025-02", 1.0), (t[0], "A", "2025-02-01", 3.0), (t[1], "A", "2025-02", 9.0),
         (t[1], "A", "2025-02-01", None), (t[2], "A", "2025-02", 2.0), (t[0], "A", "draft", 2.0)],
        "ts timestamp, price_area string, model_version string, predicted_price double")
    hourly = spark.createDataFrame([(x, "A", 2.5) for x in t], "hour timestamp, price_area string, avg_price double")
    assert rows(monitoring.version_comparison(receipts, hourly)) == [("A", "2025-02", "2025-02-01", 1, 1.5, 0.5)]


def test_following_the_forecast_never_beats_the_cheapest_window(spark):
    from gridspark.plans.monitoring import forecast_window_value

    found = forecast_window_value(spark, data_dir("sf0.01")).collect()
    assert found and all(r.actual_price >= r.best_price - 1e-9 for r in found)


def test_charts_agree_with_the_jobs_they_come_from(spark):
    base = data_dir("sf0.001")
    points = maintenance.dashboard_series(spark, base)
    price = points.filter("chart = 'price'").select("series", "day", "value")
    assert_same_rows(rows(price), rows(dashboard.daily_price_trend(spark, base).select("price_area", "day", "avg_price_7d")))
    assert {r.series for r in points.filter("chart = 'production'").collect()} == {"onshore", "offshore", "solar"}
