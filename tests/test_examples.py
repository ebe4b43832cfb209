"""Small made-up days that show the briefing, forecast and payload rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridspark.functions.timeutil import consumer_price, parse_utc_seconds
from gridspark.operators import briefing
from gridspark.operators.monitoring import latest_model_version
from gridspark.sources.payloads import merge_gas

ZONE = "Z042"


def utc_hours(day: dt.date) -> list[dt.datetime]:
    """The UTC hours of a Danish calendar day, 23 to 25 of them."""
    from zoneinfo import ZoneInfo

    start, end = (dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo("Europe/Copenhagen")).astimezone(dt.UTC)
                  .replace(tzinfo=None) for d in (day, day + dt.timedelta(days=1)))
    return [start + dt.timedelta(hours=h) for h in range((end - start) // dt.timedelta(hours=1))]


def price_table(spark, rows):
    """Spot prices from (UTC hour, consumer price) pairs."""
    df = spark.createDataFrame([(ts, ZONE, None if p is None else p * 800.0) for ts, p in rows],
                               "ts timestamp, price_area string, spot_price_dkk_mwh double")
    return df.withColumn("price_dkk_kwh", consumer_price("spot_price_dkk_mwh")).withColumn("created_at", F.col("ts"))


def wind_table(spark, rows):
    return spark.createDataFrame([(ts, ZONE, mw, 0.0, mw / 10) for ts, mw in rows],
                                 "ts timestamp, price_area string, wind_onshore_mw double, wind_offshore_mw double, "
                                 "solar_mw double")


def evening_text(spark, prices, wind) -> str:
    profile, series = briefing.local_hour_profile(prices, wind), briefing.utc_hour_series(prices)
    extremes = briefing.day_price_extremes(profile)
    rows = briefing.compose_evening(
        profile, extremes, briefing.cheapest_window(series), briefing.greenest_window(series, wind),
        briefing.expensive_day_alert(extremes, prices), briefing.negative_price_ranges(profile),
        briefing.renewables_summary(profile)).collect()
    assert len(rows) == 1
    return rows[0]["message"]


def test_times_and_prices_are_read_as_documented(spark):
    df = spark.createDataFrame([("2024-02-29T06:05:00", 240.0), ("2024-02-29T06:05:00+00:00", -80.0), ("29/2/24", None)],
                               "t string, p double")
    found = df.select(parse_utc_seconds("t"), consumer_price("p")).collect()
    leap = dt.datetime(2024, 2, 29, 6, 5)
    assert [tuple(r) for r in found] == [(leap, pytest.approx(0.3)), (leap, pytest.approx(-0.1)), (None, None)]


def test_negative_hours_of_a_winter_night(spark):
    hours = utc_hours(dt.date(2024, 1, 17))
    prices = price_table(spark, [(ts, -0.2 if i in (0, 1, 5, 22, 23) else 0.7) for i, ts in enumerate(hours)])
    row = briefing.negative_price_ranges(briefing.local_hour_profile(prices, wind_table(spark, []))).first()
    assert (row["ranges"], row["negative_hours"]) == ("00:00–02:00, 05:00–06:00, 22:00–24:00", 5)


def test_message_shows_wind_price_and_sign(spark):
    hours = utc_hours(dt.date(2024, 1, 17))
    prices = price_table(spark, [(ts, -0.001 if i == 9 else 0.5 + i / 50) for i, ts in enumerate(hours)])
    lines = evening_text(spark, prices, wind_table(spark, [(ts, 1_500.0) for ts in hours[10:]])).split("\n")
    chart = {line[1:3]: line for line in lines[-24:]}
    assert chart["09"].endswith("| 0.00") and "=" not in chart["09"]
    assert chart["23"].endswith("| 0.96 | wind 1,500") and chart["23"].count("=") == briefing.BAR_WIDTH


@pytest.mark.parametrize("day, cheap, starred", [
    (dt.date(2023, 3, 26), (1, 2, 3), ["01", "03", "04"]),    # the hour from 2 to 3 is skipped
    (dt.date(2023, 10, 29), (4, 5, 6), ["03", "04", "05"]),   # the hour from 2 to 3 comes twice
])
def test_cheapest_hours_are_marked_on_clock_change_days(spark, day, cheap, starred):
    prices = price_table(spark, [(ts, 0.1 if i in cheap else 0.9) for i, ts in enumerate(utc_hours(day))])
    text = evening_text(spark, prices, wind_table(spark, []))
    assert [line[1:3] for line in text.split("\n") if line.startswith("*")] == starred

    latest = prices.select("price_area", "ts", F.lit("2023-01").alias("model_version"),
                           F.col("price_dkk_kwh").alias("predicted_price"), F.col("ts").alias("predicted_at"))
    forecast = briefing.compose_forecast(latest).first()["message"]
    assert [line[1:3] for line in forecast.split("\n") if line.startswith("*")] == starred
    assert briefing.day_completeness(latest).first()["complete"]
    assert briefing.compose_forecast(latest.where(F.col("ts") != utc_hours(day)[7])).count() == 0


def test_newest_model_version_by_date(spark):
    rows = [(dt.datetime(2024, 5, 9), ZONE, v, 0.4, dt.datetime(2024, 5, 8)) for v in ("2024-05", "2024-04-30", "2024-05-02", "beta")]
    df = spark.createDataFrame(rows, "ts timestamp, price_area string, model_version string, predicted_price double, "
                                     "predicted_at timestamp")
    assert latest_model_version(df).first()["model_version"] == "2024-05-02"


def test_gas_sessions_without_a_close_are_left_out(spark):
    days = [dt.datetime(2023, 11, d, 9, tzinfo=dt.UTC) for d in (6, 7, 8)]
    chart = {"result": [{"timestamp": [int(d.timestamp()) for d in days],
                         "indicators": {"quote": [{"close": [44.5, None, 46.25]}]}}]}
    df = spark.createDataFrame(
        [(5, "TTF", 2023, dt.datetime(2023, 11, 9), chart), (6, "TTF", 2023, dt.datetime(2023, 11, 10), {"result": None})],
        "fetch_id bigint, symbol string, requested_year int, fetched_at timestamp, chart struct<result: array<struct<"
        "timestamp: array<bigint>, indicators: struct<quote: array<struct<close: array<double>>>>>>>")
    assert sorted((r["date"].day, r["close_eur_mwh"]) for r in merge_gas(df).collect()) == [(6, 44.5), (8, 46.25)]
