"""Who gets which briefing message."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridspark.operators.briefing import outbox


def test_forecasts_need_no_prices_but_a_day_in_range(spark):
    day = [dt.date(2025, 10, d) for d in range(1, 5)]
    schema = "price_area string, local_day date, message string"
    official = spark.createDataFrame([("A", day[1], "prices")], schema)
    forecasts = spark.createDataFrame([("A", day[1], "f1"), ("B", day[2], "f2"), ("B", day[3], "late"), ("A", day[0], "early")], schema)
    zones = spark.createDataFrame([("A",)], "price_area string")
    found = outbox(official, forecasts, zones, F.lit(day[1]), F.lit(day[2])).collect()
    assert {(r["price_area"], r["local_day"], r["kind"], r["audience"]) for r in found} == {
        ("A", day[1], "official", "public"), ("A", day[2], "no_data", "private"),
        ("A", day[1], "forecast", "private"), ("B", day[2], "forecast", "private")}
    assert len(found) == 4
