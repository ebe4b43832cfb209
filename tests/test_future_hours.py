"""Model inputs for hours that have no price yet, on a small made-up series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridspark.operators.features import prediction_features, training_features


def test_tomorrow_has_lags_weather_and_gas(spark):
    """Prices 0, 1, 2, ... by hour for nine days; the 30th hour is missing, the 31st has no price."""
    first = dt.datetime(2025, 3, 1)
    hours = [("A", first + dt.timedelta(hours=h), None if h == 31 else float(h)) for h in range(216) if h != 30]
    hourly = spark.createDataFrame(hours, "price_area string, hour timestamp, avg_price double")
    wide = spark.createDataFrame([(first + dt.timedelta(hours=h), 5.0) for h in range(260)], "ts timestamp, temp_c double")
    for name in ("wind_jutland_ms", "wind_northsea_ms", "wind_zealand_ms", "solar_rad_wm2"):
        wide = wide.withColumn(name, F.lit(1.0))
    gas = spark.sql("SELECT explode(sequence(date'2025-03-01', date'2025-03-12')) AS local_day, 30D AS gas_eur_mwh")
    start, end = (F.lit(first + dt.timedelta(hours=h)) for h in (190, 260))
    found = {int((r["ts"] - first).total_seconds() // 3600): r
             for r in prediction_features(hourly, wide, gas, start, end).collect()}
    # Hour 198 lacks its row a week before; from hour 240 on, the price a day before is not known yet.
    assert sorted(found) == [h for h in range(190, 240) if h != 198]
    assert (found[239]["price_lag_24h"], found[239]["price_lag_168h"], found[239]["gas_eur_mwh"]) == (215.0, 71.0, 30.0)
    assert found[239]["price_avg_prev24h"] == sum(range(192, 216)) / 24
    assert found[199]["price_lag_168h"] is None
    trained = {int((r["ts"] - first).total_seconds() // 3600): r for r in training_features(hourly, wide, gas).collect()}
    assert sorted(trained) == [h for h in range(168, 216) if h not in (198, 199)]
    assert all(r["target_price"] == h and r["price_lag_24h"] == h - 24 for h, r in trained.items())
