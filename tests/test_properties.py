"""Properties: vintage-correct gas, feature-builder parity, no label leakage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridspark.operators import features as feat
from gridspark.plans import forecasting as fc
from gridspark.plans.market import MarketData
from tests.conftest import data_dir


def test_gas_asof_uses_newest_settlement_at_least_two_days_old(spark):
    # Trading days with a weekend gap and a holiday gap.
    dates = [dt.date(2025, 3, d) for d in (3, 4, 5, 6, 7, 10, 11, 13)]
    gas = spark.createDataFrame([(d, float(i)) for i, d in enumerate(dates)], "date date, close_eur_mwh double")
    days = spark.createDataFrame([(dt.date(2025, 3, 1),), (dt.date(2025, 3, 20),)], "local_day date")
    got = {r["local_day"]: (r["gas_date"], r["gas_eur_mwh"]) for r in feat.gas_asof_daily(gas, days).collect()}
    assert len(got) == 20
    for day, (gas_date, close) in got.items():
        usable = [d for d in dates if d <= day - dt.timedelta(days=2)]
        if usable:
            assert gas_date == max(usable) and close == float(dates.index(max(usable)))
        else:
            assert gas_date is None and close is None


def test_training_and_prediction_features_agree(spark):
    """They differ only in hours a week after one without a price: only training leaves those out."""
    hours = MarketData(spark, data_dir("sf0.01")).prices_hourly
    last = hours.agg(F.max("hour")).first()[0]
    blank = {(r["price_area"], r["hour"] + dt.timedelta(hours=168)) for r in hours.where("avg_price is null").collect()}
    expected = {(area, ts, "*") for area, ts in blank if ts <= last}
    found = [(r["price_area"], r["ts"], r["feature"]) for r in fc.feature_parity(spark, data_dir("sf0.01")).collect()]
    assert expected and sorted(found) == sorted(expected)
    assert all(ts <= last - dt.timedelta(days=7) for _, ts, _ in found)
