"""Briefing jobs: one row per zone and local day (Europe/Copenhagen)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.timeutil import local_day
from gridspark.operators import briefing as b
from gridspark.operators import monitoring as mon
from gridspark.operators.tables import read_table
from gridspark.plans.market import MarketData
from gridspark.session import run_folder


def _stats(m: MarketData) -> DataFrame:
    return m.hour_price_stats


def _profile(m: MarketData) -> DataFrame:
    return b.local_hour_profile(m.spot_prices, m.production_forecasts, _stats(m))


def _series(m: MarketData) -> DataFrame:
    return b.utc_hour_series(m.spot_prices, _stats(m))


def local_hour_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean price per local clock hour with that hour's wind and solar forecast."""
    return _profile(MarketData(spark, base))


def day_price_extremes(spark: SparkSession, base: str) -> DataFrame:
    return b.day_price_extremes(_profile(MarketData(spark, base)))


def cheapest_window(spark: SparkSession, base: str, size: int = b.WINDOW_HOURS) -> DataFrame:
    return b.cheapest_window(_series(MarketData(spark, base)), size)


def greenest_window(spark: SparkSession, base: str) -> DataFrame:
    m = MarketData(spark, base)
    return b.greenest_window(_series(m), m.production_forecasts)


def negative_price_ranges(spark: SparkSession, base: str) -> DataFrame:
    return b.negative_price_ranges(_profile(MarketData(spark, base)))


def expensive_day_alert(spark: SparkSession, base: str) -> DataFrame:
    m = MarketData(spark, base)
    return b.expensive_day_alert(b.day_price_extremes(_profile(m)), m.spot_prices, _stats(m))


def ev_charge_cost(spark: SparkSession, base: str) -> DataFrame:
    m = MarketData(spark, base)
    return b.ev_charge_cost(b.cheapest_window(_series(m)), b.day_price_extremes(_profile(m)))


def renewables_summary(spark: SparkSession, base: str) -> DataFrame:
    return b.renewables_summary(_profile(MarketData(spark, base)))


def _evening(m: MarketData) -> DataFrame:
    profile = _profile(m)
    extremes = b.day_price_extremes(profile)
    series = _series(m)
    return b.compose_evening(
        profile, extremes, b.cheapest_window(series), b.greenest_window(series, m.production_forecasts),
        b.expensive_day_alert(extremes, m.spot_prices), b.negative_price_ranges(profile),
        b.renewables_summary(profile))


def evening_briefing(spark: SparkSession, base: str) -> DataFrame:
    """The evening message with official prices, per zone and local day."""
    return _evening(MarketData(spark, base))


def forecast_briefing(spark: SparkSession, base: str) -> DataFrame:
    """The morning forecast message, only for zone-days with complete predictions."""
    m = MarketData(spark, base)
    return b.compose_forecast(mon.latest_predictions(m.prediction_receipts))


def day_completeness(spark: SparkSession, base: str) -> DataFrame:
    m = MarketData(spark, base)
    return b.day_completeness(mon.latest_predictions(m.prediction_receipts))


def briefing_outbox(spark: SparkSession, base: str, first_day=None, last_day=None,
                    outbox: str | None = None) -> DataFrame:
    """Messages per zone, local day and kind, with their audience, upserted into an outbox table.

    Without explicit days, the range spans the local days of all merged prices.
    ``outbox`` is the table folder (default: a fresh folder under the shared
    work folder); a message composed later replaces the stored one for the
    same zone, day and kind.  Returns the stored messages of the range.
    """
    m = MarketData(spark, base)
    prices = m.spot_prices
    first = (prices.agg(F.min(local_day("ts"))).scalar() if first_day is None
             else F.lit(str(first_day)).cast("date"))
    last = (prices.agg(F.max(local_day("ts"))).scalar() if last_day is None
            else F.lit(str(last_day)).cast("date"))
    zones = prices.select("price_area").distinct()
    forecasts = b.compose_forecast(mon.latest_predictions(m.prediction_receipts))
    messages = b.outbox(_evening(m), forecasts, zones, first, last)
    folder = outbox or run_folder(spark, "outbox")
    b.publish_outbox(spark, messages, folder)
    stored = read_table(spark, folder)
    return stored.filter((F.col("local_day") >= first) & (F.col("local_day") <= last)).select(
        "price_area", "local_day", "kind", "audience", "message")
