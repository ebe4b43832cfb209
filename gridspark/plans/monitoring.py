"""Forecast monitoring jobs over stored prediction receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.timeutil import to_instant
from gridspark.operators import briefing
from gridspark.operators import monitoring as mon
from gridspark.plans.market import MarketData


def _as_of(m: MarketData, as_of):
    return m.clock() if as_of is None else to_instant(as_of)


def _latest(m: MarketData) -> DataFrame:
    return mon.latest_predictions(m.prediction_receipts)


def latest_predictions(spark: SparkSession, base: str) -> DataFrame:
    return _latest(MarketData(spark, base))


def prediction_receipt_merge(spark: SparkSession, base: str, overwrite: bool = False,
                             table: str | None = None) -> DataFrame:
    """The keyed receipts table built from the append log, stored and read back.

    Insert-only by default (the first receipt per hour, zone and version
    stays); ``overwrite`` keeps the latest instead.  Receipts are upserted
    with that ordering as their version, so replaying the log changes
    nothing.  ``table`` defaults to a fresh folder under the shared work folder.
    """
    from gridspark.operators.tables import read_table, upsert
    from gridspark.session import run_folder

    receipts = MarketData(spark, base).prediction_receipts
    batch = mon.merge_receipts(receipts, overwrite).select(
        *mon.RECEIPT_KEY, "predicted_price", "predicted_at", F.col("predicted_at").alias("created_at"),
        mon.receipt_version(overwrite).alias("_version"))
    folder = table or run_folder(spark, "receipts")
    upsert(spark, folder, batch, list(mon.RECEIPT_KEY), ["predicted_price", "predicted_at"])
    return read_table(spark, folder).select(*mon.RECEIPT_KEY, "predicted_price", "predicted_at")


def latest_model_version(spark: SparkSession, base: str) -> DataFrame:
    return mon.latest_model_version(MarketData(spark, base).prediction_receipts)


def forecast_vs_actual(spark: SparkSession, base: str, as_of=None, days: int = 14) -> DataFrame:
    m = MarketData(spark, base)
    since = _as_of(m, as_of) - F.make_interval(days=F.lit(days))
    return mon.forecast_vs_actual(_latest(m), m.prices_hourly, since)


def forecast_mae_30d(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    m = MarketData(spark, base)
    since = _as_of(m, as_of) - F.make_interval(days=F.lit(30))
    zones = m.prediction_receipts.select("price_area").distinct()
    return mon.forecast_mae(_latest(m), m.prices_hourly, since, zones)


def _scored(m: MarketData) -> DataFrame:
    return mon.scored_hours(_latest(m), m.prices_hourly)


def error_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return mon.error_quantiles(_scored(MarketData(spark, base)))


def approx_error_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return mon.approx_error_quantiles(_scored(MarketData(spark, base)))


def error_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return mon.error_by_hour(_scored(MarketData(spark, base)))


def spike_error_split(spark: SparkSession, base: str) -> DataFrame:
    m = MarketData(spark, base)
    return mon.spike_error_split(_scored(m), m.prices_hourly)


def worst_misses(spark: SparkSession, base: str) -> DataFrame:
    m = MarketData(spark, base)
    return mon.worst_misses(_scored(m), m.production_forecasts)


def vintage_gap(spark: SparkSession, base: str) -> DataFrame:
    m = MarketData(spark, base)
    return mon.vintage_gap(m.weather_forecasts, m.weather_previous_run)


def version_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Errors of every two model versions over exactly the hours both have forecast."""
    m = MarketData(spark, base)
    return mon.version_comparison(mon.merge_receipts(m.prediction_receipts), m.prices_hourly)


def forecast_window_value(spark: SparkSession, base: str) -> DataFrame:
    """What following the forecast's cheapest three hours really cost, per zone and local day."""
    m = MarketData(spark, base)
    latest = _latest(m)
    cheapest = briefing.cheapest_window(briefing.utc_hour_series(m.spot_prices, m.hour_price_stats))
    return mon.forecast_window_value(latest, briefing.day_completeness(latest), m.prices_hourly, cheapest)
