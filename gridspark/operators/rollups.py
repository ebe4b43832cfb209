"""Rollups of the keyed tables: hourly and daily buckets.

These are the tables the dashboard and briefing queries read instead of raw
rows.  Each is one hash aggregation with a partial (map-side) step, so a hot
key such as one large municipality collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.timeutil import hour_floor, utc_day


def prices_hourly(spot_prices: DataFrame) -> DataFrame:
    """Hourly mean consumer and raw price per zone; 15-minute rows fold into hours."""
    return (spot_prices
            .groupBy(hour_floor("ts").alias("hour"), "price_area")
            .agg(F.avg("price_dkk_kwh").alias("avg_price"),
                 F.avg("spot_price_dkk_mwh").alias("avg_spot_mwh")))


def prices_daily(spot_prices: DataFrame) -> DataFrame:
    """UTC-day consumer price summary per zone over raw rows."""
    return (spot_prices
            .groupBy(utc_day("ts").alias("day"), "price_area")
            .agg(F.avg("price_dkk_kwh").alias("avg_price"),
                 F.min("price_dkk_kwh").alias("min_price"),
                 F.max("price_dkk_kwh").alias("max_price")))


def co2_daily(co2: DataFrame) -> DataFrame:
    """UTC-day CO2 intensity summary per zone."""
    return (co2
            .groupBy(utc_day("ts").alias("day"), "price_area")
            .agg(F.avg("co2_g_per_kwh").alias("avg_co2"),
                 F.min("co2_g_per_kwh").alias("min_co2"),
                 F.max("co2_g_per_kwh").alias("max_co2")))


def consumption_daily_municipality(consumption: DataFrame) -> DataFrame:
    """Daily consumption per municipality, summed over housing and heating types."""
    return (consumption
            .groupBy(utc_day("ts").alias("day"), "municipality_code")
            .agg(F.sum("consumption_kwh").alias("consumption_kwh")))


def consumption_daily_heating(consumption: DataFrame) -> DataFrame:
    """Daily national consumption per heating category (compared exactly)."""
    return (consumption
            .groupBy(utc_day("ts").alias("day"), "heating_category")
            .agg(F.sum("consumption_kwh").alias("consumption_kwh")))


# Rollup name -> (builder, source table, bucket key columns, refresh look-back).
ROLLUPS = {
    "prices_daily": (prices_daily, "spot_prices", ("day", "price_area"), "3 days"),
    "co2_daily": (co2_daily, "co2_emissions", ("day", "price_area"), "3 days"),
    "consumption_daily_municipality": (
        consumption_daily_municipality, "private_consumption", ("day", "municipality_code"), "10 days"),
    "consumption_daily_heating": (
        consumption_daily_heating, "private_consumption", ("day", "heating_category"), "10 days"),
    "prices_hourly": (prices_hourly, "spot_prices", ("hour", "price_area"), "3 days"),
}
