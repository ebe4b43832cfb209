"""Dashboard and market jobs over one data folder.

Each function takes ``(spark, base)`` - ``base`` is the folder holding the raw
feed tables - and returns the job's result as a DataFrame.  With ``tables``, a
folder kept by ``build_tables``, a job reads the tables and rollups stored there
instead of the feeds.  Parameters that
depend on "now" default to the data's own clock: the moment the last load
finished (see ``MarketData.clock``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspark.functions.timeutil import to_instant
from gridspark.operators import analytics
from gridspark.operators.features import weather_wide
from gridspark.operators.tables import read_table
from gridspark.plans.market import MarketData
from gridspark.schemas import table_columns
from gridspark.session import run_folder


def _as_of(m: MarketData, as_of):
    return m.clock() if as_of is None else to_instant(as_of)


# -- keyed tables and rollups --------------------------------------------------------

def _ingest(spark: SparkSession, base: str, name: str, warehouse: str | None) -> DataFrame:
    """Upsert a feed into its keyed table, by default in a fresh folder, and read the table back."""
    folder = warehouse or run_folder(spark, "warehouse")
    MarketData(spark, base).store(name, folder)
    return read_table(spark, f"{folder}/{name}").select(*table_columns(name))


def ingest_spot_prices(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """The keyed spot price table merged from both price feeds."""
    return _ingest(spark, base, "spot_prices", warehouse)


def ingest_production_forecasts(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return _ingest(spark, base, "production_forecasts", warehouse)


def ingest_co2(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return _ingest(spark, base, "co2_emissions", warehouse)


def ingest_consumption(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return _ingest(spark, base, "private_consumption", warehouse)


def ingest_weather(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return _ingest(spark, base, "weather_forecasts", warehouse)


def weather_previous_run(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    return MarketData(spark, base, tables).weather_previous_run


def ingest_gas(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return _ingest(spark, base, "gas_prices", warehouse)


def prices_hourly(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    return MarketData(spark, base, tables).prices_hourly


def prices_daily(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    return MarketData(spark, base, tables).prices_daily


def co2_daily(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    return MarketData(spark, base, tables).co2_daily


def consumption_daily_municipality(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    return MarketData(spark, base, tables).consumption_daily_municipality


def consumption_daily_heating(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    return MarketData(spark, base, tables).consumption_daily_heating


def table_row_counts(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    m = MarketData(spark, base, tables)
    return analytics.table_row_counts({
        "spot_prices": m.spot_prices, "production_forecasts": m.production_forecasts,
        "co2_emissions": m.co2_emissions, "private_consumption": m.private_consumption})


# -- prices ----------------------------------------------------------------------------

def negative_price_hours(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Hours per UTC month and zone whose mean raw price was below zero."""
    return analytics.negative_price_hours(MarketData(spark, base, tables).prices_hourly)


def price_heatmap(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    return analytics.price_heatmap(MarketData(spark, base, tables).prices_hourly)


def hourly_profile_by_year(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    return analytics.hourly_profile_by_year(MarketData(spark, base, tables).prices_hourly)


def duration_curve(spark: SparkSession, base: str, as_of=None, months: int = 12, tables: str | None = None) -> DataFrame:
    m = MarketData(spark, base, tables)
    return analytics.duration_curve(m.prices_hourly, _as_of(m, as_of), months)


def daily_price_trend(spark: SparkSession, base: str, preset: str = "all", tables: str | None = None) -> DataFrame:
    return analytics.daily_price_trend(MarketData(spark, base, tables).prices_daily, preset)


def latest_day_ahead(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    return analytics.latest_day_ahead(MarketData(spark, base, tables).spot_prices)


def price_step_intervals(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    return analytics.price_step_intervals(MarketData(spark, base, tables).spot_prices)


def kpi_summary(spark: SparkSession, base: str, as_of=None, tables: str | None = None) -> DataFrame:
    m = MarketData(spark, base, tables)
    return analytics.kpi_summary(m.prices_daily, m.co2_daily, m.prices_hourly, _as_of(m, as_of))


def approx_price_quantiles(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Approximate 5th/50th/95th hourly price percentiles per zone and UTC month."""
    from gridspark.functions.timeutil import utc_month

    hourly = MarketData(spark, base, tables).prices_hourly
    return analytics.approx_quantiles(
        hourly, "avg_price", ["price_area", utc_month("hour").alias("month")],
        {"p05": 0.05, "p50": 0.5, "p95": 0.95}, count_name="n_hours",
    ).select("price_area", "month", "p05", "p50", "p95", "n_hours")


# -- production and CO2 ------------------------------------------------------------------

def daily_wind_solar(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    return analytics.daily_wind_solar(MarketData(spark, base, tables).production_forecasts)


def renewable_mix(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    m = MarketData(spark, base, tables)
    return analytics.renewable_mix(analytics.daily_wind_solar(m.production_forecasts))


def daily_co2_trend(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    return analytics.daily_co2_trend(MarketData(spark, base, tables).co2_daily)


def wind_vs_price(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    m = MarketData(spark, base, tables)
    return analytics.wind_vs_price(m.production_forecasts, m.prices_daily)


def wind_price_correlation(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    return analytics.wind_price_correlation(wind_vs_price(spark, base, tables))


def wind_price_fit(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    return analytics.wind_price_fit(wind_vs_price(spark, base, tables))


# -- consumption ------------------------------------------------------------------------------

def consumption_by_municipality(spark: SparkSession, base: str, as_of=None, months: int = 12, tables: str | None = None) -> DataFrame:
    m = MarketData(spark, base, tables)
    return analytics.consumption_by_municipality(m.consumption_daily_municipality, _as_of(m, as_of), months)


def municipality_monthly(spark: SparkSession, base: str, as_of=None, tables: str | None = None) -> DataFrame:
    m = MarketData(spark, base, tables)
    return analytics.municipality_monthly(m.consumption_daily_municipality, _as_of(m, as_of))


def monthly_consumption_by_heating(spark: SparkSession, base: str, as_of=None, tables: str | None = None) -> DataFrame:
    m = MarketData(spark, base, tables)
    return analytics.monthly_consumption_by_heating(m.consumption_daily_heating, _as_of(m, as_of))


def consumption_per_resident(spark: SparkSession, base: str, as_of=None, months: int = 12, tables: str | None = None) -> DataFrame:
    m = MarketData(spark, base, tables)
    by_muni = analytics.consumption_by_municipality(m.consumption_daily_municipality, _as_of(m, as_of), months)
    return analytics.consumption_per_resident(by_muni, m.municipalities)


def top_municipalities(spark: SparkSession, base: str, as_of=None, months: int = 12, k: int = 15, tables: str | None = None) -> DataFrame:
    return analytics.top_municipalities(consumption_per_resident(spark, base, as_of, months, tables), k)


def price_heatmap_grid(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """The price heatmap as a grid: one row per zone and UTC month, columns for local hours 0-23."""
    return analytics.price_heatmap_grid(analytics.price_heatmap(MarketData(spark, base, tables).prices_hourly))


def headline_changes(spark: SparkSession, base: str, as_of=None, tables: str | None = None) -> DataFrame:
    """How far each headline figure moved since the period before, and whether that is good news."""
    return analytics.headline_changes(kpi_summary(spark, base, as_of, tables))


def capture_prices(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """The market price each renewable source earns, per zone and UTC month."""
    m = MarketData(spark, base, tables)
    return analytics.capture_prices(m.production_forecasts, m.prices_hourly)


def consumption_trend_yoy(spark: SparkSession, base: str, as_of=None, tables: str | None = None) -> DataFrame:
    """Monthly consumption per municipality against the same month a year earlier."""
    return analytics.consumption_trend_yoy(municipality_monthly(spark, base, as_of, tables))


def cold_weather_demand(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """How strongly the consumption of each heating category rises with cold."""
    m = MarketData(spark, base, tables)
    return analytics.cold_weather_demand(m.consumption_daily_heating, weather_wide(m.weather_forecasts))
