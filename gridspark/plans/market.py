"""The merged market tables of one data folder, built lazily as DataFrames.

``MarketData(spark, base)`` exposes the keyed tables (``spot_prices``,
``production_forecasts``, ...) and their rollups as DataFrame plans over the
raw feeds in ``base``.  Nothing runs until an action; each property builds the
plan once per instance so a job that reads a table twice shares one plan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators import ingest, rollups
from gridspark.operators.rejected import store_rejected
from gridspark.operators.tables import read_table, upsert
from gridspark.schemas import table_columns
from gridspark.session import side_by_side
from gridspark.sources import payloads
from gridspark.sources.feeds import Feeds


# Keyed table -> its key, time first, and its measures.
KEYED_TABLES = {
    "spot_prices": (["ts", "price_area"], ["spot_price_dkk_mwh", "price_dkk_kwh"]),
    "production_forecasts": (["ts", "price_area"], ["wind_onshore_mw", "wind_offshore_mw", "solar_mw"]),
    "co2_emissions": (["ts", "price_area"], ["co2_g_per_kwh"]),
    "private_consumption": (ingest.CONSUMPTION_KEY, ["consumption_kwh"]),
    "weather_forecasts": (["ts", "location"], ["wind_speed_100m_ms", "shortwave_radiation_wm2", "temperature_2m_c"]),
    "gas_prices": (["date"], ["close_eur_mwh"]),
}


# Keyed table -> the feeds whose rejected records are kept beside it.
CHECKED_FEEDS = {
    "spot_prices": ["spot_price_feed", "day_ahead_price_feed"],
    "production_forecasts": ["production_forecast_feed"],
    "co2_emissions": ["co2_feed"],
    "private_consumption": ["consumption_feed"],
}


class MarketData:
    """``keep`` limits every feed to some of its rows, such as those of certain loads."""

    def __init__(self, spark: SparkSession, base: str, tables: str | None = None,
                 keep: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.feeds = Feeds(spark, base, keep)
        # Stored keyed tables and rollups of the same data, e.g. kept by build_tables.
        self.tables = tables.rstrip("/") if tables else None

    def _stored(self, name: str) -> DataFrame | None:
        """The stored keyed table or rollup ``name`` when a tables folder was given."""
        return None if self.tables is None else read_table(self.spark, f"{self.tables}/{name}")

    def _keyed(self, name: str, merge) -> DataFrame:
        stored = self._stored(name)
        return merge() if stored is None else stored.select(*table_columns(name))

    def _rollup(self, name: str) -> DataFrame:
        """A stored rollup as of its last refresh, else computed from its source table."""
        stored = self._stored(name)
        build, source, *_ = rollups.ROLLUPS[name]
        return build(getattr(self, source)) if stored is None else stored.drop("bucket_month")

    def batch(self, name: str) -> DataFrame:
        """A keyed table merged from the feeds, with each row's version."""
        feed, merge = {
            "spot_prices": (lambda: self.spot_rows, ingest.merge_spot_prices),
            "production_forecasts": (lambda: self.production_rows, ingest.merge_production),
            "co2_emissions": (lambda: self.co2_rows, ingest.merge_co2),
            "private_consumption": (lambda: self.consumption_rows, ingest.merge_consumption),
            "weather_forecasts": (lambda: self.feeds.weather_payloads, payloads.merge_weather),
            "gas_prices": (lambda: self.feeds.gas_fetches, payloads.merge_gas),
        }[name]
        return merge(feed(), keep_version=True)

    def store(self, name: str, folder: str, batch: DataFrame | None = None) -> list[str]:
        """Upsert the feeds into a keyed table and keep their rejected records; returns the touched months.

        ``batch`` is the table merged from the feeds, if that has been written before.
        """
        keys, values = KEYED_TABLES[name]
        if name in CHECKED_FEEDS:
            store_rejected(self.spark, f"{folder}/rejected_records", {feed: self.feeds.read(feed) for feed in CHECKED_FEEDS[name]})
        by_time = batch is None and name == "private_consumption"  # by far the largest table
        if by_time:
            batch = ingest.merge_consumption_by_time(self.consumption_rows)
        return upsert(self.spark, f"{folder}/{name}", self.batch(name) if batch is None else batch, keys, values, keys[0],
                      by_time)

    def store_all(self, names: Iterable[str], folder: str) -> None:
        """``store`` several tables at the same time."""
        side_by_side(self.spark, [partial(self.store, name, folder) for name in names])

    # -- normalised feeds ------------------------------------------------
    @cached_property
    def spot_rows(self) -> DataFrame:
        return ingest.normalise_spot_prices(self.feeds.spot_price_feed, self.feeds.day_ahead_price_feed)

    @cached_property
    def production_rows(self) -> DataFrame:
        return ingest.normalise_production(self.feeds.production_forecast_feed)

    @cached_property
    def co2_rows(self) -> DataFrame:
        return ingest.normalise_co2(self.feeds.co2_feed)

    @cached_property
    def consumption_rows(self) -> DataFrame:
        return ingest.normalise_consumption(self.feeds.consumption_feed)

    # -- keyed tables ------------------------------------------------------
    @cached_property
    def spot_prices(self) -> DataFrame:
        return self._keyed("spot_prices", lambda: ingest.merge_spot_prices(self.spot_rows))

    @cached_property
    def production_forecasts(self) -> DataFrame:
        return self._keyed("production_forecasts", lambda: ingest.merge_production(self.production_rows))

    @cached_property
    def co2_emissions(self) -> DataFrame:
        return self._keyed("co2_emissions", lambda: ingest.merge_co2(self.co2_rows))

    @cached_property
    def private_consumption(self) -> DataFrame:
        return self._keyed("private_consumption", lambda: ingest.merge_consumption(self.consumption_rows))

    @cached_property
    def weather_forecasts(self) -> DataFrame:
        return self._keyed("weather_forecasts", lambda: payloads.merge_weather(self.feeds.weather_payloads))

    @cached_property
    def weather_previous_run(self) -> DataFrame:
        return payloads.merge_weather_previous_run(self.feeds.weather_payloads)

    @cached_property
    def gas_prices(self) -> DataFrame:
        return self._keyed("gas_prices", lambda: payloads.merge_gas(self.feeds.gas_fetches))

    @cached_property
    def municipalities(self) -> DataFrame:
        return self.feeds.municipalities

    @cached_property
    def prediction_receipts(self) -> DataFrame:
        return self.feeds.prediction_receipts

    # -- rollups -------------------------------------------------------------
    @cached_property
    def prices_hourly(self) -> DataFrame:
        return self._rollup("prices_hourly")

    @cached_property
    def hour_price_stats(self) -> DataFrame:
        """Per zone and UTC hour, sum and count of consumer prices (briefing inputs)."""
        from gridspark.operators.briefing import hour_stats

        return hour_stats(self.spot_prices)

    @cached_property
    def prices_daily(self) -> DataFrame:
        return self._rollup("prices_daily")

    @cached_property
    def co2_daily(self) -> DataFrame:
        return self._rollup("co2_daily")

    @cached_property
    def consumption_daily_municipality(self) -> DataFrame:
        return self._rollup("consumption_daily_municipality")

    @cached_property
    def consumption_daily_heating(self) -> DataFrame:
        return self._rollup("consumption_daily_heating")

    # -- the clock -------------------------------------------------------------
    def clock(self) -> Column:
        """The data's own "now": when the last load finished.

        Used as ``as_of`` when a job is run without one.  It is a scalar
        subquery over the small load ledger, evaluated once per query.
        """
        runs = self.feeds.load_runs
        return runs.agg(F.coalesce(F.max("finished_at"), F.max("started_at"))).scalar()
