"""Read raw feed tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridspark.schemas import FEED_SCHEMAS
from gridspark.session import prepare


class Feeds:
    """Access to the raw feeds stored as Parquet under one base folder.

    ``Feeds(spark, base)`` reads ``{base}/{name}.parquet`` for each feed with
    its declared schema, so filters and column selection reach the scan.
    ``keep`` is applied to every feed that arrives in fetches.
    """

    def __init__(self, spark: SparkSession, base: str, keep: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = prepare(spark)
        self.keep = keep
        self.base = base.rstrip("/")

    def read(self, name: str) -> DataFrame:
        rows = self.spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{self.base}/{name}.parquet")
        return self.keep(rows) if self.keep and "fetched_at" in rows.columns else rows

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    @property
    def load_runs(self) -> DataFrame:
        return self.read("load_runs")

    @property
    def spot_price_feed(self) -> DataFrame:
        return self.read("spot_price_feed")

    @property
    def day_ahead_price_feed(self) -> DataFrame:
        return self.read("day_ahead_price_feed")

    @property
    def production_forecast_feed(self) -> DataFrame:
        return self.read("production_forecast_feed")

    @property
    def co2_feed(self) -> DataFrame:
        return self.read("co2_feed")

    @property
    def consumption_feed(self) -> DataFrame:
        return self.read("consumption_feed")

    @property
    def municipalities(self) -> DataFrame:
        return self.read("municipalities")

    @property
    def weather_payloads(self) -> DataFrame:
        return self.read("weather_payloads")

    @property
    def gas_fetches(self) -> DataFrame:
        return self.read("gas_fetches")

    @property
    def prediction_receipts(self) -> DataFrame:
        return self.read("prediction_receipts")
