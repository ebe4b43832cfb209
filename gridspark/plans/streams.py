"""Streaming jobs run to completion on demand (``availableNow``) and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspark.operators.tables import read_table
from gridspark.schemas import table_columns
from gridspark.session import run_folder
from gridspark.streaming import ingest as streaming


def stream_ingest_prices(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Stream both price feeds into the keyed spot price table and its rollups."""
    folder = warehouse or run_folder(spark, "stream-prices")
    streaming.run_price_stream(spark, base, folder)
    return read_table(spark, f"{folder}/spot_prices").select(*table_columns("spot_prices"))


def stream_ingest_consumption(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Stream consumption records into the keyed table; return the daily municipality rollup."""
    folder = warehouse or run_folder(spark, "stream-consumption")
    streaming.run_consumption_stream(spark, base, folder)
    return read_table(spark, f"{folder}/consumption_daily_municipality").select(
        "day", "municipality_code", "consumption_kwh")


def stream_co2_rollup(spark: SparkSession, base: str, lateness_hours: float = 48,
                      warehouse: str | None = None) -> DataFrame:
    """Hourly CO2 means per zone from the CO2 feed streamed load by load, late rows dropped."""
    import datetime as dt

    from gridspark.streaming import co2_rollup

    folder = warehouse or run_folder(spark, "stream-co2")
    co2_rollup.run_co2_rollup_stream(spark, base, folder, dt.timedelta(hours=lateness_hours))
    return co2_rollup.hourly_result(spark, folder)
