"""Unnest raw weather and gas payloads into keyed daily or hourly rows.

Payloads hold parallel arrays.  ``posexplode`` over the time array plus
positional ``get`` keeps Python's zip semantics where it matters (a missing
array or position gives NULL) without any Python code in the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.timeutil import parse_utc_minutes
from gridspark.operators.merge import latest_wins

GAS_FIRST_DAY = "2020-12-01"


def weather_elements(payloads: DataFrame, feeds: tuple[str, ...] = ("archive", "forecast")) -> DataFrame:
    """One row per array position of the chosen weather feeds.

    Columns: payload_id, location, feed, fetched_at, requested_start,
    requested_end, ts, wind, radiation, temperature, wind_prev_day1.
    A NULL ``hourly`` gives no rows.
    """
    chosen = payloads.filter(F.col("feed").isin(list(feeds)) & F.col("hourly").isNotNull())
    exploded = chosen.select(
        "payload_id", "location", "feed", "fetched_at", "requested_start", "requested_end",
        "hourly", F.posexplode("hourly.time").alias("pos", "time_text"),
    )
    return exploded.select(
        "payload_id", "location", "feed", "fetched_at", "requested_start", "requested_end", "pos",
        parse_utc_minutes("time_text").alias("ts"),
        F.get("hourly.wind_speed_100m", F.col("pos")).alias("wind"),
        F.get("hourly.shortwave_radiation", F.col("pos")).alias("radiation"),
        F.get("hourly.temperature_2m", F.col("pos")).alias("temperature"),
        F.get("hourly.wind_speed_100m_previous_day1", F.col("pos")).alias("wind_prev_day1"),
    )


def valid_weather_elements(payloads: DataFrame) -> DataFrame:
    """Archive and live elements that may be stored.

    Archive values count only before 00:00 UTC of the fetch date minus two
    days (later archive values are still provisional).  Live forecasts count
    from the requested start up to, not including, the requested end day.
    Wind must be present.
    """
    el = weather_elements(payloads, ("archive", "forecast"))
    archive_ok = (F.col("feed") == "archive") & (
        F.col("ts") < F.date_sub(F.to_date("fetched_at"), 2).cast("timestamp"))
    live_ok = (F.col("feed") == "forecast") & (
        F.col("ts") >= F.col("requested_start").cast("timestamp")) & (
        F.col("ts") < F.col("requested_end").cast("timestamp"))
    return el.filter(F.col("wind").isNotNull() & F.col("ts").isNotNull() & (archive_ok | live_ok))


def merge_weather(payloads: DataFrame, keep_version: bool = False) -> DataFrame:
    """Keyed ``weather_forecasts``: per (ts, location) the latest payload wins."""
    valid = valid_weather_elements(payloads).select(
        "ts", "location", "fetched_at", "payload_id", "pos",
        F.col("wind").alias("wind_speed_100m_ms"),
        F.col("radiation").alias("shortwave_radiation_wm2"),
        F.col("temperature").alias("temperature_2m_c"),
    )
    return latest_wins(valid, ["ts", "location"],
                       ["wind_speed_100m_ms", "shortwave_radiation_wm2", "temperature_2m_c"],
                       order=("fetched_at", "payload_id", "pos"), keep_version=keep_version)


def merge_weather_previous_run(payloads: DataFrame) -> DataFrame:
    """Wind forecast issued one day earlier, per (ts, location), latest payload wins."""
    el = weather_elements(payloads, ("previous_runs",))
    valid = el.filter(
        F.col("wind_prev_day1").isNotNull() & F.col("ts").isNotNull()
        & (F.col("ts") >= F.col("requested_start").cast("timestamp"))
        & (F.col("ts") < F.col("requested_end").cast("timestamp")))
    merged = latest_wins(valid, ["ts", "location"], ["wind_prev_day1"],
                         order=("fetched_at", "payload_id", "pos"))
    return merged.select("ts", "location", F.col("wind_prev_day1").alias("wind_prev_day1_ms"))


def gas_settlements(fetches: DataFrame) -> DataFrame:
    """One row per (fetch, position) with a timestamp and a close."""
    first = fetches.select(
        "fetch_id", "fetched_at",
        F.get("chart.result", 0).alias("res"),
    ).select(
        "fetch_id", "fetched_at",
        F.col("res.timestamp").alias("stamps"),
        F.get("res.indicators.quote", 0)["close"].alias("closes"),
    )
    rows = first.select("fetch_id", "fetched_at", "closes",
                        F.posexplode("stamps").alias("pos", "epoch"))
    rows = rows.select(
        "fetch_id", "fetched_at", "pos",
        F.to_date(F.timestamp_seconds("epoch")).alias("date"),
        F.get("closes", F.col("pos")).alias("close_eur_mwh"),
    )
    return rows.filter(F.col("date").isNotNull() & F.col("close_eur_mwh").isNotNull()
                       & (F.col("date") >= F.lit(GAS_FIRST_DAY).cast("date")))


def merge_gas(fetches: DataFrame, keep_version: bool = False) -> DataFrame:
    """Keyed ``gas_prices``: per trading date the latest fetch wins."""
    return latest_wins(gas_settlements(fetches), ["date"], ["close_eur_mwh"],
                       order=("fetched_at", "fetch_id", "pos"), keep_version=keep_version)
