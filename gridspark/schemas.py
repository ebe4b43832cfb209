"""Declared schemas of the raw feeds and of the keyed tables.

Nothing is inferred: every read names its schema, so a drifting source fails
loudly instead of changing column types underneath the jobs.
"""

from __future__ import annotations

# Raw feeds as they land (one row per fetched record).
FEED_SCHEMAS: dict[str, str] = {
    "load_runs": (
        "run_id BIGINT, dataset STRING, month DATE, status STRING, "
        "started_at TIMESTAMP, finished_at TIMESTAMP, message STRING"
    ),
    "spot_price_feed": (
        "load_id BIGINT, record_no INT, fetched_at TIMESTAMP, "
        "HourUTC STRING, PriceArea STRING, SpotPriceDKK DOUBLE"
    ),
    "day_ahead_price_feed": (
        "load_id BIGINT, record_no INT, fetched_at TIMESTAMP, "
        "TimeUTC STRING, PriceArea STRING, DayAheadPriceDKK DOUBLE"
    ),
    "production_forecast_feed": (
        "load_id BIGINT, record_no INT, fetched_at TIMESTAMP, HourUTC STRING, "
        "PriceArea STRING, ForecastType STRING, ForecastDayAhead DOUBLE"
    ),
    "co2_feed": (
        "load_id BIGINT, record_no INT, fetched_at TIMESTAMP, "
        "Minutes5UTC STRING, PriceArea STRING, CO2Emission DOUBLE"
    ),
    "consumption_feed": (
        "load_id BIGINT, record_no INT, fetched_at TIMESTAMP, TimeUTC STRING, "
        "MunicipalityCode BIGINT, HousingCategory STRING, HeatingCategory STRING, "
        "ConsumptionkWh DOUBLE"
    ),
    "municipalities": "municipality_code BIGINT, municipality STRING, population BIGINT",
    "weather_payloads": (
        "payload_id BIGINT, location STRING, latitude DOUBLE, longitude DOUBLE, "
        "feed STRING, requested_start DATE, requested_end DATE, fetched_at TIMESTAMP, "
        "hourly STRUCT<time: ARRAY<STRING>, wind_speed_100m: ARRAY<DOUBLE>, "
        "shortwave_radiation: ARRAY<DOUBLE>, temperature_2m: ARRAY<DOUBLE>, "
        "wind_speed_100m_previous_day1: ARRAY<DOUBLE>>"
    ),
    "gas_fetches": (
        "fetch_id BIGINT, symbol STRING, requested_year INT, fetched_at TIMESTAMP, "
        "chart STRUCT<result: ARRAY<STRUCT<timestamp: ARRAY<BIGINT>, "
        "indicators: STRUCT<quote: ARRAY<STRUCT<close: ARRAY<DOUBLE>>>>>>>"
    ),
    "prediction_receipts": (
        "ts TIMESTAMP, price_area STRING, model_version STRING, "
        "predicted_price DOUBLE, predicted_at TIMESTAMP"
    ),
}

# Keyed tables: (columns, key columns).  Tables are stored partitioned by the
# UTC month of their time column (``ts_month``) unless they are small.
TABLES: dict[str, tuple[str, tuple[str, ...]]] = {
    "spot_prices": (
        "ts TIMESTAMP, price_area STRING, spot_price_dkk_mwh DOUBLE, "
        "price_dkk_kwh DOUBLE, created_at TIMESTAMP",
        ("ts", "price_area"),
    ),
    "production_forecasts": (
        "ts TIMESTAMP, price_area STRING, wind_onshore_mw DOUBLE, "
        "wind_offshore_mw DOUBLE, solar_mw DOUBLE, created_at TIMESTAMP",
        ("ts", "price_area"),
    ),
    "co2_emissions": (
        "ts TIMESTAMP, price_area STRING, co2_g_per_kwh DOUBLE, created_at TIMESTAMP",
        ("ts", "price_area"),
    ),
    "private_consumption": (
        "ts TIMESTAMP, municipality_code BIGINT, housing_category STRING, "
        "heating_category STRING, consumption_kwh DOUBLE, created_at TIMESTAMP",
        ("ts", "municipality_code", "housing_category", "heating_category"),
    ),
    "weather_forecasts": (
        "ts TIMESTAMP, location STRING, wind_speed_100m_ms DOUBLE, "
        "shortwave_radiation_wm2 DOUBLE, temperature_2m_c DOUBLE, created_at TIMESTAMP",
        ("ts", "location"),
    ),
    "gas_prices": (
        "date DATE, close_eur_mwh DOUBLE, created_at TIMESTAMP",
        ("date",),
    ),
    "price_predictions": (
        "ts TIMESTAMP, price_area STRING, model_version STRING, "
        "predicted_price DOUBLE, predicted_at TIMESTAMP",
        ("ts", "price_area", "model_version"),
    ),
}


def table_columns(name: str) -> list[str]:
    """Column names of a keyed table, in order."""
    return [part.strip().split(" ")[0] for part in TABLES[name][0].split(",")]


def table_keys(name: str) -> tuple[str, ...]:
    return TABLES[name][1]
