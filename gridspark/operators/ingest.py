"""Normalise raw feeds and merge them into keyed market tables.

Each ``normalise_*`` function parses and validates a feed and tags every row
``valid`` or with a quarantine ``reason``; each ``merge_*`` function turns the
valid rows into the keyed table (one row per natural key, latest load wins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.timeutil import GRAIN_CUTOVER, consumer_price, parse_utc_seconds, to_instant
from gridspark.operators.merge import latest_wins

# The three production forecast types that are kept, matched exactly, with the
# column each one fills.
FORECAST_TYPES = {
    "Onshore Wind": "wind_onshore_mw",
    "Offshore Wind": "wind_offshore_mw",
    "Solar": "solar_mw",
}

_LINEAGE = ["fetched_at", "load_id", "record_no"]


def _reason(*checks: tuple[Column, str]) -> Column:
    """First failing check's label, or NULL when the row is valid."""
    expr = None
    for failed, label in checks:
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def normalise_spot_prices(spot_feed: DataFrame, day_ahead_feed: DataFrame,
                          cutover=GRAIN_CUTOVER) -> DataFrame:
    """Both price feeds in one shape, each on its side of the grain cutover.

    Hourly rows count before the cutover and 15-minute rows from it on; a row
    on the wrong side gets reason ``wrong_side``.  Rows with an unreadable
    time or a NULL area get their own reasons.  PriceArea is kept exactly.
    """
    cut = to_instant(cutover)
    hourly = spot_feed.select(
        *_LINEAGE, F.lit("spot_price_feed").alias("feed"),
        parse_utc_seconds("HourUTC").alias("ts"),
        F.col("PriceArea").alias("price_area"),
        F.col("SpotPriceDKK").alias("spot_price_dkk_mwh"),
    ).withColumn("_side_ok", F.col("ts") < cut)
    quarter = day_ahead_feed.select(
        *_LINEAGE, F.lit("day_ahead_price_feed").alias("feed"),
        parse_utc_seconds("TimeUTC").alias("ts"),
        F.col("PriceArea").alias("price_area"),
        F.col("DayAheadPriceDKK").alias("spot_price_dkk_mwh"),
    ).withColumn("_side_ok", F.col("ts") >= cut)
    both = hourly.unionByName(quarter)
    return both.withColumn("reason", _reason(
        (F.col("ts").isNull(), "bad_time"),
        (F.col("price_area").isNull(), "null_area"),
        (~F.col("_side_ok"), "wrong_side"),
    )).drop("_side_ok")


def merge_spot_prices(normalised: DataFrame, keep_version: bool = False) -> DataFrame:
    """Keyed ``spot_prices``: latest copy per (ts, price_area), consumer price added."""
    valid = normalised.filter(F.col("reason").isNull())
    merged = latest_wins(valid, ["ts", "price_area"], ["spot_price_dkk_mwh"],
                         keep_version=keep_version)
    cols = ["ts", "price_area", "spot_price_dkk_mwh",
            consumer_price("spot_price_dkk_mwh").alias("price_dkk_kwh"), "created_at"]
    if keep_version:
        cols.append("_version")
    return merged.select(*cols)


def normalise_production(feed: DataFrame) -> DataFrame:
    """Production forecast rows with parsed time; unknown types are tagged."""
    rows = feed.select(
        *_LINEAGE,
        parse_utc_seconds("HourUTC").alias("ts"),
        F.col("PriceArea").alias("price_area"),
        F.col("ForecastType").alias("forecast_type"),
        F.col("ForecastDayAhead").alias("value_mw"),
    )
    known = F.col("forecast_type").isin(list(FORECAST_TYPES))
    return rows.withColumn("reason", _reason(
        (F.col("ts").isNull(), "bad_time"),
        (F.col("price_area").isNull(), "null_area"),
        (F.col("forecast_type").isNull() | ~known, "unknown_type"),
    ))


def merge_production(normalised: DataFrame, keep_version: bool = False) -> DataFrame:
    """Keyed ``production_forecasts``: one row per (ts, price_area).

    The latest load holding a kept row for the key decides the whole row;
    each type takes that load's last row by record_no, and a type missing
    from that load is NULL.  One aggregation: per type the latest copy and its
    load, plus the key's latest load, compared after the shuffle.
    """
    valid = normalised.filter(F.col("reason").isNull())
    load = F.struct("fetched_at", "load_id")
    aggs = [F.max(load).alias("_load"), F.min("fetched_at").alias("created_at")]
    for name, column in FORECAST_TYPES.items():
        is_type = F.col("forecast_type") == F.lit(name)
        aggs.append(F.max(F.when(is_type, F.struct(
            "fetched_at", "load_id", "record_no", F.col("value_mw").alias("v")))).alias(f"_{column}"))
    merged = valid.groupBy("ts", "price_area").agg(*aggs)
    values = [
        F.when(F.struct(F.col(f"_{column}.fetched_at"), F.col(f"_{column}.load_id")) == F.col("_load"),
               F.col(f"_{column}.v")).alias(column)
        for column in FORECAST_TYPES.values()
    ]
    extra = [F.col("_load").alias("_version")] if keep_version else []
    return merged.select("ts", "price_area", *values, "created_at", *extra)


def normalise_co2(feed: DataFrame) -> DataFrame:
    rows = feed.select(
        *_LINEAGE,
        parse_utc_seconds("Minutes5UTC").alias("ts"),
        F.col("PriceArea").alias("price_area"),
        F.col("CO2Emission").alias("co2_g_per_kwh"),
    )
    return rows.withColumn("reason", _reason(
        (F.col("ts").isNull(), "bad_time"),
        (F.col("price_area").isNull(), "null_area"),
    ))


def merge_co2(normalised: DataFrame, keep_version: bool = False) -> DataFrame:
    """Keyed ``co2_emissions``: latest copy per (ts, price_area), all zones."""
    valid = normalised.filter(F.col("reason").isNull())
    return latest_wins(valid, ["ts", "price_area"], ["co2_g_per_kwh"], keep_version=keep_version)


CONSUMPTION_KEY = ["ts", "municipality_code", "housing_category", "heating_category"]


def normalise_consumption(feed: DataFrame) -> DataFrame:
    """Consumption rows; categories are kept byte for byte (no trim, no case)."""
    rows = feed.select(
        *_LINEAGE,
        parse_utc_seconds("TimeUTC").alias("ts"),
        F.col("MunicipalityCode").alias("municipality_code"),
        F.col("HousingCategory").alias("housing_category"),
        F.col("HeatingCategory").alias("heating_category"),
        F.col("ConsumptionkWh").alias("consumption_kwh"),
    )
    return rows.withColumn("reason", _reason(
        (F.col("ts").isNull(), "bad_time"),
        (F.col("municipality_code").isNull(), "null_municipality"),
        (F.col("housing_category").isNull(), "null_housing"),
        (F.col("heating_category").isNull(), "null_heating"),
    ))


def merge_consumption(normalised: DataFrame, keep_version: bool = False) -> DataFrame:
    """Keyed ``private_consumption``: latest copy per four-part key.

    The key includes the hour, so the one large municipality spreads over
    many keys and the merge shuffle stays balanced.
    """
    valid = normalised.filter(F.col("reason").isNull())
    return latest_wins(valid, CONSUMPTION_KEY, ["consumption_kwh"], keep_version=keep_version)


def merge_consumption_by_time(normalised: DataFrame) -> DataFrame:
    """``merge_consumption`` with versions, for storing by month: each task gets the rows of one span of time.

    The merge then needs no shuffle of its own, and neither does the write.
    """
    valid = normalised.filter(F.col("reason").isNull()).select(*_LINEAGE, *CONSUMPTION_KEY, "consumption_kwh", "reason")
    return merge_consumption(valid.repartitionByRange("ts"), keep_version=True)


def quarantine_counts(normalised: DataFrame, *group: str) -> DataFrame:
    """Counts of quarantined rows per reason (and optional grouping columns)."""
    return (normalised.filter(F.col("reason").isNotNull())
            .groupBy(*group, "reason").agg(F.count(F.lit(1)).alias("rows")))
