"""Feed records that the ingest rules reject, kept with their reason and content."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.timeutil import parse_utc_seconds
from gridspark.operators.ingest import FORECAST_TYPES
from gridspark.operators.tables import append_new

# Feed -> its dataset in the load ledger, its time field, and fields that may not be NULL.
FEED_KEYS = {
    "spot_price_feed": ("spot_hourly", "HourUTC", ["PriceArea"]),
    "day_ahead_price_feed": ("day_ahead", "TimeUTC", ["PriceArea"]),
    "production_forecast_feed": ("production_forecast", "HourUTC", ["PriceArea"]),
    "co2_feed": ("co2", "Minutes5UTC", ["PriceArea"]),
    "consumption_feed": ("consumption", "TimeUTC", ["MunicipalityCode", "HousingCategory", "HeatingCategory"]),
}
LINEAGE = ["load_id", "record_no", "fetched_at"]


def with_reason(feed: str, rows: DataFrame) -> DataFrame:
    """A raw feed's rows with ``reason``: why the ingest rules reject one, NULL if they don't.

    ``bad_time`` (missing or unreadable), ``missing_key`` (a NULL key field) or
    ``unknown_type`` (a production record of another type than the three
    known), whichever applies first.  A NULL measure, a superseded copy and a
    price on the wrong side of the grain cutover are not rejected.
    """
    _, time, keys = FEED_KEYS[feed]
    missing = F.lit(False)
    for key in keys:
        missing |= F.col(key).isNull()
    reason = F.when(parse_utc_seconds(time).isNull(), "bad_time").when(missing, "missing_key")
    if feed == "production_forecast_feed":
        reason = reason.when(~F.coalesce(F.col("ForecastType").isin(*FORECAST_TYPES), F.lit(False)), "unknown_type")
    return rows.withColumn("reason", reason)


def rejected_records(feed: str, rows: DataFrame) -> DataFrame:
    """Rejected records of a raw feed: load_id, record_no, fetched_at, reason, record.

    ``record`` is the payload as JSON with its NULLs, so that ``from_json`` with
    the feed's schema gives back every field as it came.
    """
    payload = F.struct(*[c for c in rows.columns if c not in LINEAGE])
    return with_reason(feed, rows).where("reason is not null").select(
        *LINEAGE, "reason", F.to_json(payload, {"ignoreNullFields": "false"}).alias("record"))


def store_rejected(spark: SparkSession, path: str, feeds: Mapping[str, DataFrame]) -> None:
    """Add rejected records to the table at ``path``, each once, however often its load is repeated."""
    for feed, rows in feeds.items():
        # A folder for each dataset, so that several feeds can be stored at once.
        append_new(spark, f"{path}/dataset={FEED_KEYS[feed][0]}", rejected_records(feed, rows), ["load_id", "record_no"])


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    schema = "dataset string, load_id long, record_no int, fetched_at timestamp, reason string, record string"
    return spark.read.schema(schema).parquet(path).select(*[field.split()[0] for field in schema.split(", ")])
