"""Time handling: UTC parsing, local (Europe/Copenhagen) days and hours.

All stored instants are UTC ``TimestampType`` values in a UTC session.  Local
wall-clock fields are derived with ``from_utc_timestamp`` and never stored as
instants.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LOCAL_TZ = "Europe/Copenhagen"

# From this instant the market trades in 15-minute products; before it, hourly.
GRAIN_CUTOVER = datetime(2025, 10, 1, tzinfo=timezone.utc)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_seconds(text: Column | str) -> Column:
    """Read ``YYYY-MM-DDTHH:MM:SS`` text as a UTC instant.

    Only the first 19 characters count, so an offset such as ``+00:00`` is
    ignored, never applied.  Unreadable or NULL text gives NULL.  The explicit
    ``Z`` makes the result independent of the session zone.
    """
    head = F.substring(_col(text), 1, 19)
    return F.try_to_timestamp(F.concat(head, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def parse_utc_minutes(text: Column | str) -> Column:
    """Read ``YYYY-MM-DDTHH:MM`` text (weather payload times) as a UTC instant."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mmX"))


def to_instant(value) -> Column:
    """A literal UTC instant from a datetime or ISO text (a naive value means UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    text = value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
    return F.to_timestamp(F.lit(text + "Z"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")


def fixed_instant(spark: SparkSession, instant: Column) -> Column:
    """Evaluate an instant once and return it as a literal, whatever the time zone of the driver."""
    text = spark.range(1).select(F.date_format(instant, "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    return F.lit(text).cast("timestamp")


def local_wall(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """The local wall-clock time of a UTC instant (for field extraction only)."""
    return F.from_utc_timestamp(_col(ts), tz)


def local_day(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    return F.to_date(local_wall(ts, tz))


def local_hour(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    return F.hour(local_wall(ts, tz))


def local_midnight(day: Column | str, tz: str = LOCAL_TZ) -> Column:
    """UTC instant of local midnight at the start of a local date."""
    return F.to_utc_timestamp(_col(day).cast("timestamp"), tz)


def day_hours(day: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Number of UTC hours in a local day: 23, 24 or 25 around clock changes."""
    start = local_midnight(day, tz)
    end = local_midnight(F.date_add(_col(day), 1), tz)
    return ((F.unix_timestamp(end) - F.unix_timestamp(start)) / 3600).cast("int")


def utc_day(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant (or of a date)."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_floor(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts))


def epoch_hours(ts: Column | str) -> Column:
    """Whole hours since the epoch, for range windows over hourly series."""
    return F.floor(F.unix_timestamp(_col(ts)) / 3600).cast("long")


def consumer_price(dkk_mwh: Column | str) -> Column:
    """Raw market price in DKK/MWh to the consumer price in DKK/kWh with VAT.

    ``raw / 1000 * 1.25``, in that order; NULL stays NULL, sign is kept.
    """
    return _col(dkk_mwh) / F.lit(1000.0) * F.lit(1.25)
