"""Forecast features: hourly price lags, weather, vintage-correct gas, calendar.

One time-based builder serves both training and scoring: lags and the prior-day
band mean come from one range window over epoch hours, so gaps in the series
never shift a lag.
Row-offset lags (``price_lags``) are kept only to check parity on gap-free data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.timeutil import epoch_hours, local_day, local_wall

# The 12 model inputs, in model order.
NUMERIC_FEATURES = [
    "price_lag_24h", "price_lag_168h", "price_avg_prev24h",
    "wind_jutland_ms", "wind_northsea_ms", "wind_zealand_ms",
    "solar_rad_wm2", "temp_c", "gas_eur_mwh",
]
CALENDAR_FEATURES = ["hour_cph", "weekday", "month"]
FEATURES = NUMERIC_FEATURES + CALENDAR_FEATURES
# Fixed category domains of the calendar inputs.
CALENDAR_DOMAINS = {"hour_cph": list(range(0, 24)), "weekday": list(range(1, 8)), "month": list(range(1, 13))}

# Weather sites and the feature column each one feeds.
WEATHER_SITES = {"jutland_west": "wind_jutland_ms", "north_sea": "wind_northsea_ms", "zealand": "wind_zealand_ms"}


def weather_wide(weather: DataFrame) -> DataFrame:
    """One row per hour: wind per site, radiation and temperature averaged over sites."""
    aggs = [F.max(F.when(F.col("location") == site, F.col("wind_speed_100m_ms"))).alias(col)
            for site, col in WEATHER_SITES.items()]
    aggs += [F.avg("shortwave_radiation_wm2").alias("solar_rad_wm2"), F.avg("temperature_2m_c").alias("temp_c")]
    return weather.groupBy("ts").agg(*aggs)


def gas_asof_daily(gas: DataFrame, days: DataFrame) -> DataFrame:
    """Per local delivery day, the newest settlement dated on or before day minus two.

    An as-of join written as a forward fill: settlements are placed on the
    first day they may be used (date + 2), merged with the day calendar, and
    carried forward with ``last(ignorenulls)``.  The calendar has one row per
    day, so the single ordered window stays small at any data volume.
    """
    span = days.agg(F.min("local_day").alias("lo"), F.max("local_day").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi")).alias("local_day"))
    usable = gas.select(F.date_add("date", 2).alias("local_day"),
                        F.struct(F.col("date").alias("d"), F.col("close_eur_mwh").alias("c")).alias("s"),
                        F.lit(0).alias("o"))
    rows = usable.unionByName(spine.select("local_day", F.lit(None).cast(usable.schema["s"].dataType).alias("s"),
                                           F.lit(1).alias("o")))
    w = Window.orderBy("local_day", "o").rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.withColumn("_last", F.last("s", ignorenulls=True).over(w)).filter(F.col("o") == 1)
    return filled.select("local_day", F.col("_last.d").alias("gas_date"), F.col("_last.c").alias("gas_eur_mwh"))


def price_lags(hourly: DataFrame) -> DataFrame:
    """Row-offset lags on each zone's hourly series (parity checks only)."""
    w = Window.partitionBy("price_area").orderBy("hour")
    prev168 = F.lag("hour", 168).over(w)
    return hourly.select(
        "price_area", F.col("hour").alias("ts"), F.col("avg_price").alias("price"),
        F.lag("avg_price", 24).over(w).alias("lag_24_rows"),
        F.lag("avg_price", 168).over(w).alias("lag_168_rows"),
        F.avg("avg_price").over(w.rowsBetween(-47, -24)).alias("avg_prev24_rows"),
        F.coalesce(prev168 == F.col("hour") - F.expr("INTERVAL 168 HOURS"), F.lit(False)).alias("gap_free"))


def _time_lags(hourly: DataFrame) -> DataFrame:
    """Every hour with an hourly row 168 hours before it, and the prices known around it.

    Each hourly row also announces the hour a week later, so candidates need no
    spine and no join: one range window over the hour number finds the price a
    day before, the mean of the day before that hour, and the hour's own price.
    ``priced`` and ``day_before`` tell a missing row from one without a price.
    """
    row = F.struct(F.col("hour").alias("ts"), F.col("avg_price").alias("p"), F.lit(True).alias("stored"),
                   F.lit(None).cast("double").alias("price_lag_168h"))
    later = F.struct((F.col("hour") + F.expr("INTERVAL 168 HOURS")).alias("ts"), F.lit(None).cast("double").alias("p"),
                     F.lit(None).cast("boolean").alias("stored"), F.col("avg_price").alias("price_lag_168h"))
    rows = hourly.select("price_area", F.inline(F.array(row, later))).withColumn("eh", epoch_hours("ts"))
    series = Window.partitionBy("price_area").orderBy("eh")
    now, day_before = series.rangeBetween(0, 0), series.rangeBetween(-24, -24)
    return rows.select(
        "price_area", "ts", "stored", "price_lag_168h", F.max("p").over(now).alias("target_price"),
        F.max("stored").over(now).alias("priced"), F.max("p").over(day_before).alias("price_lag_24h"),
        F.max("stored").over(day_before).alias("day_before"),
        F.avg("p").over(series.rangeBetween(-47, -24)).alias("price_avg_prev24h")).where("stored is null")


def _calendar(ts: Column) -> list[Column]:
    wall = local_wall(ts)
    return [F.hour(wall).cast("int").alias("hour_cph"), (F.weekday(wall) + 1).cast("int").alias("weekday"),
            F.month(wall).cast("int").alias("month")]


def _attach(frame: DataFrame, wide: DataFrame, gas_daily: DataFrame) -> DataFrame:
    gas = gas_daily.select(F.col("local_day").alias("_ld"), "gas_eur_mwh")
    return frame.join(wide, "ts", "inner").withColumn("_ld", local_day("ts")).join(gas, "_ld", "left")


def training_features(hourly: DataFrame, wide: DataFrame, gas_daily: DataFrame) -> DataFrame:
    """The 12-feature frame with target per zone and priced hour."""
    out = _attach(_time_lags(hourly).where("priced and price_lag_168h is not null"), wide, gas_daily)
    return out.select("price_area", "ts", *NUMERIC_FEATURES, *_calendar(F.col("ts")), "target_price")


def prediction_features(hourly: DataFrame, wide: DataFrame, gas_daily: DataFrame,
                        start: Column, end: Column) -> DataFrame:
    """The same features for every zone and hour in [start, end), priced or not.

    A row is kept only when both lag hours exist in the hourly table and the
    hour has weather.  Only the week before the range is read.
    """
    recent = hourly.where((F.col("hour") >= start - F.expr("INTERVAL 168 HOURS")) & (F.col("hour") < end))
    asked = _time_lags(recent).where((F.col("ts") >= start) & (F.col("ts") < end) & F.col("day_before"))
    out = _attach(asked, wide, gas_daily)
    return out.select("price_area", "ts", *NUMERIC_FEATURES, *_calendar(F.col("ts")))


def feature_parity(training: DataFrame, prediction: DataFrame, start: Column, end: Column,
                   rel_tol: float = 1e-9) -> DataFrame:
    """Every disagreement between the two builders over the same hours."""
    t = training.filter((F.col("ts") >= start) & (F.col("ts") < end)).select(
        "price_area", "ts", F.struct(*[F.col(f).cast("double").alias(f) for f in FEATURES]).alias("t"))
    p = prediction.filter((F.col("ts") >= start) & (F.col("ts") < end)).select(
        "price_area", "ts", F.struct(*[F.col(f).cast("double").alias(f) for f in FEATURES]).alias("p"))
    both = t.join(p, ["price_area", "ts"], "full_outer")
    one_side = both.filter(F.col("t").isNull() | F.col("p").isNull()).select(
        "price_area", "ts", F.lit("*").alias("feature"), F.lit(None).cast("double").alias("training_value"),
        F.lit(None).cast("double").alias("prediction_value"))
    pairs = both.filter(F.col("t").isNotNull() & F.col("p").isNotNull()).select(
        "price_area", "ts", F.inline(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col("t")[f].alias("training_value"),
                     F.col("p")[f].alias("prediction_value")) for f in FEATURES])))
    a, b = F.col("training_value"), F.col("prediction_value")
    differs = ((a.isNull() != b.isNull())
               | (a.isNotNull() & b.isNotNull() & (F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)))))
    return one_side.unionByName(pairs.filter(differs))


FOLDS = 24


def walk_forward_folds(training: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Monthly walk-forward folds per zone: fold k tests one month, trains on all before.

    Counts come from monthly row counts (a tiny table), so fold definition
    never rescans the feature rows per fold.
    """
    monthly = training.groupBy("price_area", F.trunc(F.to_date("ts"), "month").alias("m")).agg(
        F.count(F.lit(1)).alias("c"))
    newest = training.groupBy("price_area").agg(F.trunc(F.to_date(F.max("ts")), "month").alias("M"))
    folds = newest.select("price_area", F.explode(F.sequence(F.lit(1), F.lit(n_folds))).alias("fold"), "M")
    folds = folds.select("price_area", F.col("fold").cast("int").alias("fold"),
                         F.add_months("M", F.col("fold") - (n_folds + 1)).alias("test_start"))
    folds = folds.withColumn("test_end", F.add_months("test_start", 1))
    joined = folds.join(monthly.withColumnRenamed("price_area", "_a"), F.col("price_area") == F.col("_a"), "left")
    out = joined.groupBy("price_area", "fold", "test_start", "test_end").agg(
        F.sum(F.when(F.col("m") < F.col("test_start"), F.col("c")).otherwise(0)).alias("train_rows"),
        F.sum(F.when(F.col("m") == F.col("test_start"), F.col("c")).otherwise(0)).alias("test_rows"))
    return out.select("price_area", "fold", "test_start", "test_end",
                      F.col("train_rows").cast("long"), F.col("test_rows").cast("long"))


def naive_baselines(lags: DataFrame, as_of: Column, months: int = 24) -> DataFrame:
    """MAE of the 24- and 168-row naive forecasts over the last complete months."""
    m_start = F.trunc(F.to_date(as_of), "month")
    rows = lags.filter((F.col("ts") >= F.add_months(m_start, -months).cast("timestamp"))
                       & (F.col("ts") < m_start.cast("timestamp")))
    return rows.groupBy("price_area").agg(
        F.count(F.lit(1)).alias("hours_scored"),
        F.round(F.avg(F.abs(F.col("price") - F.col("lag_24_rows"))), 4).alias("naive_mae"),
        F.round(F.avg(F.abs(F.col("price") - F.col("lag_168_rows"))), 4).alias("seasonal_naive_mae"))
