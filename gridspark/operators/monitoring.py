"""Forecast receipts: keyed merges, newest predictions and error statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.stats import pearson
from gridspark.functions.timeutil import local_day, local_hour, utc_month
from gridspark.operators.windows import best_window

RECEIPT_KEY = ("ts", "price_area", "model_version")


def receipt_version(overwrite: bool = False):
    """Ordering under which the winning receipt is the greatest.

    Insert-only: the earliest receipt, then a non-NULL price, then the larger
    price.  Overwrite: the latest receipt with the same tie rule.
    """
    price_rank = F.struct(F.col("predicted_price").isNotNull().alias("has"), F.col("predicted_price").alias("p"))
    moment = F.unix_micros("predicted_at") if overwrite else -F.unix_micros("predicted_at")
    return F.struct(moment.alias("t"), price_rank.alias("price"))


def merge_receipts(receipts: DataFrame, overwrite: bool = False) -> DataFrame:
    """The keyed receipts table from the append log.

    Insert-only (default): the first receipt per (ts, zone, version) stays.
    With ``overwrite`` the latest one wins.  Identical repeats count once; on
    equal times the larger non-NULL price wins.
    """
    row = F.struct("predicted_price", "predicted_at")
    out = receipts.groupBy(*RECEIPT_KEY).agg(F.max_by(row, receipt_version(overwrite)).alias("_r"))
    return out.select(*RECEIPT_KEY, F.col("_r.predicted_price").alias("predicted_price"),
                      F.col("_r.predicted_at").alias("predicted_at"))


def latest_predictions(receipts: DataFrame) -> DataFrame:
    """Newest prediction per (zone, hour): latest time, then version, then larger price."""
    order = F.struct("predicted_at", "model_version",
                     F.col("predicted_price").isNotNull().alias("has"), "predicted_price")
    out = receipts.groupBy("price_area", "ts").agg(
        F.max_by(F.struct("model_version", "predicted_price", "predicted_at"), order).alias("_r"))
    return out.select("price_area", "ts", "_r.model_version", "_r.predicted_price", "_r.predicted_at")


def version_date(version: Column) -> Column:
    """Day of a model version; ``YYYY-MM`` counts as the first of the month, other text gives NULL."""
    return (F.when(version.rlike(r"^\d{4}-\d{2}$"), F.try_to_date(F.concat(version, F.lit("-01")), "yyyy-MM-dd"))
            .when(version.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(version, "yyyy-MM-dd")))


def version_order() -> Column:
    """Later versions compare greater; of two with the same day the longer text is the later."""
    return F.struct("version_date", F.length("model_version").alias("length"), "model_version")


def latest_model_version(receipts: DataFrame) -> DataFrame:
    """Newest model version per zone."""
    dated = (receipts.select("price_area", "model_version").distinct()
             .withColumn("version_date", version_date(F.col("model_version"))).filter("version_date is not null"))
    best = dated.groupBy("price_area").agg(
        F.max_by(F.struct("model_version", "version_date"), version_order()).alias("_v"))
    return best.select("price_area", "_v.model_version", "_v.version_date")


def version_comparison(receipts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Mean absolute error of every two model versions over exactly the hours both have forecast.

    ``receipts`` has one row per hour, zone and version, so an hour holds only
    the few versions that were in use then.
    """
    actual = hourly.filter(F.col("avg_price").isNotNull()).select(F.col("hour").alias("ts"), "price_area", "avg_price")
    rows = (receipts.withColumn("version_date", version_date(F.col("model_version")))
            .filter("version_date is not null and predicted_price is not null").join(actual, ["ts", "price_area"]))
    rows = rows.select("ts", "price_area", F.struct(
        version_order().alias("version"), F.abs(F.col("predicted_price") - F.col("avg_price")).alias("error")).alias("f"))
    hours = rows.groupBy("ts", "price_area").agg(F.sort_array(F.collect_list("f")).alias("f")).filter(F.size("f") > 1)
    pairs = hours.select("price_area", F.posexplode("f").alias("i", "old"), "f").select(
        "price_area", "old", F.explode(F.expr("slice(f, i + 2, size(f))")).alias("new"))
    return pairs.groupBy("price_area", F.col("old.version.model_version").alias("old_version"),
                         F.col("new.version.model_version").alias("new_version")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("old.error").alias("old_mae"), F.avg("new.error").alias("new_mae"))


def forecast_window_value(latest: DataFrame, completeness: DataFrame, hourly: DataFrame, cheapest: DataFrame) -> DataFrame:
    """Real price of the three hours the forecast advised, beside the day's cheapest window and its mean."""
    day = ["price_area", "local_day"]
    complete = completeness.filter("complete").select(*day)
    series = latest.select("price_area", local_day("ts").alias("local_day"), F.col("ts").alias("hour"), "predicted_price")
    advised = best_window(series.join(complete, day, "left_semi"), "predicted_price").select(
        *day, "window_start", F.col("window_mean").alias("predicted_price"))
    prices = hourly.filter(F.col("avg_price").isNotNull()).select(
        "price_area", local_day("hour").alias("local_day"), "hour", "avg_price")
    in_window = (F.col("hour") >= F.col("window_start")) & (F.col("hour") < F.col("window_start") + F.expr("INTERVAL 3 HOURS"))
    out = advised.join(prices, day).groupBy(*day, "window_start", "predicted_price").agg(
        F.avg(F.when(in_window, F.col("avg_price"))).alias("actual_price"), F.count_if(in_window).alias("_n"),
        F.avg("avg_price").alias("day_price"))
    return (out.filter("_n = 3").join(cheapest.select(*day, F.col("avg_price").alias("best_price")), day)
            .select(*day, "window_start", "predicted_price", "actual_price", "best_price", "day_price"))


def forecast_vs_actual(latest: DataFrame, hourly: DataFrame, since: Column) -> DataFrame:
    recent = latest.filter(F.col("ts") >= since)
    h = hourly.select(F.col("hour").alias("_h"), F.col("price_area").alias("_a"), F.col("avg_price").alias("actual_price"))
    out = recent.join(h, (recent.ts == h._h) & (recent.price_area == h._a), "left")
    return out.select("price_area", "ts", "predicted_price", "actual_price")


def forecast_mae(latest: DataFrame, hourly: DataFrame, since: Column, zones: DataFrame) -> DataFrame:
    """MAE of the newest predictions since a moment, to 3 decimals, per zone."""
    recent = latest.filter(F.col("ts") >= since)
    h = hourly.select(F.col("hour").alias("ts"), "price_area", "avg_price")
    joined = recent.join(h, ["ts", "price_area"], "inner")
    agg = joined.groupBy("price_area").agg(
        F.round(F.avg(F.abs(F.col("predicted_price") - F.col("avg_price"))), 3).alias("mae"),
        F.count(F.lit(1)).alias("hours"))
    return zones.join(agg, "price_area", "left").select(
        "price_area", "mae", F.coalesce("hours", F.lit(0)).cast("long").alias("hours"))


def scored_hours(latest: DataFrame, hourly: DataFrame) -> DataFrame:
    """Newest predictions joined to realised hourly prices, both present."""
    h = hourly.select(F.col("hour").alias("ts"), "price_area", F.col("avg_price").alias("actual"))
    return (latest.join(h, ["ts", "price_area"], "inner")
            .filter(F.col("predicted_price").isNotNull() & F.col("actual").isNotNull())
            .select("price_area", "ts", "predicted_price", "actual",
                    F.abs(F.col("predicted_price") - F.col("actual")).alias("abs_err")))


def error_quantiles(scored: DataFrame) -> DataFrame:
    """Exact interpolated percentiles of absolute error per zone.

    The group is one zone's scored hours - bounded by the hours in the
    period, not by data volume.  Use ``approx_error_quantiles`` for
    monitoring summaries over many zones and years.
    """
    q = F.percentile("abs_err", F.array(*[F.lit(x) for x in (0.5, 0.75, 0.9, 0.99)]))
    out = scored.groupBy("price_area").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"),
                                           F.max("abs_err").alias("max_err"))
    return out.select("price_area", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p75", "p90", "p99"])],
                      "max_err")


def approx_error_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    out = scored.groupBy("price_area", utc_month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("abs_err", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return out.select("price_area", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def error_by_hour(scored: DataFrame) -> DataFrame:
    """MAE per local clock hour with the four worst and four best hours ranked."""
    by_hour = scored.groupBy("price_area", local_hour("ts").alias("hour_cph")).agg(
        F.count(F.lit(1)).alias("n"), F.round(F.avg("abs_err"), 3).alias("mae"))
    worst = F.row_number().over(Window.partitionBy("price_area").orderBy(F.col("mae").desc(), "hour_cph"))
    best = F.row_number().over(Window.partitionBy("price_area").orderBy(F.col("mae").asc(), "hour_cph"))
    return by_hour.select(
        "price_area", F.col("hour_cph").cast("int").alias("hour_cph"), "n", "mae",
        F.when(worst <= 4, worst).cast("int").alias("worst_rank"),
        F.when(best <= 4, best).cast("int").alias("best_rank"))


def spike_error_split(scored: DataFrame, hourly: DataFrame) -> DataFrame:
    """Model and naive errors on spike hours (at or above the 99th percentile) and the rest."""
    threshold = scored.groupBy(F.col("price_area").alias("_a")).agg(
        F.percentile("actual", F.lit(0.99)).alias("threshold"))
    prior = hourly.select(F.col("price_area").alias("_pa"), (F.col("hour") + F.expr("INTERVAL 24 HOURS")).alias("_pt"),
                          F.col("avg_price").alias("naive"))
    rows = (scored.join(threshold, scored.price_area == threshold._a)
            .join(prior, (scored.price_area == prior._pa) & (scored.ts == prior._pt), "left"))
    seg = F.when(F.col("actual") >= F.col("threshold"), F.lit("spike")).otherwise(F.lit("normal"))
    return rows.groupBy("price_area", seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("abs_err").alias("model_mae"),
        F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive_mae"))


def worst_misses(scored: DataFrame, production: DataFrame, k: int = 10) -> DataFrame:
    """The k largest errors per zone with context; a per-zone top-k window."""
    rank = F.row_number().over(Window.partitionBy("price_area").orderBy(F.col("abs_err").desc(), "ts"))
    top = scored.withColumn("rank", rank).filter(F.col("rank") <= k)
    wind = production.select(F.col("price_area").alias("_a"), F.col("ts").alias("_t"),
                             (F.col("wind_onshore_mw") + F.col("wind_offshore_mw")).alias("wind_mw"))
    out = top.join(wind, (top.price_area == wind._a) & (top.ts == wind._t), "left")
    return out.select("price_area", F.col("rank").cast("int").alias("rank"), "ts",
                      local_hour("ts").cast("int").alias("hour_cph"),
                      F.round("predicted_price", 2).alias("predicted_price"),
                      F.round("actual", 2).alias("actual_price"), F.round("abs_err", 2).alias("abs_err"), "wind_mw")


def vintage_gap(weather: DataFrame, previous: DataFrame) -> DataFrame:
    """How far stored wind differs from the forecast issued one day earlier, per site."""
    rows = (weather.select("ts", "location", F.col("wind_speed_100m_ms").alias("stored"))
            .join(previous.select("ts", "location", F.col("wind_prev_day1_ms").alias("prev")),
                  ["ts", "location"], "inner")
            .filter(F.col("stored").isNotNull() & F.col("prev").isNotNull())
            .withColumn("gap", F.abs(F.col("stored") - F.col("prev"))))
    return rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"), pearson("stored", "prev").alias("corr"),
        F.avg("gap").alias("mean_abs"), F.percentile("gap", F.lit(0.9)).alias("p90_abs"))
