"""Daily briefings per zone and local day: profiles, windows, alerts, text.

Briefing days are Europe/Copenhagen days.  Clock hours merge the two 02:00
hours of the autumn change for display, while window searches run on UTC
hours so a 25-hour day keeps every hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.timeutil import day_hours, epoch_hours, hour_floor, local_day, local_hour, local_midnight
from gridspark.operators.windows import best_window, clock_hour_runs

EV_BATTERY_KWH = 60       # battery size used for the charging-cost example
EXPENSIVE_FACTOR = 1.5    # a day at 1.5x its 30-day mean is flagged
BASELINE_HOURS = 720      # the 30-day look-back, in hours before local midnight
BAR_WIDTH = 8             # blocks in the longest price bar
WINDOW_HOURS = 3          # length of the cheapest and greenest windows

_DAY = ("price_area", "local_day")


def hour_stats(spot_prices: DataFrame) -> DataFrame:
    """Per zone and UTC hour: sum and count of non-NULL consumer prices.

    Every briefing input (clock-hour profile, UTC hour series, 30-day
    baseline) is derived from this one aggregate, so a job plans one
    identical subtree that Spark can reuse instead of merging prices per
    branch.  Offsets from UTC are whole hours, so each UTC hour lies in
    exactly one local clock hour and means built from these sums are exact.
    """
    return (spot_prices.filter(F.col("price_dkk_kwh").isNotNull())
            .groupBy("price_area", hour_floor("ts").alias("hour"))
            .agg(F.sum("price_dkk_kwh").alias("s"), F.count(F.lit(1)).alias("c")))


def local_hour_profile(spot_prices: DataFrame, production: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Mean consumer price per zone, local day and local clock hour, with forecasts."""
    stats = hour_stats(spot_prices) if stats is None else stats
    prices = (stats.groupBy("price_area", local_day("hour").alias("local_day"), local_hour("hour").alias("hour"))
              .agg((F.sum("s") / F.sum("c")).alias("price")))
    wind = F.coalesce("wind_onshore_mw", F.lit(0.0)) + F.coalesce("wind_offshore_mw", F.lit(0.0))
    forecasts = (production
                 .groupBy(F.col("price_area").alias("_a"), local_day("ts").alias("_d"), local_hour("ts").alias("_h"))
                 .agg(F.avg(wind).alias("wind"), F.avg(F.coalesce("solar_mw", F.lit(0.0))).alias("solar")))
    joined = prices.join(forecasts, (prices.price_area == forecasts._a) & (prices.local_day == forecasts._d)
                         & (prices.hour == forecasts._h), "left")
    return joined.select("price_area", "local_day", F.col("hour").cast("int").alias("hour"),
                         "price", "wind", "solar")


def day_price_extremes(profile: DataFrame) -> DataFrame:
    """Mean of hourly prices and the cheapest and dearest clock hour (earliest on ties)."""
    out = profile.groupBy(*_DAY).agg(
        F.avg("price").alias("day_avg"),
        F.min(F.struct("price", "hour")).alias("_low"),
        F.max(F.struct(F.col("price"), (-F.col("hour")).alias("neg_hour"))).alias("_high"))
    return out.select(*_DAY, "day_avg",
                      F.col("_low.price").alias("low"), F.col("_low.hour").alias("low_hour"),
                      F.col("_high.price").alias("high"), (-F.col("_high.neg_hour")).alias("high_hour"))


def utc_hour_series(spot_prices: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Per zone and UTC hour, the mean of non-NULL consumer prices, with its local day."""
    stats = hour_stats(spot_prices) if stats is None else stats
    return stats.select("price_area", "hour", (F.col("s") / F.col("c")).alias("price"),
                        local_day("hour").alias("local_day"))


def cheapest_window(series: DataFrame, size: int = WINDOW_HOURS) -> DataFrame:
    """The cheapest run of ``size`` present consecutive UTC hours per zone and local day."""
    best = best_window(series, "price", size)
    return best.select(*_DAY, "window_start", "window_end", F.col("window_mean").alias("avg_price"))


def greenest_window(series: DataFrame, production: DataFrame, size: int = WINDOW_HOURS) -> DataFrame:
    """The priced run of ``size`` hours with the most forecast wind plus solar.

    A priced hour without a forecast counts as 0 MW; zone-days without any
    forecast row are skipped.
    """
    mw = (F.coalesce("wind_onshore_mw", F.lit(0.0)) + F.coalesce("wind_offshore_mw", F.lit(0.0))
          + F.coalesce("solar_mw", F.lit(0.0)))
    fc = production.select(F.col("price_area").alias("_a"), F.col("ts").alias("_t"), mw.alias("_mw"))
    hours = series.join(fc, (series.price_area == fc._a) & (series.hour == fc._t), "left").select(
        "price_area", "local_day", "hour", F.coalesce("_mw", F.lit(0.0)).alias("mw"))
    forecast_days = production.select("price_area", local_day("ts").alias("local_day")).distinct()
    hours = hours.join(forecast_days, list(_DAY), "left_semi")
    best = best_window(hours, "mw", size, highest=True)
    return best.select(*_DAY, "window_start", "window_end", F.col("window_mean").alias("renewable_mw"))


def hour_range_text(start: Column, end: Column) -> Column:
    """``AA:00–BB:00`` with an en dash; an end at midnight prints as 24:00."""
    return F.format_string("%02d:00–%02d:00", start, end)


def negative_price_ranges(profile: DataFrame) -> DataFrame:
    """Negative clock hours merged into runs and written as readable ranges."""
    runs = clock_hour_runs(profile.filter(F.col("price") < 0).select(*_DAY, "hour"))
    text = hour_range_text(F.col("start_hour"), F.col("end_hour"))
    out = runs.groupBy(*_DAY).agg(
        F.array_sort(F.collect_list(F.struct(F.col("start_hour"), text.alias("t")))).alias("_runs"),
        F.sum("hours").alias("negative_hours"))
    return out.select(*_DAY, F.array_join(F.transform("_runs", lambda r: r["t"]), ", ").alias("ranges"),
                      F.col("negative_hours").cast("int").alias("negative_hours"))


def baseline_30d(spot_prices: DataFrame, days: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Mean of raw prices in the 720 hours before each zone-day's local midnight.

    Raw rows count singly (a 15-minute day weighs four times an hourly one),
    so hourly sums and counts are carried and divided only at the end.  The
    look-back is a range window over epoch hours; each zone-day adds one
    probe row at its local midnight that picks up the window's totals.
    """
    stats = hour_stats(spot_prices) if stats is None else stats
    hourly = stats.select("price_area", epoch_hours("hour").alias("eh"), "s", "c")
    probes = days.select("price_area", "local_day",
                         epoch_hours(local_midnight("local_day")).alias("eh"))
    rows = hourly.select("price_area", "eh", "s", "c", F.lit(None).cast("date").alias("local_day")).unionByName(
        probes.select("price_area", "eh", F.lit(None).cast("double").alias("s"),
                      F.lit(None).cast("long").alias("c"), "local_day"))
    w = Window.partitionBy("price_area").orderBy("eh").rangeBetween(-BASELINE_HOURS, -1)
    rows = rows.withColumn("_s", F.sum("s").over(w)).withColumn("_c", F.sum("c").over(w))
    return rows.filter(F.col("local_day").isNotNull()).select(
        "price_area", "local_day", F.try_divide(F.col("_s"), F.col("_c")).alias("avg_30d"))


def expensive_day_alert(extremes: DataFrame, spot_prices: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    base = baseline_30d(spot_prices, extremes.select(*_DAY), stats)
    out = extremes.select(*_DAY, "day_avg").join(base, list(_DAY), "left")
    ratio = F.when(F.col("avg_30d") > 0, F.col("day_avg") / F.col("avg_30d"))
    return out.select(*_DAY, "day_avg", "avg_30d", ratio.alias("ratio"),
                      (F.coalesce(F.col("avg_30d") > 0, F.lit(False))
                       & F.coalesce(ratio >= EXPENSIVE_FACTOR, F.lit(False))).alias("alert"))


def ev_charge_cost(cheapest: DataFrame, extremes: DataFrame) -> DataFrame:
    out = cheapest.join(extremes.select(*_DAY, "high"), list(_DAY), "inner")
    window_cost = F.col("avg_price") * EV_BATTERY_KWH
    return out.select(*_DAY, window_cost.alias("window_cost"),
                      (F.col("high") * EV_BATTERY_KWH).alias("peak_cost"),
                      (window_cost < 0).alias("paid"))


def renewables_summary(profile: DataFrame) -> DataFrame:
    return (profile.filter(F.col("wind").isNotNull()).groupBy(*_DAY)
            .agg(F.avg("wind").alias("wind_avg"), F.max("solar").alias("solar_peak")))


# -- message text ---------------------------------------------------------------------------

def _number(value: Column, digits: int = 2) -> Column:
    """Fixed decimals with thousands separators; what rounds to zero has no sign."""
    return F.format_number(F.when(F.abs(value) < 0.5 * 10 ** -digits, F.lit(0.0)).otherwise(value), digits)


def _clock(ts: Column) -> Column:
    return F.date_format(F.from_utc_timestamp(ts, "Europe/Copenhagen"), "HH:mm")


def _window_hours(start: Column, end: Column) -> Column:
    """The local clock hours that a UTC window covers, also on clock-change days."""
    hour = F.expr("INTERVAL 1 HOUR")
    return F.when(start.isNotNull(), F.transform(
        F.sequence(start, end - hour, hour), lambda ts: F.hour(F.from_utc_timestamp(ts, "Europe/Copenhagen"))))


def _chart(rows: Column, cheap_hours: Column) -> Column:
    """One line for each clock hour: a star in the cheapest window, the hour, a bar, the price and the wind."""
    top = F.array_max(F.transform(rows, lambda r: r["price"]))

    def line(r: Column) -> Column:
        share = F.when(top > 0, F.greatest(r["price"], F.lit(0.0)) / top).otherwise(0.0)
        bar = F.rpad(F.repeat(F.lit("="), F.round(share * BAR_WIDTH).cast("int")), BAR_WIDTH, " ")
        star = F.when(F.array_contains(cheap_hours, r["hour"]), "*").otherwise(" ")
        wind = F.when(r["wind"].isNotNull(), F.concat(F.lit(" | wind "), _number(r["wind"], 0)))
        return F.concat(star, F.format_string("%02d", r["hour"]), F.lit(" |"), bar, F.lit("| "), _number(r["price"]),
                        F.coalesce(wind, F.lit("")))

    return F.array_join(F.transform(rows, line), "\n")


def _price_lines() -> tuple[Column, Column]:
    """The day's price range and its cheapest window, for either message."""
    prices = F.concat(F.lit("DKK/kWh: mean "), _number(F.col("day_avg")), F.lit("; "), _number(F.col("low")),
                      F.format_string(" in hour %02d", "low_hour"), F.lit(" to "), _number(F.col("high")),
                      F.format_string(" in hour %02d", "high_hour"))
    window = F.when(F.col("cw_start").isNotNull(), F.concat(
        F.lit("Best time to use power (*): from "), _clock(F.col("cw_start")), F.lit(" until "), _clock(F.col("cw_end")),
        F.lit(", mean "), _number(F.col("cw_avg"))))
    return prices, window


def compose_evening(profile: DataFrame, extremes: DataFrame, cheapest: DataFrame, greenest: DataFrame,
                    alerts: DataFrame, negatives: DataFrame, renewables: DataFrame) -> DataFrame:
    """The evening message per zone and local day: warnings, prices, car charging, renewables, hourly chart."""
    rows = profile.groupBy(*_DAY).agg(
        F.array_sort(F.collect_list(F.struct("hour", "price", "wind"))).alias("_rows"))
    cw = cheapest.select(*_DAY, F.col("window_start").alias("cw_start"), F.col("window_end").alias("cw_end"),
                         F.col("avg_price").alias("cw_avg"))
    gw = greenest.select(*_DAY, F.col("window_start").alias("gw_start"), F.col("window_end").alias("gw_end"),
                         "renewable_mw")
    df = (extremes.join(rows, list(_DAY)).join(cw, list(_DAY), "left").join(gw, list(_DAY), "left")
          .join(alerts.select(*_DAY, "alert", "ratio"), list(_DAY), "left")
          .join(negatives.select(*_DAY, "ranges"), list(_DAY), "left").join(renewables, list(_DAY), "left"))
    heading = F.concat(F.col("price_area"), F.lit(", "), F.date_format("local_day", "d MMMM yyyy (EEEE)"))
    expensive = F.when(F.col("alert"), F.concat(
        F.lit("! Dear day: the mean price is "), _number(F.col("ratio"), 1), F.lit(" times that of the past 30 days")))
    negative = F.when(F.col("ranges").isNotNull(), F.concat(F.lit("! Prices below zero: "), F.col("ranges")))
    prices, window = _price_lines()
    charge = F.col("cw_avg") * EV_BATTERY_KWH
    charging = F.when(F.col("cw_start").isNotNull(), F.concat(
        F.format_string("A car battery of %d kWh ", F.lit(int(EV_BATTERY_KWH))),
        F.when(charge < 0, F.lit("earns ")).otherwise(F.lit("costs ")), _number(F.abs(charge), 0), F.lit(" DKK then and "),
        _number(F.col("high") * EV_BATTERY_KWH, 0), F.lit(" DKK in the dearest hour")))
    green = F.when(F.col("wind_avg").isNotNull(), F.concat(
        F.lit("Forecast MW: wind "), _number(F.col("wind_avg"), 0), F.lit(" on average, sun up to "),
        _number(F.col("solar_peak"), 0), F.when(F.col("gw_start").isNotNull(), F.concat(
            F.lit("; most of both from "), _clock(F.col("gw_start")), F.lit(" until "), _clock(F.col("gw_end")),
            F.lit(" with "), _number(F.col("renewable_mw"), 0))).otherwise(F.lit(""))))
    chart = _chart(F.col("_rows"), _window_hours(F.col("cw_start"), F.col("cw_end")))
    return df.select(*_DAY, F.concat_ws("\n", heading, expensive, negative, prices, window, charging, green, chart)
                     .alias("message"))


# -- forecasts ----------------------------------------------------------------------------------

def day_completeness(latest: DataFrame) -> DataFrame:
    """Whether the newest predictions cover every UTC hour of each local day."""
    rows = latest.select("price_area", local_day("ts").alias("local_day"), hour_floor("ts").alias("hour"),
                         "predicted_price")
    agg = rows.groupBy(*_DAY).agg(
        F.collect_set(F.when(F.col("predicted_price").isNotNull(), F.col("hour"))).alias("_have"))
    start = local_midnight("local_day")
    end = local_midnight(F.date_add("local_day", 1))
    expected = F.sequence(start, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    missing = F.array_except(expected, F.col("_have"))
    return agg.select(*_DAY, day_hours("local_day").alias("expected_hours"),
                      F.size("_have").cast("int").alias("hours"),
                      missing.alias("missing_hours"), (F.size(missing) == 0).alias("complete"))


def forecast_profile(latest: DataFrame) -> DataFrame:
    """Newest predictions as a clock-hour profile per zone and local day."""
    return (latest.filter(F.col("predicted_price").isNotNull())
            .groupBy("price_area", local_day("ts").alias("local_day"), local_hour("ts").alias("hour"))
            .agg(F.avg("predicted_price").alias("price"))
            .select("price_area", "local_day", F.col("hour").cast("int").alias("hour"), "price",
                    F.lit(None).cast("double").alias("wind")))


def compose_forecast(latest: DataFrame) -> DataFrame:
    """The morning forecast message for zone-days whose predictions are complete."""
    profile = forecast_profile(latest)
    extremes = day_price_extremes(profile)
    series = (latest.filter(F.col("predicted_price").isNotNull())
              .groupBy("price_area", hour_floor("ts").alias("hour"))
              .agg(F.avg("predicted_price").alias("price"))
              .withColumn("local_day", local_day("hour")))
    cw = cheapest_window(series).select(*_DAY, F.col("window_start").alias("cw_start"),
                                        F.col("window_end").alias("cw_end"), F.col("avg_price").alias("cw_avg"))
    complete = day_completeness(latest).filter("complete").select(*_DAY)
    rows = profile.groupBy(*_DAY).agg(F.array_sort(F.collect_list(F.struct("hour", "price", "wind"))).alias("_rows"))
    df = extremes.join(complete, list(_DAY), "left_semi").join(rows, list(_DAY)).join(cw, list(_DAY), "left")

    heading = F.concat(F.lit("Model forecast, not final prices: "), F.col("price_area"), F.lit(", "),
                       F.date_format("local_day", "d MMMM yyyy (EEEE)"))
    chart = _chart(F.col("_rows"), _window_hours(F.col("cw_start"), F.col("cw_end")))
    return df.select(*_DAY, F.concat_ws("\n", heading, *_price_lines(), chart).alias("message"))


def outbox(official: DataFrame, forecasts: DataFrame, zones: DataFrame, first_day: Column,
           last_day: Column) -> DataFrame:
    """Which message goes to which audience, per zone, local day and kind.

    Official prices go to the public audience; a zone-day without prices gets
    a private no-data notice; complete forecasts of the same days go privately
    as well, also for zones without any prices.
    """
    spine = zones.select("price_area", F.explode(F.sequence(first_day, last_day)).alias("local_day"))
    off = official.select(*_DAY, F.col("message").alias("_official"))
    days = spine.join(off, list(_DAY), "left")
    published = days.select(
        *_DAY,
        F.when(F.col("_official").isNotNull(), F.lit("official")).otherwise(F.lit("no_data")).alias("kind"),
        F.when(F.col("_official").isNotNull(), F.lit("public")).otherwise(F.lit("private")).alias("audience"),
        F.coalesce(F.col("_official"), F.concat(F.col("price_area"), F.lit(", "),
                                                F.col("local_day").cast("string"),
                                                F.lit(": the market has published nothing so far"))).alias("message"))
    fc = forecasts.filter(F.col("local_day").between(first_day, last_day)).select(
        *_DAY, F.lit("forecast").alias("kind"), F.lit("private").alias("audience"), "message")
    return published.unionByName(fc)


def publish_outbox(spark, messages: DataFrame, path: str) -> None:
    """Upsert messages into the outbox table keyed by (zone, local day, kind).

    Each publication is versioned by its composition time, so a later run
    replaces a stored message and replaying an older run changes nothing.
    """
    from gridspark.operators.tables import upsert

    composed = spark.range(1).select(F.current_timestamp().alias("t")).first()["t"]
    batch = messages.select("price_area", "local_day", "kind", "audience", "message",
                            F.lit(composed).alias("created_at"),
                            F.struct(F.lit(composed).alias("composed_at")).alias("_version"))
    upsert(spark, path, batch, ["price_area", "local_day", "kind"], ["audience", "message"], time_col="local_day")
