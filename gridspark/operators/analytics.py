"""Market questions over the keyed tables and rollups.

Every function takes DataFrames (and plain parameters) and returns a
DataFrame; windows are partitioned by their series key (zone, municipality),
joins to dimensions are left to adaptive execution, which broadcasts a side
only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.stats import ls_slope, pearson
from gridspark.functions.timeutil import local_day, local_hour, local_midnight, local_wall, utc_month


def _months_back(instant: Column, months: int) -> Column:
    return instant - F.make_interval(F.lit(0), F.lit(months))


# -- price rollup questions ------------------------------------------------------

def negative_price_hours(hourly: DataFrame) -> DataFrame:
    """Hours per UTC month and zone whose mean raw price was below zero."""
    return (hourly.filter(F.col("avg_spot_mwh") < 0)
            .groupBy(utc_month("hour").alias("month"), "price_area")
            .agg(F.count(F.lit(1)).alias("negative_hours")))


def price_heatmap(hourly: DataFrame) -> DataFrame:
    """Mean hourly price per zone, UTC month and local clock hour."""
    return (hourly.groupBy("price_area", utc_month("hour").alias("month"),
                           local_hour("hour").alias("hour_of_day"))
            .agg(F.avg("avg_price").alias("avg_price")))


def price_heatmap_grid(heatmap: DataFrame) -> DataFrame:
    """The heatmap as a grid: one row per zone and month, one column per hour."""
    return (heatmap.groupBy("price_area", "month")
            .pivot("hour_of_day", list(range(24))).agg(F.first("avg_price")))


def hourly_profile_by_year(hourly: DataFrame) -> DataFrame:
    """Mean hourly price per zone, local year and local clock hour."""
    return (hourly.groupBy("price_area", F.year(local_wall("hour")).alias("year"),
                           local_hour("hour").alias("hour_of_day"))
            .agg(F.avg("avg_price").alias("avg_price")))


def duration_curve(hourly: DataFrame, as_of: Column, months: int = 12) -> DataFrame:
    """Hourly prices of the trailing months per zone, high to low, with position.

    Tied prices take consecutive positions (``row_number``, not ``cume_dist``).
    """
    rows = hourly.filter((F.col("hour") >= _months_back(as_of, months))
                         & F.col("avg_price").isNotNull())
    order = Window.partitionBy("price_area").orderBy(F.col("avg_price").desc())
    n = F.count(F.lit(1)).over(Window.partitionBy("price_area"))
    position = F.row_number().over(order)
    return rows.select(
        "price_area", position.cast("long").alias("position"), "avg_price",
        (position / n * 100).alias("pct"))


TREND_PRESETS = ("all", "last_12_months", "crisis")


def _trailing_mean(df: DataFrame, value: str, out: str) -> DataFrame:
    w = Window.partitionBy("price_area").orderBy("day").rowsBetween(-6, 0)
    return df.withColumn(out, F.avg(value).over(w))


def daily_price_trend(daily: DataFrame, preset: str = "all") -> DataFrame:
    """Daily mean price per zone with a 7-row trailing mean, after a range preset."""
    if preset == "last_12_months":
        newest = daily.agg(F.max("day")).scalar()
        daily = daily.filter(F.col("day") >= F.add_months(newest, -12))
    elif preset == "crisis":
        daily = daily.filter((F.col("day") >= F.lit("2021-09-01").cast("date"))
                             & (F.col("day") < F.lit("2023-07-01").cast("date")))
    elif preset != "all":
        raise ValueError(f"preset must be one of {TREND_PRESETS}")
    return _trailing_mean(daily.select("day", "price_area", "avg_price"), "avg_price", "avg_price_7d")


def daily_co2_trend(co2_daily: DataFrame) -> DataFrame:
    """Daily mean CO2 intensity per zone with a 7-row trailing mean."""
    return _trailing_mean(co2_daily.select("day", "price_area", "avg_co2"), "avg_co2", "avg_co2_7d")


def latest_day_ahead(spot_prices: DataFrame) -> DataFrame:
    """Native-grain prices of the newest local day, all zones.

    The newest instant is found over all zones (a scalar subquery), then the
    local day around it is cut out with partition-friendly range filters.
    """
    newest = spot_prices.agg(F.max("ts")).scalar()
    day = local_day(newest)
    return (spot_prices
            .filter((F.col("ts") >= local_midnight(day))
                    & (F.col("ts") < local_midnight(F.date_add(day, 1))))
            .select("ts", "price_area", F.col("price_dkk_kwh").alias("price")))


def price_step_intervals(spot_prices: DataFrame) -> DataFrame:
    """Each price holds until the next one within the zone's local day.

    The last price holds for the preceding step, or one hour when alone.
    """
    rows = spot_prices.select("price_area", local_day("ts").alias("local_day"), "ts",
                              F.col("price_dkk_kwh").alias("price"))
    w = Window.partitionBy("price_area", "local_day").orderBy("ts")
    nxt, prev = F.lead("ts").over(w), F.lag("ts").over(w)
    end = F.coalesce(nxt, F.col("ts") + (F.col("ts") - prev), F.col("ts") + F.expr("INTERVAL 1 HOUR"))
    return rows.select("price_area", "local_day", F.col("ts").alias("start"), end.alias("end"), "price")


def _latest_two(daily: DataFrame, value: str) -> DataFrame:
    """Per zone, its newest and second-newest day with their values and exact-prior-day values.

    One window pass over the zone's daily rows: for every day, the value of
    exactly one day earlier (NULL when that day is absent), then the two
    newest rows per zone are kept.
    """
    w = Window.partitionBy("price_area").orderBy("day")
    prior = F.when(F.lag("day").over(w) == F.date_sub(F.col("day"), 1), F.lag(value).over(w))
    rows = daily.select("price_area", "day", F.col(value).alias("now"), prior.alias("prev"))
    newest_first = Window.partitionBy("price_area").orderBy(F.col("day").desc())
    ranked = rows.withColumn("_r", F.row_number().over(newest_first)).filter(F.col("_r") <= 2)
    return ranked.groupBy("price_area").agg(
        F.max(F.when(F.col("_r") == 1, F.struct("day", "now", "prev"))).alias("first"),
        F.max(F.when(F.col("_r") == 2, F.struct("day", "now", "prev"))).alias("second"))


def kpi_summary(daily: DataFrame, co2_daily: DataFrame, hourly: DataFrame, as_of: Column) -> DataFrame:
    """One headline row per zone of the daily price rollup.

    Each rollup is read in one pass: a per-zone window yields the newest two
    days with their exact prior-day values; the newest CO2 day over all
    zones comes from the per-zone newest days (one row per zone).
    """
    prices = _latest_two(daily, "avg_price").select(
        "price_area", F.col("first.day").alias("price_day"), F.col("first.now").alias("price_now"),
        F.col("first.prev").alias("price_prev"))
    co2 = _latest_two(co2_daily, "avg_co2")
    # One row per zone, so the window over all zones stays small.
    newest = F.max("first.day").over(Window.partitionBy())
    pick = F.when(F.col("first.day") < newest, F.col("first")).otherwise(F.col("second"))
    co2 = co2.select(F.col("price_area").alias("_co2_area"), pick.alias("c"))
    co2 = co2.select("_co2_area", F.col("c.day").alias("co2_day"), F.col("c.now").alias("co2_now"),
                     F.col("c.prev").alias("co2_prev"))

    neg = hourly.filter(F.col("avg_spot_mwh") < 0)
    last_start = as_of - F.expr("INTERVAL 30 DAYS")
    prev_start = as_of - F.expr("INTERVAL 60 DAYS")
    negs = neg.groupBy(F.col("price_area").alias("_neg_area")).agg(
        F.count_if(F.col("hour") >= last_start).alias("neg_last30"),
        F.count_if((F.col("hour") >= prev_start) & (F.col("hour") < last_start)).alias("neg_prev30"))

    out = (prices.join(co2, prices.price_area == co2._co2_area, "left")
           .join(negs, prices.price_area == negs._neg_area, "left"))
    return out.select(
        "price_area", "price_day", "price_now", "price_prev", "co2_day", "co2_now", "co2_prev",
        F.coalesce("neg_last30", F.lit(0)).cast("long").alias("neg_last30"),
        F.coalesce("neg_prev30", F.lit(0)).cast("long").alias("neg_prev30"))


def headline_changes(summary: DataFrame) -> DataFrame:
    """How far each headline figure moved, and whether consumers gain by it.

    Prices and CO2 compare in percent of the previous value's size, so a
    negative price that rises is still a rise; below half a percent counts as
    unchanged.  Hours with negative prices compare in hours, without a verdict.
    """
    figures = F.array(*[
        F.struct(F.lit(name).alias("figure"), F.col(now).cast("double").alias("current"),
                 F.col(before).cast("double").alias("previous"))
        for name, now, before in (("price", "price_now", "price_prev"), ("co2", "co2_now", "co2_prev"),
                                  ("negative_hours", "neg_last30", "neg_prev30"))])
    rows = summary.select("price_area", F.inline(figures))
    moved = F.col("current") - F.col("previous")
    in_hours = F.col("figure") == "negative_hours"
    rows = rows.withColumn("change", F.when(in_hours, moved).otherwise(
        F.try_divide(moved, F.abs("previous")) * 100))
    verdict = (F.when(in_hours | F.col("change").isNull(), F.lit(None)).when(F.abs("change") < 0.5, "unchanged")
               .when(F.col("change") < 0, "good").otherwise("bad"))
    return rows.withColumn("verdict", verdict)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row counts of keyed tables plus their total, in one pass each."""
    parts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        parts = one if parts is None else parts.unionByName(one)
    out = parts.rollup("table_name").agg(F.sum("row_count").alias("row_count"))
    return out.select(F.coalesce("table_name", F.lit("total")).alias("table_name"),
                      F.col("row_count").cast("long").alias("row_count"))


def approx_quantiles(df: DataFrame, value: str, group: list[Column | str],
                     quantiles: dict[str, float], accuracy: int = 10000,
                     count_name: str = "n") -> DataFrame:
    """Approximate percentiles per group with a bounded-memory sketch.

    ``percentile_approx`` merges per-partition summaries, so a group of any
    size never has to sit in one task; rank error is at most n / accuracy.
    """
    qs = list(quantiles.values())
    agg = df.filter(F.col(value).isNotNull()).groupBy(*group).agg(
        F.percentile_approx(value, qs, accuracy).alias("_q"),
        F.count(F.lit(1)).alias(count_name))
    keys = [c for c in agg.columns if c != "_q"]
    return agg.select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


# -- production and CO2 ------------------------------------------------------------

def daily_wind_solar(production: DataFrame) -> DataFrame:
    """Daily mean forecast MW per source over all hours and zones together.

    A mean over zones, not a national total: two zones give about half the sum.
    """
    return (production.groupBy(F.to_date("ts").alias("day"))
            .agg(F.avg("wind_onshore_mw").alias("onshore_mw"),
                 F.avg("wind_offshore_mw").alias("offshore_mw"),
                 F.avg("solar_mw").alias("solar_mw")))


def renewable_mix(daily_ws: DataFrame) -> DataFrame:
    """Mean MW per source over the newest 12 months of data and its share of the three."""
    newest = daily_ws.agg(F.max("day")).scalar()
    recent = daily_ws.filter(F.col("day") >= F.add_months(newest, -12))
    means = recent.agg(F.avg("onshore_mw").alias("onshore"), F.avg("offshore_mw").alias("offshore"),
                       F.avg("solar_mw").alias("solar"))
    total = F.col("onshore") + F.col("offshore") + F.col("solar")
    stacked = means.select(F.inline(F.array(
        *[F.struct(F.lit(s).alias("source"), F.col(s).alias("avg_mw"), total.alias("_total"))
          for s in ("onshore", "offshore", "solar")])))
    return stacked.select("source", "avg_mw",
                          F.try_divide(F.col("avg_mw"), F.col("_total")) * 100).toDF(
        "source", "avg_mw", "share_pct")


def wind_vs_price(production: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily mean total wind beside the daily mean consumer price, per zone."""
    wind = (production.groupBy(F.to_date("ts").alias("day"), "price_area")
            .agg(F.avg(F.col("wind_onshore_mw") + F.col("wind_offshore_mw")).alias("wind_mw")))
    return wind.join(daily.select("day", "price_area", "avg_price"), ["day", "price_area"], "inner")


def wind_price_correlation(wvp: DataFrame) -> DataFrame:
    rows = wvp.filter(F.col("wind_mw").isNotNull() & F.col("avg_price").isNotNull())
    return rows.groupBy("price_area").agg(F.count(F.lit(1)).alias("n"),
                                          pearson("avg_price", "wind_mw").alias("r"))


def wind_price_fit(wvp: DataFrame) -> DataFrame:
    rows = wvp.filter(F.col("wind_mw").isNotNull() & F.col("avg_price").isNotNull())
    fit = rows.groupBy("price_area").agg(
        ls_slope("avg_price", "wind_mw").alias("slope"),
        F.avg("avg_price").alias("_my"), F.avg("wind_mw").alias("_mx"),
        F.min("wind_mw").alias("wind_min"), F.max("wind_mw").alias("wind_max"))
    intercept = F.col("_my") - F.col("slope") * F.col("_mx")
    fit = fit.withColumn("intercept", F.when(F.col("slope").isNotNull(), intercept))
    return fit.select("price_area", "slope", "intercept", "wind_min", "wind_max",
                      (F.col("slope") * F.col("wind_min") + F.col("intercept")).alias("price_at_min"),
                      (F.col("slope") * F.col("wind_max") + F.col("intercept")).alias("price_at_max"))


SOURCE_COLUMNS = {"onshore": "wind_onshore_mw", "offshore": "wind_offshore_mw", "solar": "solar_mw"}


def capture_prices(production: DataFrame, hourly: DataFrame) -> DataFrame:
    """Market price per MWh that each renewable source earns, beside the plain mean of the same hours."""
    prices = hourly.select(F.col("hour").alias("ts"), "price_area", "avg_spot_mwh")
    sources = F.array(*[F.struct(F.lit(name).alias("source"), F.col(column).alias("mw"))
                        for name, column in SOURCE_COLUMNS.items()])
    rows = (production.join(prices, ["ts", "price_area"]).select("ts", "price_area", "avg_spot_mwh", F.inline(sources))
            .filter(F.col("mw").isNotNull() & F.col("avg_spot_mwh").isNotNull()))
    out = rows.groupBy("price_area", utc_month("ts").alias("month"), "source").agg(
        F.sum("mw").alias("mwh"), F.sum(F.col("mw") * F.col("avg_spot_mwh")).alias("value"),
        F.avg("avg_spot_mwh").alias("base_price"))
    return out.select("price_area", "month", "source", "mwh", F.try_divide("value", "mwh").alias("capture_price"),
                      "base_price")


def production_trend(daily_ws: DataFrame) -> DataFrame:
    """Daily mean forecast MW of each source with a 7-row trailing mean; one row per source and day."""
    sources = F.array(*[F.struct(F.lit(s).alias("source"), F.col(f"{s}_mw").alias("mw")) for s in SOURCE_COLUMNS])
    week = Window.partitionBy("source").orderBy("day").rowsBetween(-6, 0)
    return daily_ws.select("day", F.inline(sources)).withColumn("mw_7d", F.avg("mw").over(week))


# -- consumption ---------------------------------------------------------------------

HEATING_LABELS = {
    # Danish heating categories with an English chart label; others keep their text.
    "Elvarme eller varmepumpe": "Electric heating / heat pump",
    "Andet": "Other heating",
}


def consumption_by_municipality(daily_muni: DataFrame, as_of: Column, months: int = 12) -> DataFrame:
    """Trailing consumption in GWh per municipality (no upper time bound)."""
    rows = daily_muni.filter(F.col("day").cast("timestamp") >= _months_back(as_of, months))
    return rows.groupBy("municipality_code").agg((F.sum("consumption_kwh") / 1e6).alias("gwh"))


def municipality_monthly(daily_muni: DataFrame, as_of: Column) -> DataFrame:
    """Monthly GWh per municipality for complete months only."""
    rows = daily_muni.filter(F.col("day") < F.trunc(F.to_date(as_of), "month"))
    return (rows.groupBy("municipality_code", F.trunc("day", "month").alias("month"))
            .agg((F.sum("consumption_kwh") / 1e6).alias("gwh")))


def monthly_consumption_by_heating(daily_heating: DataFrame, as_of: Column) -> DataFrame:
    rows = daily_heating.filter((F.col("day") >= F.lit("2021-01-01").cast("date"))
                                & (F.col("day") < F.trunc(F.to_date(as_of), "month")))
    out = (rows.groupBy(F.trunc("day", "month").alias("month"), "heating_category")
           .agg((F.sum("consumption_kwh") / 1e6).alias("gwh")))
    label = F.col("heating_category")
    for danish, english in reversed(list(HEATING_LABELS.items())):
        label = F.when(F.col("heating_category") == F.lit(danish), F.lit(english)).otherwise(label)
    return out.select("month", "heating_category", label.alias("label"), "gwh")


def consumption_per_resident(by_muni: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Trailing GWh with the municipality name and kWh per resident."""
    dim = municipalities.select(F.col("municipality_code").alias("_code"), "municipality", "population")
    joined = by_muni.join(dim, by_muni.municipality_code == dim._code, "left")
    return joined.select(
        "municipality_code",
        F.coalesce(F.col("municipality"), F.col("municipality_code").cast("string")).alias("municipality"),
        "gwh",
        F.try_divide(F.col("gwh") * F.lit(1e6), F.col("population").cast("double")).alias("kwh_per_resident"))


def top_municipalities(per_resident: DataFrame, k: int = 15) -> DataFrame:
    """The k largest consumers, ties by code; a distributed top-k, then ranks on k rows."""
    top = (per_resident.filter(F.col("gwh").isNotNull())
           .orderBy(F.col("gwh").desc(), F.col("municipality_code").asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("gwh").desc(), F.col("municipality_code").asc()))
    return top.select(rank.cast("int").alias("rank"), "municipality_code", "municipality", "gwh")


def consumption_trend_yoy(monthly: DataFrame) -> DataFrame:
    """Monthly consumption per municipality beside exactly the same month a year earlier."""
    number = F.year("month") * 12 + F.month("month")
    year_ago = Window.partitionBy("municipality_code").orderBy(number).rangeBetween(-12, -12)
    rows = monthly.withColumn("gwh_prev", F.max("gwh").over(year_ago))
    change = F.try_divide(F.col("gwh") - F.col("gwh_prev"), F.abs("gwh_prev")) * 100
    return rows.select("municipality_code", "month", "gwh", "gwh_prev", change.alias("change_pct"))


def cold_weather_demand(daily_heating: DataFrame, weather: DataFrame) -> DataFrame:
    """Change of daily consumption per degree, for each heating category, by least squares."""
    temperature = weather.groupBy(F.to_date("ts").alias("day")).agg(F.avg("temp_c").alias("temp_c"))
    rows = daily_heating.join(temperature, "day").filter(
        F.col("temp_c").isNotNull() & F.col("consumption_kwh").isNotNull())
    fit = rows.groupBy("heating_category").agg(
        F.count(F.lit(1)).alias("days"), F.avg("consumption_kwh").alias("mean_kwh"),
        ls_slope("consumption_kwh", "temp_c").alias("kwh_per_degree"))
    return fit.withColumn("pct_per_degree", F.try_divide("kwh_per_degree", "mean_kwh") * 100)


def chart_points(charts: dict[str, tuple[DataFrame, str, str, str]]) -> DataFrame:
    """One table of chart points from (frame, series column, day column, value column) by chart name."""
    parts = [df.select(F.lit(name).alias("chart"), F.col(series).cast("string").alias("series"),
                       F.col(day).alias("day"), F.col(value).cast("double").alias("value"))
             for name, (df, series, day, value) in charts.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
