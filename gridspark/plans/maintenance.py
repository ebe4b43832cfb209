"""Table maintenance jobs: load planning, load metrics, rollup refresh, compaction.

Jobs that keep stored tables write them under a fresh folder of the shared
work folder (``spark.checkpoint.dir``) unless a ``warehouse`` folder is given.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.timeutil import GRAIN_CUTOVER, fixed_instant, to_instant, utc_month
from gridspark.operators import analytics, ingest, rejected, rollups, tables
from gridspark.operators import maintenance as mt
from gridspark.plans.market import KEYED_TABLES, MarketData
from gridspark.schemas import table_columns
from gridspark.session import run_folder, side_by_side


def _as_of(m: MarketData, as_of):
    return m.clock() if as_of is None else to_instant(as_of)


def backfill_months(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Feed months the next load must fetch, with the reason."""
    m = MarketData(spark, base)
    return mt.backfill_months(spark, m.feeds.load_runs, _as_of(m, as_of))


def load_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per load run: records received, valid records and distinct natural keys."""
    m = MarketData(spark, base)
    spot = ingest.normalise_spot_prices(m.feeds.spot_price_feed, m.feeds.day_ahead_price_feed)
    return mt.load_metrics(m.feeds.load_runs, spot.filter(F.col("feed") == "spot_price_feed"),
                           spot.filter(F.col("feed") == "day_ahead_price_feed"), m.production_rows,
                           m.co2_rows, m.consumption_rows)


def stale_rollup_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Rollup buckets a rolling refresh window misses because their data came late."""
    m = MarketData(spark, base)
    return mt.late_winning_copies(
        ingest.merge_spot_prices(m.spot_rows, keep_version=True),
        ingest.merge_co2(m.co2_rows, keep_version=True),
        ingest.merge_consumption(m.consumption_rows, keep_version=True))


def realtime_prices_hourly(spark: SparkSession, base: str, refreshed_at=None, as_of=None) -> DataFrame:
    """Stored hourly buckets before the watermark plus a live rollup from it on.

    Defaults: ``as_of`` is the data's clock and the last refresh two days earlier.
    """
    m = MarketData(spark, base)
    now = _as_of(m, as_of)
    r = now - F.expr("INTERVAL 2 DAYS") if refreshed_at is None else to_instant(refreshed_at)
    wm = F.date_trunc("hour", r - F.expr("INTERVAL 1 HOUR"))
    stored = rollups.prices_hourly(mt.merged_as_of(m.spot_rows, r, ingest.merge_spot_prices))
    live_rows = m.spot_rows.filter(F.col("fetched_at") <= now)
    live = rollups.prices_hourly(ingest.merge_spot_prices(live_rows))
    return stored.filter(F.col("hour") < wm).unionByName(live.filter(F.col("hour") >= wm))


def _two_instants(spark: SparkSession, base: str, first, second) -> tuple[Column, Column]:
    """The last run and this one, as literals; by default the data's clock and five days earlier."""
    r2 = fixed_instant(spark, _as_of(MarketData(spark, base), second))
    return fixed_instant(spark, r2 - F.expr("INTERVAL 5 DAYS") if first is None else to_instant(first)), r2


def _fetched(after: Column | None, until: Column):
    """Keeps feed rows fetched after one instant and up to another."""
    def keep(rows: DataFrame) -> DataFrame:
        rows = rows.filter(F.col("fetched_at") <= until)
        return rows if after is None else rows.filter(F.col("fetched_at") > after)
    return keep


ROLLUP_SOURCES = sorted({source for _, source, *_ in rollups.ROLLUPS.values()})


def refresh_rollups(spark: SparkSession, base: str, first=None, second=None, warehouse: str | None = None) -> DataFrame:
    """Incremental refresh of the five stored rollups; returns the daily prices afterwards.

    At ``first`` tables and rollups are built from rows fetched by then.  At
    ``second`` the newly fetched rows are upserted and only buckets inside each
    rollup's window (for daily prices, days that start in [second - 3 days,
    second - 1 hour)) are recomputed; older buckets keep their stored values.
    Defaults: ``second`` is the data's clock, ``first`` five days earlier.
    """
    r1, r2 = _two_instants(spark, base, first, second)
    folder = warehouse or run_folder(spark, "warehouse")
    MarketData(spark, base, keep=_fetched(None, r1)).store_all(ROLLUP_SOURCES, folder)
    mt.build_all_rollups(spark, folder)
    MarketData(spark, base, keep=_fetched(r1, r2)).store_all(ROLLUP_SOURCES, folder)
    mt.refresh_all_rollups(spark, folder, r2)
    return tables.read_table(spark, f"{folder}/prices_daily").drop("bucket_month")


def compact_history(spark: SparkSession, base: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Store the consumption table, then rewrite its months older than 30 days compactly.

    Returns the table after the rewrite; rows and values are unchanged.
    """
    m = MarketData(spark, base)
    folder = warehouse or run_folder(spark, "warehouse")
    m.store("private_consumption", folder)
    path = f"{folder}/private_consumption"
    mt.compact_months(spark, path, _as_of(m, as_of))
    return tables.read_table(spark, path).select(*table_columns("private_consumption"))


def rejected_records(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Every feed record that the ingest rules reject, stored once with its reason and content.

    The table is kept in ``warehouse``, where the ingest jobs add to it too.
    """
    m = MarketData(spark, base)
    path = f"{warehouse or run_folder(spark, 'warehouse')}/rejected_records"
    rejected.store_rejected(spark, path, {feed: m.feeds.read(feed) for feed in rejected.FEED_KEYS})
    return rejected.read_rejected(spark, path)


def quarantine_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows the ingest rules held back, per feed, load and reason.

    Reasons: ``bad_time`` (missing or unreadable time), ``null_area``,
    ``null_municipality``/``null_housing``/``null_heating`` (missing key parts),
    ``unknown_type`` (a production type other than the three kept) and
    ``wrong_side`` (a price row on the wrong side of the grain cutover).
    """
    m = MarketData(spark, base)
    parts = [
        m.spot_rows.select("feed", "load_id", "reason"),
        m.production_rows.select(F.lit("production_forecast_feed").alias("feed"), "load_id", "reason"),
        m.co2_rows.select(F.lit("co2_feed").alias("feed"), "load_id", "reason"),
        m.consumption_rows.select(F.lit("consumption_feed").alias("feed"), "load_id", "reason"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return ingest.quarantine_counts(rows, "feed", "load_id")


def build_tables(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Upsert every feed into its keyed table and compute the five rollups from them.

    Idempotent: rerunning on the same feeds, whole or after a stop, leaves the
    tables unchanged.  Later jobs read what is stored when given the folder as
    ``tables``, instead of merging the feeds again.
    Returns the row count of each keyed table.
    """
    m = MarketData(spark, base)
    folder = warehouse or run_folder(spark, "warehouse")
    m.store_all(KEYED_TABLES, folder)
    mt.build_all_rollups(spark, folder)
    counts = None
    for name in KEYED_TABLES:
        one = tables.read_table(spark, f"{folder}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def nightly_update(spark: SparkSession, base: str, first=None, second=None, warehouse: str | None = None) -> DataFrame:
    """Bring stored tables and rollups up to date and count inserted and changed keys per month.

    Tables hold the feed rows fetched by ``first``; rows fetched after it and by
    ``second`` are upserted, and every rollup bucket that one of them falls into
    is recomputed, however old.  Counts compare with the tables as they were at
    ``first``: what a key held then is stored before its table changes.  So a run
    that stopped anywhere can be repeated, also with a later ``second``, and
    leaves the same tables, rollups and counts as one that didn't stop.
    Defaults: ``second`` is the data's clock, ``first`` five days earlier.
    """
    r1, r2 = _two_instants(spark, base, first, second)
    folder = warehouse or run_folder(spark, "warehouse")
    before, after = (MarketData(spark, base, keep=keep) for keep in (_fetched(None, r1), _fetched(r1, r2)))
    before.store_all([name for name in KEYED_TABLES if tables.read_table(spark, f"{folder}/{name}") is None], folder)
    mt.build_all_rollups(spark, folder, [name for name in rollups.ROLLUPS if tables.read_table(spark, f"{folder}/{name}") is None])
    since = spark.range(1).select(F.date_format(r1, "yyyyMMdd'T'HHmmss.SSSSSS")).first()[0]

    def update(name: str) -> DataFrame | None:
        keys, values = KEYED_TABLES[name]
        path, earlier = f"{folder}/{name}", f"{folder}/values_before/{since}/{name}"
        arrived, staging = tables.staged_rows(spark, after.batch(name), "arrived")
        months = tables.months_of(arrived, utc_month(keys[0]))
        if months:
            mt.keep_values(spark, path, earlier, arrived, months, keys, values)
        after.store(name, folder, arrived)
        for rollup, (_, source, *_) in rollups.ROLLUPS.items():
            if months and source == name:
                mt.refresh_touched(spark, folder, rollup, arrived)
        tables.remove_own_folder(spark, staging)
        if months:
            return mt.changed_keys(spark, path, earlier, keys, values).groupBy(
                F.lit(name).alias("table_name"), utc_month(keys[0]).alias("month")).agg(
                F.count_if("inserted").alias("inserted"), F.count_if(~F.col("inserted")).alias("changed"))

    none = spark.createDataFrame([], "table_name string, month date, inserted long, changed long")
    counts = side_by_side(spark, [partial(update, name) for name in KEYED_TABLES])
    return reduce(DataFrame.unionByName, [one for one in counts if one is not None], none)


def series_gaps(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Holes in the stored series of prices, production, emissions and consumption."""
    m = MarketData(spark, base, stored)

    def covered(df: DataFrame, series: str, *measures: str) -> DataFrame:
        return df.filter(F.coalesce(*measures).isNotNull()).select("ts", F.col(series).cast("string").alias("series"))

    return (mt.series_gaps(covered(m.spot_prices, "price_area", "price_dkk_kwh"), "spot_prices",
                           mt.FULL_HOUR, GRAIN_CUTOVER)
            .unionByName(mt.series_gaps(covered(m.production_forecasts, "price_area",
                                                *KEYED_TABLES["production_forecasts"][1]),
                                        "production_forecasts", mt.FULL_HOUR))
            .unionByName(mt.series_gaps(covered(m.co2_emissions, "price_area", "co2_g_per_kwh"),
                                        "co2_emissions", mt.FIVE_MINUTES))
            .unionByName(mt.series_gaps(covered(m.private_consumption, "municipality_code",
                                                "consumption_kwh"), "private_consumption", mt.FULL_HOUR)))


def dashboard_series(spark: SparkSession, base: str, as_of=None, stored: str | None = None) -> DataFrame:
    """Every time-series chart as one stored table of points, computed from stored rollups.

    ``stored`` is a folder kept by ``build_tables``; without it the tables and
    rollups are stored once in a fresh folder.
    """
    if stored is None:
        stored = run_folder(spark, "warehouse")
        fresh = MarketData(spark, base)
        fresh.store_all(["production_forecasts", *ROLLUP_SOURCES], stored)
        mt.build_all_rollups(spark, stored)
    m = MarketData(spark, base, stored)
    now = _as_of(m, as_of)
    points = analytics.chart_points({
        "price": (analytics.daily_price_trend(m.prices_daily), "price_area", "day", "avg_price_7d"),
        "co2": (analytics.daily_co2_trend(m.co2_daily), "price_area", "day", "avg_co2_7d"),
        "production": (analytics.production_trend(analytics.daily_wind_solar(m.production_forecasts)), "source", "day",
                       "mw_7d"),
        "negative_hours": (analytics.negative_price_hours(m.prices_hourly), "price_area", "month", "negative_hours"),
        "municipality": (analytics.municipality_monthly(m.consumption_daily_municipality, now), "municipality_code",
                         "month", "gwh"),
        "heating": (analytics.monthly_consumption_by_heating(m.consumption_daily_heating, now), "heating_category",
                    "month", "gwh"),
    })
    return tables.staged_rows(spark, points, "dashboard-series")[0]
