"""Load planning, load metrics, rollup refresh and storage compaction."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions.timeutil import fixed_instant, hour_floor, to_instant, utc_day, utc_month
from gridspark.operators import rollups, tables
from gridspark.session import side_by_side

# Each dataset's month range: first month and, when the feed has ended, last
# month (inclusive).  All ranges also stop at the month of the clock.
DATASET_MONTHS = [
    ("spot_hourly", "2021-01-01", "2025-10-01"),
    ("day_ahead", "2025-10-01", None),
    ("production_forecast", "2021-01-01", None),
    ("co2", "2021-01-01", None),
    ("consumption", "2021-01-01", None),
]
RECENT_BEFORE = "INTERVAL 10 DAYS"   # late data is refetched for this long
RECENT_AFTER = "INTERVAL 2 DAYS"     # and for the days already published ahead


def backfill_months(spark: SparkSession, load_runs: DataFrame, as_of: Column) -> DataFrame:
    """Months each feed must (re)load: near the clock, or never loaded successfully."""
    ranges = spark.createDataFrame(DATASET_MONTHS, "dataset string, first string, last string")
    clock_month = F.trunc(F.to_date(as_of), "month")
    first = F.col("first").cast("date")
    last = F.least(F.coalesce(F.col("last").cast("date"), clock_month), clock_month)
    months = ranges.select("dataset", F.explode(F.when(first <= last, F.sequence(
        first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))).alias("month"))
    ok = (load_runs.filter((F.col("status") == "ok") & (F.col("started_at") <= as_of))
          .select("dataset", "month", F.lit(True).alias("_ok")).distinct())
    start = F.col("month").cast("timestamp")
    recent = (start < as_of + F.expr(RECENT_AFTER)) & (F.add_months("month", 1).cast("timestamp") > as_of - F.expr(RECENT_BEFORE))
    out = months.join(ok, ["dataset", "month"], "left").select(
        "dataset", "month",
        F.when(recent, F.lit("recent")).when(F.col("_ok").isNull(), F.lit("never_ok")).alias("reason"))
    return out.filter(F.col("reason").isNotNull())


def load_metrics(load_runs: DataFrame, spot_rows: DataFrame, day_ahead_rows: DataFrame, production_rows: DataFrame,
                 co2_rows: DataFrame, consumption_rows: DataFrame) -> DataFrame:
    """Records, valid records and distinct keys per load run."""
    def keyed(rows: DataFrame, valid: Column, a: Column, b: Column, c: Column) -> DataFrame:
        return rows.select("load_id", valid.alias("valid"),
                           F.when(valid, F.struct(F.col("ts"), a.alias("a"), b.alias("b"), c.alias("c"))).alias("key"))

    no_wrong_side = F.col("reason").isNull() | (F.col("reason") == "wrong_side")
    none = F.lit(None).cast("string")
    parts = [
        keyed(spot_rows, no_wrong_side, F.col("price_area"), none, none),
        keyed(day_ahead_rows, no_wrong_side, F.col("price_area"), none, none),
        keyed(production_rows, F.col("reason").isNull(), F.col("price_area"), F.col("forecast_type"), none),
        keyed(co2_rows, F.col("reason").isNull(), F.col("price_area"), none, none),
        keyed(consumption_rows, F.col("reason").isNull(), F.col("municipality_code").cast("string"),
              F.col("housing_category"), F.col("heating_category")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per_load = rows.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("valid").alias("valid"),
        F.count_distinct("key").alias("distinct_keys"))
    out = load_runs.join(per_load, load_runs.run_id == per_load.load_id, "left")
    return out.select("run_id", "dataset", "month", "status",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("records", "valid", "distinct_keys")])


def late_winning_copies(spot: DataFrame, co2: DataFrame, consumption: DataFrame) -> DataFrame:
    """Rollup buckets whose winning copy arrived after the refresh window had passed.

    Inputs are merged tables with ``_version`` (the winning copy's lineage).
    """
    def late(df: DataFrame, rollup: str, grp: Column, days: int) -> DataFrame:
        day = F.to_date("ts")
        is_late = F.col("_version.fetched_at") > day.cast("timestamp") + F.make_interval(days=F.lit(days))
        return (df.filter(is_late).groupBy(day.alias("day"), grp.alias("grp"))
                .agg(F.count(F.lit(1)).alias("late_rows"))
                .select(F.lit(rollup).alias("rollup"), "day", "grp", "late_rows"))

    return (late(spot, "prices_daily", F.col("price_area"), 3)
            .unionByName(late(co2, "co2_daily", F.col("price_area"), 3))
            .unionByName(late(consumption, "consumption_daily_municipality",
                              F.col("municipality_code").cast("string"), 10)))


def replace_buckets(spark: SparkSession, path: str, recomputed: DataFrame, keys: Sequence[str],
                    window: Column | None, bucket_col: str) -> None:
    """Replace a stored rollup's buckets: those recomputed and, if given, every bucket in ``window``.

    Stored by month of the bucket; only the months that hold replaced buckets
    are read and rewritten.  A month left without buckets disappears.
    """
    fresh, staging = tables.staged_rows(spark, recomputed.withColumn("bucket_month", utc_month(bucket_col)),
                                        "rollup-staging")
    months = set(tables.months_of(fresh, "bucket_month"))
    stored = tables.read_table(spark, path)
    out = fresh
    if stored is not None:
        if window is not None:
            months |= set(tables.months_of(stored.filter(window), "bucket_month"))
        keep = tables.read_table(spark, path, months).join(fresh.select(*keys), list(keys), "left_anti")
        if window is not None:
            keep = keep.filter(~window)
        out = keep.select(*fresh.columns).unionByName(fresh)
    if months or stored is None:
        tables.replace_months(spark, path, out.hint("rebalance", "bucket_month"), "bucket_month", months)
    tables.remove_own_folder(spark, staging)


def compact_months(spark: SparkSession, path: str, as_of: Column, age: str = "INTERVAL 30 DAYS",
                   cluster: Sequence[str] = ("municipality_code", "ts"), file_bytes: int = 256 << 20) -> int:
    """Rewrite months older than ``age`` clustered by ``cluster``, in files of about ``file_bytes``.

    Range partitioning on (month, cluster keys) splits one hot municipality
    across files by time instead of piling it into one task.  Rows are not
    changed.  Returns the number of months rewritten.
    """
    old = tables.read_table(spark, path).filter(F.add_months("ts_month", 1).cast("timestamp") < as_of - F.expr(age))
    months = tables.months_of(old, "ts_month")
    if months:
        old = tables.read_table(spark, path, months)
        files = len(months) + tables.stored_bytes(spark, path, months) // file_bytes
        ranges = old.repartitionByRange(files, "ts_month", *cluster).sortWithinPartitions("ts_month", *cluster)
        tables.replace_months(spark, path, ranges, "ts_month", months)
    return len(months)


FULL_HOUR, FIVE_MINUTES, QUARTER = 3600, 300, 900


def series_gaps(rows: DataFrame, table: str, step: int, cutover=None) -> DataFrame:
    """Holes in each series of one table: runs of expected instants without a value.

    ``rows`` has ts and series, one or more rows per instant that has a value.
    Instants are expected every ``step`` seconds, from ``cutover`` on every
    quarter of an hour.  Expected instants are numbered without breaks, so the
    next value's number tells how many are missing between.
    """
    seconds = F.unix_timestamp("ts")
    start = F.lit(0) if cutover is None else F.unix_timestamp(to_instant(cutover))
    late = F.lit(cutover is not None) & (seconds >= start)
    width = F.when(late, QUARTER).otherwise(step)
    covered = (rows.filter(F.pmod(seconds, width) == 0).select("series", "ts").distinct()
               .select("series", "ts", width.alias("width"), F.floor((seconds - start) / width).alias("place")))
    following = Window.partitionBy("series").orderBy("ts")
    out = covered.select(
        F.lit(table).alias("table_name"), "series", (F.col("ts") + F.make_interval(secs="width")).alias("gap_start"),
        F.lead("ts").over(following).alias("gap_end"),
        (F.lead("place").over(following) - F.col("place") - 1).cast("long").alias("missing"))
    return out.filter("missing > 0")


def keep_values(spark: SparkSession, table: str, earlier: str, arrived: DataFrame, months: Sequence[str],
                keys: Sequence[str], values: Sequence[str]) -> None:
    """Store in ``earlier`` what the table holds for the keys of ``arrived``, which lie in ``months``: values, or NULL for a key it lacks.

    A key that is already there keeps its first values, so repeating an update
    that has changed the table in part doesn't lose what it held before.
    """
    held = tables.read_table(spark, table, months)
    rows = arrived.select(*keys, utc_month(keys[0]).alias("key_month")).join(
        held.select(*keys, F.struct(*values).alias("held")), list(keys), "left")
    tables.append_new(spark, earlier, rows, keys)


def changed_keys(spark: SparkSession, table: str, earlier: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Keys of ``earlier`` that the table has since gained (``inserted``) or holds with other values."""
    old = spark.read.parquet(earlier)
    now = tables.read_table(spark, table, tables.months_of(old, "key_month")).select(*keys, F.struct(*values).alias("now"))
    return old.join(now, list(keys)).filter(~F.col("now").eqNullSafe(F.col("held"))).select(
        *keys, F.col("held").isNull().alias("inserted"))


def refresh_touched(spark: SparkSession, folder: str, rollup: str, rows: DataFrame) -> None:
    """Recompute exactly the buckets of a rollup that hold any of ``rows``, from their months alone."""
    build, source, keys, _ = rollups.ROLLUPS[rollup]
    bucket = hour_floor("ts") if keys[0] == "hour" else utc_day("ts")
    table = tables.read_table(spark, f"{folder}/{source}", tables.months_of(rows, utc_month("ts")))
    touched = rows.select(bucket.alias(keys[0]), keys[1]).distinct()
    whole = table.withColumn(keys[0], bucket).join(touched, list(keys), "left_semi").drop(keys[0])
    replace_buckets(spark, f"{folder}/{rollup}", build(whole), keys, None, keys[0])


def merged_as_of(rows: DataFrame, cutoff: Column, merge) -> DataFrame:
    """The merged table as it was when only rows fetched by ``cutoff`` had arrived."""
    return merge(rows.filter(F.col("fetched_at") <= cutoff))


def refresh_rollup(spark: SparkSession, folder: str, rollup: str, now: Column) -> DataFrame:
    """Recompute one stored rollup's buckets inside its look-back window; returns a log entry."""
    build, source, keys, lookback = rollups.ROLLUPS[rollup]
    bucket = keys[0]
    lo, hi = now - F.expr(f"INTERVAL {lookback}"), now - F.expr("INTERVAL 1 HOUR")
    start = F.col(bucket).cast("timestamp")
    in_window = (start >= lo) & (start < hi)
    # Whole days around the window, so every bucket that starts in it is complete.
    rows = tables.scan_table(spark, f"{folder}/{source}", F.date_trunc("day", lo),
                             F.date_trunc("day", hi) + F.expr("INTERVAL 1 DAY"))
    replace_buckets(spark, f"{folder}/{rollup}", build(rows).filter(in_window), list(keys), in_window, bucket)
    return spark.range(1).select(F.lit(rollup).alias("rollup"), lo.alias("window_start"), hi.alias("window_end"),
                                 now.alias("refreshed_at"))


def build_all_rollups(spark: SparkSession, folder: str, names: Sequence[str] = tuple(rollups.ROLLUPS)) -> None:
    """Compute stored rollups from the whole of their source tables."""
    def build_one(rollup: str) -> None:
        build, source, keys, _ = rollups.ROLLUPS[rollup]
        table = tables.read_table(spark, f"{folder}/{source}")
        replace_buckets(spark, f"{folder}/{rollup}", build(table), list(keys), F.lit(True), keys[0])

    side_by_side(spark, [partial(build_one, rollup) for rollup in names])


def refresh_all_rollups(spark: SparkSession, folder: str, now) -> None:
    """Refresh every stored rollup whose source table exists, each with its own window."""
    now = fixed_instant(spark, to_instant(now))
    entries = side_by_side(spark, [partial(refresh_rollup, spark, folder, rollup, now)
                                   for rollup, (_, source, *_) in rollups.ROLLUPS.items()
                                   if tables.exists(spark, f"{folder}/{source}")])
    if entries:
        reduce(DataFrame.unionByName, entries).coalesce(1).write.mode("append").parquet(f"{folder}/_refresh_log")
