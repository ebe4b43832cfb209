"""Hourly CO2 means from a stream of 5-minute records with bounded lateness.

Loads are applied in arrival order (fetch time, then load id), whatever the
micro-batch boundaries.  Before a load, the watermark is the greatest event
time of all earlier loads minus the allowed lateness; rows older than it are
dropped, and of repeated (time, zone) keys only the first to arrive counts -
later copies, corrections included, are ignored.

State lives in tables under the job folder, partitioned by micro-batch and, for
the larger ones, by month: ``marks`` (each load's greatest event time and
watermark), ``seen`` (keys kept) and ``deltas`` (per-hour sums).  Replaying a
micro-batch after a restart rewrites only its own partitions, so the state stays
the same, and the hourly result is the sum of all deltas.  Hours that the
watermark has passed are appended to ``finished_hours`` once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions.timeutil import fixed_instant, hour_floor, utc_month
from gridspark.operators import ingest
from gridspark.operators.tables import exists
from gridspark.streaming.ingest import stream_feed

DEFAULT_LATENESS = dt.timedelta(days=2)


def _write_part(df: DataFrame, path: str, epoch: int, *partitions: str) -> None:
    """Write one micro-batch's partitions; a replayed micro-batch replaces its own."""
    (df.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "epoch").parquet(path))


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if exists(spark, path) else None


def _since(df: DataFrame, instant: Column, column: str) -> DataFrame:
    """Rows from an instant on; earlier months are not read."""
    return df.filter((F.col("ts_month") >= utc_month(instant)) & (F.col(column) >= instant))


def _means(deltas: DataFrame) -> DataFrame:
    out = deltas.groupBy("hour", "price_area").agg(
        F.sum("co2_sum").alias("s"), F.sum("co2_n").alias("n"), F.sum("samples").alias("samples"))
    return out.select("hour", "price_area", F.try_divide(F.col("s"), F.col("n")).alias("avg_co2"),
                      F.col("samples").cast("long").alias("samples"))


def apply_batch(spark: SparkSession, folder: str, valid: DataFrame, epoch: int,
                lateness: dt.timedelta = DEFAULT_LATENESS) -> None:
    """Apply one micro-batch of valid rows (any number of loads) to the rollup state.

    Each load's watermark comes from the greatest event time of every load
    that arrived before it: earlier batches (stored ``marks``) and earlier
    loads of this batch (by fetch time, then load id).  Marks have one row per
    load, so their window is small.  Of the keys kept and sums stored earlier,
    only the months from the oldest watermark on are read.
    """
    if valid.isEmpty():
        return
    late = F.make_dt_interval(secs=F.lit(lateness.total_seconds()))
    stored = _read(spark, f"{folder}/marks")
    newest = F.lit(None).cast("timestamp")
    if stored is not None:
        newest = fixed_instant(spark, stored.filter(F.col("epoch") < epoch).agg(F.max("max_ts")).scalar())
    before = Window.orderBy("fetched_at", "load_id").rowsBetween(Window.unboundedPreceding, -1)
    loads = valid.groupBy("fetched_at", "load_id").agg(F.max("ts").alias("max_ts"))
    _write_part(loads.withColumn("watermark", F.greatest(newest, F.max("max_ts").over(before)) - late),
                f"{folder}/marks", epoch)
    marks = spark.read.parquet(f"{folder}/marks").filter(F.col("epoch") == epoch)
    kept = (valid.join(marks.select("fetched_at", "load_id", "watermark"), ["fetched_at", "load_id"])
            .filter(F.col("watermark").isNull() | (F.col("ts") >= F.col("watermark"))))
    first = kept.groupBy("ts", "price_area").agg(F.min_by(
        F.struct("co2_g_per_kwh"), F.struct("fetched_at", "load_id", "record_no")).alias("_f"))
    first = first.select("ts", "price_area", F.col("_f.co2_g_per_kwh").alias("co2_g_per_kwh"),
                         utc_month("ts").alias("ts_month"))
    seen = _read(spark, f"{folder}/seen")
    if seen is not None:
        floor = fixed_instant(spark, F.coalesce(marks.agg(F.min("watermark")).scalar(), F.lit(0).cast("timestamp")))
        seen = _since(seen.filter(F.col("epoch") < epoch), floor, "ts")
        first = first.join(seen, ["ts", "price_area"], "left_anti")
    first = first.persist()
    _write_part(first.select("ts", "price_area", "ts_month"), f"{folder}/seen", epoch, "ts_month")
    deltas = first.groupBy(hour_floor("ts").alias("hour"), "price_area", "ts_month").agg(
        F.sum("co2_g_per_kwh").alias("co2_sum"), F.count("co2_g_per_kwh").alias("co2_n"),
        F.count(F.lit(1)).alias("samples"))
    _write_part(deltas, f"{folder}/deltas", epoch, "ts_month")
    first.unpersist()

    # Hours that end between the old and the new watermark can no longer change.
    old_end = F.coalesce(newest - late, F.lit(0).cast("timestamp"))
    new_end = fixed_instant(spark, F.greatest(newest, marks.agg(F.max("max_ts")).scalar()) - late)
    sums = _read(spark, f"{folder}/deltas")
    if sums is not None:
        hour = F.expr("INTERVAL 1 HOUR")
        closed = _since(sums.filter(F.col("epoch") <= epoch), old_end - hour, "hour").filter(
            (F.col("hour") + hour > old_end) & (F.col("hour") + hour <= new_end))
        _write_part(_means(closed), f"{folder}/finished_hours", epoch)


def run_co2_rollup_stream(spark: SparkSession, base: str, folder: str, lateness: dt.timedelta = DEFAULT_LATENESS,
                          trigger_once: bool = True, max_files: int | None = None):
    """Stream the CO2 feed into the hourly rollup state under ``folder``."""
    rows = ingest.normalise_co2(stream_feed(spark, base, "co2_feed", max_files))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        valid = batch.filter(F.col("reason").isNull()).persist()
        apply_batch(spark, folder, valid, epoch_id, lateness)
        valid.unpersist()

    writer = (rows.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{folder}/_progress"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def hourly_result(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly CO2 mean and sample count per zone, hours still open included."""
    deltas = _read(spark, f"{folder}/deltas")
    if deltas is None:
        return spark.createDataFrame([], "hour timestamp, price_area string, avg_co2 double, samples long")
    return _means(deltas)
