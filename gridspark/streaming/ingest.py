"""Streaming ingest: feed records arrive as files; each micro-batch is upserted.

Each micro-batch is merged latest-copy-wins, upserted into the keyed table
(versioned, so replays after a restart change nothing), and the hourly or
daily buckets it touched are recomputed from the table and replaced.
Progress lives in the checkpoint folder, so a stopped job resumes where it
left off.  ``availableNow`` processes everything present and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspark.operators import ingest, tables
from gridspark.operators.maintenance import refresh_touched
from gridspark.schemas import FEED_SCHEMAS


def stream_feed(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming read of one feed: a folder of Parquet files or a single file."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        # A landing folder may hold one sub-folder per delivery.
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def _run(query_df: DataFrame, handle, checkpoint: str, trigger_once: bool):
    writer = query_df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def run_price_stream(spark: SparkSession, base: str, folder: str, trigger_once: bool = True):
    """Keep ``{folder}/spot_prices`` and its hourly and daily rollups current."""
    rows = ingest.normalise_spot_prices(stream_feed(spark, base, "spot_price_feed"),
                                        stream_feed(spark, base, "day_ahead_price_feed"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        merged = ingest.merge_spot_prices(batch, keep_version=True).persist()
        tables.upsert(spark, f"{folder}/spot_prices", merged, ["ts", "price_area"],
                      ["spot_price_dkk_mwh", "price_dkk_kwh"])
        for rollup in ("prices_hourly", "prices_daily"):
            refresh_touched(spark, folder, rollup, merged)
        merged.unpersist()

    return _run(rows, handle, f"{folder}/_progress/prices", trigger_once)


def run_consumption_stream(spark: SparkSession, base: str, folder: str, trigger_once: bool = True):
    """Keep ``{folder}/private_consumption`` and both daily consumption rollups current."""
    rows = ingest.normalise_consumption(stream_feed(spark, base, "consumption_feed"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        merged = ingest.merge_consumption_by_time(batch).persist()
        tables.upsert(spark, f"{folder}/private_consumption", merged, ingest.CONSUMPTION_KEY, ["consumption_kwh"], by_time=True)
        for rollup in ("consumption_daily_municipality", "consumption_daily_heating"):
            refresh_touched(spark, folder, rollup, merged)
        merged.unpersist()

    return _run(rows, handle, f"{folder}/_progress/consumption", trigger_once)
