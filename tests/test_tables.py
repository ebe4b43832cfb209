"""Keyed upserts and streams: replays, corrections and restarts leave tables right."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from types import SimpleNamespace

from pyspark.sql import functions as F

from gridspark.operators import tables
from gridspark.session import checkpoint_dir
from tests.conftest import assert_same_rows, data_dir

T0 = dt.datetime(2025, 9, 30, 23, 0)


def batch(spark, rows):
    """rows: (ts, area, price, fetched_at, load_id, record_no)."""
    df = spark.createDataFrame(rows, "ts timestamp, price_area string, p double, fetched_at timestamp, "
                                     "load_id long, record_no int")
    return df.select("ts", "price_area", "p", F.col("fetched_at").alias("created_at"),
                     F.struct("fetched_at", "load_id", "record_no").alias("_version"))


def read(spark, path):
    return sorted(tuple(r) for r in tables.read_table(spark, path).select("ts", "price_area", "p", "created_at").collect())


def test_upsert_updates_values_keeps_created_and_is_idempotent(spark):
    path = f"{checkpoint_dir(spark)}/t-{uuid.uuid4().hex}"
    f1, f2 = dt.datetime(2025, 10, 2), dt.datetime(2025, 10, 5)
    first = batch(spark, [(T0, "DK1", 1.0, f1, 1, 1), (T0 + dt.timedelta(hours=1), "DK1", 2.0, f1, 1, 2)])
    second = batch(spark, [(T0, "DK1", None, f2, 2, 1)])          # a correction to NULL
    assert tables.upsert(spark, path, first, ["ts", "price_area"], ["p"]) == ["2025-09-01", "2025-10-01"]
    tables.upsert(spark, path, second, ["ts", "price_area"], ["p"])
    after = read(spark, path)
    assert after == [(T0, "DK1", None, f1), (T0 + dt.timedelta(hours=1), "DK1", 2.0, f1)]
    tables.upsert(spark, path, first, ["ts", "price_area"], ["p"])   # an old batch replayed late
    tables.upsert(spark, path, second, ["ts", "price_area"], ["p"])
    assert read(spark, path) == after
    assert tables.upsert(spark, path, first.limit(0), ["ts", "price_area"], ["p"]) == []


def test_a_stopped_write_loses_nothing_and_the_input_runs_once(spark, monkeypatch):
    import pytest

    path = f"{checkpoint_dir(spark)}/t-{uuid.uuid4().hex}"
    f1, f2 = dt.datetime(2025, 10, 2), dt.datetime(2025, 10, 5)
    tables.upsert(spark, path, batch(spark, [(T0, "DK1", 1.0, f1, 1, 1)]), ["ts", "price_area"], ["p"])
    before = read(spark, path)
    runs = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            runs.add(len(row))
            yield row

    rows = batch(spark, [(T0, "DK1", 5.0, f2, 2, 1), (T0, "DK2", 6.0, f2, 2, 2)])
    update = rows.mapInPandas(counted, rows.schema)

    def stop(*args):
        raise InterruptedError

    # The write stops after the new month was written and before it was made current.
    with monkeypatch.context() as patch:
        patch.setattr(tables, "json", SimpleNamespace(loads=json.loads, dumps=stop))
        with pytest.raises(InterruptedError):
            tables.upsert(spark, path, update, ["ts", "price_area"], ["p"])
    assert read(spark, path) == before
    assert runs.value == 2
    tables.upsert(spark, path, update, ["ts", "price_area"], ["p"])
    assert read(spark, path) == [(T0, "DK1", 5.0, f1), (T0, "DK2", 6.0, f2)]
    assert runs.value == 4


def test_refresh_with_a_silent_feed_keeps_old_buckets_and_drops_emptied_ones(spark):
    from gridspark.operators import maintenance as mt

    folder = f"{checkpoint_dir(spark)}/q-{uuid.uuid4().hex}"
    rows = batch(spark, [(T0, "DK1", 1.0, T0, 1, 1)]).withColumns(
        {"spot_price_dkk_mwh": F.col("p"), "price_dkk_kwh": F.col("p")})
    tables.upsert(spark, f"{folder}/spot_prices", rows, ["ts", "price_area"], ["spot_price_dkk_mwh", "price_dkk_kwh"])
    mt.build_all_rollups(spark, folder, ["prices_daily"])
    stored = f"{folder}/prices_daily"
    mt.refresh_rollup(spark, folder, "prices_daily", F.lit("2025-11-20 00:00:00").cast("timestamp"))
    assert tables.read_table(spark, stored).count() == 1
    mt.replace_buckets(spark, stored, tables.read_table(spark, stored).drop("bucket_month").limit(0),
                       ["day", "price_area"], F.lit(True), "day")
    assert tables.read_table(spark, stored).count() == 0


def test_price_stream_restart_replays_nothing(spark):
    from gridspark.plans.market import MarketData
    from gridspark.streaming.ingest import run_price_stream

    base = data_dir("sf0.001")
    folder = f"{checkpoint_dir(spark)}/s-{uuid.uuid4().hex}"
    run_price_stream(spark, base, folder)
    first = [tuple(r) for r in tables.read_table(spark, f"{folder}/spot_prices").select(
        "ts", "price_area", "spot_price_dkk_mwh", "created_at").collect()]
    run_price_stream(spark, base, folder)        # restart on the same progress folder
    again = [tuple(r) for r in tables.read_table(spark, f"{folder}/spot_prices").select(
        "ts", "price_area", "spot_price_dkk_mwh", "created_at").collect()]
    expected = [tuple(r) for r in MarketData(spark, base).spot_prices.select(
        "ts", "price_area", "spot_price_dkk_mwh", "created_at").collect()]
    assert_same_rows(again, first)
    assert_same_rows(first, expected)
    daily = tables.read_table(spark, f"{folder}/prices_daily").select("day", "price_area", "avg_price")
    assert_same_rows([tuple(r) for r in daily.collect()],
                     [tuple(r) for r in MarketData(spark, base).prices_daily.select("day", "price_area", "avg_price").collect()])


def test_incremental_refresh_equals_full_recompute_inside_windows(spark):
    """After new loads arrive, every stored rollup's refreshed buckets equal a full recompute."""
    from gridspark.operators import maintenance as mt
    from gridspark.operators import rollups
    from gridspark.plans.maintenance import build_tables
    from gridspark.plans.market import MarketData

    base = data_dir("sf0.01")
    folder = f"{checkpoint_dir(spark)}/w-{uuid.uuid4().hex}"
    build_tables(spark, base, folder)
    now = tables.read_table(spark, f"{folder}/spot_prices").agg(F.max("ts")).first()[0]
    for name in rollups.ROLLUPS:                      # stale copies: every bucket starts wrong
        build, source, keys, _ = rollups.ROLLUPS[name]
        wrong = build(tables.read_table(spark, f"{folder}/{source}"))
        value = [c for c in wrong.columns if c not in keys][0]
        mt.replace_buckets(spark, f"{folder}/{name}", wrong.withColumn(value, F.lit(-1.0)), list(keys), None, keys[0])
    mt.refresh_all_rollups(spark, folder, now)
    m = MarketData(spark, base, tables=folder)
    for name, (build, source, keys, lookback) in rollups.ROLLUPS.items():
        stored = tables.read_table(spark, f"{folder}/{name}").drop("bucket_month")
        start = F.col(keys[0]).cast("timestamp")
        window = (start >= F.lit(now) - F.expr(f"INTERVAL {lookback}")) & (start < F.lit(now) - F.expr("INTERVAL 1 HOUR"))
        full = build(getattr(m, source)).filter(window)
        assert_same_rows([tuple(r) for r in stored.filter(window).select(*full.columns).collect()],
                         [tuple(r) for r in full.collect()])
        outside = stored.filter(~window)
        value = [c for c in full.columns if c not in keys][0]
        assert outside.filter(F.col(value) != -1.0).count() == 0, name   # untouched outside the window
    log = spark.read.parquet(f"{folder}/_refresh_log")
    assert log.count() == len(rollups.ROLLUPS)


def test_co2_stream_result_does_not_depend_on_batching(spark):
    """Loads landing one file per micro-batch give the same hourly rollup as one batch."""
    import time

    from gridspark.schemas import FEED_SCHEMAS
    from gridspark.streaming import co2_rollup

    base = data_dir("sf0.001")
    work = f"{checkpoint_dir(spark)}/co2-{uuid.uuid4().hex}"
    feed = spark.read.schema(FEED_SCHEMAS["co2_feed"]).parquet(f"{base}/co2_feed.parquet")
    loads = feed.select("fetched_at", "load_id").distinct().orderBy("fetched_at", "load_id").collect()
    for i, load in enumerate(loads):        # one file per load, landing in fetch order
        (feed.filter((F.col("load_id") == load["load_id"]) & (F.col("fetched_at") == load["fetched_at"]))
         .coalesce(1).write.parquet(f"{work}/landing/co2_feed.parquet/part-{i:04d}"))
        time.sleep(0.05)
    one = f"{work}/one"
    co2_rollup.run_co2_rollup_stream(spark, base, one)
    many = f"{work}/many"
    co2_rollup.run_co2_rollup_stream(spark, f"{work}/landing", many, max_files=1)
    co2_rollup.run_co2_rollup_stream(spark, f"{work}/landing", many, max_files=1)   # restart: nothing new
    batches = spark.read.parquet(f"{many}/marks").select("epoch").distinct().count()
    assert batches == len(loads) > 1
    newest = spark.read.parquet(f"{many}/marks").agg(F.max("max_ts")).scalar()
    closed = F.col("hour") + F.expr("INTERVAL 1 HOUR") <= newest - F.expr("INTERVAL 2 DAYS")
    finished = spark.read.parquet(f"{many}/finished_hours").select("hour", "price_area", "avg_co2", "samples")
    assert_same_rows([tuple(r) for r in finished.collect()],
                     [tuple(r) for r in co2_rollup.hourly_result(spark, many).filter(closed).collect()])
    assert_same_rows([tuple(r) for r in co2_rollup.hourly_result(spark, many).collect()],
                     [tuple(r) for r in co2_rollup.hourly_result(spark, one).collect()])


def test_market_data_reads_stored_tables_when_given(spark):
    from gridspark.plans.maintenance import build_tables
    from gridspark.plans.market import MarketData

    base = data_dir("sf0.001")
    folder = f"{checkpoint_dir(spark)}/wh-{uuid.uuid4().hex}"
    build_tables(spark, base, folder)
    stored, merged = MarketData(spark, base, tables=folder).spot_prices, MarketData(spark, base).spot_prices
    assert all(folder in path for path in stored.inputFiles())
    assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in merged.select(*stored.columns).collect()])


def test_receipt_table_is_insert_only_and_replay_safe(spark):
    from gridspark.plans import monitoring

    base = data_dir("sf0.001")
    folder = f"{checkpoint_dir(spark)}/rc-{uuid.uuid4().hex}"
    first = sorted(tuple(r) for r in monitoring.prediction_receipt_merge(spark, base, table=folder).collect())
    again = sorted(tuple(r) for r in monitoring.prediction_receipt_merge(spark, base, table=folder).collect())
    assert first == again and first
    # Asking for overwrite on the same table keeps the latest receipt of each key.
    latest = sorted(tuple(r) for r in monitoring.prediction_receipt_merge(spark, base, overwrite=True, table=folder).collect())
    expected = sorted(tuple(r) for r in monitoring.prediction_receipt_merge(spark, base, overwrite=True).collect())
    assert latest == expected and len(latest) == len(first)


def test_consumption_is_stored_with_one_shuffle(spark, monkeypatch):
    """The largest table is merged and written by month from spans of time: the same rows, moved once."""
    from gridspark.operators import ingest, tables
    from gridspark.plans.market import MarketData
    from gridspark.session import run_folder
    from tests.conftest import data_dir

    plans, write = [], tables._write_months

    def watched(spark, path, rows, column):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(spark, path, rows, column)

    monkeypatch.setattr(tables, "_write_months", watched)
    market, folder = MarketData(spark, data_dir("sf0.01")), run_folder(spark, "one-shuffle")
    market.store("private_consumption", folder)
    assert [plan.count("Exchange") for plan in plans] == [1]
    stored = tables.read_table(spark, f"{folder}/private_consumption").drop("ts_month")
    expected = ingest.merge_consumption(market.consumption_rows, keep_version=True).select(*stored.columns)
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
