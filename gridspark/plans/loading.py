"""Load many feed months at once and record what became of each.

A month's outcome is recorded only after its rows are stored, so a job that
stopped anywhere is repeated by running it again: months recorded as loaded
are left out, and storing a row twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions.timeutil import fixed_instant, to_instant
from gridspark.operators import maintenance as mt
from gridspark.operators import tables
from gridspark.operators.rejected import FEED_KEYS, with_reason
from gridspark.plans.market import CHECKED_FEEDS, MarketData
from gridspark.schemas import FEED_SCHEMAS
from gridspark.session import run_folder
from gridspark.sources import market_api

__all__ = ["backfill_run"]

OUTCOMES = ("dataset string, month date, run_id long, status string, records long, valid long, message string, "
            "as_of timestamp, recorded_at timestamp")


def store_loads(spark: SparkSession, base: str, loads: DataFrame, folder: str) -> DataFrame:
    """Upsert the feed rows of all successful ``loads`` together; returns ``loads`` with counts of records and valid ones.

    ``loads`` has run_id and status ('ok' or 'failed').  Rejected records are
    kept beside the tables.
    """
    fetched = loads.filter("status = 'ok'").select(F.col("run_id").alias("load_id"))
    m = MarketData(spark, base, keep=lambda rows: rows.join(fetched, "load_id", "left_semi"))
    m.store_all(CHECKED_FEEDS, folder)
    counts = None
    for feed in FEED_KEYS:
        one = with_reason(feed, m.feeds.read(feed)).groupBy(F.col("load_id").alias("run_id")).agg(
            F.count("*").alias("records"), F.count_if(F.col("reason").isNull()).alias("valid"))
        counts = one if counts is None else counts.unionByName(one)
    return loads.join(counts, "run_id", "left").fillna(0, ["records", "valid"])


def _record(outcomes: DataFrame, ledger: str) -> None:
    (outcomes.withColumn("recorded_at", F.current_timestamp())
     .select(*[part.split()[0] for part in OUTCOMES.split(", ")]).write.mode("append").parquet(ledger))


def _recorded(spark: SparkSession, ledger: str) -> DataFrame:
    """The newest outcome of each month and run, a successful one before others."""
    if not tables.exists(spark, ledger):
        return spark.createDataFrame([], OUTCOMES)
    best = Window.partitionBy("as_of", "dataset", "month").orderBy(F.col("status") != "ok", F.desc("recorded_at"))
    return (spark.read.schema(OUTCOMES).parquet(ledger).withColumn("_place", F.row_number().over(best))
            .filter("_place = 1").drop("_place"))


def backfill_run(spark: SparkSession, base: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Load every month that is pending at ``as_of`` and report each one's outcome.

    Landed loads stand in for the market's API: the answer for a month is its
    earliest load started after ``as_of``; a month without one has failed.
    Tables are first built from what had been fetched by ``as_of``, if they
    don't exist.  Outcomes are appended to ``load_outcomes`` beside them.
    Default: five days before the data's clock.
    """
    m = MarketData(spark, base)
    now = fixed_instant(spark, m.clock() - F.expr("INTERVAL 5 DAYS") if as_of is None else to_instant(as_of))
    folder = warehouse or run_folder(spark, "warehouse")
    ledger = f"{folder}/load_outcomes"
    before = MarketData(spark, base, keep=lambda rows: rows.filter(F.col("fetched_at") <= now))
    before.store_all([name for name in CHECKED_FEEDS if tables.read_table(spark, f"{folder}/{name}") is None], folder)

    runs = m.feeds.load_runs.filter(F.col("started_at") > now)
    answer = F.struct("run_id", "status", "message")
    answers = runs.groupBy("dataset", "month").agg(F.min_by(answer, F.struct("started_at", "run_id")).alias("answer"))
    done = _recorded(spark, ledger).filter((F.col("as_of") == now) & (F.col("status") == "ok"))
    pending = (mt.backfill_months(spark, m.feeds.load_runs, now).join(done, ["dataset", "month"], "left_anti")
               .join(answers, ["dataset", "month"], "left")
               .select("dataset", "month", "answer.run_id", now.alias("as_of"),
                       F.when(F.col("answer.status") == "ok", "ok").otherwise("failed").alias("status"),
                       F.when(F.col("answer").isNull(), "no answer").otherwise(F.col("answer.message")).alias("message")))
    loads, staging = tables.staged_rows(spark, pending, "pending-loads")
    if not loads.isEmpty():
        _record(store_loads(spark, base, loads, folder), ledger)
    tables.remove_own_folder(spark, staging)
    return _recorded(spark, ledger).filter(F.col("as_of") == now).select("dataset", "month", "status", "records", "valid")


def fetch_months(spark: SparkSession, months: DataFrame, url: str, landing: str, first_run_id: int) -> DataFrame:
    """Fetch months (dataset, month) of any feeds in one job and land them as feed files under ``landing``.

    ``url`` is the API's template, as for the ``marketfeed`` source.  Returns
    the loads: run_id, dataset, month, status and message.  A month that can't
    be fetched is 'failed' and changes no other.
    """
    market_api.register(spark)
    feeds = {dataset: feed for feed, (dataset, *_) in FEED_KEYS.items()}
    listed = months.select("dataset", "month").distinct().orderBy("dataset", "month").collect()
    loads = [(first_run_id + i, r["dataset"], r["month"]) for i, r in enumerate(listed)]
    request = json.dumps([[run_id, feeds[dataset], month.isoformat()] for run_id, dataset, month in loads])
    answers = spark.read.format("marketloads").option("loads", request).option("url", url).load()
    # Written once, so that no later step asks the API again.
    answers, staging = tables.staged_rows(spark, answers, "answers")
    now = F.lit(dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    for feed, schema in FEED_SCHEMAS.items():
        if feed in FEED_KEYS:
            rows = answers.filter((F.col("dataset") == feed) & (F.col("record_no") > 0)).select(
                F.col("run_id").alias("load_id"), "record_no", now.alias("fetched_at"),
                F.from_json("record", ", ".join(schema.split(", ")[3:])).alias("fields"))
            rows.select("load_id", "record_no", "fetched_at", "fields.*").write.parquet(f"{landing}/{feed}.parquet")
    errors = {r["run_id"]: r["error"] for r in answers.filter("record_no = 0").collect()}
    tables.remove_own_folder(spark, staging)
    return spark.createDataFrame([(run_id, dataset, month, "failed" if errors[run_id] else "ok", errors[run_id])
                                  for run_id, dataset, month in loads],
                                 "run_id long, dataset string, month date, status string, message string")


def load_pending_months(spark: SparkSession, pending: DataFrame, url: str, warehouse: str, first_run_id: int) -> DataFrame:
    """Fetch all pending months from the API, store them and record each outcome; returns the outcomes."""
    landing = run_folder(spark, "landing")
    loads = fetch_months(spark, pending, url, landing, first_run_id)
    outcomes = tables.staged_rows(spark, store_loads(spark, landing, loads, warehouse), "outcomes")[0]
    _record(outcomes.withColumn("as_of", F.current_timestamp()), f"{warehouse}/load_outcomes")
    return outcomes
