"""A Spark data source over the market data API: one partition per month.

``spark.read.format("marketfeed")`` with options ``dataset`` (a feed name
such as ``co2_feed``), ``start`` and ``end`` (first days of months, end
exclusive), ``url`` (a template with ``{dataset}``, ``{start}`` and ``{end}``)
and optionally ``area`` reads every month of the range in parallel; each
task fetches one month's ``records`` array and yields its rows.

Fetching retries up to 6 attempts: it waits 60 s after a network error and
70 s after HTTP 429 (rate limited), and any other HTTP error fails the task.
``file://`` URLs read landed responses, which is how the reader is tested.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from gridspark.schemas import FEED_SCHEMAS

ATTEMPTS = 6
WAIT_NETWORK_S = 60
WAIT_RATE_LIMIT_S = 70


def payload_schema(dataset: str) -> str:
    """The feed's payload fields, then the month fetched and the record's 1-based position in it."""
    fields = [f.strip() for f in FEED_SCHEMAS[dataset].split(",")]
    payload = [f for f in fields if f.split(" ")[0] not in ("load_id", "record_no", "fetched_at")]
    return ", ".join(payload + ["month STRING", "record_no INT"])


def _months(start: str, end: str) -> list[tuple[str, str]]:
    first = dt.date.fromisoformat(start).replace(day=1)
    stop = dt.date.fromisoformat(end)
    out = []
    while first < stop:
        nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append((first.isoformat(), min(nxt, stop).isoformat()))
        first = nxt
    return out


def _next_month(first: str) -> str:
    day = dt.date.fromisoformat(first)
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1).isoformat()


def _records(text: str) -> list[dict]:
    """The rows of a response; one without a list of records is an error, not an empty month."""
    records = json.loads(text).get("records")
    if not isinstance(records, list):
        raise ValueError("the response has no list of records")
    return records


def fetch_records(url: str, sleep=time.sleep) -> list[dict]:
    """GET one response and return its ``records``, with the retry rules above."""
    import http.client
    import urllib.error
    import urllib.request

    if url.startswith("file://"):
        # A landed response: nothing to retry.
        with open(url[len("file://"):], encoding="utf-8") as fh:
            return _records(fh.read())
    for attempt in range(ATTEMPTS):
        try:
            with urllib.request.urlopen(url, timeout=120) as response:
                return _records(response.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            if err.code != 429 or attempt == ATTEMPTS - 1:
                raise
            sleep(WAIT_RATE_LIMIT_S)
        except (OSError, http.client.HTTPException):  # refused, reset, timed out or cut short
            if attempt == ATTEMPTS - 1:
                raise
            sleep(WAIT_NETWORK_S)
    return []


class MonthPartition(InputPartition):
    def __init__(self, start: str, end: str):
        super().__init__((start, end))
        self.start, self.end = start, end


class MarketFeedReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.options = options
        self.fields = [f.name for f in schema.fields]

    def partitions(self):
        if self.options.get("months"):
            # An explicit list of months (first days, comma separated), e.g. the pending ones.
            firsts = sorted(m.strip() for m in self.options["months"].split(",") if m.strip())
            return [MonthPartition(*_months(m, _next_month(m))[0]) for m in firsts]
        return [MonthPartition(s, e) for s, e in _months(self.options["start"], self.options["end"])]

    def read(self, partition: MonthPartition):
        url = self.options["url"].format(dataset=self.options["dataset"], start=partition.start, end=partition.end,
                                         area=self.options.get("area", ""))
        payload = self.fields[:-2]
        for position, record in enumerate(fetch_records(url), start=1):
            yield tuple(record.get(name) for name in payload) + (partition.start, position)


class MarketFeedDataSource(DataSource):
    """``format("marketfeed")``: the market API as a partitioned Spark source."""

    @classmethod
    def name(cls) -> str:
        return "marketfeed"

    def schema(self) -> str:
        return payload_schema(self.options["dataset"])

    def reader(self, schema):
        return MarketFeedReader(self.options, schema)


class LoadPartition(InputPartition):
    def __init__(self, run_id: int, dataset: str, month: str):
        super().__init__((run_id, dataset, month))
        self.run_id, self.dataset, self.month = run_id, dataset, month


class MarketLoadsReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        return [LoadPartition(*load) for load in json.loads(self.options["loads"])]

    def read(self, partition: LoadPartition):
        url = self.options["url"].format(dataset=partition.dataset, start=partition.month, end=_next_month(partition.month),
                                         area=self.options.get("area", ""))
        try:
            records = fetch_records(url)
        except Exception as err:  # reported as a row, so that the other months go on
            yield partition.run_id, partition.dataset, 0, None, f"{type(err).__name__}: {err}"
            return
        yield partition.run_id, partition.dataset, 0, None, None
        for position, record in enumerate(records, start=1):
            yield partition.run_id, partition.dataset, position, json.dumps(record), None


class MarketLoadsDataSource(DataSource):
    """``format("marketloads")``: months of several feeds at once, a failed month being a row and not an error.

    Option ``loads`` is a JSON list of [run_id, feed name, first day of the
    month]; ``url`` is the template.  Each load gives a row with ``record_no`` 0,
    whose ``error`` is NULL if the month was fetched, and then its records as JSON.
    """

    @classmethod
    def name(cls) -> str:
        return "marketloads"

    def schema(self) -> str:
        return "run_id BIGINT, dataset STRING, record_no INT, record STRING, error STRING"

    def reader(self, schema):
        return MarketLoadsReader(self.options)


def as_feed_load(records, load_id: int, fetched_at):
    """API rows shaped as a feed load: lineage columns first, then the payload."""
    from pyspark.sql import functions as F

    payload = [c for c in records.columns if c not in ("month", "record_no")]
    return records.select(F.lit(load_id).cast("long").alias("load_id"), "record_no",
                          F.lit(fetched_at).cast("timestamp").alias("fetched_at"), *payload)


def register(spark) -> None:
    """Make the formats ``marketfeed`` and ``marketloads`` available in this session.

    The reader classes are shipped to the Python workers by value, so the
    workers need no installed copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(MarketFeedDataSource)
    spark.dataSource.register(MarketLoadsDataSource)
