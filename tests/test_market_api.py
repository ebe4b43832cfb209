"""The market API source reads one partition per month and keeps every record."""

from __future__ import annotations

import json
import os
import tempfile

from gridspark.operators import tables
from gridspark.sources import market_api


def test_months_split_the_range():
    assert market_api._months("2025-09-01", "2025-11-01") == [("2025-09-01", "2025-10-01"), ("2025-10-01", "2025-11-01")]
    assert market_api._months("2025-10-01", "2025-10-01") == []


def test_reads_landed_responses_month_by_month(spark):
    folder = tempfile.mkdtemp(prefix="api-")
    # Made-up API responses for two months; one record has a NULL area.
    responses = {
        "2025-09-01": [{"Minutes5UTC": "2025-09-30T23:55:00", "PriceArea": "DK1", "CO2Emission": 101.5}],
        "2025-10-01": [{"Minutes5UTC": "2025-10-01T00:00:00", "PriceArea": "DK2", "CO2Emission": 88.0},
                       {"Minutes5UTC": "2025-10-01T00:05:00", "PriceArea": None, "CO2Emission": 87.0}],
    }
    for month, records in responses.items():
        with open(os.path.join(folder, f"co2_feed-{month}.json"), "w") as fh:
            json.dump({"records": records}, fh)
    market_api.register(spark)
    df = (spark.read.format("marketfeed").option("dataset", "co2_feed").option("start", "2025-09-01")
          .option("end", "2025-11-01").option("url", f"file://{folder}/{{dataset}}-{{start}}.json").load())
    assert df.rdd.getNumPartitions() == 2
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("2025-09-30T23:55:00", "DK1", 101.5, "2025-09-01", 1),
                    ("2025-10-01T00:00:00", "DK2", 88.0, "2025-10-01", 1),
                    ("2025-10-01T00:05:00", None, 87.0, "2025-10-01", 2)]
    from gridspark.operators import ingest

    feed = market_api.as_feed_load(df, 7, "2025-10-02 03:00:00")
    merged = ingest.merge_co2(ingest.normalise_co2(feed)).collect()
    assert len(merged) == 2                      # the NULL-area record is quarantined


def test_rate_limits_are_retried_then_other_errors_raise(monkeypatch):
    import urllib.error

    calls, waits = [], []

    def fake_open(url, timeout):
        calls.append(url)
        if len(calls) < 3:
            raise urllib.error.HTTPError(url, 429, "rate limited", None, None)
        raise urllib.error.HTTPError(url, 500, "server error", None, None)

    monkeypatch.setattr("urllib.request.urlopen", fake_open)
    try:
        market_api.fetch_records("http://example.invalid/x", sleep=waits.append)
    except urllib.error.HTTPError as err:
        assert err.code == 500
    assert waits == [70, 70] and len(calls) == 3


def test_a_response_without_records_is_an_error_and_timeouts_are_retried(monkeypatch):
    import io
    import urllib.request

    import pytest

    # Made-up answers: a timeout, then a body without records, then a month that really is empty.
    answers = [TimeoutError(), b'{"error": "busy"}', b'{"records": []}']

    def answer(url, timeout):
        value = answers.pop(0)
        if isinstance(value, Exception):
            raise value
        return io.BytesIO(value)

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    waits = []
    with pytest.raises(ValueError, match="records"):
        market_api.fetch_records("http://example.invalid/x", sleep=waits.append)
    assert waits == [60]
    assert market_api.fetch_records("http://example.invalid/x", sleep=waits.append) == []


def test_backfill_loads_pending_months_and_records_them(spark):
    import datetime as dt
    import uuid

    from gridspark.plans.loading import load_pending_months
    from gridspark.session import checkpoint_dir

    folder = tempfile.mkdtemp(prefix="api-")
    # Made-up API responses: a month of emissions, an empty month of prices, and one that is no valid response.
    responses = {
        "co2_feed-2025-09-01": {"records": [{"Minutes5UTC": "2025-09-30T23:55:00", "PriceArea": "DK1", "CO2Emission": 101.5},
                                            {"Minutes5UTC": "2025-09-30T23:55:00", "PriceArea": "DK1", "CO2Emission": 99},
                                            {"Minutes5UTC": "2025-09-30T23:50:00", "PriceArea": None, "CO2Emission": 1.5}]},
        "day_ahead_price_feed-2025-11-01": {"records": []},
        "consumption_feed-2025-09-01": {"error": "busy"},
    }
    for name, body in responses.items():
        with open(os.path.join(folder, f"{name}.json"), "w") as fh:
            json.dump(body, fh)
    september, october, november = (dt.date(2025, m, 1) for m in (9, 10, 11))
    pending = spark.createDataFrame([("co2", september), ("co2", october), ("day_ahead", november), ("consumption", september)],
                                    "dataset string, month date")
    work = f"{checkpoint_dir(spark)}/bf-{uuid.uuid4().hex}"
    outcomes = load_pending_months(spark, pending, f"file://{folder}/{{dataset}}-{{start}}.json", work, first_run_id=100)
    found = {(r["dataset"], r["month"]): (r["status"], r["records"], r["valid"]) for r in outcomes.collect()}
    assert found == {("co2", september): ("ok", 3, 2), ("co2", october): ("failed", 0, 0),
                     ("day_ahead", november): ("ok", 0, 0), ("consumption", september): ("failed", 0, 0)}
    stored = tables.read_table(spark, f"{work}/co2_emissions").collect()
    assert [(r["price_area"], r["co2_g_per_kwh"]) for r in stored] == [("DK1", 99.0)]   # last record wins
    assert spark.read.parquet(f"{work}/load_outcomes").count() == 4
    rejected = spark.read.parquet(f"{work}/rejected_records").collect()
    assert [(r["load_id"], r["record_no"], r["reason"], json.loads(r["record"])["CO2Emission"]) for r in rejected] == [
        (100, 3, "missing_key", 1.5)]
