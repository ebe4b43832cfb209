"""Updates and backfills on small made-up feeds: stops, failures and corrections."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest

from gridspark.operators import maintenance as mt
from gridspark.operators import rollups, tables
from gridspark.plans import loading, maintenance
from gridspark.plans.market import KEYED_TABLES
from gridspark.schemas import FEED_SCHEMAS
from gridspark.session import checkpoint_dir
from tests.conftest import assert_same_rows


def at(day: int, hour: int = 0, month: int = 10) -> dt.datetime:
    return dt.datetime(2025, month, day, hour)


# Made-up loads: 1 to 5 came first, 6 to 10 later with corrections, repeats and new hours.
FEEDS = {
    "load_runs": [
        (1, "co2", at(1).date(), "ok", at(10), at(10), None), (6, "co2", at(1).date(), "ok", at(20), at(20), None),
        (4, "co2", at(1, month=9).date(), "failed", at(9), None, "busy"),
        (7, "co2", at(1, month=9).date(), "failed", at(20), None, "still busy"),
        (8, "co2", at(1, month=9).date(), "ok", at(21), at(21), None),
        (9, "consumption", at(1, month=8).date(), "ok", at(20), at(20), None)],
    "spot_price_feed": [],
    "day_ahead_price_feed": [(2, 1, at(10), "2025-10-02T00:00:00", "A", 100.0), (2, 2, at(10), "2025-10-02T00:15:00", "A", 200.0)],
    "production_forecast_feed": [(3, 1, at(10), "2025-10-02T00:00:00", "A", "Solar", 5.0), (3, 2, at(10), "2025-10-02T00:00:00", "A", "solar ", 6.0)],
    "co2_feed": [(1, 1, at(10), "2025-10-02T00:00:00", "A", 50.0), (1, 2, at(10), "2025-10-02T00:05:00", "A", 70.0),
                 (6, 1, at(20), "2025-10-02T00:00:00", "A", 60.0), (6, 2, at(20), "2025-10-02T00:05:00", "A", 70.0),
                 (6, 3, at(20), "2025-10-03T00:00:00", "A", None), (6, 4, at(20), "soon", "A", 1.0), (6, 5, at(20), "2025-10-03T00:00:00", None, 0.1),
                 (8, 1, at(21), "2025-09-02T00:00:00", "A", 10.0)],
    "consumption_feed": [(5, 1, at(10), "2025-08-02T00:00:00", 7, "Flat", "Other", 1.0),
                         (9, 1, at(20), "2025-08-02T00:00:00", 7, "Flat", "Other", None),
                         (9, 2, at(20), "2025-08-02T01:00:00", 7, "Flat", "Other", 3.0)],
    "weather_payloads": [], "gas_fetches": [],
}


@pytest.fixture(scope="module")
def base(spark):
    folder = f"{checkpoint_dir(spark)}/feeds-{uuid.uuid4().hex}"
    for name, rows in FEEDS.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def content(spark, folder) -> dict[str, list]:
    found = {name: tables.read_table(spark, f"{folder}/{name}").collect() for name in (*KEYED_TABLES, *rollups.ROLLUPS)}
    found["rejected"] = spark.read.parquet(f"{folder}/rejected_records").collect()
    return {name: [tuple(r) for r in rows] for name, rows in found.items()}


def test_a_stopped_update_can_be_repeated(spark, base, monkeypatch):
    """Stops before or after each kind of step; the last run also has a later end."""
    whole, stopped = (f"{checkpoint_dir(spark)}/nightly-{uuid.uuid4().hex}" for _ in range(2))
    counts = sorted(map(tuple, maintenance.nightly_update(spark, base, at(15), at(25), whole).collect()))
    assert counts == [("co2_emissions", at(1, month=9).date(), 1, 0), ("co2_emissions", at(1).date(), 1, 1),
                      ("private_consumption", at(1, month=8).date(), 1, 1)]

    def stop_after(module, name: str, calls: int):
        step, left = getattr(module, name), [calls]

        def run(*args, **kwargs):
            left[0] -= 1
            if left[0] < 0:
                raise InterruptedError
            return step(*args, **kwargs)

        return module, name, run

    for module, name, calls, until in ((mt, "replace_buckets", 2, 25), (mt, "refresh_touched", 0, 20), (mt, "keep_values", 1, 20),
                                       (tables, "_make_current", 3, 25)):
        with monkeypatch.context() as patch:
            patch.setattr(*stop_after(module, name, calls))
            with pytest.raises(InterruptedError):
                maintenance.nightly_update(spark, base, at(15), at(until), stopped)
    again = maintenance.nightly_update(spark, base, at(15), at(25), stopped)
    assert sorted(map(tuple, again.collect())) == counts
    expected = content(spark, whole)
    for name, rows in content(spark, stopped).items():
        assert_same_rows(rows, expected[name])
    # A finished update can be repeated too, and agrees with building everything at once.
    assert sorted(map(tuple, maintenance.nightly_update(spark, base, at(15), at(25), whole).collect())) == counts
    built = f"{checkpoint_dir(spark)}/built-{uuid.uuid4().hex}"
    maintenance.build_tables(spark, base, built)
    again = content(spark, whole)
    for name, rows in content(spark, built).items():
        assert_same_rows(again[name], rows)
        assert_same_rows(again[name], expected[name])


def test_backfill_records_each_month_and_resumes(spark, base, monkeypatch):
    folder = f"{checkpoint_dir(spark)}/backfill-{uuid.uuid4().hex}"

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:  # rows are stored, their outcomes aren't
        patch.setattr(loading, "_record", stop)
        with pytest.raises(InterruptedError):
            loading.backfill_run(spark, base, at(15), folder)
    assert not tables.exists(spark, f"{folder}/load_outcomes")
    report = {(r["dataset"], r["month"]): (r["status"], r["records"], r["valid"])
              for r in loading.backfill_run(spark, base, at(15), folder).collect()}
    pending = maintenance.backfill_months(spark, base, at(15)).collect()
    assert report.keys() == {(r["dataset"], r["month"]) for r in pending}
    october, september, august = at(1).date(), at(1, month=9).date(), at(1, month=8).date()
    # September's first answer failed; that a later one succeeded doesn't count for this run.
    assert {k: v for k, v in report.items() if v != ("failed", 0, 0)} == {("co2", october): ("ok", 5, 3), ("consumption", august): ("ok", 2, 2)}
    assert report["co2", september] == ("failed", 0, 0)
    stored = tables.read_table(spark, f"{folder}/co2_emissions").select("ts", "co2_g_per_kwh")
    assert sorted(map(tuple, stored.collect()), key=str) == [(at(2), 60.0), (at(2) + dt.timedelta(minutes=5), 70.0), (at(3), None)]

    loaded = []
    monkeypatch.setattr(loading, "store_loads", lambda spark, base, loads, folder: (
        loaded.extend(loads.collect()), loads.selectExpr("*", "0L AS records", "0L AS valid"))[1])
    again = loading.backfill_run(spark, base, at(15), folder)
    assert {(r["dataset"], r["month"]): (r["status"], r["records"], r["valid"]) for r in again.collect()} == report
    assert {r["status"] for r in loaded} == {"failed"} and len(loaded) == len(report) - 2


def test_rejected_records_hold_every_field_and_are_stored_once(spark, base):
    folder = f"{checkpoint_dir(spark)}/rejected-{uuid.uuid4().hex}"
    for _ in range(2):
        found = maintenance.rejected_records(spark, base, folder).collect()
        assert {(r["dataset"], r["load_id"], r["record_no"], r["fetched_at"]): (r["reason"], json.loads(r["record"])) for r in found} == {
            ("production_forecast", 3, 2, at(10)): ("unknown_type", {
                "HourUTC": "2025-10-02T00:00:00", "PriceArea": "A", "ForecastType": "solar ", "ForecastDayAhead": 6.0}),
            ("co2", 6, 4, at(20)): ("bad_time", {"Minutes5UTC": "soon", "PriceArea": "A", "CO2Emission": 1.0}),
            ("co2", 6, 5, at(20)): ("missing_key", {"Minutes5UTC": "2025-10-03T00:00:00", "PriceArea": None, "CO2Emission": 0.1})}
        assert len(found) == 3
