"""Physical plans: scans are pruned, filters pushed, and no Python UDF in the hot path."""

from __future__ import annotations

from gridspark.plans import briefings, dashboard
from tests.conftest import data_dir


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scans_read_only_needed_columns(spark):
    from gridspark.plans import monitoring

    text = plan(monitoring.latest_model_version(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<price_area:string,model_version:string>" in text


def test_compaction_rewrites_old_months_only(spark):
    import uuid

    from pyspark.sql import functions as F

    from gridspark.operators import maintenance, tables
    from gridspark.session import checkpoint_dir

    path = f"{checkpoint_dir(spark)}/c-{uuid.uuid4().hex}"
    rows = spark.sql("""select timestamp'2025-01-15' ts, 1 municipality_code, date'2025-01-01' ts_month
                        union all select timestamp'2025-05-15', 1, date'2025-05-01'""")
    tables.replace_months(spark, path, rows, "ts_month", ["2025-01-01", "2025-05-01"])
    before = set(tables.read_table(spark, path).inputFiles())
    assert maintenance.compact_months(spark, path, F.to_timestamp(F.lit("2025-06-01 00:00:00"))) == 1
    after = tables.read_table(spark, path)
    assert {r["ts"].month for r in after.collect()} == {1, 5}
    assert len(before & set(after.inputFiles())) == 1          # the recent month kept its file
    assert all("2025-01-01" in folder for folder in tables.superseded_folders(spark, path))


def test_questions_are_answered_from_stored_rollups(spark):
    import uuid

    from gridspark.plans.maintenance import build_tables
    from gridspark.session import checkpoint_dir
    from tests.conftest import assert_same_rows

    base, folder = data_dir("sf0.001"), f"{checkpoint_dir(spark)}/roll-{uuid.uuid4().hex}"
    build_tables(spark, base, folder)
    for job, rollup in ((dashboard.negative_price_hours, "prices_hourly"), (dashboard.price_heatmap, "prices_hourly"),
                        (dashboard.daily_price_trend, "prices_daily"), (dashboard.daily_co2_trend, "co2_daily"),
                        (dashboard.consumption_by_municipality, "consumption_daily_municipality")):
        stored = job(spark, base, tables=folder)
        scanned = [path for path in stored.inputFiles() if "load_runs" not in path]   # the ledger is the clock
        assert scanned and all(f"{folder}/{rollup}/" in path for path in scanned), job.__name__
        assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in job(spark, base).collect()])


def test_no_python_udfs_in_dashboard_and_briefing_jobs(spark):
    base = data_dir("sf0.001")
    for job in (dashboard.kpi_summary, dashboard.duration_curve, briefings.evening_briefing,
                briefings.expensive_day_alert, dashboard.top_municipalities):
        text = plan(job(spark, base))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_top_k_is_a_distributed_top_k(spark):
    text = plan(dashboard.top_municipalities(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_table_scan_prunes_months_and_pushes_filters(spark):
    import uuid

    from gridspark.operators import tables
    from gridspark.plans.maintenance import build_tables
    from gridspark.session import checkpoint_dir

    folder = f"{checkpoint_dir(spark)}/scan-{uuid.uuid4().hex}"
    build_tables(spark, data_dir("sf0.001"), folder)
    df = tables.scan_table(spark, f"{folder}/spot_prices", "2025-10-01T00:00:00", "2025-10-02T00:00:00", "DK1")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(ts_month" in text
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(price_area)" in text and "EqualTo(price_area,DK1)" in text
    rows = df.collect()
    assert rows and all(r["price_area"] == "DK1" for r in rows)
    assert min(r["ts"] for r in rows).isoformat() >= "2025-10-01" and max(r["ts"] for r in rows).isoformat() < "2025-10-02"
