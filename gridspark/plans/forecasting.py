"""Forecasting jobs: features, folds, baselines, backtests, training, scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.timeutil import local_day, to_instant
from gridspark.operators import backtests, models
from gridspark.operators import features as feat
from gridspark.operators.tables import exists, input_fingerprint, remove_own_folder
from gridspark.plans.market import MarketData
from gridspark.session import checkpoint_dir, ensure_spark_checkpointing, run_folder


def _as_of(m: MarketData, as_of):
    return m.clock() if as_of is None else to_instant(as_of)


def _wide(m: MarketData) -> DataFrame:
    return feat.weather_wide(m.weather_forecasts)


def _gas_daily(m: MarketData) -> DataFrame:
    days = m.prices_hourly.select(local_day("hour").alias("local_day"))
    return feat.gas_asof_daily(m.gas_prices, days)


def _gas_between(m: MarketData, start: Column, end: Column) -> DataFrame:
    """As ``_gas_daily`` for the local days from ``start`` to ``end``, whether or not they have prices yet."""
    ends = F.explode(F.array(local_day(start), local_day(end)))
    return feat.gas_asof_daily(m.gas_prices, m.spark.range(1).select(ends.alias("local_day")))


def _training(m: MarketData) -> DataFrame:
    return feat.training_features(m.prices_hourly, _wide(m), _gas_daily(m))


def weather_wide(spark: SparkSession, base: str) -> DataFrame:
    return _wide(MarketData(spark, base))


def gas_asof_daily(spark: SparkSession, base: str) -> DataFrame:
    return _gas_daily(MarketData(spark, base))


def price_lags(spark: SparkSession, base: str) -> DataFrame:
    return feat.price_lags(MarketData(spark, base).prices_hourly)


def training_features(spark: SparkSession, base: str) -> DataFrame:
    return _training(MarketData(spark, base))


def prediction_features(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Model inputs for hours with or without a price.

    By default from the first priced hour to 24 hours after the last: later
    hours have no price a day before them yet, which the model needs.
    """
    m = MarketData(spark, base)
    hours = m.prices_hourly
    lo = hours.agg(F.min("hour")).scalar() if start is None else to_instant(start)
    hi = hours.agg(F.max("hour")).scalar() + F.expr("INTERVAL 25 HOURS") if end is None else to_instant(end)
    return feat.prediction_features(hours, _wide(m), _gas_between(m, lo, hi), lo, hi)


def feature_parity(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Disagreements between training and prediction features, by default over all priced hours."""
    m = MarketData(spark, base)
    hours = m.prices_hourly
    lo = hours.agg(F.min("hour")).scalar() if start is None else to_instant(start)
    hi = hours.agg(F.max("hour")).scalar() + F.expr("INTERVAL 1 HOUR") if end is None else to_instant(end)
    wide = _wide(m)
    training = feat.training_features(m.prices_hourly, wide, _gas_daily(m))
    prediction = feat.prediction_features(m.prices_hourly, wide, _gas_between(m, lo, hi), lo, hi)
    return feat.feature_parity(training, prediction, lo, hi)


def walk_forward_folds(spark: SparkSession, base: str) -> DataFrame:
    return feat.walk_forward_folds(_training(MarketData(spark, base)))


def naive_baselines(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    m = MarketData(spark, base)
    return feat.naive_baselines(feat.price_lags(m.prices_hourly), _as_of(m, as_of))


# -- learned forecasters and the backtest --------------------------------------------------------


BACKTEST_FEEDS = ["spot_price_feed", "day_ahead_price_feed", "weather_payloads", "gas_fetches"]


def _checkpointed_training(m: MarketData) -> DataFrame:
    """Training features written to the shared checkpoint folder.

    Many fits read the frame; the checkpoint cuts its lineage (merges, joins,
    windows) so each fit scans a stored table instead of replanning it.
    """
    ensure_spark_checkpointing(m.spark)
    return _training(m).checkpoint()


def linear_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares forecasts for every fold's test month, per zone."""
    m = MarketData(spark, base)
    training = _checkpointed_training(m)
    return models.linear_forecast(training, feat.walk_forward_folds(training))


def _backtest_path(spark: SparkSession, base: str, name: str, extra: str = "") -> str:
    tag = input_fingerprint(spark, [f"{base.rstrip('/')}/{f}.parquet" for f in BACKTEST_FEEDS],
                            extra + repr(sorted(models.BOOSTING.items())))
    return f"{checkpoint_dir(spark)}/backtests/{name}-{tag}"


def _run_backtest(spark: SparkSession, base: str, path: str) -> None:
    m = MarketData(spark, base)
    training = _checkpointed_training(m)
    folds = feat.walk_forward_folds(training)
    linear = models.linear_forecast(training, folds)
    boosted, importances = models.boosted_forecast(training, folds)
    tests = models.test_rows(training, folds).select(
        "price_area", "ts", "fold", F.col("target_price").alias("actual"), F.col("price_lag_24h").alias("naive"),
        F.col("price_lag_168h").alias("seasonal"))
    out = (tests.join(linear.drop("fold"), ["price_area", "ts"], "left")
           .join(boosted.drop("fold"), ["price_area", "ts"], "left"))
    staging = run_folder(spark, "backtest-staging")
    importances.write.mode("overwrite").parquet(f"{staging}/importance")
    out.write.mode("overwrite").partitionBy("fold").parquet(f"{staging}/predictions")
    # Swap in only a fully written result.
    spark.read.parquet(f"{staging}/importance").write.mode("overwrite").parquet(f"{path}/importance")
    spark.read.parquet(f"{staging}/predictions").write.mode("overwrite").partitionBy("fold").parquet(
        f"{path}/predictions")
    spark.range(1).write.mode("overwrite").parquet(f"{path}/_complete")
    remove_own_folder(spark, staging)


def walk_forward_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Naive, seasonal, linear and boosted forecasts on the same out-of-sample hours.

    Predictions are stored once per input (partitioned by fold) under the
    shared checkpoint folder and read back by the analysis jobs.
    """
    path = _backtest_path(spark, base, "walk_forward")
    if not exists(spark, f"{path}/_complete"):
        _run_backtest(spark, base, path)
    stored = spark.read.parquet(f"{path}/predictions")
    return stored.select("price_area", "ts", F.col("fold").cast("int").alias("fold"), "actual", "naive",
                         "seasonal", "linear", "boosted")


def boosted_forecast(spark: SparkSession, base: str) -> DataFrame:
    return walk_forward_backtest(spark, base).select("price_area", "ts", "fold", "boosted").filter(
        F.col("boosted").isNotNull())


def backtest_mae(spark: SparkSession, base: str) -> DataFrame:
    """MAE of each forecaster per zone, per UTC year and over all years."""
    return backtests.mae_by_year(walk_forward_backtest(spark, base))


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Gain share of each input in the last fold's boosted model, per zone.

    Taken from the stored backtest of the same input if there is one; otherwise
    only that fold is fitted.
    """
    path = _backtest_path(spark, base, "walk_forward")
    if exists(spark, f"{path}/_complete"):
        imp = spark.read.parquet(f"{path}/importance")
    else:
        training = _checkpointed_training(MarketData(spark, base))
        last = feat.walk_forward_folds(training).where(F.col("fold") == feat.FOLDS)
        _, imp = models.boosted_forecast(training, last)
    from pyspark.sql import Window

    rank = F.row_number().over(Window.partitionBy("price_area").orderBy(F.col("gain_share").desc(), "feature"))
    return imp.select("price_area", "feature", rank.cast("int").alias("rank"),
                      F.round(F.col("gain_share") * 100, 1).alias("pct"))


def ceiling_ablation(spark: SparkSession, base: str) -> DataFrame:
    """Boosted backtest with and without the grid's own wind and solar forecasts.

    Both variants run on the rows where those forecasts exist, so the
    difference in error measures what the extra inputs are worth.  All fits of
    both variants run in one stage.
    """
    m = MarketData(spark, base)
    training = _checkpointed_training(m)
    folds = feat.walk_forward_folds(training)
    grid = m.production_forecasts.select(
        "price_area", "ts", (F.col("wind_onshore_mw") + F.col("wind_offshore_mw")).alias("grid_wind_mw"),
        F.col("solar_mw").alias("grid_solar_mw")).filter(
        F.col("grid_wind_mw").isNotNull() & F.col("grid_solar_mw").isNotNull())
    restricted = training.join(grid, ["price_area", "ts"], "inner").checkpoint()
    monthly = restricted.groupBy("price_area", F.trunc(F.to_date("ts"), "month").alias("m")).agg(
        F.count(F.lit(1)).alias("c"))
    rfolds = (folds.select("price_area", "fold", "test_start")
              .join(monthly.withColumnRenamed("price_area", "_a"),
                    (F.col("price_area") == F.col("_a")) & (F.col("m") < F.col("test_start")), "left")
              .groupBy("price_area", "fold", "test_start").agg(F.coalesce(F.sum("c"), F.lit(0)).alias("train_rows"))
              .checkpoint())
    base_fits, grid_fits = (
        models.fold_fits(restricted, rfolds, numeric).where("ts is not null").select(
            "price_area", "ts", F.lit(variant).alias("variant"), "boosted")
        for variant, numeric in (("base", feat.NUMERIC_FEATURES),
                                 ("with_grid", feat.NUMERIC_FEATURES + ["grid_wind_mw", "grid_solar_mw"])))
    preds = base_fits.unionByName(grid_fits).checkpoint()
    scored = preds.join(restricted.select("price_area", "ts", "target_price"), ["price_area", "ts"])
    return scored.groupBy("price_area", "variant").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("boosted") - F.col("target_price"))).alias("mae"))


def train_price_model(spark: SparkSession, base: str, as_of=None, registry: str | None = None) -> DataFrame:
    """Fit the boosted model per zone on all history before ``as_of`` and register it.

    ``registry`` is the folder holding saved models and the registry table;
    by default a fresh folder under the shared checkpoint folder.  A version
    that already exists for a zone is never overwritten: that zone fails.
    """
    from gridspark.operators import registry as reg

    m = MarketData(spark, base)
    folder = registry or run_folder(spark, "models")
    return reg.train_and_register(spark, _checkpointed_training(m), _as_of(m, as_of), folder)


def score_day_ahead(spark: SparkSession, base: str, as_of=None, registry: str | None = None) -> DataFrame:
    """Score tomorrow (local) per zone with its newest model, after a full-coverage gate.

    ``as_of`` defaults to the newest live weather fetch (the morning run).
    Without a ``registry`` folder, models are first trained into a fresh one.
    Receipts are appended insert-only to ``{registry}/receipts``.
    """
    from gridspark.operators import registry as reg

    m = MarketData(spark, base)
    if as_of is None:
        # The morning run scores after the day's live weather fetch, so
        # without an explicit clock the newest live weather fetch is used.
        live = m.feeds.weather_payloads.filter(F.col("feed") == "forecast")
        clock = live.agg(F.max("fetched_at")).scalar()
    else:
        clock = to_instant(as_of)
    folder = registry
    if folder is None:
        folder = run_folder(spark, "models")
        reg.train_and_register(spark, _checkpointed_training(m), clock, folder)
    gas = _gas_between(m, clock, clock + F.expr("INTERVAL 2 DAYS"))
    return reg.score_day_ahead(spark, m.prices_hourly, _wide(m), gas, clock, folder, m.prediction_receipts)
