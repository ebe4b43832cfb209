"""What to do with stored backtest predictions: error figures, and a CSV copy for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FORECASTERS = ("naive", "seasonal", "linear", "boosted")
PREDICTIONS_SCHEMA = ("price_area string, ts timestamp, fold int, actual double, naive double, seasonal double, "
                      "linear double, boosted double")


def mae_by_year(predictions: DataFrame) -> DataFrame:
    """Mean absolute error of each forecaster per zone and UTC year; a NULL year stands for all years.

    Hours without a price or without that forecast don't count.
    """
    long = predictions.select("price_area", "ts", "actual", F.inline(F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(name).alias("prediction")) for name in FORECASTERS])))
    long = long.filter(F.col("prediction").isNotNull() & F.col("actual").isNotNull())
    err = F.abs(F.col("prediction") - F.col("actual"))
    agg = long.groupBy("price_area", "model", F.year("ts").alias("year")).agg(
        F.sum(err).alias("_s"), F.count(F.lit(1)).alias("n"))
    total = agg.groupBy("price_area", "model").agg(F.sum("_s").alias("_s"), F.sum("n").alias("n")).select(
        "price_area", "model", F.lit(None).cast("int").alias("year"), "_s", "n")
    both = agg.select("price_area", "model", F.col("year").cast("int"), "_s", "n").unionByName(total)
    return both.select("price_area", "model", "year", (F.col("_s") / F.col("n")).alias("mae"),
                       F.col("n").cast("long").alias("n"))


def export_predictions(predictions: DataFrame, folder: str) -> None:
    """Write predictions as CSV files with a header into a new folder; an existing one is an error."""
    predictions.select("price_area", "ts", "fold", "actual", *FORECASTERS).write.csv(folder, header=True)


def read_exported(spark: SparkSession, folder: str) -> DataFrame:
    """The predictions of ``export_predictions``, unchanged; a malformed line is an error."""
    return spark.read.schema(PREDICTIONS_SCHEMA).csv(folder, header=True, mode="FAILFAST")
