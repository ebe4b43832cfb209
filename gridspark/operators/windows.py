"""Consecutive-hour windows over hourly series, per zone and local day.

A window of ``size`` hours starting at hour h exists when the series holds
h, h+1h, ..., h+(size-1)h.  On a sorted series without duplicate hours that is
exactly ``lead(hour, size-1) == hour + (size-1) hours``, so the search is one
window pass per (zone, local day) - a partition of at most 25 rows - instead
of a self-join or a Python loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_window(series: DataFrame, value: str, size: int = 3, highest: bool = False,
                group: tuple[str, ...] = ("price_area", "local_day"), hour: str = "hour") -> DataFrame:
    """Per group, the run of ``size`` consecutive hours with the lowest mean value.

    With ``highest`` the highest mean wins instead.  Ties go to the earliest
    start.  Groups without any full run give no row.  Output: group columns,
    ``window_start``, ``window_end`` (start plus size hours) and ``window_mean``.
    """
    w = Window.partitionBy(*group).orderBy(hour)
    ahead = F.lead(hour, size - 1).over(w)
    span_ok = ahead == F.col(hour) + F.make_interval(hours=F.lit(size - 1))
    mean = F.avg(value).over(w.rowsBetween(0, size - 1))
    cands = (series.select(*group, hour, value)
             .withColumn("_ok", span_ok).withColumn("_mean", mean)
             .filter(F.col("_ok")))
    rank_value = F.col("_mean") if not highest else -F.col("_mean")
    best = cands.groupBy(*group).agg(
        F.min_by(F.struct(F.col(hour).alias("s"), F.col("_mean").alias("m")),
                 F.struct(rank_value, F.col(hour))).alias("_best"))
    return best.select(*group, F.col("_best.s").alias("window_start"),
                       (F.col("_best.s") + F.make_interval(hours=F.lit(size))).alias("window_end"),
                       F.col("_best.m").alias("window_mean"))


def clock_hour_runs(hours: DataFrame, group: tuple[str, ...] = ("price_area", "local_day"),
                    hour: str = "hour") -> DataFrame:
    """Merge consecutive clock hours into runs ``[start_hour, end_hour)``.

    Classic gaps-and-islands: ``hour - row_number()`` is constant within a run.
    """
    w = Window.partitionBy(*group).orderBy(hour)
    island = F.col(hour) - F.row_number().over(w)
    return (hours.withColumn("_island", island)
            .groupBy(*group, "_island")
            .agg(F.min(hour).alias("start_hour"), (F.max(hour) + 1).alias("end_hour"),
                 F.count(F.lit(1)).alias("hours"))
            .drop("_island"))
