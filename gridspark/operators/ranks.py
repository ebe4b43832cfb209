"""Exact positions in sorted groups of any size.

A window would put each group into one task.  Here rows are sorted into range
partitions; a row's position is its place in its partition plus the group's
rows in the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.session import run_folder


def numbered(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``df`` with ``place``, each row's position from 0 in its group by ``order``, and ``places``, the group's rows.

    Nulls come first and form a group of their own.  Rows that tie in all of
    ``order`` get different places in any order.  The sorted rows are written to
    the shared work folder once, so a lost executor can't renumber them.
    """
    spark, keys = df.sparkSession, [*group, *order]
    path = run_folder(spark, "numbered")
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
     .write.parquet(path))
    rows = spark.read.parquet(path)
    parts = rows.groupBy(*group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    one_group = Window.partitionBy(*(group or [F.lit(0)]))
    before = one_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *(F.col(c).alias(f"_{i}") for i, c in enumerate(group)), F.col("_part").alias("_where"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(one_group).alias("places"))
    same = F.col("_part") == F.col("_where")
    for i, column in enumerate(group):
        same &= F.col(column).eqNullSafe(F.col(f"_{i}"))
    return rows.join(parts, same).select(*df.columns, (F.col("_row") + F.col("_shift")).alias("place"), "places")
