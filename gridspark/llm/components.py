"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.storage import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node of ``edges`` (a, b).

    Each round ties all neighbours of a node to the smallest of them, first the
    larger ones, then the smaller ones, until every component is a star.  Rounds
    grow with the logarithm of the longest path.  Only counts reach the driver.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = staged(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        links = staged(smaller.select("a", F.col("least").alias("b"))
                       .unionByName(smaller.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .distinct(), "links")
    roots = links.select("b").distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("root"))))
