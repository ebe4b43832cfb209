"""Exact search for the vectors with the largest inner products.

Vectors are dealt into shards, each with a ball tree.  A search opens the nodes
with the largest upper bound first (query times centre, plus the query's length
times the radius) and drops those that cannot reach the kth best score so far.
Every query first searches one shard; its kth score there goes along as the
bound to beat when it searches the others.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.storage import staged

LEAF = 256
SHARD_ROWS = 16_384
QUERY_BLOCK = 4_096
LOWEST = -(1 << 62)


@dataclass
class Ball:
    """A node: its points' places lie in ``order[low:high]``."""

    low: int
    high: int
    centre: np.ndarray
    radius: float
    children: tuple = ()


class BallTree:
    """Points sorted by id, so that of equal scores the smaller id wins."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[by_id], points[by_id]
        self.order = np.arange(len(ids))
        self.root = self._node(0, len(ids))

    def _node(self, low: int, high: int) -> Ball:
        points = self.points[self.order[low:high]]
        centre = points.mean(axis=0)
        radius = float(np.sqrt(((points - centre) ** 2).sum(axis=1).max()))
        node = Ball(low, high, centre, radius)
        if high - low > LEAF and radius > 0:
            # Split between two far points, at the median.
            a = points[((points - centre) ** 2).sum(axis=1).argmax()]
            b = points[((points - a) ** 2).sum(axis=1).argmax()]
            side = points @ (b - a)
            middle = (high - low) // 2
            self.order[low:high] = self.order[low:high][np.argpartition(side, middle)]
            node.children = (self._node(low, low + middle), self._node(low + middle, high))
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, bounds: np.ndarray):
        """For each query, keys of its best candidates at or above its bound; see ``split``.

        A key is ``score * rows + place``, larger for a better candidate.
        """
        rows = len(self.ids)
        best = np.full((len(queries), k), LOWEST, np.int64)
        floor = bounds.copy()
        lengths = np.sqrt((queries ** 2).sum(axis=1))
        slack = 1e-9 * (1 + lengths * (np.abs(self.points).max() if rows else 0) * queries.shape[1])

        def push(heap, node, active):
            upper = queries[active] @ node.centre + lengths[active] * node.radius + slack[active]
            keep = upper >= floor[active]
            if keep.any():
                heapq.heappush(heap, (-float(upper[keep].max()), node.low, node.high, node, active[keep], upper[keep]))

        heap: list = []
        push(heap, self.root, np.arange(len(queries)))
        while heap:
            *_, node, active, upper = heapq.heappop(heap)
            active = active[upper >= floor[active]]
            if not len(active):
                continue
            if node.children:
                for child in node.children:
                    push(heap, child, active)
                continue
            place = self.order[node.low:node.high]
            scores = np.rint(queries[active] @ self.points[place].T).astype(np.int64)
            keys = scores * rows + (rows - 1 - place)
            keys[query_ids[active][:, None] == self.ids[place]] = LOWEST
            keys = np.concatenate([best[active], keys], axis=1)
            best[active] = top = np.partition(keys, -k, axis=1)[:, -k:]
            floor[active] = np.maximum(floor[active], top.min(axis=1) // rows)
        return best

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids behind keys."""
        return keys // len(self.ids), self.ids[len(self.ids) - 1 - keys % len(self.ids)]


def scaled(vector: Column, scale: float = 64.0) -> Column:
    """Each component as ``floor(scale * x)``; null if a component is null or not finite."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound & (F.size(parts) > 0), F.transform(parts, lambda x: F.floor(x * scale).cast("double")))


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Each query's ``k`` best partners by exact inner product: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as
    doubles; sums must stay below 2**53 and, times 16,384, below 2**62.
    ``is_query`` picks queries by ``vec_id``.  Rows with a null in either column
    take no part.  Rows that repeat a vec_id count once, with the largest
    vector.  Vectors of another length than the query's are not compared.
    Equal scores go to the smaller vec_id; with fewer than ``k`` partners, all
    are returned.
    """
    rows = staged(
        vectors.select(F.col("vec_id").cast("long"), "vector").dropna().groupBy("vec_id")
        .agg(F.max("vector").alias("vector")).withColumn("width", F.size("vector")), "vectors")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    points = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    asked = points.where(is_query).withColumnRenamed("shard", "home")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(blocks)).cast("int"))

    def search(key, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(candidates):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = BallTree(candidates["vec_id"].to_numpy(), np.stack(candidates["vector"].to_numpy()))
        ids = queries["vec_id"].to_numpy()
        keys = tree.search(ids, np.stack(queries["vector"].to_numpy()), k, queries["bound"].to_numpy(np.float64))
        row, column = np.nonzero(keys > LOWEST)
        scores, partners = tree.split(keys[row, column])
        return pd.DataFrame({"query_id": ids[row], "vec_id": partners, "score": scores})

    def searched(queries: DataFrame, candidates: DataFrame) -> DataFrame:
        keys = ["shard", "block", "width"]
        apart = queries.toDF(*queries.columns)  # both sides stem from one table; this renews the columns
        return (apart.groupBy(*keys).cogroup(candidates.groupBy(*keys))
                .applyInPandas(search, "query_id long, vec_id long, score long"))

    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    copies = points.withColumn("block", every_block)
    at_home = staged(searched(asked.withColumn("shard", F.col("home")).withColumn("bound", F.lit(float(LOWEST))),
                              copies), "home-search")
    if shards > 1:
        reached = at_home.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") >= k, F.min("score").cast("double")).alias("kth"))
        others = F.array_except(F.sequence(F.lit(0), F.lit(shards - 1)), F.array("home"))
        elsewhere = (asked.join(reached, "vec_id", "left")
                     .withColumn("bound", F.coalesce("kth", F.lit(float(LOWEST)))).drop("kth")
                     .withColumn("shard", F.explode(others)))
        found = at_home.unionByName(searched(elsewhere, copies))
    else:
        found = at_home
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
