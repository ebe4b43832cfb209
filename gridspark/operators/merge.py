"""Latest-copy-wins merging of keyed records.

The same natural key arrives in many loads (and sometimes twice in one).  The
merge keeps, per key, the copy with the greatest ordering tuple, and the
earliest fetch time of any kept copy as ``created_at``.

It is one ``groupBy`` with ``max_by`` over a struct, so Spark aggregates
partially before the shuffle: a key's copies collapse map-side and only one
row per key and partition crosses the network.  The winning ordering tuple is
returned too (``_version``), which makes later merges of stored rows with new
batches idempotent and order-independent: a replayed old batch can never beat
a newer stored copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED_ORDER = ("fetched_at", "load_id", "record_no")


def latest_wins(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                order: Sequence[str] = FEED_ORDER, created_from: str = "fetched_at",
                keep_version: bool = False) -> DataFrame:
    """One row per key: values of the copy with the greatest ``order`` tuple.

    NULL values of the winning copy are kept (a correction to NULL wins).
    ``created_at`` is the smallest ``created_from`` among the key's copies.
    The winner is ``max`` over one struct that leads with the ordering
    fields; ties on the full ordering only occur between identical copies.
    """
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                       *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)])
    merged = df.groupBy(*keys).agg(F.max(ordered).alias("_win"), F.min(created_from).alias("created_at"))
    cols = [F.col(k) for k in keys] + [F.col("_win")[f"_v{i}"].alias(v) for i, v in enumerate(values)]
    cols.append(F.col("created_at"))
    if keep_version:
        cols.append(F.struct(*[F.col("_win")[f"_o{i}"].alias(c) for i, c in enumerate(order)]).alias("_version"))
    return merged.select(*cols)
