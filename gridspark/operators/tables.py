"""Keyed Parquet tables: idempotent upserts partitioned by UTC month.

Parquet has no MERGE, so an upsert rewrites the months a batch touches: it
merges their stored rows with the batch (greatest ``_version`` wins, the
earliest ``created_at`` is kept).  Replaying an old batch after a restart, or
batches in any order, gives the same table.

A table folder holds

- ``data/write=<id>/<month column>=<month>``: the rows of a month as one write
  left them; these folders never change;
- ``current/<number>.json``: which write holds each month, newest number last.

A write becomes visible when its list of months is renamed into place, all
months at once.  If it stops before that, readers still see the old months and
the write can simply be run again.  Each table expects one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspark.functions.timeutil import to_instant, utc_month
from gridspark.session import run_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging output)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def input_fingerprint(spark: SparkSession, paths: Sequence[str], extra: str = "") -> str:
    """A short tag that changes when any input's size or modification time does."""
    h = hashlib.sha1(extra.encode())
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"{path}:missing".encode())
            continue
        status = fs.getFileStatus(p)
        length = fs.getContentSummary(p).getLength()
        h.update(f"{path}:{length}:{status.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def merge_versions(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: values of the greatest ``_version``, the earliest ``created_at``."""
    payload = F.struct(*[F.col(v) for v in values], F.col("_version"))
    out = df.groupBy(*keys).agg(F.max_by(payload, F.col("_version")).alias("_w"),
                                F.min("created_at").alias("created_at"))
    return out.select(*keys, *[F.col("_w")[v].alias(v) for v in values], "created_at",
                      F.col("_w._version").alias("_version"))


def _current(spark: SparkSession, path: str) -> tuple[int, dict] | None:
    """Number and content of the newest list of months, or None if nothing was ever written."""
    lists = [name for name in _names(spark, f"{path}/current") if name.endswith(".json")]
    if not lists:
        return None
    text = spark.read.text(f"{path}/current/{lists[-1]}", wholetext=True).first()[0]
    return int(lists[-1].removesuffix(".json")), json.loads(text)


def months_of(df: DataFrame, month: Column | str) -> list[str]:
    """The distinct months of a frame as text; a few hundred at most, however many rows."""
    column = F.col(month) if isinstance(month, str) else month
    return sorted(r[0] for r in df.select(column.cast("string").alias("m")).distinct().collect() if r[0])


def read_table(spark: SparkSession, path: str, months: Collection[str] | None = None) -> DataFrame | None:
    """The stored table, or only the given months of it; None if nothing was ever written."""
    found = _current(spark, path)
    if found is None:
        return None
    schema = StructType.fromJson(found[1]["schema"])
    folders = [f"{path}/data/write={write}/{found[1]['column']}={month}"
               for month, write in sorted(found[1]["months"].items()) if months is None or month in months]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders).select(*schema.names)


def stored_bytes(spark: SparkSession, path: str, months: Collection[str]) -> int:
    """Size of the given months' files."""
    _, state = _current(spark, path)
    total = 0
    for month in months:
        fs, folder = _fs(spark, f"{path}/data/write={state['months'][month]}/{state['column']}={month}")
        total += fs.getContentSummary(folder).getLength()
    return total


def _write_months(spark: SparkSession, path: str, rows: DataFrame, column: str) -> dict[str, str]:
    """Write rows by month, not visible to readers yet; returns each month with the name of this write."""
    write, prefix = "w" + uuid.uuid4().hex, f"{column}="
    rows.write.partitionBy(column).parquet(f"{path}/data/write={write}")
    return {name.removeprefix(prefix): write for name in _names(spark, f"{path}/data/write={write}") if name.startswith(prefix)}


def _make_current(spark: SparkSession, path: str, column: str, schema: StructType, months: dict[str, str], number: int) -> None:
    """Switch readers to a new list of months, all at once."""
    text = json.dumps({"column": column, "schema": schema.jsonValue(), "months": months})
    fs, draft = _fs(spark, f"{path}/current/_{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    _, final = _fs(spark, f"{path}/current/{number:010d}.json")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another writer changed {path} at the same time; run this write again")


def replace_months(spark: SparkSession, path: str, rows: DataFrame, column: str, months: Collection[str]) -> None:
    """Replace the given months by ``rows``, which hold no others; months without rows disappear."""
    number, state = _current(spark, path) or (0, {"months": {}})
    kept = {month: by for month, by in state["months"].items() if month not in months}
    if months:
        kept |= _write_months(spark, path, rows, column)
    _make_current(spark, path, column, rows.schema, kept, number + 1)


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Month folders that no reader needs any more once jobs started before the last write have ended."""
    found = _current(spark, path)
    if found is None:
        return []
    used = {f"write={write}/{found[1]['column']}={month}" for month, write in found[1]["months"].items()}
    every = [f"{write}/{month}" for write in _names(spark, f"{path}/data")
             for month in _names(spark, f"{path}/data/{write}") if "=" in month]
    return [f"{path}/data/{folder}" for folder in every if folder not in used]


def staged_rows(spark: SparkSession, rows: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Run a plan once, into a folder of the shared work folder; returns its rows and that folder."""
    folder = run_folder(spark, name)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder), folder


def upsert(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str], values: Sequence[str],
           time_col: str = "ts", by_time: bool = False) -> list[str]:
    """Merge a batch (keys, values, created_at, _version; each key once) into the table at ``path``.

    The batch's plan runs once, straight into the table's months.  Only months
    that already hold rows are read, merged and written again.  Returns the
    touched months; an empty batch changes nothing.  A batch whose tasks each hold
    one span of time (``by_time``) is written as it is, without a shuffle by month.
    """
    number, state = _current(spark, path) or (0, None)
    stored = state["months"] if state else {}
    rows = batch.select(*keys, *values, "created_at", "_version", utc_month(time_col).alias("ts_month"))
    fresh = _write_months(spark, path, rows if by_time else rows.hint("rebalance", "ts_month"), "ts_month")
    both = sorted(fresh.keys() & stored.keys())
    if both:
        arrived = (spark.read.schema(rows.schema).option("basePath", f"{path}/data")
                   .parquet(*[f"{path}/data/write={fresh[month]}/ts_month={month}" for month in both]).select(*rows.columns))
        merged = merge_versions(read_table(spark, path, both).select(*rows.columns).unionByName(arrived), keys, values)
        merged = merged.withColumn("ts_month", utc_month(time_col))
        fresh |= _write_months(spark, path, merged.hint("rebalance", "ts_month"), "ts_month")
    if fresh or state is None:
        _make_current(spark, path, "ts_month", rows.schema, stored | fresh, number + 1)
    return sorted(fresh)


def append_new(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str]) -> None:
    """Append the rows whose key isn't stored yet to a Parquet folder.

    Nothing stored is ever rewritten, so a write that stopped anywhere is
    repeated by running it again.  Expects one writer at a time.
    """
    rows = rows.dropDuplicates(list(keys))
    if exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path)
        rows = rows.join(stored.select(*keys), list(keys), "left_anti")
    rows.write.mode("append").parquet(path)


def scan_table(spark: SparkSession, path: str, start=None, end=None, area: str | None = None,
               time_col: str = "ts") -> DataFrame:
    """Read a stored keyed table for ``[start, end)`` and optionally one zone.

    The time range is also applied to the ``ts_month`` partition column,
    because Spark does not derive partition filters from a filter on ``ts``;
    only the months that can hold matching rows are read.
    """
    df = read_table(spark, path)
    if df is None:
        raise FileNotFoundError(f"no table was ever written to {path}")
    if start is not None:
        lo = to_instant(start)
        df = df.filter((F.col("ts_month") >= utc_month(lo)) & (F.col(time_col) >= lo))
    if end is not None:
        hi = to_instant(end)
        df = df.filter((F.col("ts_month") <= utc_month(hi)) & (F.col(time_col) < hi))
    if area is not None:
        df = df.filter(F.col("price_area") == F.lit(area))
    return df
