"""Whiten embeddings: project them on the main directions of their covariance, each with variance one.

Spark sums counts, means and then products of centred vectors; only matrices as
wide as a vector reach the driver.  Eigenvectors are first computed in single
precision and then refined by matrix products in extended precision (Ogita and
Aishima's iteration, which doubles the correct digits each time).  Directions of
nearly equal variance can't be told apart that way; each such cluster is solved
as a small eigenproblem of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.storage import staged

MOST_STEPS = 12


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    exact = np.asarray(matrix, np.longdouble)
    scale = np.abs(exact).max() or np.longdouble(1)
    exact = exact / scale
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(exact), dtype=np.longdouble)
    for _ in range(MOST_STEPS):
        skew = one - vectors.T @ vectors  # how far from orthonormal
        turned = vectors.T @ exact @ vectors  # diagonal once the vectors are right
        # Rounding must not tilt near equal directions against each other.
        turned, skew = (turned + turned.T) / 2, (skew + skew.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        off = turned - np.diag(values)
        # Closer eigenvalues than this can't be separated by the present vectors.
        close = 2 * (np.linalg.norm(off.astype(float)) + np.linalg.norm(skew.astype(float)))
        order = np.argsort(-values, kind="stable")
        breaks = np.flatnonzero(-np.diff(values[order]) > close) + 1
        clusters = [c for c in np.split(order, breaks) if len(c) > 1]
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        step = np.where(apart, (turned + values * skew) / np.where(apart, gaps, 1), skew / 2)
        vectors = vectors + vectors @ step
        for cluster in clusters:
            part = vectors[:, cluster]
            middle = values[cluster].mean()
            inner = part.T @ exact @ part - middle * (part.T @ part)
            size = np.abs(inner).max()
            if size > 0:
                vectors[:, cluster] = part @ np.linalg.eigh((inner / size).astype(float))[1]
        if np.abs(step).max() < 1e-17 * len(exact):
            break
    vectors /= np.sqrt((vectors ** 2).sum(axis=0))
    values = (vectors * (exact @ vectors)).sum(axis=0) * scale
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), vectors[:, order].astype(float)


def whole_numbers(vector: Column, scale: int = 1024, shift: int = 100_000) -> Column:
    """Each component as ``floor(scale * c) + shift``; null if the vector is empty or holds a null or non-finite one."""
    parts = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(parts, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(sound & (F.size(parts) > 0), F.transform(parts, lambda c: F.floor(c * scale) + shift))


def _rows_of(column: pa.ListArray, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _summed(df: DataFrame, column: str, products) -> np.ndarray:
    """Sum a matrix that ``products`` makes of each batch of ``column``: per task, then per cell in Spark."""
    def partial(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = products(batch.column(0))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    kind = "long" if products is _column_sums else "double"
    cells = df.select(column).mapInArrow(partial, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.toPandas().sort_values("cell")["value"].to_numpy()


def _column_sums(column: pa.ListArray) -> np.ndarray:
    return _rows_of(column, np.int64).sum(axis=0)


def squared_lengths(rows: np.ndarray) -> list[int]:
    """Exact sums of squares of whole numbers; values past the range of 64 bits are summed as Python integers."""
    if rows.size and float(np.abs(rows).max()) ** 2 * rows.shape[1] >= 2 ** 62:
        return [sum(v * v for v in row) for row in rows.tolist()]
    return (rows * rows).sum(axis=1).tolist()


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of ``vectors`` (vec_id, and vector: an array of long), one row for each vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (vectors used),
    deviation (decimal; the sum over dimensions of ``(n * x - sum)**2``),
    whitened, explained (the component's share of all variance) and
    identity_error (the largest absolute entry of the whitened covariance minus
    the identity).  Covariances are centred and divided by n.

    Null vectors take no part; nor do those of another length than most have
    (of equally frequent lengths, the larger counts).  Repeated rows count each
    time.  Along a component without variance nothing can be scaled: whitened is
    null there, and identity_error leaves it out.  An empty table gives no rows.
    """
    sound = staged(vectors.select("vec_id", "vector").where("vector is not null").withColumn("width", F.size("vector")), "vectors")
    usual = sound.groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = (usual["width"], usual["count"]) if usual else (0, 0)
    used = sound.where(F.col("width") == width).drop("width")
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    count = min(components, width)
    if n:
        sums = _summed(used, "vector", _column_sums)

        def centred(column: pa.ListArray) -> np.ndarray:
            # Whole numbers until the last step, so that no digit is lost to the means.
            return (n * _rows_of(column, np.int64) - sums) / n

        def products(column: pa.ListArray) -> np.ndarray:
            rows = centred(column)
            return rows.T @ rows

        covariance = _summed(used, "vector", products).reshape(width, width) / n
        values, axes = refined_eigenvectors(covariance)
        total = np.trace(covariance)
        values, axes = values[:count], axes[:, :count]
        varied = values > 1e-12 * total
        scaled = axes[:, varied] / np.sqrt(values[varied])
        explained = (values / total).tolist() if total > 0 else [0.0] * count
    else:
        sums, scaled, varied, explained = np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0, bool), []

    def project(batches):
        for batch in batches:
            if batch.num_rows:
                rows = n * _rows_of(batch.column(1), np.int64) - sums
                found = np.full((len(rows), count), np.nan)
                found[:, varied] = rows / n @ scaled
                lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, count, dtype=np.int32),
                                                 pa.array(found.ravel(), from_pandas=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(squared_lengths(rows)).cast(pa.decimal128(38, 0)), lists],
                    names=["vec_id", "deviation", "whitened"])

    projected = staged(used.select(F.col("vec_id").cast("long"), "vector").mapInArrow(project, schema), "whitened")
    error = None
    if varied.any():
        kept = np.flatnonzero(varied)

        def whitened_sums(column: pa.ListArray) -> np.ndarray:
            return _rows_of(column, float)[:, kept].sum(axis=0)

        means = _summed(projected, "whitened", whitened_sums) / n

        def whitened_products(column: pa.ListArray) -> np.ndarray:
            rows = _rows_of(column, float)[:, kept] - means
            return rows.T @ rows

        found = _summed(projected, "whitened", whitened_products).reshape(len(kept), len(kept)) / n
        error = float(np.abs(found - np.eye(len(kept))).max())
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return (projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))
