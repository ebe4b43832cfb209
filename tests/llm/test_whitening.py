"""Whitened vectors have the identity as covariance, and eigenvectors are right to double precision."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.llm.queries import whitened_embeddings
from gridspark.llm.whitening import refined_eigenvectors, squared_lengths, whiten


@pytest.mark.parametrize("values", [
    [9, 5, 3, 1, .5, .1], [4, 4, 4, 1, 1, 1e-3], [2, 2 * (1 + 1e-9), 2 * (1 - 1e-9), 1, 1, 0], [1e12, 1, 1, 1e-3, 1e-3, 1e-3]])
def test_eigenvectors(values):
    """Separate, equal, nearly equal and widely spread eigenvalues."""
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(6, 6)))[0]
    matrix = basis @ np.diag(values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 2e-15 * 6 * max(values)
    assert (np.diff(found) <= 1e-15 * max(values)).all()


def test_whole_result(spark, tmp_path):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(400, 10)) * np.linspace(3, .2, 10) + 5).astype(np.float32).tolist()
    rows = [*enumerate(good), (7, good[7]), (None, good[3])]  # a repeated row, and one without an id
    odd = [(900, None), (901, [math.nan] * 10), (902, [math.inf] + [0.] * 9), (903, [None] * 10), (904, []), (905, [1., 2.])]
    (spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4).withColumn("n", F.lit("x"))
     .write.parquet(f"{tmp_path}/embeddings.parquet"))
    got = whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(np.array([v for _, v in rows]) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert len(got) == 8 * n and set(got["n"]) == {n} and got["identity_error"].nunique() == 1
    assert got["identity_error"][0] < 1e-10
    centred = (n * x - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for (vec_id, _), row, whole in zip(rows[:400], centred, n * x - sums):
        if vec_id == 7:
            continue
        mine = got[got["vec_id"] == vec_id].sort_values("component")
        assert mine["component"].tolist() == list(range(1, 9))
        assert set(mine["deviation"]) == {sum(int(v) ** 2 for v in whole)}
        assert np.allclose(np.abs(mine["whitened"]), np.abs(row @ axes[:, ::-1][:, :8]) / np.sqrt(values[::-1][:8]), atol=1e-9)
        assert np.allclose(mine["explained"], values[::-1][:8] / values.sum(), rtol=1e-12)


def test_few_and_equal_vectors(spark):
    schema = "vec_id long, vector array<long>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    got = whiten(spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], schema)).collect()
    assert [(r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in got] == [(0, None, 0.0, None)] * 4
    flat = whiten(spark.createDataFrame([(1, [5, 1]), (2, [5, 3])], schema)).orderBy("vec_id", "component").collect()
    assert [r["whitened"] and abs(r["whitened"]) for r in flat] == [1.0, None, 1.0, None]


def test_long_vectors_stay_exact():
    assert squared_lengths(np.array([[2**40, 3], [1, 2]])) == [2**80 + 9, 5]
