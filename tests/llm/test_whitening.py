"""Whitening against the eigenvectors of numpy, and its exact columns against whole numbers."""

import numpy as np
from pyspark.sql import functions as F

from scorewatch.llm.whitening import fixed_point, orthogonal_columns, pivoted_cholesky, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def embeddings():
    """Correlated vectors of very uneven variance, a third of them copies of one."""
    draw = np.random.default_rng(5)
    x = (draw.normal(size=(300, 7)) * [9, 5, 3, 1, 0.5, 0.3, 0.2]) @ draw.normal(size=(7, 7))
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(x.astype(np.float32))]
    rows += [(1000 + i, rows[0][1], 1, "x") for i in range(150)]
    odd = [None, [], [1.0] * 6 + [None], [float("nan")] * 7, [float("inf")] * 7, [1.0, 2.0]]
    return rows, [(5000 + i, v, 1, "x") for i, v in enumerate(odd)]


def test_whitened_vectors_match_numpy(spark):
    rows, odd = embeddings()
    df = spark.createDataFrame(rows + odd, SCHEMA).withColumn("vector", fixed_point(F.col("embedding"), 64, 1_000_000))
    found = whiten(df, components=5).collect()
    x = {r[0]: np.floor(64 * np.array(r[1], np.float64)).astype(int) + 1_000_000 for r in rows}
    distinct = np.array(sorted({tuple(v.tolist()) for v in x.values()}))
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 5 * len(rows)
    signs = {}
    for r in found:
        k = r.component - 1
        want = (x[r.vec_id] - sums / n) @ axes[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(want * r.whitened))
        assert abs(r.whitened - sign * want) < 1e-8
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert abs(r.explained - values[k] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_large_values_stay_exact_or_become_null(spark):
    df = spark.createDataFrame([(1, [0, 10**15]), (2, [3, -(10**15)]), (None, [3, 7])], "vec_id long, vector array<long>")
    found = {r.vec_id: r.deviation for r in whiten(df, components=1).collect()}
    assert found[1] is None and found[2] is None and found[None] == (3 * 3 - 6) ** 2 + (3 * 7 - 7) ** 2


def test_no_component_without_variance(spark):
    df = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, vector array<long>")
    assert whiten(df).count() == 0
    assert whiten(df.limit(0)).count() == 0


def test_factor_and_rotations_keep_small_eigenvalues():
    draw = np.random.default_rng(1)
    base = draw.normal(size=(40, 9)) * np.logspace(0, -5, 9)
    cov = base @ base.T
    factor = pivoted_cholesky(cov)
    assert factor.shape[1] <= 12 and np.allclose(factor @ factor.T, cov, atol=1e-14 * cov.max() * 40)
    g = orthogonal_columns(factor)
    inner = g.T @ g
    scale = np.sqrt(np.outer(np.diag(inner), np.diag(inner)))
    assert np.abs((inner - np.diag(np.diag(inner)))[scale > 0] / scale[scale > 0]).max() < 1e-12
    values, axes = principal_components(cov)
    assert np.allclose(values[:9], np.linalg.svd(base)[1] ** 2, rtol=1e-4)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-10)
