"""Whitened vectors against a standard eigenvalue routine."""

from __future__ import annotations

import numpy as np
import pytest

from basketry.llm.whitening import leading_components, leading_eigenvalues, tridiagonal, whitened_components


@pytest.mark.parametrize("n", [1, 2, 3, 17, 64])
def test_eigenvectors_of_symmetric_matrices(n):
    draw = np.random.default_rng(n)
    for values in (draw.normal(size=n) * 100, np.append(np.full(n // 2, 7.0), np.arange(n - n // 2)), np.zeros(n)):
        basis = np.linalg.qr(draw.normal(size=(n, n)))[0]
        matrix = basis * values @ basis.T
        matrix = (matrix + matrix.T) / 2
        d, e, q = tridiagonal(matrix)
        assert np.allclose(q @ (np.diag(d) + np.diag(e, 1) + np.diag(e, -1)) @ q.T, matrix, atol=1e-11)
        k = min(n, 8)
        wanted = np.linalg.eigvalsh(matrix)[::-1][:k]
        assert np.allclose(leading_eigenvalues(d, e, k), wanted, atol=1e-11)
        found, vectors = leading_components(matrix, k)
        assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-11)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10)


def test_whitened_rows(spark):
    """Made-up vectors; six rows are NULL, too short, empty or hold an entry that isn't a finite number."""
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(500, 12)) * np.linspace(3, 1, 12) @ draw.normal(size=(12, 12)) / 4).astype(np.float32)
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)] + [(7, [float(x) for x in vectors[7]], "copy")]
    odd = [None, [], [0.5], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [1.0] * 11]
    table = spark.createDataFrame(rows + [(900 + i, v, "odd") for i, v in enumerate(odd)], "vec_id long, embedding array<float>, n string")
    found = whitened_components(table.repartition(4)).collect()

    x = np.array([[int(np.floor(np.float64(c) * 1024)) + 100_000 for c in v] for _, v, _ in rows])
    n, s = len(x), x.sum(0)
    centred = (n * x - s) / n
    covariance = centred.T @ centred / n
    values, basis = np.linalg.eigh(covariance)
    assert len(found) == 8 * n and {r.n for r in found} == {n}
    by = {k: {} for k in range(1, 9)}
    for r in found:
        by[r.component][r.vec_id] = r
        assert r.deviation == sum(int(v) ** 2 for v in n * x[r.vec_id] - s) and r.identity_error < 1e-9
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12
    for k in range(1, 9):
        wanted = centred @ basis[:, -k] / np.sqrt(values[-k])
        got = np.array([by[k][i].whitened for i in range(500)])
        assert min(np.abs(got - wanted[:500]).max(), np.abs(got + wanted[:500]).max()) < 1e-9


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitened_components(spark.createDataFrame([], schema)).collect() == []
    assert whitened_components(spark.createDataFrame([(1, [1.0, 2.0])], schema)).collect() == []
    line = whitened_components(spark.createDataFrame([(k, [float(k), 1.0]) for k in range(5)], schema)).collect()
    assert len(line) == 5 and {r.component for r in line} == {1} and {r.explained for r in line} == {1.0}
