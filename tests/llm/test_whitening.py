"""Whitening against exact sums and a library's eigenvectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shipwake.llm.whitening import polar_factor, principal_directions, squared_deviations, whiten

SCHEMA = "id long, vector array<long>, n string, whitened int"


def whitened(spark, vectors, components=3):
    rows = spark.createDataFrame([(i, v, "old", 0) for i, v in enumerate(vectors)], SCHEMA).repartition(3)
    return {r.id: r for r in whiten(rows, components=components).collect()}


def test_whitened_vectors(spark):
    draw = np.random.default_rng(1)
    data = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * 300 + 100000).astype(int)
    odd = [None, [1, None, 3, 4, 5, 6], [1, 2], []]
    got = whitened(spark, [*data.tolist(), *odd])
    assert sorted(got) == list(range(300))
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    want = (data - data.mean(0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    found = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(found * np.sign(found[0]), want * np.sign(want[0]), atol=1e-9)
    assert np.allclose(got[0].explained, values[::-1][:3] / values.sum(), rtol=1e-12)
    assert got[5].identity_error < 1e-9 and got[5].n == 300
    sums = [sum(map(int, c)) for c in data.T]
    assert all(int(got[i].deviation) == sum((300 * int(x) - s) ** 2 for x, s in zip(data[i], sums)) for i in range(300))


@pytest.mark.parametrize("vectors,size", [([], 0), ([None, []], 0), ([[5, 5]], 2), ([[5, 5]] * 7, 2)])
def test_without_variance(spark, vectors, size):
    got = whitened(spark, vectors)
    assert len(got) == (len(vectors) if size else 0)
    assert all(r.whitened == [0.0] * size and r.explained == [0.0] * size and r.deviation == 0 for r in got.values())


@pytest.mark.parametrize("values", [[3.0], [1.0, 1.0, 1.0], [1.0, 2.0, 3.0], [5.0, 1.0, 1.0, 1.0], [0.0, 0.0, 4.0], [1e-9, 1e-3, 1.0, 1e3],
                                    [1.0, 1.0 + 1e-9, 2.0], list(range(1, 65))])
def test_principal_directions(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    found, vectors = principal_directions(a)
    size = max(values)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13 * len(values))
    assert np.allclose(a @ vectors, vectors * found, atol=1e-12 * size)


def test_polar_factor_of_an_ill_conditioned_matrix():
    turn, _ = np.linalg.qr(np.random.default_rng(4).normal(size=(5, 5)))
    u = polar_factor(turn @ np.diag([1, -1, 1e-6, -1e-11, 1e5]) @ turn.T)
    assert np.allclose(u, turn @ np.diag([1, -1, 1, -1, 1]) @ turn.T, atol=1e-4)
    assert np.allclose(u @ u, np.eye(5), atol=1e-12)


def test_deviations_stay_exact_when_large():
    rows = np.array([[1 << 40, 3], [0, -(1 << 39)]])
    n, sums = 3 * 10**9, [7 * 10**18, -5]
    want = [str(sum((n * int(x) - s) ** 2 for x, s in zip(row, sums))) for row in rows]
    assert squared_deviations(rows, n, sums) == want
    assert math.log2(int(want[0])) > 64
