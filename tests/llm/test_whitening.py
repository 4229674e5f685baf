"""Whitening against numpy's eigenvectors, and its exact steps against known values."""

from __future__ import annotations

import numpy as np
import pytest

from trafficlens.llm.whitening import (FRACTION, characteristic_polynomial, components_of, largest_roots,
                                       polynomial_modulo, whiten)

SCHEMA = "vec_id long, embedding array<float>, x string, id string, component string"


def vectors(rng, n, size=6):
    return (rng.normal(size=(n, size)) @ np.diag(np.arange(1, size + 1) / 5)).astype(np.float32)


def table(spark, found):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v],
                                   "x", "i", "c") for i, v in found], SCHEMA)


def test_polynomial_of_known_roots(spark):
    roots = [0, 3, 3, 3, 10, 7_000_000_000_000]
    turn = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]], object)  # three times a rotation
    scatter = np.diag(np.array(roots, object) * 9)
    scatter[:3, :3] = turn @ np.diag(np.array(roots[:3], object)) @ turn.T
    found = characteristic_polynomial(spark, scatter.tolist())
    assert [sum(c * (9 * r) ** k for k, c in enumerate(found)) for r in roots] == [0] * 6
    assert largest_roots(found, 9) == [9 * r << FRACTION for r in (7_000_000_000_000, 10, 3, 3, 3)]
    assert largest_roots(found, 2) == [9 * r << FRACTION for r in (7_000_000_000_000, 10)]
    units = components_of(scatter.tolist(), largest_roots(found, 9))
    assert np.allclose(units @ units.T, np.eye(5), atol=1e-15)
    assert np.allclose(scatter.astype(float) @ units[2:].T, 27 * units[2:].T, atol=1e-10)


def test_polynomial_with_a_missing_pivot():
    matrix = np.array([[2, 0, 1], [0, 3, 0], [1, 0, 2]])
    assert polynomial_modulo(matrix, 101).tolist() == [-9 % 101, 15, -7 % 101, 1]


def test_whitened_values_equal_numpy(spark):
    rng = np.random.default_rng(1)
    good = vectors(rng, 300)
    good[200:] = good[0]  # copies don't weigh more
    odd = [None, [], [1.0, 2.0], [None] * 6, [0, 0, float("nan"), 0, 0, 0], [float("inf")] * 6, [1e30] * 6]
    found = table(spark, [*enumerate(good), *enumerate(odd, 1000), (None, good[1]), (5, good[5])])
    got = whiten(found.repartition(4), components=4).toPandas()

    x = np.floor(good.astype(float) * 64)
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    values, units = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - mean) @ units[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 4 * 302 and (got.n == n).all() and got.identity_error.max() < 1e-9
    assert got.vec_id.isna().sum() == 4 and (got.vec_id == 5).sum() == 8
    deviation = ((n * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    for k in range(4):
        part = got[(got.component == k + 1) & got.vec_id.notna()].drop_duplicates("vec_id").sort_values("vec_id")
        assert np.allclose(np.abs(part.whitened), np.abs(expected[:, k]), atol=1e-9)
        assert abs(abs(np.dot(part.whitened, expected[:, k])) - (expected[:, k] ** 2).sum()) < 1e-6
        assert np.allclose(part.explained, values[::-1][k] / values.sum(), rtol=1e-12)
        assert (part.deviation == deviation).all()


def test_large_entries_stay_exact(spark):
    rows = [(i, [float(2 ** 40 * i), float(i % 3)]) for i in range(7)]
    got = whiten(table(spark, rows), components=2).collect()
    total = [sum(64 * v[k] for _, v in rows) for k in (0, 1)]
    exact = {i: int(sum((7 * 64 * int(v[k]) - int(total[k])) ** 2 for k in (0, 1))) for i, v in rows}
    assert {r.vec_id: r.deviation for r in got} == {i: d if d < 2 ** 63 else None for i, d in exact.items()}
    assert max(r.identity_error for r in got) < 1e-4


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.5])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])], [(1, None)]])
def test_no_variance_no_components(spark, rows):
    assert whiten(table(spark, rows)).isEmpty()


def test_fewer_components_than_asked(spark):
    got = whiten(table(spark, [(i, [float(i), 2.0 * i, 1.0]) for i in range(5)])).collect()
    assert {r.component for r in got} == {1} and len(got) == 5
