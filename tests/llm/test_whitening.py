"""Whitened vectors equal those of a dense eigenvalue solver."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from stormlake.llm.whitening import eigenvalues_below, leading_components, whiten


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 12), st.integers(0, 2**31), st.integers(0, 3))
def test_components_equal_a_dense_solver(size, seed, equal):
    rng = np.random.default_rng(seed)
    basis = np.linalg.qr(rng.normal(size=(size, size)))[0]
    values = rng.uniform(0.1, 10, size)
    values[:equal] = 5.0  # a repeated eigenvalue
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    assert eigenvalues_below(matrix, 4.2) == (values < 4.2).sum()
    found, vectors = leading_components(matrix, 8)
    assert found == pytest.approx(np.sort(values)[::-1][:8], rel=1e-9)
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-10
    assert np.abs(vectors @ matrix - found[:, None] * vectors).max() < 1e-9


def test_whitened_rows_equal_a_dense_solver(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 5)) * [5, 4, 3, 2, 1]
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)] + [(100 + i, vectors[0].tolist(), 0.5) for i in range(40)]
    odd = [(200, None, 0.0), (201, [1.0, None, 1.0, 1.0, 1.0], 0.0), (202, [float("nan")] * 5, 0.0), (203, [float("inf")] * 5, 0.0),
           (204, [], 0.0), (205, [1.0, 2.0], 0.0), (206, [1e300] * 5, 0.0)]
    made = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened double")
    got = whiten(made, components=4).toPandas().sort_values(["vec_id", "component"])
    points = np.floor(np.array([r[1] for r in rows]) * 64) + 1_000_000
    distinct = np.unique(points, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (points - distinct.mean(axis=0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.abs(got.whitened.to_numpy().reshape(-1, 4)) == pytest.approx(np.abs(expected), abs=1e-7)
    deviation = ((len(distinct) * points - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert got.deviation.to_numpy()[::4].tolist() == deviation.astype(int).tolist()
    assert set(got.n) == {60} and got.identity_error.max() < 1e-9
    assert got.explained.to_numpy()[:4] == pytest.approx(values[:0:-1] / values.sum())


def test_vectors_without_variance_have_no_components(spark):
    made = spark.createDataFrame([(i, [1.0, float(i > 4)]) for i in range(9)], "vec_id long, embedding array<double>")
    assert {r.component for r in whiten(made).collect()} == {1}
    assert whiten(made.where("vec_id < 4")).count() == whiten(made.limit(0)).count() == 0
