"""Whitening against NumPy's eigendecomposition of the whole matrix."""

from __future__ import annotations

import numpy as np
import pytest

from motionlens.llm import whitening


@pytest.mark.parametrize("size,kind", [(1, "plain"), (5, "plain"), (12, "repeated"), (12, "flat"), (9, "offset")])
def test_updates_follow_the_scatter_matrix(size, kind):
    rng = np.random.default_rng(size)
    vectors = rng.normal(size=(80, size)) * rng.uniform(0.01, 30, size)
    if kind == "repeated":
        vectors = vectors[rng.integers(0, 4, 80)]
    if kind == "flat":
        vectors[:, ::2] = 3
    if kind == "offset":
        vectors += 1e5
    halves = []
    for part in (vectors[:50], vectors[50:]):
        own = whitening.Spectrum.empty(size)
        for vector in part:
            own = own.with_vector(vector)
        halves.append(own)
    for found, rows in ((halves[0], vectors[:50]), (halves[0].plus(halves[1]), vectors)):
        scatter = (rows - rows.mean(axis=0)).T @ (rows - rows.mean(axis=0))
        scale = np.trace(scatter) * 1e-9
        assert np.allclose(found.mean, rows.mean(axis=0))
        assert np.allclose(found.axes.T @ found.axes, np.eye(size), atol=1e-9)
        assert np.allclose(found.axes * found.values @ found.axes.T, scatter, atol=scale)


def test_secular_roots_are_eigenvalues():
    poles, weights = np.array([0.0, 1e-9, 1.0, 1.0 + 1e-7, 50.0]), np.array([1e-12, 3.0, 1e-8, 2.0, 1e-3])
    roots = poles - np.diag(whitening.secular_roots(poles, weights))
    z = np.sqrt(weights)
    assert np.allclose(roots, np.linalg.eigvalsh(np.diag(poles) + np.outer(z, z)), atol=1e-13)


def test_whitened_rows_equal_the_whole_decomposition(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 1000).astype(int) + 100_000
    rows = [(i, v.tolist(), "mine") for i, v in enumerate(x)] + [(-1, None, ""), (-2, [], ""), (-3, [1, 2, None, 4, 5, 6], ""), (-4, [1, 2], "")]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>, component string").repartition(20)
    got = whitening.whitened(frame, components=4).toPandas()
    assert len(got) == 1600 and set(got["vec_id"]) == set(range(400)) and set(got["n"]) == {400}
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    for k in range(4):
        expected = centred @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(np.abs(table[:, k]), np.abs(expected), atol=1e-9) and np.allclose(table[:, k], expected * np.sign(expected @ table[:, k]), atol=1e-9)
        assert np.allclose(got[got["component"] == k + 1]["explained"], values[-1 - k] / values.sum())
    exact = {i: sum((400 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0))) for i, v in enumerate(x)}
    assert dict(zip(got["vec_id"], got["deviation"])) == exact
    assert 0 <= got["identity_error"].max() < 1e-9


def test_vectors_without_variance_and_without_rows(spark):
    frame = spark.createDataFrame([(1, [2.0, float("nan")]), (2, [1.0, 5.0]), (3, [1.0, 5.0])], "vec_id long, `odd.name` array<double>")
    got = whitening.whitened(frame, "odd.name").collect()
    assert [(r["vec_id"], r["component"], r["whitened"]) for r in sorted(got)] == [(i, k, None) for i in (2, 3) for k in (1, 2)]
    assert whitening.whitened(frame.where("vec_id < 2"), "odd.name").count() == 0
