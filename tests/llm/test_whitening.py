"""Whitening, against the covariance and eigenvectors of all vectors at once."""

import numpy as np
import pytest

from tallyhouse.llm.whitening import Spectrum, updated, whiten_embeddings

SCHEMA = "vec_id long, embedding array<double>, x string"


def test_rank_one_updates_keep_the_spectrum():
    rng = np.random.default_rng(3)
    matrix, values, basis = np.zeros((12, 12)), np.zeros(12), np.eye(12)
    # Repeated, zero, single-entry and very small vectors bring equal eigenvalues and directions without a share.
    vectors = [np.eye(12)[0], np.eye(12)[0], np.eye(12)[1], np.zeros(12), np.ones(12), *rng.integers(-3, 3, (40, 12)), *rng.normal(size=(10, 12)) * 1e-7]
    for v in vectors:
        values, basis = updated(values, basis, np.array(v, float), 0.7)
        matrix += 0.7 * np.outer(v, v)
        assert np.allclose(basis @ np.diag(values) @ basis.T, matrix, atol=1e-11 * max(1, abs(matrix).max()))
        assert np.allclose(basis.T @ basis, np.eye(12), atol=1e-11) and (np.diff(values) >= 0).all()


def test_joined_spectra_are_that_of_all_vectors():
    x = np.random.default_rng(4).integers(-50, 50, (90, 6)).astype(float)
    whole = Spectrum(6)
    for part in (x[:1], x[1:40], x[40:]):
        own = Spectrum(6)
        for v in part:
            own.add(v)
        whole.join(own.n, own.mean, own.values, own.basis)
    assert whole.n == 90 and np.allclose(whole.mean, x.mean(axis=0))
    assert np.allclose(whole.basis @ np.diag(whole.values) @ whole.basis.T, np.cov(x.T, bias=True) * 90)


def test_whitened_vectors_equal_a_direct_computation(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 9)) * np.arange(1, 10) / 9 + 0.3).tolist()
    vectors += vectors[:3] * 40
    rows = [(k, v, "clash") for k, v in enumerate(vectors)]
    odd = [(-1, None, None), (-2, [None] + [1.0] * 8, None), (-3, [float("nan")] * 9, None), (-4, [float("-inf")] * 9, None), (-5, [], None), (-6, [1.0, 2.0], None)]
    got = whiten_embeddings(spark.createDataFrame(rows + odd, SCHEMA).repartition(20)).toPandas()
    x = np.floor(np.array(vectors) * 256)
    fit = np.unique(x, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    # A single vector of its length has no variance, and so no component.
    assert len(got) == 4 * len(rows) and set(got.n) == {300} and (got.vec_id >= 0).all()
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    for k in range(4):
        want = (x - fit.mean(axis=0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(abs(wide[:, k] - want).max(), abs(wide[:, k] + want).max()) < 1e-9
        assert got.explained[got.component == k + 1].iloc[0] == pytest.approx(values[-1 - k] / np.trace(covariance), rel=1e-12)
    deviation = ((300 * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert (got[got.component == 1].sort_values("vec_id").deviation.to_numpy() == deviation).all()
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-10


def test_tables_without_variance(spark):
    def rows(*vectors):
        return spark.createDataFrame([(k, v, None) for k, v in enumerate(vectors)], SCHEMA)

    assert whiten_embeddings(rows([1.0, 2.0], [1.0, 2.0])).count() == 0 and whiten_embeddings(rows([1.0]).limit(0)).count() == 0
    line = whiten_embeddings(rows([1.0, 0.0], [-1.0, 0.0], [1e300, 0.0], [1e300, 0.0])).collect()
    assert {(r.component, r.n) for r in line} == {(1, 3)} and all(np.isfinite(r.whitened) and r.deviation is None for r in line)
