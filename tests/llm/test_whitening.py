"""Whitening against a dense eigenvalue solver, on made-up vectors."""

import numpy as np
import pytest

from tillroll.llm import whitening


def _with_spectrum(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0.5, 0.1, 0.01, 1e-3, 1e-4], [3] * 6 + [1] * 4, [1e3, 1, 0.1, 0, 0], [7], [0, 0],
                                    list(np.linspace(1, 1.05, 40)), [2, 2, 1, 1, 1]])
def test_components_equal_a_dense_solver(values):
    matrix = _with_spectrum(np.array(values, float))
    found, vectors = whitening.top_components(matrix, 4)
    want = sorted((v for v in values if v > 0), reverse=True)[:4]
    np.testing.assert_allclose(found, want, rtol=1e-9)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-11 * max(values))


def test_inertia_counts_eigenvalues():
    matrix = np.random.default_rng(1).standard_normal((30, 30))
    matrix += matrix.T
    matrix[np.diag_indices(30)] = 0
    for bound in np.linspace(-10, 10, 21):
        assert whitening.count_above(matrix, bound) == (np.linalg.eigvalsh(matrix) > bound).sum()


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((500, 12)) * np.arange(1, 13) + 1000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [], "x"), (902, [1.0] * 11 + [None], "x"), (903, [float("nan")] * 12, "x"), (904, [1.0, 2.0], "x"),
             (905, [float("inf")] * 12, "x"), (3, vectors[3].tolist(), "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(5)
    model = whitening.fit_whitening(df, k=5)
    whole = np.vstack([vectors, vectors[3]])
    np.testing.assert_allclose(model.covariance, np.cov(whole.T, bias=True), rtol=1e-9, atol=1e-9)
    got = whitening.whiten(df, model).collect()
    assert len(got) == 501 * 5 and {r.component for r in got} == {1, 2, 3, 4, 5}
    table = np.array([r.whitened for r in sorted(got, key=lambda r: (r.component, r.vec_id))]).reshape(5, 501).T
    np.testing.assert_allclose(np.cov(table.T, bias=True), np.eye(5), atol=1e-9)
    assert model.n == 501 and model.identity_error < 1e-9


def test_no_or_equal_vectors_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        assert whitening.whiten(df, whitening.fit_whitening(df)).count() == 0
