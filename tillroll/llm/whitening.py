"""Whitening of embeddings: the strongest principal components, each scaled to variance one.

Sums and covariance are added up on Spark.  The components of the covariance,
a small matrix whatever the number of vectors, are found by contour
integration: a rational filter made of complex shifted solves projects a random
subspace onto the eigenvectors whose eigenvalues lie in an interval, and
Rayleigh-Ritz extracts them.  The signs of a symmetric factorisation (the
inertia) tell how many eigenvalues the interval holds, so none can be missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODES = 8  # quadrature points on the half circle
EXACT = 1e-13  # residual of a component, relative to the matrix


def count_above(matrix: np.ndarray, bound: float) -> int:
    """Number of eigenvalues above ``bound``, from the pivots of a symmetric factorisation (Sylvester's law)."""
    a = matrix - bound * np.eye(len(matrix))
    above = 0
    while len(a):
        size = np.abs(a)
        p = int(size.diagonal().argmax())
        if size[p, p] >= 0.64 * size.max():
            if size[p, p] == 0:
                return above
            pivot, above = [p], above + int(a[p, p] > 0)
        else:  # a pair whose determinant is negative: one eigenvalue on either side
            pivot, above = list(divmod(int(size.argmax()), len(a))), above + 1
        rest = np.setdiff1d(np.arange(len(a)), pivot)
        cross = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - cross @ np.linalg.solve(a[np.ix_(pivot, pivot)], cross.T)
    return above


def top_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix without negative ones, falling, and their unit eigenvectors.

    Eigenvalues that are zero up to rounding have no component, so there can be fewer.
    """
    most = np.abs(matrix).sum(axis=1).max(initial=0.0)
    low, high = most * len(matrix) * 1e-15, most * (1 + 1e-9)
    k = min(k, count_above(matrix, low)) if most else 0
    if not k:
        return np.empty(0), np.empty((len(matrix), 0))
    # Find a bound that exactly k eigenvalues exceed; equal ones can't be parted and all stay above it.
    held, top = count_above(matrix, low), high
    while held > k and top - low > 1e-12 * high:
        middle = (low + top) / 2
        above = count_above(matrix, middle)
        low, held, top = (middle, above, top) if above >= k else (low, held, middle)
    values, vectors = _in_interval(matrix, low, high, held)
    return values[:k], vectors[:, :k]


def _in_interval(matrix: np.ndarray, low: float, high: float, held: int) -> tuple[np.ndarray, np.ndarray]:
    """All ``held`` eigenpairs between ``low`` and ``high``, by falling eigenvalue."""
    x, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(-0.5j * np.pi * (x - 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    inverses = [np.linalg.inv((centre + radius * t) * np.eye(len(matrix)) - matrix) for t in turn]
    project = sum(w * radius * (t * inverse).real for w, t, inverse in zip(weights, turn, inverses))
    width = min(len(matrix), held + max(4, held // 2))
    while True:
        space = np.random.default_rng(width).standard_normal((len(matrix), width))
        for _ in range(40):
            space = np.linalg.qr(project @ space)[0]
            values, inner = np.linalg.eigh(space.T @ matrix @ space)
            space = space @ inner
            inside = np.flatnonzero(values > low)[::-1]
            error = np.linalg.norm(matrix @ space[:, inside] - space[:, inside] * values[inside], axis=0)
            if len(inside) == held and error.max() <= EXACT * high * len(matrix) ** 0.5:
                return values[inside], space[:, inside]
        if width == len(matrix):
            raise ArithmeticError(f"found {len(inside)} of {held} components")
        width = min(len(matrix), 2 * width)


@dataclass
class Whitening:
    """Number, sums and covariance of the vectors it was fitted on, and the components with their variances."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @property
    def scaled(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """Share of each component in the whole variance."""
        return self.variances / np.trace(self.covariance)

    @property
    def identity_error(self) -> float:
        """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
        scaled = self.scaled
        return float(np.abs(scaled.T @ self.covariance @ scaled - np.eye(scaled.shape[1])).max(initial=0.0))


def _matrices(batch: pa.RecordBatch, column: str):
    """Usable vectors of a batch: (positions, matrix) per vector length."""
    vectors = batch.column(column)
    sizes = np.where(vectors.is_valid().to_numpy(zero_copy_only=False), vectors.value_lengths().fill_null(0).to_numpy(), 0)
    flat = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        matrix = flat[starts[rows][:, None] + np.arange(size)]
        usable = np.isfinite(matrix).all(axis=1)
        yield rows[usable], matrix[usable]


def fit_whitening(vectors: DataFrame, k: int = 8, column: str = "embedding") -> Whitening:
    """Fit on all vectors of the commonest length.

    Vectors that are null, empty or hold a null or non-finite component take no part.
    """
    def add_sums(batches):
        sums: dict[int, list] = {}
        for batch in batches:
            for _, m in _matrices(batch, column):
                own = sums.setdefault(m.shape[1], [0, np.zeros(m.shape[1])])
                own[0] += len(m)
                own[1] += m.sum(axis=0)
        for size, (n, s) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(np.full(size, n)), pa.array(s)],
                                             ["size", "i", "n", "s"])

    rows = vectors.select(column)
    totals = rows.mapInArrow(add_sums, "size long, i long, n long, s double").groupBy("size", "i").agg(F.sum("n"), F.sum("s"))
    first = totals.where("i = 0").orderBy(F.desc("sum(n)"), F.desc("size")).limit(1)
    own = sorted(totals.join(F.broadcast(first.select("size")), "size").collect(), key=lambda r: r.i)
    size, n = len(own), own[0]["sum(n)"] if own else 0
    if not n:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    sums = np.array([r["sum(s)"] for r in own])
    mean, upper = sums / n, np.triu_indices(size)

    def add_products(batches):
        products = np.zeros((size, size))
        for batch in batches:
            for _, m in _matrices(batch, column):
                if m.shape[1] == size:
                    products += (m - mean).T @ (m - mean)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(products[upper])], ["i", "s"])

    products = rows.mapInArrow(add_products, "i long, s double").groupBy("i").agg(F.sum("s").alias("s")).toPandas()
    covariance = np.zeros((size, size))
    covariance[upper] = products.sort_values("i").s / n
    covariance += np.triu(covariance, 1).T
    return Whitening(n, sums, covariance, *top_components(covariance, k))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Whitened coordinates, one row per vector and component: the id, ``component`` from 1 and ``whitened``.

    Vectors that a fit would leave out, and those of another length, have no rows.
    """
    size, mean, scaled = len(model.sums), model.sums / max(model.n, 1), model.scaled
    k = scaled.shape[1]

    def project(batches):
        for batch in batches:
            for rows, m in _matrices(batch, column):
                if m.shape[1] == size and len(m) and k:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(id_col).take(pa.array(np.repeat(rows, k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(m))),
                         pa.array(((m - mean) @ scaled).ravel())], [id_col, "component", "whitened"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, column).mapInArrow(project, f"`{id_col}` {kind}, component int, whitened double")
