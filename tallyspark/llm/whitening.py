"""Whitening of embeddings by shifted Cholesky QR.

Vectors are put on a grid of whole numbers, so their sums are exact in any order and the
rows can be centred without cancellation.  Each pass over the rows divides them by the
triangular factor found so far and sums their Gram matrix, one small matrix per task; its
Cholesky factor brings the rows closer to orthonormal.  The first factor is shifted, so
that nearly dependent dimensions do not break it.  The product R of all factors has the
singular values and right vectors of the centred rows, which are the standard deviations
and components that whiten them.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.vectors import finite_vectors, vector_size

# Passes at most; two are enough unless dimensions depend on each other.
PASSES = 5
# A direction counts as orthonormal, or as without length, within this distance.
SETTLED = 1e-6


class Whitening(NamedTuple):
    """What whitens a vector: components as columns, the variance along each, and the share of all variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    steps: int
    shift: int

    def grid(self, vectors: np.ndarray) -> np.ndarray:
        return np.floor(self.steps * vectors).astype(np.int64) + self.shift

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """n times each grid vector's distance from the mean, in whole numbers."""
        return self.n * self.grid(vectors) - self.sums

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Whitened coordinates; not a number along a component without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return centred / self.n @ self.components * scale


def _summed(vectors: DataFrame, column: str, size: int, rows_of: Callable, kind: str) -> dict[int, float]:
    """Sums over all rows of the numbers that ``rows_of(matrix)`` gives for a batch, added up per task first."""

    def partial(batches):
        total = None
        for batch in batches:
            _, matrix = finite_vectors(batch, column, size)
            if len(matrix):
                own = rows_of(matrix)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "v"])

    sums = vectors.select(column).mapInArrow(partial, f"at long, v {kind}").groupBy("at").agg(F.sum("v").alias("v"))
    found = sums.toArrow().sort_by("at")
    return found["v"].to_numpy()


def _gram(vectors: DataFrame, column: str, size: int, rows_of: Callable, width: int) -> np.ndarray:
    upper = np.triu_indices(width)

    def products(matrix: np.ndarray) -> np.ndarray:
        rows = rows_of(matrix)
        return (rows.T @ rows)[upper]

    out = np.zeros((width, width))
    out[upper] = _summed(vectors, column, size, products, "double")
    return out + np.triu(out, 1).T


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8, steps: int = 1024,
                  shift: int = 100_000) -> Whitening | None:
    """Fit on every row of ``vectors``; None if no row holds a usable vector.

    A usable vector has finite numbers only and the table's most frequent length.
    """
    size, _ = vector_size(vectors, column)
    start = Whitening(1, np.zeros(size, np.int64), np.zeros((size, 0)), np.zeros(0), np.zeros(0), steps, shift)
    sums = _summed(vectors, column, size, lambda m: np.append(start.grid(m).sum(axis=0), len(m)), "long") if size else ()
    if not len(sums):
        return None
    start = start._replace(n=int(sums[-1]), sums=sums[:-1])
    kept = min(components, size)
    factor = np.eye(size)
    for turn in range(PASSES):
        gram = _gram(vectors, column, size,
                     lambda m, r=factor: np.linalg.solve(r.T, (start.centred(m) / start.n).T).T, size)
        lengths = np.linalg.eigvalsh(gram)
        if lengths[-1] <= 0:
            return start._replace(components=np.eye(size)[:, :kept], variances=np.zeros(kept), explained=np.full(kept, np.nan))
        dependent = turn == 0 or lengths[0] < SETTLED
        shifted = max(11 * size * (size + 1) * np.finfo(float).eps * lengths[-1], -2 * lengths[0]) if dependent else 0.0
        factor = np.linalg.cholesky(gram + shifted * np.eye(size)).T @ factor
        if turn and np.all((np.abs(lengths - 1) < SETTLED) | (np.abs(lengths) < SETTLED)):
            break
    _, spread, right = np.linalg.svd(factor)
    variances = np.where(spread > spread[0] * SETTLED, spread ** 2 / start.n, 0.0)
    return start._replace(components=right[:kept].T, variances=variances[:kept], explained=variances[:kept] / variances.sum())


def identity_error(vectors: DataFrame, fit: Whitening, column: str = "embedding") -> float | None:
    """The largest entry by which the covariance of the whitened rows departs from the identity.

    Components without variance are left out; None if no other is left.
    """
    live = fit.variances > 0
    if not live.any():
        return None
    gram = _gram(vectors, column, len(fit.sums), lambda m: fit.project(fit.centred(m))[:, live], int(live.sum()))
    return float(np.abs(gram / fit.n - np.eye(len(gram))).max())


def whitened_vectors(vectors: DataFrame, column: str = "embedding", components: int = 8, steps: int = 1024,
                     shift: int = 100_000) -> DataFrame:
    """A row per usable vector and component, from the fit on all of them.

    Returns vec_id, component (from 1, by falling variance), n (vectors fitted), deviation
    (the vector's squared distance from the mean, times n squared, exact; null beyond a
    long), whitened, explained (share of all variance) and identity_error.

    Vectors that are null, empty, of another length than most, or hold a null or non-finite
    number are left out.  Repeated rows count as often as they occur, and a null vec_id
    stays.  Along a component without variance ``whitened`` is null.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    fit = fit_whitening(vectors, column, components, steps, shift)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error, size, width = identity_error(vectors, fit, column), len(fit.sums), len(fit.variances)

    def whiten(batches):
        for batch in batches:
            batch, matrix = finite_vectors(batch, column, size)
            centred = fit.centred(matrix)
            squares = (centred * centred).sum(axis=1)
            over = np.square(centred.astype(np.float64)).sum(axis=1) > 2.0 ** 62
            exact = [sum(int(v) ** 2 for v in row) for row in centred[over]]
            squares[over] = [v if v < 2 ** 63 else -1 for v in exact]
            values, each = fit.project(centred).ravel(), np.repeat(np.arange(len(matrix)), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(matrix))),
                 pa.array(np.full(len(each), fit.n)), pa.array(squares[each], mask=squares[each] < 0),
                 pa.array(values, mask=np.isnan(values)), pa.array(np.tile(fit.explained, len(matrix)), from_pandas=True),
                 pa.array(np.full(len(each), np.nan if error is None else error), from_pandas=True)],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", column).mapInArrow(whiten, schema)
