"""Whitening of embeddings: uncorrelated components of unit variance.

Tasks add up the scatter of the centred vectors; only that square matrix, one row and
column per dimension, reaches the driver program.  A pivoted Cholesky factorisation
turns it into a triangular factor.  One-sided Jacobi rotations make the factor's columns
orthogonal: their squared norms are then the eigenvalues, and the columns, scaled to
length one, the components.  Nothing is squared a second time, so small eigenvalues
keep their digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import stored
from cartwheel.llm.vectors import matrix, whole_vectors

#: Columns whose cosine is smaller than this count as orthogonal.
ORTHOGONAL = 1e-15
#: Pivots below this share of the largest one are rounding errors of a singular matrix.
SINGULAR = 1e-13
SWEEPS = 60


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the exact ``sums`` of their dimensions; the ``components``
    (columns) and their ``variances`` from the largest on; the ``total`` variance; and
    ``error``, how far the whitened vectors' covariance is from the identity at most."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / max(self.n, 1)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """A factor L, triangular but for the order of its rows, with ``a`` = L times its
    transpose.  It has as many columns as ``a`` has rank."""
    left, columns = a.astype(float), []
    least = SINGULAR * max(left.diagonal().max(initial=0), 0)
    for _ in range(len(a)):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= least:
            break
        columns.append(left[:, pivot] / np.sqrt(left[pivot, pivot]))
        left -= np.outer(columns[-1], columns[-1])
        left[pivot] = left[:, pivot] = 0
    return np.array(columns).T.reshape(len(a), len(columns))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal.  A sweep takes every pair once,
    in rounds of pairs that share no column and are rotated together."""
    columns = np.array(factor)
    size = columns.shape[1]
    ring = np.arange(size + size % 2)
    for _ in range(SWEEPS):
        largest = 0.0
        for _ in range(len(ring) - 1):
            i, j = ring[: len(ring) // 2], ring[: len(ring) // 2 - 1 : -1]
            both = (i < size) & (j < size)
            i, j = i[both], j[both]
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            cosine = np.abs(ab) / np.sqrt(aa * bb)
            largest = max(largest, cosine.max(initial=0))
            skewed = cosine > ORTHOGONAL
            half = (bb - aa) / np.where(skewed, 2 * ab, 1)
            tangent = np.where(skewed, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            cos = 1 / np.hypot(1, tangent)
            columns[:, i], columns[:, j] = cos * (a - tangent * b), cos * (tangent * a + b)
            ring = np.concatenate((ring[:1], ring[-1:], ring[1:-1]))
        if largest <= ORTHOGONAL * max(size, 1):
            break
    return columns


_ROWS = "i int, row array<double>"


def _added_up(rows: DataFrame) -> DataFrame:
    """Add up the matrices that tasks returned as rows (i, row), a batch at a time."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), matrix(batch.column(1))):
                total[i] = total.get(i, 0) + row
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(list(total.values()))], ["i", "row"])
    return rows.repartition("i").mapInArrow(add, _ROWS)


def _scatter(vectors: DataFrame, seen: Whitening, whitened: bool = False) -> np.ndarray:
    """The sum over ``vectors`` (x) of the products of any two centred, or whitened, dimensions."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, len(batch), 4096):
                x = matrix(batch.column(0).slice(at, 4096))
                x = seen.whiten(x) if whitened else seen.centred(x)
                total = total + x.T @ x
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["i", "row"])
    rows = _added_up(vectors.mapInArrow(multiply, _ROWS)).orderBy("i").collect()
    return np.array([row["row"] for row in rows])


def fit(vectors: DataFrame, most: int | None = None) -> Whitening:
    """Learn the whitening of ``vectors`` (x), each distinct one counted once; keep the
    ``most`` strongest components.  Directions without variance give none."""
    once = stored(vectors.select("x").dropDuplicates())
    sums = once.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum("c").alias("sum"), F.count("*").alias("n"))
    rows = sums.orderBy("i").collect()
    n, sums = (rows[0]["n"] if rows else 0), np.array([row["sum"] for row in rows], np.int64)
    none = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    if n < 2:
        return none
    covariance = _scatter(once, none) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns**2).sum(0)
    strongest = np.argsort(-variances, kind="stable")[:most]
    components = columns[:, strongest] / np.sqrt(variances[strongest])
    found = Whitening(n, sums, components, variances[strongest], float(covariance.trace()))
    if not len(strongest):
        return found
    error = np.abs(_scatter(once, found, whitened=True) / n - np.eye(len(strongest))).max()
    return Whitening(n, sums, components, found.variances, found.total, float(error))


def _deviation(x: np.ndarray, seen: Whitening) -> pa.Array:
    """The exact sum of (n x - sum) squared; null if a long can't hold it."""
    rough = ((x.astype(float) * seen.n - seen.sums) ** 2).sum(1)
    exact = ((x * seen.n - seen.sums) ** 2).sum(1)
    return pa.array(exact, pa.int64(), mask=rough > 0.999 * 2**63)


def whitened(rows: DataFrame, most: int = 4, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Each row's values in the ``most`` strongest components.

    Vectors are taken as whole numbers, as :func:`whole_vectors` says, which also tells
    which rows are left out; repeated rows stay.  Returns per row and component: the key,
    ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (sum over dimensions
    of the squared difference between n times the value and the dimension's sum),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``.  Vectors that are all equal have no component and give no rows.
    """
    vectors = whole_vectors(rows, column).select(key, "x")
    seen = fit(vectors, most)
    size = len(seen.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not size or not len(batch):
                continue
            x = matrix(batch.column(1))
            each = np.repeat(np.arange(len(x)), size)
            yield pa.RecordBatch.from_pydict({
                key: batch.column(0).take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(each), seen.n)),
                "deviation": _deviation(x, seen).take(pa.array(each)),
                "whitened": pa.array(seen.whiten(x).ravel()),
                "explained": pa.array(np.tile(seen.variances / seen.total, len(x))),
                "identity_error": pa.array(np.full(len(each), seen.error)),
            })

    kind = rows.schema[key].dataType.simpleString()
    return vectors.mapInArrow(run, f"`{key}` {kind}, component int, n long, deviation long, whitened double, "
                                   "explained double, identity_error double")
