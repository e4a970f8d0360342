"""Whitening of embeddings: uncorrelated components of variance one, strongest first.

The covariance is gathered by Spark, as sums that every task adds up for its own rows.  What remains
is one small matrix, whose side is the number of dimensions.  It is factored by a pivoted Cholesky
decomposition, and one-sided Jacobi rotations make the columns of the triangular factor orthogonal:
their squared norms are then the eigenvalues, and the columns of length one are the components.
Both steps keep small eigenvalues accurate, which whitening divides by.

Vectors are arrays of whole numbers (see :func:`fixed_point`), so that equal ones are found exactly
and sums don't depend on their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import stored

# Entries beyond this size have no exact fixed-point form.
LARGEST_ENTRY = 1e12
LONG = 2**63


def fixed_point(vector: Column, scale: int, shift: int) -> Column:
    """``floor(scale * entry) + shift`` of every entry, as longs.

    NULL for vectors that are NULL or empty, or hold an entry that is NULL, not finite or larger
    than ``LARGEST_ENTRY``.
    """
    entries = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(entries, lambda c: F.coalesce(F.abs(c) <= LARGEST_ENTRY, F.lit(False)))
    whole = F.transform(entries, lambda c: F.floor(c * F.lit(float(scale))) + F.lit(shift).cast("long"))
    return F.when(sound & (F.size(vector) > 0), whole)


def usual_length(vectors: DataFrame, vector_col: str) -> int:
    """The most frequent number of dimensions (of equally frequent ones the largest), or 0."""
    sizes = vectors.where(F.col(vector_col).isNotNull()).groupBy(F.size(vector_col).alias("size")).count()
    found = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return found["size"] if found else 0


def matrix(column: pa.Array) -> np.ndarray:
    """A batch of equally long vectors as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each dimension, without overflow."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(0))
            high, low = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
            cells = [range(len(high)), high, low, np.full(len(high), len(x))]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in cells], ["dim", "high", "low", "n"])

    parts = vectors.mapInArrow(add, "dim long, high long, low long, n long").groupBy("dim")
    wide = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("high", "low", "n")]
    rows = parts.agg(*wide).orderBy("dim").collect()  # one row per dimension
    return int(rows[0].n) if rows else 0, [(int(r.high) << 32) + int(r.low) for r in rows]


class Centre:
    """Vectors as their exact distance from the mean."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums], np.int64)
        self.rest = [s % n for s in sums]
        self.fraction = np.array([r / n for r in self.rest])

    def subtract(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.fraction

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of ``(n * x - S)**2``; None if that is too large for a long."""
        away = x - self.whole
        bound = (np.abs(away).max(axis=1, initial=0).astype(float) + 1) * self.n
        small = bound * bound * x.shape[1] < LONG / 2
        out: list[int | None] = [None] * len(x)
        exact = away[small] * self.n - np.array(self.rest, np.int64)
        for at, value in zip(np.flatnonzero(small).tolist(), (exact * exact).sum(axis=1).tolist()):
            out[at] = value
        for at in np.flatnonzero(~small).tolist():
            value = sum((int(a) * self.n - r) ** 2 for a, r in zip(away[at], self.rest))
            out[at] = value if value < LONG else None
        return out


def covariance(vectors: DataFrame, centre: Centre, weights: np.ndarray | None = None) -> np.ndarray:
    """The covariance (divisor n) of the vectors, or of their projections on ``weights``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                y = centre.subtract(matrix(batch.column(0)))
                y = y if weights is None else y @ weights
                total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            cells = [pa.array(range(total.size), pa.int64()), pa.array(total.ravel())]
            yield pa.record_batch(cells, ["cell", "part"])

    parts = vectors.mapInArrow(add, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("s"))
    cells = parts.orderBy("cell").collect()  # one row per pair of dimensions
    side = len(centre.whole) if weights is None else weights.shape[1]
    return np.array([c.s for c in cells]).reshape(side, side) / centre.n


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == a``: lower triangular once its rows are in the order of the pivots.

    Each step takes the largest variance that is left.  Columns end where only rounding is left, so
    a matrix of lower rank has fewer of them.
    """
    left = np.diag(a).copy()
    least = len(a) * np.finfo(float).eps * left.max(initial=0)
    factor, used = np.zeros_like(a), []
    for k in range(len(a)):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return factor[:, :k]
        column = (a[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[used] = 0
        factor[:, k] = column
        left -= column * column
        used.append(pivot)
        left[used] = 0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` after one-sided Jacobi rotations: all columns at right angles.

    In every step each column is paired with another one, as in a tournament, so that all pairs of
    a step can be rotated at once.
    """
    g = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order, half = np.arange(g.shape[1]), g.shape[1] // 2
    limit = max(len(g), 1) * np.finfo(float).eps
    turned = True
    while turned:
        turned = False
        for _ in range(len(order) - 1):
            i, j = order[:half], order[half:][::-1]
            a, b, c = ((g[:, p] * g[:, q]).sum(axis=0) for p, q in ((i, i), (j, j), (i, j)))
            wrong = np.abs(c) > limit * np.sqrt(a * b)
            if wrong.any():
                turned = True
                i, j, a, b, c = (v[wrong] for v in (i, j, a, b, c))
                slope = (b - a) / (2 * c)
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                g[:, i], g[:, j] = cosine * g[:, i] - sine * g[:, j], sine * g[:, i] + cosine * g[:, j]
            order = np.concatenate((order[:1], order[-1:], order[1:-1]))
    return g


def principal_components(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance, falling, and the components as columns."""
    g = orthogonal_columns(pivoted_cholesky(cov))
    values = (g * g).sum(axis=0)
    order = [k for k in np.argsort(-values, kind="stable") if values[k] > 0]
    return values[order], g[:, order] / np.sqrt(values[order])


@dataclass(frozen=True)
class Whitening:
    """What was learned from the vectors: enough to whiten any others."""

    centre: Centre
    values: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learns from distinct vectors (one column of longs); None if there are none.

    Directions without variance can't be whitened and have no component.
    """
    n, sums = exact_sums(vectors)
    if not n:
        return None
    centre = Centre(n, sums)
    cov = covariance(vectors, centre)
    values, axes = principal_components(cov)
    values, axes = values[:components], axes[:, :components]
    error = 0.0
    if len(values):
        error = float(np.abs(covariance(vectors, centre, axes / np.sqrt(values)) - np.eye(len(values))).max())
    return Whitening(centre, values, axes, float(np.trace(cov)), error)


def whiten(
    rows: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """One row per vector and component: its whitened value and how good the fit is.

    Equal vectors count once in the fit, so copies don't bend it.  Every row is whitened, repeated
    ids included.  Rows without a vector are left out, and so are vectors that don't have the usual
    number of dimensions.  ``deviation`` is the exact squared distance from the mean, times the
    square of ``n``, or NULL where a long can't hold it.  ``explained`` is the component's share of
    the variance; ``identity_error`` tells how far the covariance of all whitened vectors is from
    the identity.  Without two different vectors there is no component and no row.
    """
    usual = F.size(vector_col) == usual_length(rows, vector_col)
    rows = rows.where(F.col(vector_col).isNotNull() & usual).select(id_col, vector_col)
    model = fit(stored(rows.select(vector_col).distinct()), components)
    id_type = rows.schema[id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, "
        "explained double, identity_error double"
    )
    if model is None or not len(model.values):
        return rows.sparkSession.createDataFrame([], schema)
    weights, count = model.components / np.sqrt(model.values), len(model.values)
    explained = model.values / model.trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1))
            size = len(x)
            each = np.repeat(np.arange(size), count)
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * count, model.centre.n)),
                    pa.array(model.centre.deviations(x), pa.int64()).take(pa.array(each)),
                    pa.array((model.centre.subtract(x) @ weights).ravel()),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * count, model.identity_error)),
                ],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)
