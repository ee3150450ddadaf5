"""Whiten embeddings: centre them, turn them to their principal axes and scale each axis to unit variance.

Sums and covariances are added up in the tasks. Only the covariance, which is as
large as a vector is long, squared, reaches the driver. There it is brought to
tridiagonal form by Householder reflections; Sturm counts and bisection find the
leading eigenvalues, inverse iteration their vectors, made orthogonal where
eigenvalues lie close together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An entry is kept as a whole number: its value times SCALE, rounded down, plus SHIFT.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Tasks that add up the sums of all other tasks, before the driver adds theirs.
ADDERS = 32
#: An axis with less of the variance than this is rounding noise and isn't scaled up.
LEAST_SHARE = 1e-12
#: Vectors that are worked on together.
ROWS = 4096


@dataclass
class Whitening:
    """How to whiten: vectors counted, their sums by dimension, and by component (column) the axes, eigenvalues and shares of the variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return _centred(rows, self.n, self.sums) @ (self.axes / np.sqrt(self.values))


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector has entries, all of them finite, and as many as the longest such vector."""
    entries = F.col(column).cast("array<double>")
    bad = F.exists(entries, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.filter(F.coalesce((F.size(entries) > 0) & ~bad, F.lit(False)))
    longest = good.agg(F.max(F.size(column))).first()[0]
    return good.filter(F.size(column) == F.lit(longest or 0))


def _whole(column: pa.Array) -> np.ndarray:
    """The vectors' entries as whole numbers: an array of vectors x dimensions."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(SCALE * flat) + SHIFT).astype(np.int64).reshape(len(column), -1)


def _centred(rows: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """x - S/n; the whole part of the mean is taken off first, so that no digit is lost."""
    whole = np.array([s // n for s in sums], np.int64)
    return (rows - whole) - np.array([(s % n) / n for s in sums])


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[np.ndarray]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield _whole(batch.column(column)[first:first + ROWS])


def _sums(vectors: DataFrame, column: str) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for rows in _blocks(batches, column):
            n, total = n + len(rows), total + rows.sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), n))], ["dimension", "total", "n"])
    parts = vectors.select(column).mapInArrow(add, "dimension long, total long, n long")
    found = parts.groupBy("dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).orderBy("dimension").collect()
    return (int(found[0][2]), [int(row[1]) for row in found]) if found else (0, [])


def _covariance(vectors: DataFrame, column: str, fit: Whitening, turned: bool) -> np.ndarray:
    """The covariance of the centred vectors or, if ``turned``, of the whitened ones."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | None = None
        for rows in _blocks(batches, column):
            centred = fit.whiten(rows) if turned else _centred(rows, fit.n, fit.sums)
            total = centred.T @ centred + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["products"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(p.as_py()) for batch in batches for p in batch.column("products")]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0).tobytes()], pa.binary())], ["products"])
    added = vectors.select(column).mapInArrow(multiply, "products binary").repartition(ADDERS).mapInArrow(add, "products binary")
    total = np.sum([np.frombuffer(row.products) for row in added.collect()], axis=0)
    side = int(np.sqrt(len(total)))
    # Centring leaves a sum that rounding alone keeps from zero, so nothing is taken off here.
    return total.reshape(side, side) / fit.n


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal Q with matrix = Q T Q', by Householder reflections."""
    a, n = matrix.astype(np.float64).copy(), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        a[k, k + 1:] = a[k + 1:, k]
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def _below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray, least: float) -> np.ndarray:
    """How many eigenvalues lie below each x: the negative terms of a Sturm sequence."""
    pivot = diagonal[0] - x
    count = (pivot < 0).astype(np.int64)
    for d, e in zip(diagonal[1:], off):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - x - e * e / pivot
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    n = len(diagonal)
    reach = np.abs(np.concatenate((off, [0]))) + np.abs(np.concatenate(([0], off)))
    size = max(float(np.max(np.abs(diagonal) + reach)), np.finfo(float).tiny * 1e20)
    low, high = np.full(k, float(np.min(diagonal - reach)) - 1e-12 * size), np.full(k, float(np.max(diagonal + reach)) + 1e-12 * size)
    wanted = n - 1 - np.arange(k)  # so many eigenvalues are smaller
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= 4e-16 * size)):
            return middle
        fewer = _below(diagonal, off, middle, 1e-300 + 1e-20 * size) <= wanted
        low, high = np.where(fewer, middle, low), np.where(fewer, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges."""
    n = len(diagonal)
    a, b, c = (diagonal - shift).tolist(), [*off.tolist(), 0.0], [0.0] * n
    low, x = off.tolist(), right.tolist()
    for i in range(n - 1):
        if abs(low[i]) > abs(a[i]):
            a[i], b[i], c[i], low_a, low_b, low_c = low[i], a[i + 1], b[i + 1], a[i], b[i], c[i]
            x[i], x[i + 1] = x[i + 1], x[i]
        else:
            a[i] = a[i] if abs(a[i]) > least else least
            low_a, low_b, low_c = low[i], a[i + 1], b[i + 1]
        factor = low_a / a[i]
        a[i + 1], b[i + 1] = low_b - factor * b[i], low_c - factor * c[i]
        x[i + 1] -= factor * x[i]
    a[-1] = a[-1] if abs(a[-1]) > least else least
    for i in reversed(range(n)):
        x[i] = (x[i] - (b[i] * x[i + 1] if i + 1 < n else 0.0) - (c[i] * x[i + 2] if i + 2 < n else 0.0)) / a[i]
    return np.array(x)


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, off, q = tridiagonal(covariance)
    k = min(k, len(diagonal))
    values = leading_eigenvalues(diagonal, off, k)
    size = max(float(np.abs(values).max(initial=0)), float(np.abs(diagonal).max(initial=0)), np.finfo(float).tiny * 1e20)
    random, found = np.random.default_rng(3), np.zeros((len(diagonal), k))
    start = 0
    for i in range(k):
        if i and values[i - 1] - values[i] > 1e-3 * size:
            start = i  # a new cluster: eigenvectors further apart are orthogonal without help
        x = random.standard_normal(len(diagonal))
        for _ in range(5):
            # Equal eigenvalues are told apart by a shift far below their precision.
            x = _solve(diagonal, off, values[i] + (i - start) * 1e-16 * size, x / np.linalg.norm(x), 1e-17 * size)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= found[:, start:i] @ (found[:, start:i].T @ x)
        found[:, i] = x / np.linalg.norm(x)
    vectors, _ = np.linalg.qr(q @ found)
    return values, vectors


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows of ``usable_vectors``; None without any."""
    n, sums = _sums(vectors, column)
    if not n:
        return None
    fit = Whitening(n, sums, np.empty((0, 0)), np.empty(0), np.empty(0))
    covariance = _covariance(vectors, column, fit, turned=False)
    values, axes = leading_components(covariance, components)
    total = float(np.trace(covariance))
    share = values / total if total > 0 else np.zeros(len(values))
    kept = share > LEAST_SHARE
    return Whitening(n, sums, axes[:, kept], values[kept], share[kept])


def identity_error(vectors: DataFrame, fit: Whitening, column: str = "embedding") -> float:
    """How far the whitened vectors' covariance is from the identity: the largest absolute difference of an entry."""
    if not len(fit.values):
        return 0.0
    return float(np.abs(_covariance(vectors, column, fit, turned=True) - np.eye(len(fit.values))).max())


def _deviations(rows: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over the dimensions of (n x - S)^2, exactly; None where a long can't hold it."""
    near = n * _centred(rows, n, sums)
    if float((near * near).sum(axis=1).max(initial=0)) < 2.0**62:  # products may wrap on the way, but the differences don't
        apart = rows * np.int64(n) - np.array(sums, np.int64)
        return (apart * apart).sum(axis=1).tolist()
    exact = [sum((n * x - s)**2 for x, s in zip(row, sums)) for row in rows.tolist()]
    return [x if x < 1 << 63 else None for x in exact]


def whiten(vectors: DataFrame, fit: Whitening | None, column: str = "embedding") -> DataFrame:
    """The rows with ``deviation``, the exact squared distance from the mean times n squared, and ``whitened``, in place of columns of these names.

    ``whitened`` has one entry for each component that holds variance; where all
    vectors are equal there is none. ``deviation`` is null where it needs more
    than 64 bits.
    """
    out = vectors.drop("deviation", "whitened").selectExpr("*", "cast(null as long) as deviation", "cast(array() as array<double>) as whitened")

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch[first:first + ROWS]
                rows = _whole(part.column(column))
                white = fit.whiten(rows)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(_deviations(rows, fit.n, fit.sums), pa.int64()),
                                                  pa.ListArray.from_arrays(pa.array(ends), pa.array(white.reshape(-1)))], batch.schema.names)
    return out.filter("false") if fit is None else out.mapInArrow(turn, out.schema)
