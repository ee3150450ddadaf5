"""Logistic regressions for cross-validation: one for each fold, fitted on the rows of all others.

The fits are unpenalised and found by Newton's method. They share their passes
over the rows: each task adds up the gradient and the information matrix of
every fold's fit at once, Spark sums these over the tasks, and only the sums are
solved outside. A category that all rows of a fit give one label has no finite
coefficient; it is answered with that label and left out, as in
:mod:`tabfit.operators.classification`.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A step that changes no log-odds by more, for numbers of unit deviation, is the last: Newton's next one would be about its square.
LAST_STEP = 1e-5


def _sums(categories: list[str], folds: list[int], fitted: np.ndarray, offset: np.ndarray, slope: np.ndarray, centre: np.ndarray, spread: np.ndarray):
    """Adds up what a Newton step needs. ``fitted``: whether a category's rows take part in a fold's fit."""
    code = {value: i for i, value in enumerate(categories)}
    k, f, d = len(categories), len(folds), len(centre)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, errors = np.zeros((k, f, 1 + d)), np.zeros((k, f))
        information, gradient, likelihood = np.zeros((f, d, d)), np.zeros((f, d)), np.zeros(f)
        for batch in batches:
            if not batch.num_rows:
                continue
            value = batch.column(0).dictionary_encode()
            category = np.array([code[v] for v in value.dictionary.to_pylist()])[value.indices.to_numpy()]
            order = np.argsort(category, kind="stable")
            category = category[order]
            fold, label, *numbers = (batch.column(i).to_numpy()[order] for i in range(1, 3 + d))
            x = np.ones((len(order), 1 + d))
            x[:, 1:] = (np.stack(numbers, 1) - centre) / spread
            takes_part = fitted[category] & (fold[:, None] != folds)
            odds = offset[category] + x[:, 1:] @ slope.T
            small = np.exp(-np.abs(odds))
            chance = np.where(odds >= 0, 1, small) / (1 + small)
            error = (label[:, None] - chance) * takes_part
            weighted = (small / (1 + small) ** 2 * takes_part)[:, :, None] * x[:, None, :]
            starts = np.flatnonzero(np.diff(category, prepend=-1))
            weights[category[starts]] += np.add.reduceat(weighted, starts, axis=0)
            errors[category[starts]] += np.add.reduceat(error, starts, axis=0)
            information += (weighted.reshape(len(x), -1).T @ x[:, 1:]).reshape(f, 1 + d, d)[:, 1:]
            gradient += error.T @ x[:, 1:]
            likelihood -= ((np.log1p(small) + np.maximum(np.where(label[:, None] == 1, -odds, odds), 0)) * takes_part).sum(axis=0)
        flat = np.concatenate([part.ravel() for part in (weights, errors, information, gradient, likelihood)])
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["at", "value"])

    def parts(flat: np.ndarray) -> list[np.ndarray]:
        shapes = [(k, f, 1 + d), (k, f), (f, d, d), (f, d), (f,)]
        return [part.reshape(shape) for part, shape in zip(np.split(flat, np.cumsum([np.prod(s) for s in shapes])[:-1]), shapes)]
    return add, parts, k * f * (2 + d) + f * (d * d + d + 1)


def _newton_step(weights: np.ndarray, errors: np.ndarray, information: np.ndarray, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One fit's change of offsets and slopes. The categories' part of the system is diagonal, so only the numbers' part is solved; collinear numbers share their effect."""
    own, shared = weights[:, 0], weights[:, 1:]
    inverse = np.divide(1, own, out=np.zeros_like(own), where=own > 1e-300)
    scale = np.sqrt(np.diag(information))
    scale[scale == 0] = 1
    left = (information - (shared * inverse[:, None]).T @ shared) / np.outer(scale, scale)
    slope = np.linalg.pinv(left, rcond=1e-10, hermitian=True) @ ((gradient - shared.T @ (inverse * errors)) / scale) / scale
    return inverse * (errors - shared @ slope), slope


def fit_without_each_fold(rows: DataFrame, label: str, numbers: list[str], fold: str, category: str | None = None, max_iter: int = 25) -> DataFrame:
    """For each fold, the logistic regression of ``label`` (0 or 1) on ``numbers``, and on ``category`` if given, over the other folds' rows.

    Returns a row for each fold and each category that its fit has seen: the
    label if it is certain, else the offset; and the numbers' weights. No column
    may hold nulls. The rows are read about eight times, however many folds there are:
    persist them.
    """
    kind = F.lit("") if category is None else F.col(category)
    terms = f"{fold} int, {category or 'every'} string, certain double, offset double, weights array<double>"
    rows = rows.select(kind.alias("category"), F.col(fold).cast("int").alias("fold"), F.col(label).cast("double").alias("label"), *[F.col(c).cast("double").alias(c) for c in numbers])
    counted = rows.groupBy("category", "fold").agg(F.count("*").alias("n"), F.sum("label").alias("ones")).collect()
    if not counted:
        return rows.sparkSession.createDataFrame([], terms)
    categories, folds = sorted({r.category for r in counted}), sorted({r.fold for r in counted})
    n, ones = np.zeros((2, len(categories), len(folds)))
    code = {value: i for i, value in enumerate(categories)}
    for r in counted:
        at = code[r.category], folds.index(r.fold)
        n[at], ones[at] = r.n, r.ones
    n, ones = n.sum(axis=1, keepdims=True) - n, ones.sum(axis=1, keepdims=True) - ones
    fitted = (ones > 0) & (ones < n)
    measures = rows.agg(*[F.avg(c) for c in numbers], *[F.stddev_pop(c) for c in numbers]).first()
    centre, spread = np.array(measures, float).reshape(2, -1)
    spread[spread == 0] = 1

    offset, slope = np.zeros(n.shape), np.zeros((len(folds), len(numbers)))
    step = np.zeros_like(offset), np.zeros_like(slope)
    best, moving = np.full(len(folds), -np.inf), fitted.any(axis=0)
    for _ in range(max_iter):
        if not moving.any():
            break
        add, parts, size = _sums(categories, folds, fitted & moving, offset, slope, centre, spread)
        flat = np.zeros(size)
        for r in rows.mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
            flat[r["at"]] = r.value
        weights, errors, information, gradient, likelihood = parts(flat)
        for i in np.flatnonzero(moving):
            if likelihood[i] < best[i] - 1e-9 * abs(best[i]):  # too far: go half the way back
                step[0][:, i] /= 2
                step[1][i] /= 2
                offset[:, i] -= step[0][:, i]
                slope[i] -= step[1][i]
                continue
            best[i] = likelihood[i]
            step[0][:, i], step[1][i] = _newton_step(weights[:, i], errors[:, i], information[i], gradient[i])
            offset[:, i] += step[0][:, i]
            slope[i] += step[1][i]
            moving[i] = max(np.abs(step[0][:, i]).max(), np.abs(step[1][i]).max()) > LAST_STEP
    if moving.any():
        warnings.warn(f"{moving.sum()} of {len(folds)} logistic fits have not converged in {max_iter} passes; their numbers may separate the labels", stacklevel=2)

    weights = slope / spread
    offset = offset - weights @ centre
    found = [(folds[i], categories[c], None if fitted[c, i] else float(ones[c, i] > 0), float(offset[c, i]), weights[i].tolist())
             for c, i in zip(*np.nonzero(n))]
    return rows.sparkSession.createDataFrame(found, terms)


def with_held_out_chance(rows: DataFrame, fits: DataFrame, numbers: list[str], name: str) -> DataFrame:
    """Add the chance of label 1 by the fit that has not seen the row's fold, as column ``name``; rows of a category that it has not seen are left out."""
    fold, category = fits.columns[:2]
    keys = [fold, category] if category in rows.columns else [fold]
    odds: Column = F.col("offset")
    for i, c in enumerate(numbers):
        odds = odds + F.col("weights")[i] * F.col(c)
    chance = F.coalesce("certain", 1 / (1 + F.exp(-odds)))
    # The fits come from here, so they are small enough to send to all tasks.
    return rows.join(F.broadcast(fits), keys).select(*[rows[c] for c in rows.columns], chance.alias(name))
