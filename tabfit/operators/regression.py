"""Ordinary least squares from sufficient statistics.

A linear fit needs only the cross-product sums of its columns: n, sum(x_i),
sum(y), sum(x_i*x_j), sum(x_i*y) and sum(y*y). Those are one aggregate over
the table, combined map-side, so the fit is a single pass whatever the row
count, and a group holding most of the rows costs no more than any other.
With integral inputs the sums are exact 64-bit integers (Spark raises on
overflow rather than wrapping), and the centred system is formed in exact
integer arithmetic before it is solved in floating point.

Grouped fits aggregate per key and solve each group's small system in
``mapInPandas``, so any number of groups is solved in parallel; no loop on
the driver and no group is ever gathered into one task.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-group solver runs in Python workers. Pickling this module's
# functions by value ships the solver with the task, so workers need numpy
# and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIT_FIELDS = [T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType()),
              T.StructField("n", T.LongType()), T.StructField("r2", T.DoubleType())]


def training_rows(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Rows whose label and features are all non-null; repeats count each time."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def _is_integral(df: DataFrame, cols: list[str]) -> bool:
    types = {f.name: f.dataType for f in df.schema.fields}
    return all(isinstance(types[c], T.IntegralType) for c in cols)


def sufficient_statistics(df: DataFrame, label: str, features: list[str], by: list[str] | None = None) -> DataFrame:
    """One row per group of ``by`` with the sums a least-squares fit needs.

    Columns: n, s_<i> (feature sums), s_y, p_<i>_<j> (i <= j), q_<i> (feature
    times label) and r_y (label squared).
    """
    by = list(by or [])
    rows = training_rows(df, label, features)
    exact = _is_integral(df, [label, *features])
    kind = "bigint" if exact else "double"
    x = [F.col(f).cast(kind) for f in features]
    y = F.col(label).cast(kind)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("s_y"), F.sum(y * y).alias("r_y")]
    for i, xi in enumerate(x):
        aggs.append(F.sum(xi).alias(f"s_{i}"))
        aggs.append(F.sum(xi * y).alias(f"q_{i}"))
        for j in range(i, len(x)):
            aggs.append(F.sum(xi * x[j]).alias(f"p_{i}_{j}"))
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    return grouped.agg(*aggs)


@dataclass
class LinearFit:
    """A fitted linear model: ``label ~ intercept + sum(coefficient * feature)``."""

    features: list[str]
    intercept: float | None
    coefficients: list[float]
    n: int
    r2: float | None
    terms: list[str] = field(default_factory=list)

    def prediction(self, columns: list[str] | None = None) -> Column:
        """The model as a column expression (NULL when any input is NULL)."""
        cols = columns or self.features
        if self.intercept is None:
            return F.lit(None).cast("double")
        expr = F.lit(float(self.intercept))
        for name, w in zip(cols, self.coefficients):
            expr = expr + F.lit(float(w)) * F.col(name).cast("double")
        return expr


def solve_statistics(stats: dict, k: int, min_rows: int = 1, full_rank: bool = False, rank_tol: float = 1e-10):
    """Solve the centred normal equations of one group.

    Returns ``(intercept, coefficients, r2)``. Where columns are constant or
    depend on one another, or rows are fewer than columns, the shortest of the
    coefficient vectors that fit best is taken, each column measured in its own
    deviations: its predictions and R² are those of the design without the
    superfluous columns. Returns ``None`` when the group has fewer than
    ``min_rows`` rows (and without any) or, with ``full_rank``, for such designs.
    """
    n = int(stats["n"]) if stats["n"] is not None else 0
    if n < max(min_rows, k + 1 if full_rank else 1):
        return None

    def num(v):
        return int(v) if isinstance(v, (int, np.integer)) else float(v)

    s = [num(stats[f"s_{i}"]) for i in range(k)]
    sy = num(stats["s_y"])
    cxx = np.empty((k, k))
    for i in range(k):
        for j in range(i, k):
            v = n * num(stats[f"p_{i}_{j}"]) - s[i] * s[j]
            cxx[i, j] = cxx[j, i] = float(v)
    cxy = np.array([float(n * num(stats[f"q_{i}"]) - s[i] * sy) for i in range(k)])
    cyy = float(n * num(stats["r_y"]) - sy * sy)
    varies = np.diag(cxx) > 1e-14 * n * np.array([float(stats[f"p_{i}_{i}"]) for i in range(k)])  # not just by rounding
    scale = np.where(varies, 1.0 / np.sqrt(np.where(varies, np.diag(cxx), 1.0)), 0.0)
    values, axes = np.linalg.eigh(cxx * scale[:, None] * scale[None, :])
    free = values > rank_tol
    if free.all():
        w = np.linalg.solve(cxx, cxy)
    elif full_rank:
        return None
    else:
        w = scale * (axes[:, free] @ ((axes[:, free].T @ (scale * cxy)) / values[free]))
    intercept = (sy - float(np.dot(w, s))) / n
    r2 = float(np.dot(w, cxy) / cyy) if cyy > 0 else None
    return intercept, [float(v) for v in w], r2


def linear_fit_table(df: DataFrame, label: str, features: list[str], by: list[str] | None = None,
                     min_rows: int = 1, term_names: list[str] | None = None, full_rank: bool | None = None) -> DataFrame:
    """Least-squares fit of ``label`` on ``features`` per group of ``by``.

    One row per (group, term), terms 'intercept' then the feature names (or
    ``term_names``), with the coefficient, the group's training rows n and its
    training R² (NULL when the label is constant). Groups with fewer than
    ``min_rows`` rows are left out, with ``full_rank`` also those whose
    coefficients aren't unique; that is the default for several groups, as
    their coefficients are there to be compared.
    """
    by = list(by or [])
    full_rank = bool(by) if full_rank is None else full_rank
    k = len(features)
    terms = ["intercept", *(term_names or features)]
    stats = sufficient_statistics(df, label, features, by)
    key_fields = [f for f in stats.schema.fields if f.name in by]
    out_schema = T.StructType(key_fields + FIT_FIELDS)

    def solve(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                solved = solve_statistics(rec, k, min_rows, full_rank)
                if solved is None:
                    continue
                intercept, coefs, r2 = solved
                keys = [rec[b] for b in by]
                for term, value in zip(terms, [intercept, *coefs]):
                    out.append([*keys, term, value, int(rec["n"]), r2])
            yield pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    return stats.mapInPandas(solve, out_schema)


def fit_linear(df: DataFrame, label: str, features: list[str]) -> LinearFit:
    """Fit one model over all training rows; only the 1-row statistics reach the driver.

    Without training rows the model has no intercept and predicts NULL.
    """
    row = sufficient_statistics(df, label, features).first()
    stats = row.asDict()
    solved = solve_statistics(stats, len(features))
    if solved is None:
        return LinearFit(features=list(features), intercept=None, coefficients=[], n=0, r2=None, terms=["intercept", *features])
    intercept, coefs, r2 = solved
    return LinearFit(features=list(features), intercept=intercept, coefficients=coefs,
                     n=int(stats["n"]), r2=r2, terms=["intercept", *features])
