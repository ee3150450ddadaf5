"""Filters, grouped means, ordered top-k and row counts.

Where an operation is a single DataFrame call (``select``, ``where``) callers
use that call directly; the functions here add a rule worth naming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.functions import rounded_mean


def project_label(df: DataFrame, target: str, features: list[str], label: str = "label") -> DataFrame:
    """The training shape of a table: ``target`` renamed ``label``, then the features."""
    return df.select(F.col(target).alias(label), *features)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (case and spaces matter, NULL never matches)."""
    return df.where(F.col(col) == F.lit(value))


def filter_known(df: DataFrame, col: str, placeholder: str = "-") -> DataFrame:
    """Rows whose ``col`` is neither NULL nor the ``placeholder``."""
    return df.where(F.col(col) != F.lit(placeholder))


def as_missing(col: str, sentinel: float) -> Column:
    """``col`` with the ``sentinel`` value read as missing."""
    return F.when(F.col(col) != F.lit(sentinel), F.col(col))


def group_mean(df: DataFrame, keys: list[str], measures: list[str],
               digits: dict[str, int] | None = None, missing: float | None = None,
               counts: bool = False) -> DataFrame:
    """Mean of each measure per group, NULLs skipped.

    ``digits`` rounds a measure's mean half away from zero; ``missing`` is a
    sentinel value treated as NULL; ``counts`` adds ``n`` (rows) and
    ``n_<measure>`` (values used). Partial aggregates are combined map-side,
    so a group holding most rows costs no more than any other.
    """
    digits = digits or {}
    aggs: list[Column] = []
    if counts:
        aggs.append(F.count(F.lit(1)).alias("n"))
    values = {m: (as_missing(m, missing) if missing is not None else F.col(m)) for m in measures}
    if counts:
        aggs += [F.count(values[m]).alias(f"n_{m}") for m in measures]
    for m in measures:
        mean = rounded_mean(values[m], digits[m]) if m in digits else F.avg(values[m])
        aggs.append(mean.alias(m))
    return df.groupBy(*keys).agg(*aggs)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col``.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps k
    rows); only those k rows are numbered, in one small partition.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows and distinct rows, from one aggregation each."""
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        parts.append(per_row.agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                             F.col("distinct_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
