"""Keeping a current table: one row per key, holding its newest version.

The newest version of a key is ``max(struct(order..., values...))``: a
partially aggregatable maximum, so keys with many versions are reduced
map-side and the result does not depend on arrival order. Merging new
rows into a current table is the same maximum over their union, which makes
the merge idempotent (re-applying rows changes nothing) and commutative
(an older upload arriving late never overwrites a newer value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per non-null ``key``: the ``values`` and ``order`` columns of its
    row with the greatest ``order`` tuple."""
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values if c not in order])
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("best"))
    return best.select(key, *[F.col(f"best.{c}").alias(c) for c in values],
                       *[F.col(f"best.{c}").alias(c) for c in order if c not in values])


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str, order: list[str],
                 values: list[str]) -> DataFrame:
    """The current table after applying ``updates``; keys absent from the
    updates keep their row unchanged."""
    cols = [key, *values, *[c for c in order if c not in values]]
    incoming = updates.select(*cols)
    combined = incoming if current is None else current.select(*cols).unionByName(incoming)
    return latest_per_key(combined, key, order, values)
