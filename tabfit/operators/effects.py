"""Least squares with one effect for each value of two categories.

The second category may have any number of values. Its effects are eliminated
value by value in one aggregate, which leaves a system as large as the first
category; the effects then follow from it in a second aggregate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values that the first category may have: its system is solved on the driver.
FEW = 1000


def _key(column: str) -> Column:
    """The value as a key that is never null; null is a value like any other."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit("null"))


def solve_few(names: list[str], shared: dict[tuple[str, str], float], rows: dict[str, float], rest: dict[str, float]) -> dict[str, tuple[float, int]]:
    """Each value's effect and the number of its part.

    ``shared`` says how strongly two values are compared through the other
    category. Effects can be compared only within a part, the values that are
    linked by such comparisons; the first of each part has the effect 0.
    """
    links = np.array([[shared.get((a, b), 0.0) for b in names] for a in names])
    part = np.arange(len(names))
    while True:
        lowest = np.where(links > 0, part[None, :], len(names)).min(axis=1)
        if (lowest >= part).all():
            break
        part = np.minimum(part, lowest)
    system, effect = np.diag([rows[a] for a in names]) - links, np.zeros(len(names))
    for p in np.unique(part):
        others = np.flatnonzero(part == p)[1:]
        if len(others):
            effect[others] = np.linalg.solve(system[np.ix_(others, others)], np.array([rest[names[i]] for i in others]))
    return {name: (float(effect[i]), int(part[i])) for i, name in enumerate(names)}


def with_two_way_estimate(df: DataFrame, measure: Column, few: str, many: str, into: str) -> DataFrame:
    """Add ``into``: a constant plus an effect of ``few`` plus one of ``many``, fitted to all rows where ``measure`` isn't null.

    Null where equally good fits disagree: for values that no fitted row has,
    or pairs that no chain of fitted rows links.
    """
    cells = (df.select(_key(few).alias("a"), _key(many).alias("b"), measure.alias("y")).where(F.col("y").isNotNull())
             .groupBy("a", "b").agg(F.count("*").cast("double").alias("n"), F.sum("y").alias("s")))
    by_many = cells.groupBy("b").agg(F.sum("n").alias("n_b"), F.sum("s").alias("s_b"))
    own = cells.join(by_many, "b")
    first = own.groupBy("a").agg(F.sum("n").alias("n"), F.sum(F.col("s") - F.col("n") * F.col("s_b") / F.col("n_b")).alias("rest")).limit(FEW + 1).collect()
    if len(first) > FEW:
        raise ValueError(f"{few} has more than {FEW} values; name the column with fewer values first")
    if not first:
        return df.withColumn(into, F.lit(None).cast("double"))
    pairs = own.join(cells.select("b", F.col("a").alias("a2"), F.col("n").alias("n2")), "b")
    shared = {(r.a, r.a2): r.w for r in pairs.groupBy("a", "a2").agg(F.sum(F.col("n") * F.col("n2") / F.col("n_b")).alias("w")).collect()}
    solved = solve_few(sorted(r.a for r in first), shared, {r.a: r.n for r in first}, {r.a: r.rest for r in first})
    effect, part = (F.create_map(*[F.lit(x) for name, found in solved.items() for x in (name, found[i])]) for i in (0, 1))
    effects = cells.groupBy("b").agg(((F.sum("s") - F.sum(F.col("n") * effect[F.col("a")])) / F.sum("n")).alias("effect"), F.min(part[F.col("a")]).alias("part"))
    others = F.struct(*df.columns)
    found = df.select(others.alias("row"), _key(few).alias("a"), _key(many).alias("b")).join(effects, "b", "left")
    estimate = F.when(part[F.col("a")] == F.col("part"), effect[F.col("a")] + F.col("effect"))
    return found.select("row.*", estimate.alias(into))
