"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.scratch import checkpointed


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For vertices 0 to n - 1 with the edges a-b: the least vertex of each one's component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, jumped := new[new]):
            new = jumped
        if np.array_equal(new, label):
            return label
        label = new


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The least vertex that each vertex of the edges (a, b) reaches: rows (id, component).

    Alternating star contraction: every vertex hangs its larger neighbours, then
    its smaller ones, on the least neighbour, until all edges point at a
    component's least vertex. Each step is a minimum by vertex, combined before
    the shuffle, and a join whose skewed side Spark can split, so that a vertex
    may have any number of neighbours. Vertices without edges don't appear.
    """
    edges = checkpointed(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).distinct())
        edges = checkpointed(small)
        if (new := _state(edges)) == state:
            break
        state = new
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
