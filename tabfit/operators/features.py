"""Feature preparation: category indices, one-hot codes, assembled vectors and
train/test splits.

Fitted encoders are MLlib stages (``StringIndexer``, ``OneHotEncoder``,
``VectorAssembler``), so they compose into a ``Pipeline``. The reports of a
vocabulary and its codes are plain aggregates over the table.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.functions import hash_bucket


def category_index(df: DataFrame, col: str) -> DataFrame:
    """Vocabulary of ``col``: one row per non-null value with its row count n and
    index idx (0 for the most frequent; equal counts ordered by value), the
    numbering ``StringIndexer`` learns.

    The table is reduced to its distinct values first; only that vocabulary is
    ordered, in one partition.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.asc(col))
    return counts.select(col, "n", (F.row_number().over(order) - 1).cast("double").alias("idx"))


def one_hot_table(index: DataFrame, col: str) -> DataFrame:
    """The k-1 indicator code of each value of a vocabulary: one row per
    (value, position) for positions 0..k-2; the value with index k-1 is all
    zeros, and a single-value vocabulary has no rows."""
    k = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    sized = index.select(col, "idx", k.alias("k")).where(F.col("k") >= 2)
    return sized.select(col, F.explode(F.sequence(F.lit(0), (F.col("k") - 2).cast("int"))).alias("position"),
                        "idx").select(col, "position", (F.col("position") == F.col("idx")).cast("double").alias("value"))


def encoder_stages(col: str, handle_invalid: str = "error") -> tuple[list, str]:
    """``StringIndexer`` then ``OneHotEncoder`` (last index dropped) for ``col``.

    Returns the stages and the name of the indicator-vector column.
    ``handle_invalid`` decides what an unseen or NULL value does at transform
    time: 'error' raises, 'skip' drops the row, 'keep' gives it an extra index.
    """
    index_col, vec_col = f"{col}_index", f"{col}_vec"
    indexer = StringIndexer(inputCol=col, outputCol=index_col, handleInvalid=handle_invalid,
                            stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=[index_col], outputCols=[vec_col], dropLast=True)
    return [indexer, encoder], vec_col


def assembler(inputs: list[str], output: str = "features") -> VectorAssembler:
    """Concatenate numbers and vectors, in order, into one feature vector."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid="error")


def keyed_split(df: DataFrame, key: str, seed: int = 42, buckets: int = 100, test_from: int = 70,
                bucket_col: str = "bucket", side_col: str = "side", null_side: str | None = None) -> DataFrame:
    """Label each row 'train' or 'test' by a hash of its key.

    The side depends only on the key: rows sharing a key stay together, and
    the split is the same on any partitioning and on recomputation. It is a
    projection, with no shuffle or sort. A NULL key falls in no bucket: by
    default it is rejected rather than silently dropped from both sides;
    ``null_side`` ('train' or 'test') places such rows on one side instead.
    """
    bucket = hash_bucket(F.col(key), seed, buckets)
    if null_side is None:
        bucket = F.when(F.col(key).isNull(), F.raise_error(F.lit(f"split key {key} is NULL"))).otherwise(bucket)
    side = (F.when(F.col(bucket_col).isNull(), F.lit(null_side))
            .when(F.col(bucket_col) >= test_from, F.lit("test")).otherwise(F.lit("train")))
    return df.withColumn(bucket_col, bucket.cast("int")).withColumn(side_col, side)


def random_split(df: DataFrame, train_fraction: float = 0.7, seed: int = 42, side_col: str = "side") -> DataFrame:
    """Label each row 'train' with probability ``train_fraction``, else 'test'.

    One seeded uniform draw per row in a single projection, as ``randomSplit``
    draws, without its per-partition sort. Like ``randomSplit`` it depends on
    how the input is partitioned; use :func:`keyed_split` when it must not.
    """
    return df.withColumn(side_col, F.when(F.rand(seed) < F.lit(train_fraction), F.lit("train"))
                         .otherwise(F.lit("test")))


def side(df: DataFrame, which: str, side_col: str = "side") -> DataFrame:
    """Rows of one side of a split."""
    return df.where(F.col(side_col) == F.lit(which))


def non_null(*cols: str) -> Column:
    """All of ``cols`` are non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
