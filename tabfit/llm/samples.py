"""Bounded samples of labelled rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.scratch import checkpointed


def fold(key: str, folds: int) -> Column:
    """The fold of a row by its key alone; a null key is in no fold."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


#: Groups whose sizes are sent to every task, at most.
FEW_GROUPS = 10_000


def hashed_sample(df: DataFrame, key: str, group: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each group, the same for the same keys; all of a smaller group.

    With up to ``FEW_GROUPS`` groups no row is shuffled, so that a group may hold most of them.
    """
    sizes = checkpointed(df.groupBy(group).agg(F.count("*").alias("group_rows")))
    if sizes.count() <= FEW_GROUPS:
        sizes = F.broadcast(sizes)
    kept = F.pmod(F.xxhash64(F.lit(17), key), F.lit(1_000_003)) < F.lit(1_000_003.0 * rows) / F.col("group_rows")
    return df.join(sizes, group).filter(kept).drop("group_rows")
