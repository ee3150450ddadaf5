"""Rows that no other surpasses: none is at least as high in every column and higher in one.

Each task first reduces its own rows to those that none of them surpasses.
What remains of all tasks is compared in pairs of blocks, so that no task
holds more than two blocks however many rows remain.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workers need numpy and pandas, not this package: its functions travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows of a block.
BLOCK = 50_000


def surpassed(x: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Which rows of ``x`` some row of ``by`` surpasses."""
    out, total, others = np.zeros(len(x), bool), x.sum(axis=1), by.sum(axis=1)
    for i in range(0, len(x), 1000):
        for j in range(0, len(by), 10_000):
            a, b = x[i:i + 1000], by[j:j + 10_000]
            over = others[None, j:j + 10_000] > total[i:i + 1000, None]
            for column in range(x.shape[1]):
                over &= b[None, :, column] >= a[:, None, column]
            out[i:i + 1000] |= over.any(axis=1)
    return out


def unsurpassed_among(x: np.ndarray) -> np.ndarray:
    """The distinct rows of ``x`` that none of them surpasses; the highest totals come first, as they rule out most."""
    x = np.unique(x, axis=0)
    x = x[np.argsort(-x.sum(axis=1), kind="stable")]
    kept = x[:0]
    for i in range(0, len(x), 1000):
        part = x[i:i + 1000]
        part = part[~surpassed(part, kept)]
        kept = np.concatenate([kept, part[~surpassed(part, part)]])
    return kept


def unsurpassed_rows(df: DataFrame, columns: list[str], block: int = BLOCK) -> DataFrame:
    """The distinct values of the integer ``columns`` (no nulls) that no row surpasses."""
    values = df.select(*[F.col(c).cast("bigint").alias(c) for c in columns]).distinct()

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = np.zeros((0, len(columns)), np.int64)
        for batch in batches:
            kept = unsurpassed_among(np.concatenate([kept, batch.to_numpy(np.int64)]))
        yield pd.DataFrame(kept, columns=columns)

    def losers(judged: pd.DataFrame, judges: pd.DataFrame) -> pd.DataFrame:
        rows = judged[columns].to_numpy(np.int64)
        return pd.DataFrame(rows[surpassed(rows, judges[columns].to_numpy(np.int64))], columns=columns)

    left = values.mapInPandas(reduce, values.schema).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = -(-left.count() // block) or 1
    own, every = F.pmod(F.hash(*columns), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    judged = left.select(*columns, own.alias("own"), every.alias("other")).groupBy("own", "other")
    judges = left.select(*columns, own.alias("other"), every.alias("own")).groupBy("own", "other")
    return left.join(judged.cogroup(judges).applyInPandas(losers, values.schema), columns, "left_anti")
