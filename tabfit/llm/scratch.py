"""Cut the lineage of intermediate results on storage that all executors share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's checkpoint folder.

    The folder is the one that ``spark.checkpoint.dir`` names; only where none
    is set, one below the warehouse folder is taken.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(_folder(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the checkpoint folder, and read it again."""
    path = os.path.join(_folder(df.sparkSession), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _folder(spark: SparkSession) -> str:
    named = spark.conf.get("spark.checkpoint.dir", None)
    return named or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")
