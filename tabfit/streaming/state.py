"""Tables written by micro-batches so that a replayed batch changes nothing.

Structured Streaming replays a batch with the same id and the same input
after a failure. Every table here is written under its batch id with
overwrite, so a replay rewrites identical files, and a batch reads only
what batches before it committed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class BatchLog:
    """Append-only table of (batch_id, rows) parts, one folder per batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def read(self, before: int | None = None) -> DataFrame | None:
        df = _read_or_none(self.spark, self.root)
        if df is not None and before is not None:
            df = df.where(F.col("batch_id") < F.lit(before))
        return df


class SnapshotTable:
    """A table rewritten whole by each batch, with a small commit log of the
    versions written; readers take the newest committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.commits = f"{self.root}/_commits"

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def latest_version(self, before: int | None = None) -> int | None:
        log = _read_or_none(self.spark, self.commits)
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("version") < F.lit(before))
        row = log.agg(F.max("version").alias("v")).first()
        return None if row.v is None else int(row.v)

    def read(self, before: int | None = None) -> DataFrame | None:
        version = self.latest_version(before)
        return None if version is None else self.spark.read.parquet(self._path(version))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self._path(version))
        self.spark.createDataFrame([(version,)], "version bigint").write.mode("append").parquet(self.commits)
