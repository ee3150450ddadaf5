"""Streaming jobs over arriving upload lines.

The source is a folder of parquet files holding upload-line rows
(file_name, line_no, line, uploaded_at), read with ``readStream`` in arrival
order. An upload may be cut over any number of files and batches: its header
is kept for the lines that follow, and lines that come before it wait for it
(see :class:`Arrivals`). Each micro-batch is handled by the batch operators of
:mod:`tabfit.sources.uploads` inside ``foreachBatch``; progress lives in the stream's checkpoint, and every
output is written under the batch id so that a replayed batch rewrites the
same files. Stopping and restarting a job resumes from the next batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabfit.operators import merge
from tabfit.sources import uploads
from tabfit.streaming.state import BatchLog, SnapshotTable

UPLOAD_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("uploaded_at", T.TimestampType())])
# Column types of info files, fixed for a stream rather than inferred per batch.
INFO_TYPES = {"ID": "bigint", "Height": "double", "Weight": "double"}
UPLOAD = ["file_name", "uploaded_at"]
INFO_ORDER = ["uploaded_at", "file_name", "line_no"]
QUARANTINE_COLUMNS = ["file_name", "uploaded_at", "line_no", "kind", "reason", "line"]
CURRENT_SCHEMA = ("ID bigint, Name string, Alignment string, Gender string, EyeColor string, Race string, "
                  "HairColor string, Publisher string, SkinColor string, Height double, Weight double, "
                  "file_name string, uploaded_at timestamp")
QUARANTINE_SCHEMA = "file_name string, uploaded_at timestamp, line_no int, kind string, reason string, line string"
TOTALS_SCHEMA = "Publisher string, lines bigint, named bigint"


def read_upload_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Upload lines arriving as parquet files in ``landing``, oldest file first."""
    return (spark.readStream.schema(UPLOAD_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _upload_times(batch: DataFrame) -> list[Column]:
    """The first and the last time at which the batch's uploads were made."""
    span = batch.agg(F.min(F.unix_micros("uploaded_at")).alias("first"), F.max(F.unix_micros("uploaded_at")).alias("last")).first()
    return [F.timestamp_micros(F.lit(t).cast("bigint")) for t in span]


def _since(log: BatchLog, times: list[Column], batch_id: int) -> DataFrame | None:
    """What earlier batches logged for uploads made between two ``times``;
    parquet statistics skip the files of other times."""
    rows = log.read(before=batch_id)
    return None if rows is None else rows.where(F.col("uploaded_at").between(*times))


class Arrivals:
    """The lines of uploads whose header has arrived, however an upload is cut.

    A log keeps each upload's header and the lines that came before it. A
    batch is completed with what the log holds of its own uploads, so a line
    is handed on once its header is there. It may be handed on again with a
    later part of its upload; the tables below count such a line once.

    One join marks the lines that have a header. The lines handed on and those
    that wait are both read from its result.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.kept = BatchLog(spark, root)

    @contextmanager
    def complete(self, batch: DataFrame, batch_id: int) -> Iterator[tuple[DataFrame, list[Column]]]:
        """The lines to handle, and the first and last time of the batch's uploads."""
        columns = UPLOAD_LINE_SCHEMA.names
        batch = batch.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
        marked = None
        try:
            # This reads the whole batch, so what follows finds it kept.
            times = _upload_times(batch)
            lines, earlier = batch.withColumn("arrived", F.lit(True)), _since(self.kept, times, batch_id)
            if earlier is not None:
                own = earlier.join(batch.select(*UPLOAD).distinct(), UPLOAD, "left_semi")
                lines = lines.unionByName(own.select(*columns, F.lit(False).alias("arrived")))
            headed = lines.where(F.col("line_no") == 1).select(*UPLOAD).distinct().withColumn("headed", F.lit(True))
            marked = lines.join(headed, UPLOAD, "left").persist(StorageLevel.MEMORY_AND_DISK)
            to_keep = F.col("arrived") & (F.col("headed").isNull() | (F.col("line_no") == 1))
            self.kept.write(marked.where(to_keep).select(*columns), batch_id)
            batch.unpersist()
            yield marked.where("headed").select(*columns), times
        finally:
            batch.unpersist()
            if marked is not None:
                marked.unpersist()

    def waiting(self) -> DataFrame | None:
        """Lines of uploads that have no header so far."""
        kept = self.kept.read()
        return None if kept is None else kept.join(kept.where(F.col("line_no") == 1), UPLOAD, "left_anti")


def quarantined(judged: DataFrame) -> DataFrame:
    """The rejected ones of lines that were each judged within their own upload."""
    return judged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def append_quarantine(log: BatchLog, judged: DataFrame, times: list[Column], batch_id: int) -> None:
    """Record the rejected ones of a batch's ``judged`` lines, from uploads made between
    two ``times``, leaving out lines that an earlier batch already recorded (a resent copy)."""
    log.write(_not_in(quarantined(judged), _since(log, times, batch_id)), batch_id)


def _not_in(rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
    line = [*UPLOAD, "line_no"]
    return rows if earlier is None else rows.join(earlier.select(*line), line, "left_anti")


def info_merge_stream(spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep a current character table (one row per ID, newest upload wins)
    as info files arrive, and set their unreadable lines aside.

    Outputs under ``table_root``: ``current`` (a snapshot per batch; read the
    newest committed) and ``quarantine`` (rejected lines, per batch).
    """
    current = SnapshotTable(spark, f"{table_root}/current")
    rejected = BatchLog(spark, f"{table_root}/quarantine")
    values = [*uploads.INFO_COLUMNS[1:], "file_name", "uploaded_at"]

    arrivals = Arrivals(spark, f"{table_root}/quarantine_arrivals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with arrivals.complete(batch.where(uploads.file_kind() == F.lit("info")), batch_id) as (lines, times):
            # Both tables are written from lines that are parsed once.
            parsed = uploads.scan_by_header(lines, "info", types=INFO_TYPES, latest_only=False, keep_uploaded_at=True,
                                            keep_rejected=True).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                updates = parsed.where(F.col("reason").isNull())
                # A batch without info rows leaves the current table as it was:
                # no new version is written, and readers keep the previous one.
                if not updates.isEmpty():
                    merged = merge.merge_latest(current.read(before=batch_id), updates, "ID", INFO_ORDER, values)
                    current.write(merged.select(*uploads.INFO_COLUMNS, "file_name", "uploaded_at", "line_no"),
                                  batch_id)
                append_quarantine(rejected, parsed, times, batch_id)
            finally:
                parsed.unpersist()

    return _run(stream, handle, checkpoint, available_now)


def current_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest committed current character table of :func:`info_merge_stream`
    (empty before any info row has arrived)."""
    table = SnapshotTable(spark, f"{table_root}/current").read()
    if table is None:
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return table.select(*uploads.INFO_COLUMNS, "file_name", "uploaded_at")


def quarantine_stream(spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append the unreadable lines of arriving files to a quarantine table.

    An upload already quarantined by an earlier batch (a resent copy with the
    same uploaded_at) is not added again.
    """
    log = BatchLog(spark, f"{table_root}/quarantine")
    arrivals = Arrivals(spark, f"{table_root}/quarantine_arrivals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with arrivals.complete(batch, batch_id) as (lines, times):
            append_quarantine(log, uploads.classified_lines(lines, latest_only=False), times, batch_id)

    return _run(stream, handle, checkpoint, available_now)


def quarantine_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Every line set aside so far (empty before the first batch).

    Lines of uploads without a header count as set aside until it arrives.
    """
    rows = BatchLog(spark, f"{table_root}/quarantine").read()
    if rows is None:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    waiting = Arrivals(spark, f"{table_root}/quarantine_arrivals").waiting()
    rows = rows.select(*QUARANTINE_COLUMNS)
    return rows if waiting is None else rows.unionByName(quarantined(uploads.classified_lines(waiting, latest_only=False)))


def publisher_count_stream(spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Running count of info data lines and named lines per Publisher.

    Each line of an upload is counted once: the lines a batch counts are
    logged, and later batches skip them. The running totals are a snapshot per
    batch: previous totals plus the batch.
    """
    totals = SnapshotTable(spark, f"{table_root}/totals")
    counted = BatchLog(spark, f"{table_root}/counted_lines")
    arrivals = Arrivals(spark, f"{table_root}/totals_arrivals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with arrivals.complete(batch.where(uploads.file_kind() == F.lit("info")), batch_id) as (lines, times):
            rows = uploads.scan_by_header(lines, "info", types=INFO_TYPES, latest_only=False, keep_uploaded_at=True)
            rows = _not_in(rows, _since(counted, times, batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
            if not rows.isEmpty():
                counts = rows.groupBy("Publisher").agg(F.count(F.lit(1)).alias("lines"),
                                                       F.count("Name").alias("named"))
                before = totals.read(before=batch_id)
                if before is not None:
                    counts = (before.unionByName(counts).groupBy("Publisher")
                              .agg(F.sum("lines").alias("lines"), F.sum("named").alias("named")))
                totals.write(counts, batch_id)
                counted.write(rows.select(*UPLOAD, "line_no"), batch_id)
            rows.unpersist()

    return _run(stream, handle, checkpoint, available_now)


def publisher_totals(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest running counts per Publisher (empty before any info row has arrived)."""
    totals = SnapshotTable(spark, f"{table_root}/totals").read()
    return spark.createDataFrame([], TOTALS_SCHEMA) if totals is None else totals
