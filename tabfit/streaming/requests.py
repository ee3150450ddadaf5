"""Answering score requests as they arrive.

A linear model fitted once in batch is applied as a column expression to
the request stream. A request is answered once, however late it arrives and
however often it is sent again: the ids answered so far are kept for good in
Spark's RocksDB state store, which spreads them over the tasks and holds them
on disk beyond memory. The parquet file sink with a checkpoint writes each
answer exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabfit.functions import round_half_up
from tabfit.operators.regression import LinearFit

SCORES = ["intelligence", "strength", "speed", "durability", "power", "combat"]
REQUEST_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("name", T.StringType())]
    + [T.StructField(s, T.IntegerType()) for s in SCORES]
    + [T.StructField("requested_at", T.TimestampType()), T.StructField("received_at", T.TimestampType())])


def read_request_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Score requests arriving as parquet files in ``landing``, oldest file first."""
    return spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def answered(stream: DataFrame, model: LinearFit) -> DataFrame:
    """One answer per request: predicted total and its whole-number rounding."""
    unique = stream.dropDuplicates(["request_id"])
    pred = model.prediction(SCORES)
    return unique.select("request_id", "requested_at", pred.alias("predicted_total"),
                         round_half_up(pred).alias("predicted_rounded"))


def score_request_stream(stream: DataFrame, model: LinearFit, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Write the answers to a parquet table at ``sink``, exactly once."""
    writer = (answered(stream, model).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKS_DB)  # read when the query starts
    try:
        return writer.start()
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)
