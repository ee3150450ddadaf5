"""CSV files read with Spark's CSV reader, and SQL over a named view.

These are the readers for files that sit in a folder (a landing area, HDFS,
object storage). Fields follow the usual CSV rules: comma separated, double
quotes around a field with a comma or quote, and a doubled quote inside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_RULES = {"quote": '"', "escape": '"'}


def csv_scan_inferred(spark: SparkSession, path: str | list[str], sampling_ratio: float | None = None,
                      mode: str = "PERMISSIVE") -> DataFrame:
    """Headed CSV files with column names from the header and types inferred
    from the data (one extra pass, or a sample of the rows with
    ``sampling_ratio``). ``mode='DROPMALFORMED'`` leaves out lines whose field
    count differs from the header's."""
    reader = spark.read.options(**_CSV_RULES).option("header", True).option("inferSchema", True).option("mode", mode)
    if sampling_ratio is not None:
        reader = reader.option("samplingRatio", sampling_ratio)
    return reader.csv(path)


def csv_scan_typed(spark: SparkSession, path: str | list[str], schema: T.StructType,
                   check_header: bool = False, mode: str = "PERMISSIVE") -> DataFrame:
    """Headed CSV files read with a declared schema, bound by position.

    By default the header's names are ignored, so a file whose columns come in
    another order lands in the wrong columns; ``check_header=True`` makes a
    header that does not match the schema an error. A field that does not
    parse as its type becomes NULL; short lines are padded and long ones cut.
    """
    return (spark.read.options(**_CSV_RULES).option("header", True).option("enforceSchema", not check_header)
            .option("mode", mode).schema(schema).csv(path))


def sql_over_view(spark: SparkSession, df: DataFrame, sql: str, name: str, args: dict | None = None) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``sql`` against it, its parameters bound to ``args``.

    The statement is analysed at once, so the returned DataFrame keeps the
    plan it was given even if the view is later replaced.
    """
    df.createOrReplaceTempView(name)
    return spark.sql(sql, args)
