"""Column profiles, as ``DataFrame.describe`` gives them, in one scan.

``describe`` run column by column scans the table once per column. Here every
statistic of every column is one aggregate, so a profile of any width costs a
single pass with map-side partial aggregation, and the result is one row per
column with typed statistics instead of five rows of strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A string counts as a number only if all of it reads as a decimal number.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

PROFILE_SCHEMA = ("column_name string, data_type string, n bigint, mean double, stddev double, "
                  "min_num double, max_num double, min_text string, max_text string")


def _numeric_text(c: Column) -> Column:
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))


def describe_columns(df: DataFrame, columns: list[str] | None = None,
                     names: dict[str, str] | None = None) -> DataFrame:
    """Profile ``columns`` of ``df``: one row per column.

    n counts non-null values; mean and stddev (sample) cover numeric values, or
    for strings the values that read entirely as a number; min/max are numeric
    extremes (``min_num``/``max_num``) or code-point-ordered text extremes
    (``min_text``/``max_text``). ``names`` renames columns in the output.
    """
    columns = list(columns or df.columns)
    names = names or {}
    types = {f.name: f.dataType for f in df.schema.fields}
    stats = []
    for i, name in enumerate(columns):
        dtype = types[name]
        c = F.col(name)
        if isinstance(dtype, T.NumericType):
            num = c.cast("double")
            stats.append(F.struct(
                F.lit(names.get(name, name)).alias("column_name"),
                F.lit(dtype.simpleString()).alias("data_type"),
                F.count(c).alias("n"),
                F.avg(num).alias("mean"),
                F.stddev_samp(num).alias("stddev"),
                F.min(num).alias("min_num"),
                F.max(num).alias("max_num"),
                F.lit(None).cast("string").alias("min_text"),
                F.lit(None).cast("string").alias("max_text"),
            ).alias(f"s{i}"))
        else:
            text = c.cast("string")
            num = _numeric_text(text)
            stats.append(F.struct(
                F.lit(names.get(name, name)).alias("column_name"),
                F.lit(dtype.simpleString()).alias("data_type"),
                F.count(c).alias("n"),
                F.avg(num).alias("mean"),
                F.stddev_samp(num).alias("stddev"),
                F.lit(None).cast("double").alias("min_num"),
                F.lit(None).cast("double").alias("max_num"),
                F.min(text).alias("min_text"),
                F.max(text).alias("max_text"),
            ).alias(f"s{i}"))
    one_row = df.agg(*stats)
    return one_row.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(columns))])))


def numeric_profile(profile: DataFrame) -> DataFrame:
    """The numeric part of a profile, for tables whose columns are all numbers."""
    return profile.select("column_name", "data_type", "n", "mean", "stddev", "min_num", "max_num")
