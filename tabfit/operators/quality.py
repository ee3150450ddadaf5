"""Data-quality reports: missing values, value frequencies, duplicates,
conflicting versions and spelling variants.

All of them aggregate first (with map-side partial aggregation) and only
then reshape, so a value, id or group of copies that holds a large share of
the rows is collapsed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabfit.functions import strip_outer_space


def missing_value_report(df: DataFrame, dash: str = "-", sentinel: float = -99.0) -> DataFrame:
    """Per column: nulls, ``dash`` placeholders, numeric ``sentinel`` values and
    values with outer white space, plus what is left usable. One scan."""
    parts = []
    total = F.count(F.lit(1))
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        is_text = isinstance(field.dataType, T.StringType)
        is_num = isinstance(field.dataType, T.NumericType)
        dashes = F.count_if(c == F.lit(dash)) if is_text else F.lit(0).cast("bigint")
        sentinels = F.count_if(c == F.lit(sentinel)) if is_num else F.lit(0).cast("bigint")
        padded = F.count_if(c != strip_outer_space(c)) if is_text else F.lit(0).cast("bigint")
        nulls = F.count_if(c.isNull())
        parts.append(F.struct(
            F.lit(field.name).alias("column_name"), total.alias("rows"), nulls.alias("nulls"),
            dashes.alias("dash"), sentinels.alias("sentinel"), padded.alias("padded"),
            (total - nulls - dashes - sentinels).alias("usable")).alias(f"m{i}"))
    return df.agg(*parts).select(F.inline(F.array(*[F.col(f"m{i}") for i in range(len(parts))])))


def _melt(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) rows for the given columns, values as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of every value (null included) of each column, with its share of
    the rows and its rank within the column (most frequent first, ties by value,
    null last)."""
    counts = _melt(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the distinct values of a column, not over its rows.
    by_column = Window.partitionBy("column_name")
    ranked = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc_nulls_last("value"))
    return counts.select(
        "column_name", "value", "n",
        (F.col("n") / F.sum("n").over(by_column)).alias("share"),
        F.row_number().over(ranked).alias("rank"))


def exact_duplicates(df: DataFrame, report_cols: list[str]) -> DataFrame:
    """Rows occurring more than once in identical form (nulls equal), with
    ``report_cols`` and the number of copies."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(*report_cols, "copies"))


def conflicting_versions(df: DataFrame, key: str) -> DataFrame:
    """Keys carrying two or more distinct versions of a row.

    Exact copies count as one version. ``differing`` names the columns whose
    values are not all equal among the versions (nulls equal to nulls), in
    column order. A column differs when its non-null minimum and maximum
    differ, or when it has both null and non-null values, so the test needs
    only partially aggregatable min/max/count.
    """
    value_cols = [c for c in df.columns if c != key]
    versions = df.distinct()
    aggs = [F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(value_cols):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.count(c).alias(f"nn{i}")]
    per_key = versions.groupBy(key).agg(*aggs).where(F.col("versions") >= 2)
    flags = [F.when((F.col(f"lo{i}") != F.col(f"hi{i}"))
                    | ((F.col(f"nn{i}") > 0) & (F.col(f"nn{i}") < F.col("versions"))), F.lit(c))
             for i, c in enumerate(value_cols)]
    return per_key.select(key, "versions", F.concat_ws(",", *flags).alias("differing"))


def spelling_variants(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` written in more than one way, grouped by a case- and
    space-insensitive form: number of spellings, records, and the most frequent
    spelling (ties by value)."""
    spellings = (df.where(F.col(col).isNotNull())
                 .groupBy(F.lower(strip_outer_space(col)).alias("canonical"), F.col(col).alias("raw"))
                 .agg(F.count(F.lit(1)).alias("n")))
    return (spellings.groupBy("canonical")
            .agg(F.count(F.lit(1)).alias("spellings"),
                 F.sum("n").alias("records"),
                 F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("raw").alias("raw"))).alias("top"))
            .where(F.col("spellings") >= 2)
            .select("canonical", "spellings", "records", F.col("top.raw").alias("top_spelling")))
