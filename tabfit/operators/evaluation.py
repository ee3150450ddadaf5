"""Evaluation of scored rows as one distributed aggregate: confusion-matrix
cells, shares and accuracy, with no rows brought to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions import round_half_up


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tp, tn, fp, fn, invalid (rows fitting no cell), total = tp+tn+fp+fn,
    rows, and each cell's share of total (NULL when total is 0).

    Labels and predictions compare numerically, so an int label and a double
    prediction meet as 1 = 1.0.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")

    def cell(a: float, b: float):
        return F.count_if((y == F.lit(a)) & (p == F.lit(b)))

    counts = scored.agg(cell(1.0, 1.0).alias("tp"), cell(0.0, 0.0).alias("tn"), cell(0.0, 1.0).alias("fp"),
                        cell(1.0, 0.0).alias("fn"), F.count(F.lit(1)).alias("rows"))
    total = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    out = counts.select("tp", "tn", "fp", "fn", (F.col("rows") - total).alias("invalid"), total.alias("total"), "rows")
    return out.select("*", *[F.try_divide(F.col(c), F.col("total")).cast("double").alias(f"share_{c}")
                             for c in ("tp", "tn", "fp", "fn")])


def accuracy(matrix: DataFrame) -> DataFrame:
    """(tp + tn) / total, as a fraction and a whole percentage, with the row count."""
    acc = F.try_divide(F.col("tp") + F.col("tn"), F.col("total")).cast("double")
    return matrix.select(acc.alias("accuracy"), round_half_up(acc * 100).alias("accuracy_pct"),
                         F.col("rows").alias("test_rows"))
