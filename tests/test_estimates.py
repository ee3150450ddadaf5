"""Approximate distinct counts and quartiles against exact answers, and the
one-pass profile against DataFrame.describe."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tabfit.operators.profile import describe_columns
from tabfit.plans import info


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_estimates_are_close(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = spark.read.parquet(f"{data_dir}/char_info.parquet").toPandas()
    got = {r.column_name: r.approx_distinct for r in info.approx_distinct_per_column(spark, data_dir).collect()}
    for col in info.INFO_COLUMNS:
        exact = pdf[col].dropna().nunique()
        if exact < 100:
            assert abs(got[col] - exact) <= 2, col
        else:
            assert abs(got[col] - exact) <= 0.05 * exact, col


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_are_data_values_of_the_right_rank(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = spark.read.parquet(f"{data_dir}/char_info.parquet").toPandas()
    pdf = pdf[pdf.gender.notna() & (pdf.gender != "-")]
    for r in info.approx_quantiles_measures(spark, data_dir).collect():
        values = pdf.loc[pdf.gender == r.gender, r.measure]
        values = np.sort(values[values.notna() & (values != -99.0)].to_numpy())
        assert r.n == len(values)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in set(values)
            below, upto = np.searchsorted(values, v, side="left"), np.searchsorted(values, v, side="right")
            tol = 0.01 * len(values) + 1
            # A repeated value covers every rank from below + 1 to upto.
            assert below - tol <= q * len(values) <= upto + tol


def test_profile_agrees_with_describe(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "odd", "char_info.parquet"))
    mine = {r.column_name: r for r in describe_columns(df).collect()}
    theirs = {r.summary: r for r in df.describe().collect()}
    for col in df.columns:
        m = mine[col]
        assert m.n == int(theirs["count"][col])
        if m.data_type == "string":
            assert (m.min_text, m.max_text) == (theirs["min"][col], theirs["max"][col])
        else:
            assert m.mean == pytest.approx(float(theirs["mean"][col]), rel=1e-9)
            assert m.stddev == pytest.approx(float(theirs["stddev"][col]), rel=1e-9)
            assert m.min_num == pytest.approx(float(theirs["min"][col]))
            assert m.max_num == pytest.approx(float(theirs["max"][col]))


def test_profile_of_no_rows_and_one_row(spark):
    empty = spark.createDataFrame([], "x double, s string")
    rows = {r.column_name: r for r in describe_columns(empty).collect()}
    assert rows["x"].n == 0 and rows["x"].mean is None and rows["x"].stddev is None
    one = spark.createDataFrame([(2.5, "a")], "x double, s string")
    rows = {r.column_name: r for r in describe_columns(one).collect()}
    assert rows["x"].mean == 2.5 and rows["x"].stddev is None
    assert rows["s"].min_text == "a" and rows["s"].mean is None
