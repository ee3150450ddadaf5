"""Least squares checked against numpy on the same rows, and known answers."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabfit.operators import regression
from tabfit.plans import stats

SCORES = stats.SCORES


def _complete(spark, data_dir):
    pdf = spark.read.parquet(f"{data_dir}/char_stats.parquet").toPandas()
    return pdf.dropna(subset=[*SCORES, "total"])


def _lstsq(pdf):
    x = np.column_stack([np.ones(len(pdf)), pdf[SCORES].to_numpy(dtype=float)])
    y = pdf["total"].to_numpy(dtype=float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    return beta, r2


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_fit_matches_numpy(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    beta, r2 = _lstsq(_complete(spark, data_dir))
    got = {r.term: r for r in stats.linear_fit_coefficients(spark, data_dir).collect()}
    assert list(got) == ["intercept", *SCORES]
    for term, b in zip(["intercept", *SCORES], beta):
        assert got[term].coefficient == pytest.approx(b, rel=1e-7, abs=1e-7)
    (row,) = stats.linear_r2(spark, data_dir).collect()
    assert row.r2 == pytest.approx(r2, rel=1e-9)
    assert row.r2_pct == int(np.floor(100 * r2 + 0.5))
    assert row.n == len(_complete(spark, data_dir))


def test_known_answer_sum_of_scores(spark):
    rng = np.random.default_rng(7)
    rows = rng.integers(0, 101, size=(40, 6)).tolist()
    # Made-up score rows whose total is exactly the sum of the six scores.
    data = [tuple(int(v) for v in r) + (int(sum(r)),) for r in rows]
    df = spark.createDataFrame(data, ", ".join(f"{s} int" for s in SCORES) + ", total int")
    fit = regression.fit_linear(df, "total", SCORES)
    assert fit.intercept == pytest.approx(0, abs=1e-9)
    assert fit.coefficients == pytest.approx([1.0] * 6, rel=1e-12)
    assert fit.r2 == pytest.approx(1.0, rel=1e-12)
    one = spark.createDataFrame([(88, 55, 60, 74, 58, 85)], ", ".join(f"{s} int" for s in SCORES))
    pred = one.select(fit.prediction().alias("p"), F.floor(fit.prediction() + 0.5).alias("r")).first()
    assert pred.r == 420


def test_nulls_are_left_out_and_rank_deficient_groups_dropped(spark):
    # Made-up groups: 'a' is full rank, 'b' has a constant column, 'c' has too few rows.
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(30):
        s = rng.integers(0, 101, size=6).tolist()
        rows.append(("a", *s, int(sum(s) + rng.integers(-5, 6))))
    for _ in range(30):
        s = rng.integers(0, 101, size=6).tolist()
        s[2] = 7
        rows.append(("b", *s, int(sum(s))))
    for _ in range(5):
        s = rng.integers(0, 101, size=6).tolist()
        rows.append(("c", *s, int(sum(s))))
    rows.append(("a", None, 1, 1, 1, 1, 1, 10))
    rows.append((None, 1, 2, 3, 4, 5, 6, None))
    df = spark.createDataFrame(rows, "alignment string, " + ", ".join(f"{s} int" for s in SCORES) + ", total int")
    out = regression.linear_fit_table(df, "total", SCORES, by=["alignment"], min_rows=8).collect()
    assert {r.alignment for r in out} == {"a"}
    assert {r.n for r in out} == {30}
    pdf = pd.DataFrame([r for r in rows if r[0] == "a" and None not in r],
                       columns=["alignment", *SCORES, "total"])
    beta, r2 = _lstsq(pdf)
    got = {r.term: r.coefficient for r in out}
    assert [got[t] for t in ["intercept", *SCORES]] == pytest.approx(beta.tolist(), rel=1e-8, abs=1e-8)
    assert out[0].r2 == pytest.approx(r2, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_per_alignment_matches_numpy(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = _complete(spark, data_dir)
    got = stats.linear_fit_per_alignment(spark, data_dir).toPandas()
    assert len(got) > 0
    for key, grp in pdf.groupby("alignment", dropna=False):
        mine = got[got.alignment.isna()] if pd.isna(key) else got[got.alignment == key]
        if len(grp) < 8:
            assert mine.empty
            continue
        if mine.empty:
            x = np.column_stack([np.ones(len(grp)), grp[SCORES].to_numpy(dtype=float)])
            assert np.linalg.matrix_rank(x) < 7
            continue
        beta, r2 = _lstsq(grp)
        coef = dict(zip(mine.term, mine.coefficient))
        assert [coef[t] for t in ["intercept", *SCORES]] == pytest.approx(beta.tolist(), rel=1e-6, abs=1e-6)
        assert mine.r2.iloc[0] == pytest.approx(r2, rel=1e-8)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scoring_requests_and_residuals(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    beta, r2 = _lstsq(_complete(spark, data_dir))
    req = spark.read.parquet(f"{data_dir}/score_requests.parquet").toPandas().drop_duplicates("request_id")
    x = np.column_stack([np.ones(len(req)), req[SCORES].to_numpy(dtype=float)])
    expected = dict(zip(req.request_id, x @ beta))
    got = stats.linear_score_requests(spark, data_dir).toPandas()
    assert len(got) == len(req) and got.request_id.is_unique
    for rid, p, r in zip(got.request_id, got.predicted_total, got.predicted_rounded):
        e = expected[rid]
        if np.isnan(e):
            assert pd.isna(p) and pd.isna(r)
        else:
            assert p == pytest.approx(e, rel=1e-9, abs=1e-9)
            assert r == np.floor(e + 0.5)
    report = stats.regression_report(spark, data_dir).toPandas()
    assert len(report) == len(req)
    assert report.r2.iloc[0] == pytest.approx(r2, rel=1e-9)

    rows = spark.read.parquet(f"{data_dir}/char_stats.parquet").toPandas()
    xs = np.column_stack([np.ones(len(rows)), rows[SCORES].to_numpy(dtype=float)])
    rows["residual"] = rows["total"].astype(float) - xs @ beta
    top = stats.regression_largest_residuals(spark, data_dir).toPandas()
    assert list(top["rank"]) == list(range(1, 51))
    want = rows.dropna(subset=["residual"]).assign(a=lambda d: d.residual.abs()).sort_values(
        ["a", "name", *SCORES], ascending=[False, True, *[True] * 6]).head(50)
    assert top.residual.abs().to_numpy() == pytest.approx(want.a.to_numpy(), rel=1e-6)
    scored = stats.linear_score_stats_rows(spark, data_dir).count()
    assert scored == len(rows)
