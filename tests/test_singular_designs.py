"""Fits on designs without a unique or finite answer. All rows are made up."""

from __future__ import annotations

import warnings

import numpy as np
import pytest

from tabfit.operators import classification, regression
from tabfit.plans import classifier, stats

COLUMNS = "label int, a int, b int, c int, d int"


def rows_with(design):
    rng = np.random.default_rng(5)
    out = []
    for _ in range(60):
        a, b = (int(v) for v in rng.integers(0, 100, 2))
        c, d = {"collinear": (a + b, 3 * a), "constant": (7, 7), "plain": (int(rng.integers(0, 100)), 1)}[design]
        out.append((int(2 * a - b + rng.integers(-9, 10)), a, b, c, d))
    return out


@pytest.mark.parametrize("design", ["collinear", "constant"])
def test_least_squares_predicts_as_without_the_superfluous_columns(spark, design):
    df = spark.createDataFrame(rows_with(design), COLUMNS)
    whole, reduced = (regression.fit_linear(df, "label", names) for names in (["a", "b", "c", "d"], ["a", "b"]))
    assert whole.r2 == pytest.approx(reduced.r2, rel=1e-9)
    both = df.select(whole.prediction().alias("whole"), reduced.prediction().alias("reduced")).toPandas()
    assert np.allclose(both.whole, both.reduced)
    (r2,) = {r.r2 for r in regression.linear_fit_table(df, "label", ["a", "b", "c", "d"]).collect()}
    assert r2 == pytest.approx(reduced.r2, rel=1e-9)


def test_fewer_rows_than_columns_are_met_exactly(spark):
    df = spark.createDataFrame([(5, 1, 2, 3, 4), (9, 2, 2, 5, 1)], COLUMNS)
    fit = regression.fit_linear(df, "label", ["a", "b", "c", "d"])
    assert [r[0] for r in df.select(fit.prediction()).collect()] == pytest.approx([5, 9]) and fit.r2 == pytest.approx(1)


def test_no_rows_give_no_model_and_null_predictions(spark):
    empty = spark.createDataFrame([(None, 1, 1, 1, 1)], COLUMNS)
    linear, logistic = regression.fit_linear(empty, "label", ["a"]), classification.fit_logistic(empty, "label", ["a"])
    assert (linear.n, linear.r2, logistic.n) == (0, None, 0)
    assert empty.select(linear.prediction(), logistic.p1()).first() == (None, None)
    assert regression.linear_fit_table(empty, "label", ["a"]).collect() == []


def test_logistic_fit_shares_the_effect_of_collinear_columns(spark):
    df = spark.createDataFrame([(int(y > 40), *x) for y, *x in rows_with("collinear")], COLUMNS).withColumn("label", classifier.F.expr("if(a % 7 = 0, 1 - label, label)"))
    whole = classification.fit_logistic(df, "label", ["a", "b", "c"], errors=True)
    reduced = classification.fit_logistic(df, "label", ["a", "b"], errors=True)
    both = df.select(whole.p1().alias("whole"), reduced.p1().alias("reduced")).toPandas()
    assert np.allclose(both.whole, both.reduced, atol=1e-5)
    # Rounding decides whether the solver finds the design singular; if not, the errors say that nothing is known.
    assert whole.std_errors is None or min(whole.std_errors[1:]) > 1000
    assert max(reduced.std_errors[1:]) < 1


def test_numbers_that_separate_the_labels_are_reported(spark):
    df = spark.createDataFrame([(int(i >= 10), i, 0, 0, 0) for i in range(20)], COLUMNS)
    with pytest.warns(UserWarning, match="not converged"):
        fit = classification.fit_logistic(df, "label", ["a"])
    assert not fit.converged


def test_certain_categories_are_answered_and_leave_the_others_alone(spark):
    rng = np.random.default_rng(8)
    rows = [(float(rng.random() < x / 100), kind, x) for kind in ("p", "q") for x in rng.integers(0, 100, 80).tolist()]
    sure = [(1.0, "always", x) for x in range(5)] + [(0.0, "never", x) for x in range(90, 97)]
    kinds = "label double, kind string, x int"

    def fitted(rows):
        with warnings.catch_warnings():
            warnings.simplefilter("error")  # it must converge
            return classification.fit_pipeline(classification.classifier_pipeline("kind", ["x"]), spark.createDataFrame(rows, kinds))

    def chances(model, rows):
        return [r.p1 for r in model.transform(spark.createDataFrame(rows, kinds)).select("p1").collect()]
    model = fitted(rows + sure)
    assert chances(model, sure) == [1.0] * 5 + [0.0] * 7
    assert chances(model, rows) == pytest.approx(chances(fitted(rows), rows), abs=1e-5)
    assert set(classification.classifier_terms(model)[1].values()) == {0.0, 1.0}
    only = fitted(sure)
    assert chances(only, sure) == [1.0] * 5 + [0.0] * 7


def test_jobs_on_empty_tables(spark, tmp_path):
    names = ", ".join(f"{s} int" for s in stats.SCORES)
    spark.createDataFrame([], f"name string, alignment string, {names}, total int").write.parquet(str(tmp_path / "char_stats.parquet"))
    spark.createDataFrame([], f"name string, alignment string, validation int, {names}, total int").write.parquet(str(tmp_path / "char_stats_labelled.parquet"))
    spark.createDataFrame([(1, "A", *[5] * 6)], f"request_id bigint, name string, {names}").write.parquet(str(tmp_path / "score_requests.parquet"))
    folder = str(tmp_path)
    assert [r.predicted_total for r in stats.linear_score_requests(spark, folder).collect()] == [None]
    for job in (stats.linear_r2, stats.linear_fit_coefficients, classifier.logistic_fit_coefficients, classifier.logistic_fit_summary,
                classifier.alignment_cross_validation, classifier.classifier_score_test, classifier.classifier_fit):
        assert job(spark, folder).collect() == []
    assert classifier.confusion_matrix(spark, folder).first().rows == 0
