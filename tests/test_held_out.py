"""Fits for cross-validation, against one fit after another. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest

from tabfit.operators import classification
from tabfit.operators.held_out import fit_without_each_fold, with_held_out_chance
from tabfit.plans import classifier

ROWS = "id int, label double, kind string, a int, b int, c int, fold int"


def made_up(n=600):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(n):
        a, b, kind = int(rng.integers(0, 100)), int(rng.integers(0, 9)), str(rng.choice(["p", "q", "r"]))
        chance = 1 / (1 + np.exp(-(a - 50) / 20 - (kind == "q") + b / 4))
        rows.append((i, float(rng.random() < chance), kind, a, b, a + b, i % 4))
    # Certain of 1, of 0, and found in one fold only.
    return rows + [(n + i, float(i % 2), ["never", "always"][i % 2], 50, 5, 55, i % 3) for i in range(12)] + [(n + 20 + i, 1.0, "lone", 1, 1, 2, 3) for i in range(3)]


def chances(rows, numbers, category):
    scored = with_held_out_chance(rows, fit_without_each_fold(rows, "label", numbers, "fold", category), numbers, "p1")
    return {r.id: r.p1 for r in scored.collect()}


def test_each_fold_is_answered_by_a_fit_of_the_others(spark):
    rows = spark.createDataFrame(made_up(), ROWS).cache()
    both, numbers = chances(rows, ["a", "b", "c"], "kind"), chances(rows, ["a", "b"], None)
    assert set(numbers) == {r.id for r in rows.collect()} and set(numbers) - set(both) == {620, 621, 622}
    for fold in (0, 3):
        train, test = rows.where(f"fold <> {fold}"), rows.where(f"fold = {fold} and kind <> 'lone'")
        # c is a + b, so leaving it out changes no chance.
        alone = classification.fit_pipeline(classification.classifier_pipeline("kind", ["a", "b"]), train).transform(test)
        by_number = test.select("id", classification.fit_logistic(train, "label", ["a", "b"]).p1().alias("p1"))
        for got, expected in ((both, alone), (numbers, by_number)):
            expected = {r.id: r.p1 for r in expected.collect()}
            assert [got[i] for i in expected] == pytest.approx(list(expected.values()), abs=1e-6)


def test_numbers_that_separate_the_labels_are_reported(spark):
    rows = spark.createDataFrame([(i, float(i >= 20), "k", i, 0, 0, i % 2) for i in range(40)], ROWS)
    with pytest.warns(UserWarning, match="not converged"):
        got = chances(rows, ["a"], None)
    # Rows 19 and 20 lie between what the other fold separates.
    assert all((p > 0.5) == (i >= 20) for i, p in got.items() if i not in (19, 20))


def test_more_folds_take_no_more_passes(spark, data_root):
    def jobs(folds):
        spark.sparkContext.setJobGroup(f"{folds} folds", "cross-validation")
        assert len(classifier.alignment_cross_validation(spark, f"{data_root}/sf0.001", folds).collect()) == 2 * folds
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{folds} folds"))
    try:
        assert jobs(10) < 1.5 * jobs(2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
