"""Logistic models checked against a numpy Newton solution of the same
likelihood; evaluation and splits checked on small built rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.operators import classification, evaluation, features
from tabfit.plans import classifier

SCORES = classifier.SCORES


def _newton(x, y, iters=60):
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ w))
        h = (x * (p * (1 - p))[:, None]).T @ x + 1e-12 * np.eye(x.shape[1])
        w += np.linalg.solve(h, x.T @ (y - p))
    return w


def _bucket(names):
    import hashlib
    return np.array([int(hashlib.md5(f"42:{n}".encode()).hexdigest()[:8], 16) % 100 for n in names])


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def labelled(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    pdf = spark.read.parquet(f"{data_dir}/char_stats_labelled.parquet").toPandas()
    pdf["bucket"] = _bucket(pdf["name"])
    return data_dir, pdf


def test_score_model_matches_newton(spark, labelled):
    data_dir, pdf = labelled
    train = pdf[(pdf.bucket < 70)].dropna(subset=["validation", *SCORES])
    x = np.column_stack([np.ones(len(train)), train[SCORES].to_numpy(float)])
    w = _newton(x, train.validation.to_numpy(float))
    got = {r.term: r for r in classifier.logistic_fit_coefficients(spark, data_dir).collect()}
    assert [got[t].coefficient for t in ["intercept", *SCORES]] == pytest.approx(w.tolist(), rel=1e-6, abs=1e-8)
    assert {r.n for r in got.values()} == {len(train)}

    test = pdf[pdf.bucket >= 70].dropna(subset=SCORES)
    p1 = 1 / (1 + np.exp(-(np.column_stack([np.ones(len(test)), test[SCORES].to_numpy(float)]) @ w)))
    scored = classifier.classifier_score_test(spark, data_dir).toPandas()
    assert len(scored) == len(test)
    assert sorted(scored.p1) == pytest.approx(sorted(p1), rel=1e-6)
    assert np.allclose(scored.p0 + scored.p1, 1.0)

    (cm,) = classifier.confusion_matrix(spark, data_dir).collect()
    pred = (p1 > 0.5).astype(float)
    lab = test.validation.to_numpy(float)
    assert cm.tp == int(np.sum((lab == 1) & (pred == 1)))
    assert cm.tn == int(np.sum((lab == 0) & (pred == 0)))
    assert cm.fp == int(np.sum((lab == 0) & (pred == 1)))
    assert cm.fn == int(np.sum((lab == 1) & (pred == 0)))
    assert cm.tp + cm.tn + cm.fp + cm.fn + cm.invalid == cm.rows == len(test)
    (acc,) = classifier.accuracy(spark, data_dir).collect()
    assert acc.test_rows == len(test)
    assert acc.accuracy_pct == int(np.floor(100 * (cm.tp + cm.tn) / cm.total + 0.5))


def test_pipeline_report_matches_newton(spark, labelled):
    data_dir, pdf = labelled
    cols = ["validation", "alignment", *SCORES, "total"]
    rows = pdf.dropna(subset=cols)
    train, test = rows[rows.bucket < 70], rows[rows.bucket >= 70]
    counts = train.alignment.value_counts()
    vocab = sorted(counts.index, key=lambda v: (-counts[v], v))
    test = test[test.alignment.isin(vocab)]

    def design(d):
        ind = np.array([[1.0 if a == v else 0.0 for v in vocab[:-1]] for a in d.alignment]).reshape(len(d), -1)
        return np.column_stack([np.ones(len(d)), ind, d[[*SCORES, "total"]].to_numpy(float)])

    w = _newton(design(train), train.validation.to_numpy(float))
    p1 = 1 / (1 + np.exp(-design(test) @ w))
    pred, lab = (p1 > 0.5), test.validation.to_numpy(float)
    (rep,) = classifier.classification_report(spark, data_dir).collect()
    near = int(np.sum(np.abs(p1 - 0.5) < 1e-4))
    assert abs(rep.tp - int(np.sum((lab == 1) & pred))) <= near
    assert abs(rep.tn - int(np.sum((lab == 0) & ~pred))) <= near
    assert rep.total == len(test)
    assert rep.accuracy_pct == int(np.floor(100 * (rep.tp + rep.tn) / rep.total + 0.5))


def test_confusion_matrix_known_cells(spark):
    rows = [(1, 1.0)] * 4 + [(0, 0.0)] * 3 + [(0, 1.0)] * 2 + [(1, 0.0), (2, 1.0), (None, 0.0)]
    scored = spark.createDataFrame(rows, "label int, prediction double")
    (cm,) = evaluation.confusion_matrix(scored).collect()
    assert (cm.tp, cm.tn, cm.fp, cm.fn, cm.invalid, cm.total, cm.rows) == (4, 3, 2, 1, 2, 10, 12)
    assert (cm.share_tp, cm.share_tn, cm.share_fp, cm.share_fn) == pytest.approx((0.4, 0.3, 0.2, 0.1))
    (acc,) = evaluation.accuracy(evaluation.confusion_matrix(scored)).collect()
    assert acc.accuracy_pct == 70 and acc.test_rows == 12


def test_confusion_matrix_of_no_rows(spark):
    empty = spark.createDataFrame([], "label int, prediction double")
    (cm,) = evaluation.confusion_matrix(empty).collect()
    assert (cm.tp, cm.total, cm.rows) == (0, 0, 0)
    assert cm.share_tp is None
    (acc,) = evaluation.accuracy(evaluation.confusion_matrix(empty)).collect()
    assert acc.accuracy is None and acc.accuracy_pct is None and acc.test_rows == 0


def test_keyed_split_ignores_partitioning(spark, labelled):
    data_dir, pdf = labelled
    split = classifier.keyed_train_test_split(spark, data_dir)
    a = split.groupBy("side").agg(F.count("*").alias("n"), F.sum("bucket").alias("b")).collect()
    b = features.keyed_split(spark.read.parquet(f"{data_dir}/char_stats_labelled.parquet").repartition(13), "name")
    b = b.groupBy("side").agg(F.count("*").alias("n"), F.sum("bucket").alias("b")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    sides = split.groupBy("name").agg(F.count_distinct("side").alias("k")).where("k > 1").count()
    assert sides == 0
    assert {r.side: r.n for r in a}["test"] == int(np.sum(pdf.bucket >= 70))


def test_random_split_is_disjoint_and_complete(spark, labelled):
    data_dir, pdf = labelled
    split = classifier.random_train_test_split(spark, data_dir).cache()
    counts = {r.side: r["count"] for r in split.groupBy("side").count().collect()}
    assert sum(counts.values()) == len(pdf)
    assert 0.65 < counts["train"] / len(pdf) < 0.75
    again = {r.side: r["count"] for r in classifier.random_train_test_split(spark, data_dir).groupBy("side")
             .count().collect()}
    assert again == counts
    split.unpersist()


def test_unseen_category_raises_by_default(spark):
    # Made-up rows: 'rare' appears only in the rows scored later.
    train = spark.createDataFrame(
        [(float(i % 2), "good" if i % 2 else "bad", i % 7, (i * 3) % 11) for i in range(40)],
        "label double, alignment string, a int, b int")
    pipe = classification.classifier_pipeline("alignment", ["a", "b"])
    model = classification.fit_pipeline(pipe, train)
    unseen = spark.createDataFrame([(1.0, "rare", 1, 2)], "label double, alignment string, a int, b int")
    with pytest.raises(Exception):
        model.transform(unseen).collect()
    skip = classification.fit_pipeline(classification.classifier_pipeline("alignment", ["a", "b"],
                                                                          handle_invalid="skip"), train)
    assert skip.transform(unseen).count() == 0


def test_one_hot_of_single_value_is_empty(spark):
    df = spark.createDataFrame([("good",), ("good",), (None,)], "alignment string")
    idx = features.category_index(df, "alignment")
    assert [tuple(r) for r in idx.collect()] == [("good", 2, 0.0)]
    assert features.one_hot_table(idx, "alignment").count() == 0


def test_pipeline_with_a_single_category(spark):
    # Made-up rows whose category has one value: its k-1 code is empty.
    rows = [(float(i % 2), "good", (i * 7) % 13, (i * 5) % 11 + (i % 2) * 3) for i in range(40)]
    train = spark.createDataFrame(rows, "label double, alignment string, a int, b int")
    model = classification.fit_pipeline(
        classification.classifier_pipeline("alignment", ["a", "b"], handle_invalid="skip"), train)
    scored = classification.with_prediction(model.transform(train))
    assert scored.count() == 40
    assert model.stages[-1].coefficients.size == 2


def test_coefficient_uncertainty_matches_information_matrix(spark, labelled):
    from math import erf, sqrt
    data_dir, pdf = labelled
    train = pdf[(pdf.bucket < 70)].dropna(subset=["validation", *SCORES])
    x = np.column_stack([np.ones(len(train)), train[SCORES].to_numpy(float)])
    w = _newton(x, train.validation.to_numpy(float))
    p = 1 / (1 + np.exp(-x @ w))
    se = np.sqrt(np.diag(np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)))
    got = {r.term: r for r in classifier.logistic_fit_summary(spark, data_dir).collect()}
    terms = ["intercept", *SCORES]
    assert [got[t].std_error for t in terms] == pytest.approx(se.tolist(), rel=1e-5)
    assert [got[t].z for t in terms] == pytest.approx((w / se).tolist(), rel=1e-5)
    for t, z in zip(terms, w / se):
        assert got[t].p_value == pytest.approx(2 * (1 - 0.5 * (1 + erf(abs(z) / sqrt(2)))), abs=1e-6)


def test_null_split_key_is_rejected_or_placed(spark):
    df = spark.createDataFrame([("Alder",), (None,)], "name string")
    with pytest.raises(Exception):
        features.keyed_split(df, "name").collect()
    placed = {r.name: (r.bucket, r.side) for r in features.keyed_split(df, "name", null_side="train").collect()}
    assert placed[None] == (None, "train") and placed["Alder"][1] in ("train", "test")
