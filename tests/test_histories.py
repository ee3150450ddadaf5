"""Versions of uploaded characters, uploaded stats beside the cleaned table, saved models and cross-validation. Lines built here are made up."""

from __future__ import annotations

import os
import subprocess
import sys
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.plans import classifier, uploads as jobs
from tabfit.sources import uploads

HEADER = ",".join(uploads.INFO_COLUMNS)
VALUES = uploads.INFO_COLUMNS[1:]


def lines(spark, files):
    rows = [(name, i + 1, line, at) for name, at, own in files for i, line in enumerate([HEADER, *own])]
    return spark.createDataFrame(rows, uploads.LINE_COLUMNS_DDL)


def info(number, weight):
    return f"{number},N,good,Male,blue,Human,red,P,-,180.0,{weight}"


def brute(rows):
    """Versions by walking through each ID's states in time."""
    states = defaultdict(dict)
    for r in rows:
        if r.ID is not None:
            best = states[r.ID].get(r.uploaded_at)
            if best is None or (r.file_name, r.line_no) > best[0]:
                states[r.ID][r.uploaded_at] = ((r.file_name, r.line_no), tuple(r[c] for c in VALUES))
    out = set()
    for number, by_time in states.items():
        versions = []
        for at, (_, values) in sorted(by_time.items()):
            if not versions or versions[-1][1] != values:
                versions.append((at, values))
        for i, (at, values) in enumerate(versions):
            out.add((number, i + 1, *values, at, versions[i + 1][0] if i + 1 < len(versions) else None))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_a_walk_through_time_and_ends_in_the_current_table(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    got = jobs.info_upload_history(spark, data_dir, str(tmp_path / "history"))
    found = [tuple(r) for r in got.collect()]
    assert set(found) == brute(jobs.info_updates(spark.read.parquet(f"{data_dir}/upload_lines.parquet")).collect()) and len(set(found)) == len(found)
    last = {tuple(r) for r in got.where("valid_to is null").select(*uploads.INFO_COLUMNS).collect()}
    current = jobs.info_upload_upsert(spark, data_dir, str(tmp_path / "current"))
    assert last == {tuple(r) for r in current.select(*uploads.INFO_COLUMNS).collect()}


def test_a_return_to_earlier_values_is_a_new_version_and_repeats_change_nothing(spark):
    day = [datetime(2026, 3, d) for d in range(1, 6)]
    files = [("landing/info/info_20260301_a.csv", day[0], [info(1, 50.0), info(1, 60.0), ",N,good,Male,blue,Human,red,P,-,1.0,2.0"]),
             ("landing/info/info_20260302_a.csv", day[1], [info(1, "60.00")]), ("landing/info/info_20260303_a.csv", day[2], [info(1, "")]),
             ("landing/info/info_20260304_a.csv", day[3], [info(1, "")]), ("landing/info/info_20260305_a.csv", day[4], [info(1, 60.0)])]
    once = sorted(map(tuple, jobs.info_versions(jobs.info_updates(lines(spark, files))).collect()))
    assert [(r[1], r[11], r[12], r[13]) for r in once] == [(1, 60.0, day[0], day[2]), (2, None, day[2], day[4]), (3, 60.0, day[4], None)]
    again = sorted(map(tuple, jobs.info_versions(jobs.info_updates(lines(spark, files[::-1] + files))).collect()))
    assert again == once


def test_upload_jobs_without_info_rows(spark, tmp_path):
    spark.createDataFrame([], uploads.LINE_COLUMNS_DDL).write.parquet(str(tmp_path / "upload_lines.parquet"))
    assert jobs.info_upload_upsert(spark, str(tmp_path), str(tmp_path / "current")).collect() == []
    assert jobs.info_upload_history(spark, str(tmp_path), str(tmp_path / "history")).collect() == []
    later = lines(spark, [("landing/info/info_20260301_a.csv", datetime(2026, 3, 1), [info(4, 1.0)])])
    assert [r.ID for r in jobs.upsert_info(spark, str(tmp_path / "current"), later).collect()] == [4]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_uploaded_stats_are_held_against_every_version_of_a_name(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    names = [c.lower() for c in jobs.STATS_VALUES]
    table = defaultdict(set)
    for r in spark.read.parquet(f"{data_dir}/char_stats.parquet").collect():
        table[r.name].add(tuple(r[n] for n in names))
    expected = {}
    for r in jobs.stats_csv_scan_inferred(spark, data_dir).collect():
        own, known = tuple(r[c] for c in jobs.STATS_VALUES), table.get(r.Name)
        if known and own not in known:
            changed = [n for i, n in enumerate(names) if own[i] not in {k[i] for k in known}]
            expected[r.file_name, r.line_no] = (r.Name, *own, len(known), changed, next(iter(known)) if len(known) == 1 else None)
    got = jobs.stats_upload_scan_comparison(spark, data_dir).collect()
    assert len(got) == len(expected) > 0
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == expected


def test_a_saved_model_answers_the_same_in_a_new_session(spark, data_root, tmp_path):
    data_dir, path = f"{data_root}/sf0.01", str(tmp_path / "model")
    got = classifier.unknown_alignment_prediction(spark, data_dir, path).toPandas()
    rows = spark.read.parquet(f"{data_dir}/char_stats.parquet").toPandas()
    unknown = rows[rows.alignment.isna() | (rows.alignment.str.strip() == "-")]
    assert len(got) == len(unknown) > 0
    assert got.p_good.isna().sum() == unknown[classifier.SCORES].isna().any(axis=1).sum()
    answered = got.dropna(subset=["p_good"])
    assert (answered.predicted == np.where(answered.p_good > 0.5, "good", "bad")).all()
    script = f"""
from pyspark.ml import PipelineModel
from tabfit.plans import classifier
from tabfit.session import build_session
spark = build_session("local[1]", shuffle_partitions=1)
rows = spark.read.parquet({data_dir + '/char_stats.parquet'!r}).where(~classifier.has_known_alignment())
scored = classifier.with_goodness(rows.select("name", "alignment", *classifier.SCORES), PipelineModel.load({path!r}))
print("sum", scored.selectExpr("sum(p_good)").first()[0])
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(classifier.__file__)))
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, env=os.environ | {"PYTHONPATH": os.path.dirname(root)}, check=True)
    assert float(done.stdout.split("sum")[1]) == pytest.approx(got.p_good.sum())


def test_ranking_quality_counts_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [(g, int(rng.random() < 0.4), float(rng.integers(0, 20)) / 19) for g in "ab" for _ in range(90)] + [("c", 1, 0.5)]
    got = {r.g: r.auc for r in classifier.ranking_quality(spark.createDataFrame(rows, "g string, label int, p1 double"), ["g"]).collect()}
    for g in "ab":
        one, zero = ([p for h, y, p in rows if h == g and y == side] for side in (1, 0))
        assert got[g] == pytest.approx(np.mean([(a > b) + (a == b) / 2 for a in one for b in zero]))
    assert got["c"] is None


def test_cross_validation_shows_what_alignment_gives_away(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {(r.model, r.fold): r for r in classifier.alignment_cross_validation(spark, data_dir).collect()}
    assert set(got) == {(m, f) for m in ("full", "scores") for f in range(5)}
    rows = classifier.complete_labelled_rows(classifier._split(spark, data_dir)).withColumn("fold", F.col("bucket") % 5).toPandas()
    for fold in range(5):
        train, test = rows[rows.fold != fold], rows[(rows.fold == fold)]
        test = test[test.alignment.isin(set(train.alignment))]
        full, scores = got["full", fold], got["scores", fold]
        assert full.test_rows == scores.test_rows == len(test)
        assert full.baseline == scores.baseline == pytest.approx(max(test.label.mean(), 1 - test.label.mean()))
        assert full.accuracy > scores.accuracy and full.auc > scores.auc
