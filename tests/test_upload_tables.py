"""Tables that the upload jobs keep: the current characters, and those beside a report. All lines are made up."""

from __future__ import annotations

from datetime import datetime

from tabfit.plans import classifier, uploads as jobs
from tabfit.sources import uploads

HEADER = ",".join(uploads.INFO_COLUMNS)


def lines(spark, day, rows, header=HEADER):
    at, name = datetime(2026, 1, day), f"landing/info/info_202601{day:02}_a.csv"
    return spark.createDataFrame([(name, i + 1, line, at) for i, line in enumerate([header, *rows])], uploads.LINE_COLUMNS_DDL)


def info(number, weight):
    return f"{number},N{number},good,Male,blue,Human,red,Meridian Comics,-,180.0,{weight}"


def test_columns_before_the_known_ones_do_not_push_any_out(spark):
    wide = lines(spark, 1, [f"a,b,c,{info(1, 70.5)}"], f"x,y,z,{HEADER}")
    (row,) = uploads.scan_by_header(wide, "info").collect()
    assert (row.ID, row.Height, row.Weight) == (1, 180.0, 70.5)


def test_upsert_changes_only_the_ids_that_new_uploads_name(spark, tmp_path):
    path = str(tmp_path / "current")

    def weights(table):
        return {r.ID: r.Weight for r in table.collect()}

    def files():
        return {f.name for f in tmp_path.rglob("part-*.parquet")}

    assert weights(jobs.upsert_info(spark, path, lines(spark, 5, [info(i, 50.0) for i in range(40)]), first=True)) == {i: 50.0 for i in range(40)}
    before = files()
    assert weights(jobs.upsert_info(spark, path, lines(spark, 2, [info(3, 99.0)])))[3] == 50.0
    assert weights(jobs.upsert_info(spark, path, lines(spark, 5, [info(i, 50.0) for i in range(40)])))[3] == 50.0
    assert files() == before
    after = weights(jobs.upsert_info(spark, path, lines(spark, 9, [info(3, 61.0), info(77, 62.0)])))
    assert after == {i: 50.0 for i in range(40)} | {3: 61.0, 77: 62.0}
    assert 1 <= len(files() - before) <= 2


def test_reports_keep_their_tables(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    rows = jobs.info_csv_scan_inferred(spark, data_dir).collect()
    jobs.info_sql_report(spark, data_dir, str(tmp_path / "info"))
    ours = [r for r in rows if r.Publisher == jobs.PUBLISHER]
    read = {name: spark.read.parquet(str(tmp_path / "info" / name)).collect() for name in ("profile", "named_count", "roster", "averages")}
    assert len(read["profile"]) == 11 and read["named_count"][0].named == sum(r.Name is not None for r in ours)
    assert len(read["roster"]) == len(ours)
    jobs.stats_regression_report(spark, data_dir, str(tmp_path / "stats"))
    requests = spark.read.parquet(f"{data_dir}/score_requests.parquet").select("request_id").distinct().count()
    assert spark.read.parquet(str(tmp_path / "stats" / "predictions")).count() == requests
    found = jobs.upload_quarantine(spark, data_dir, str(tmp_path / "bad")).count()
    assert spark.read.parquet(str(tmp_path / "bad")).count() == found


def test_listing_agrees_with_the_report(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    listed = classifier.alignment_prediction_listing(spark, data_dir).collect()
    (report,) = classifier.classification_report(spark, data_dir).collect()
    cells = [sum(r.label == label and r.prediction == said for r in listed) for label, said in ((1, 1.0), (0, 0.0), (0, 1.0), (1, 0.0))]
    assert cells == [report.tp, report.tn, report.fp, report.fn]
    assert all(abs(r.p0 + r.p1 - 1) < 1e-9 for r in listed)


def test_feature_vectors_with_a_single_alignment(spark, tmp_path):
    row = [("A", "good", 1, 1, 2, 3, 4, 5, 6, 21), ("B", "good", 0, 6, 5, 4, 3, 2, 1, 21)]
    names = "name string, alignment string, validation int, intelligence int, strength int, speed int, durability int, power int, combat int, total int"
    spark.createDataFrame(row, names).write.parquet(str(tmp_path / "char_stats_labelled.parquet"))
    got = {r.name: r.features for r in classifier.assemble_feature_vectors(spark, str(tmp_path)).collect()}
    assert got == {"A": [1, 2, 3, 4, 5, 6, 21], "B": [6, 5, 4, 3, 2, 1, 21]}
