"""Streaming jobs on small made-up uploads: late and repeated files, restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from tabfit.operators.regression import LinearFit
from tabfit.sources import uploads
from tabfit.streaming import requests as request_stream
from tabfit.streaming import uploads as upload_stream

HEADER = "ID,Name,Alignment,Gender,EyeColor,Race,HairColor,Publisher,SkinColor,Height,Weight"


def _upload(name, at, rows):
    # Made-up info file: header, data lines, then a blank and a short line.
    lines = [HEADER, *rows, "", "7,short"]
    return [(name, i + 1, line, at) for i, line in enumerate(lines)]


def _deliver(spark, landing, rows):
    spark.createDataFrame(rows, upload_stream.UPLOAD_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _run(spark, landing, tables, checkpoint):
    q = upload_stream.info_merge_stream(spark, upload_stream.read_upload_stream(spark, landing), tables, checkpoint)
    q.awaitTermination()
    assert q.exception() is None
    return {r.ID: (r.Name, r.Weight) for r in upload_stream.current_table(spark, tables).collect()}


def test_merge_survives_late_and_repeated_uploads(spark):
    root = tempfile.mkdtemp(prefix="tabfit-stream-")
    landing, tables, ckpt = f"{root}/landing", f"{root}/tables", f"{root}/ckpt"
    t0 = dt.datetime(2026, 3, 1, 10, 0, 0)
    first = _upload("landing/info/info_20260301_p000_0000.csv", t0,
                    ["1,Alder,good,Male,blue,Human,Black,North Press,-,180.0,80.0",
                     '2,"Birch, The",bad,Male,green,Mutant,No Hair,North Press,green,201.0,121.0'])
    _deliver(spark, landing, first)
    assert _run(spark, landing, tables, ckpt) == {1: ("Alder", 80.0), 2: ("Birch, The", 121.0)}

    older = _upload("landing/info/info_20260228_p000_0000.csv", t0 - dt.timedelta(days=2),
                    ["1,Old Alder,good,Male,blue,Human,Black,North Press,-,180.0,70.0",
                     "3,Cedar,good,Male,-,-,-,North Press,-,-99.0,-99.0"])
    _deliver(spark, landing, older)
    assert _run(spark, landing, tables, ckpt) == {1: ("Alder", 80.0), 2: ("Birch, The", 121.0), 3: ("Cedar", -99.0)}

    _deliver(spark, landing, first)
    newer = _upload("landing/info/info_20260305_p000_0000.csv", t0 + dt.timedelta(days=4),
                    ["2,Birch,bad,Male,green,Mutant,No Hair,North Press,green,201.0,125.0"])
    _deliver(spark, landing, newer)
    assert _run(spark, landing, tables, ckpt) == {1: ("Alder", 80.0), 2: ("Birch", 125.0), 3: ("Cedar", -99.0)}

    quarantine = spark.read.parquet(f"{tables}/quarantine").collect()
    got = sorted((r.file_name.split("_")[1], r.line_no, r.reason) for r in quarantine)
    assert got == [("20260228", 4, "blank"), ("20260228", 5, "field_count"),
                   ("20260301", 4, "blank"), ("20260301", 5, "field_count"),
                   ("20260305", 3, "blank"), ("20260305", 4, "field_count")]


def test_quarantine_stream_adds_a_resent_upload_once(spark):
    root = tempfile.mkdtemp(prefix="tabfit-stream-")
    landing, tables, ckpt = f"{root}/landing", f"{root}/tables", f"{root}/ckpt"
    t0 = dt.datetime(2026, 4, 1, 9, 0, 0)
    upload = _upload("landing/info/info_20260401_p000_0000.csv", t0,
                     ["1,Alder,good,Male,blue,Human,Black,North Press,-,180.0,80.0"])
    for _ in range(2):
        _deliver(spark, landing, upload)
        q = upload_stream.quarantine_stream(spark, upload_stream.read_upload_stream(spark, landing), tables, ckpt)
        q.awaitTermination()
    rows = upload_stream.quarantine_table(spark, tables).collect()
    assert sorted((r.line_no, r.reason) for r in rows) == [(3, "blank"), (4, "field_count")]


def test_an_upload_cut_anywhere_gives_the_same_tables(spark):
    # Made-up upload in four parts; the first comes before the header, and one comes twice.
    at = dt.datetime(2026, 4, 1, 9, 0, 0)
    upload = _upload("landing/info/info_20260401_p000_0000.csv", at,
                     [f"{i},N{i},good,Male,blue,Human,Black,{'North' if i % 2 else 'South'} Press,-,180.0,{i}.0" for i in range(1, 5)])
    parts = [upload[3:5], upload[:2], upload[5:], upload[2:3], upload[3:5]]
    results = []
    for files in ([upload], parts):
        root = tempfile.mkdtemp(prefix="tabfit-stream-")
        for rows in files:
            _deliver(spark, f"{root}/landing", rows)
        current = _run(spark, f"{root}/landing", f"{root}/tables", f"{root}/merge")
        lines = upload_stream.read_upload_stream(spark, f"{root}/landing")
        upload_stream.publisher_count_stream(spark, lines, f"{root}/tables", f"{root}/counts").awaitTermination()
        aside = upload_stream.quarantine_table(spark, f"{root}/tables").collect()
        counts = upload_stream.publisher_totals(spark, f"{root}/tables").collect()
        results.append((current, sorted((r.line_no, r.reason) for r in aside), sorted(map(tuple, counts))))
    assert results[0] == results[1]
    assert results[1] == ({i: (f"N{i}", float(i)) for i in range(1, 5)}, [(6, "blank"), (7, "field_count")],
                          [("North Press", 2, 2), ("South Press", 2, 2)])


def test_lines_without_a_header_are_set_aside(spark, tmp_path):
    at = dt.datetime(2026, 4, 1, 9, 0, 0)
    upload = _upload("landing/info/info_20260401_p000_0000.csv", at, ["1,Alder,good,Male,blue,Human,Black,North Press,-,180.0,80.0"])
    _deliver(spark, str(tmp_path / "landing"), upload[1:])
    assert _run(spark, str(tmp_path / "landing"), str(tmp_path / "tables"), str(tmp_path / "merge")) == {}
    aside = upload_stream.quarantine_table(spark, str(tmp_path / "tables")).collect()
    assert sorted((r.line_no, r.reason) for r in aside) == [(2, "field_count"), (3, "blank"), (4, "field_count")]


def test_merge_judges_the_lines_of_a_batch_once(spark, tmp_path, monkeypatch):
    # Made-up upload whose lines include a repeated one and one without a number.
    judge, batches = uploads.classified_lines, []
    monkeypatch.setattr(uploads, "classified_lines", lambda lines, *a, **b: batches.append(lines) or judge(lines, *a, **b))
    at = dt.datetime(2026, 4, 1, 9, 0, 0)
    upload = _upload("landing/info/info_20260401_p000_0000.csv", at, ["1,Alder,good,Male,blue,Human,Black,North Press,-,180.0,80.0",
                                                                      ",Nobody,good,Male,blue,Human,Black,North Press,-,180.0,80.0"])
    _deliver(spark, str(tmp_path / "landing"), [*upload, upload[1], upload[4], (upload[0][0], None, "8,short", at)])
    assert _run(spark, str(tmp_path / "landing"), str(tmp_path / "tables"), str(tmp_path / "merge")) == {1: ("Alder", 80.0)}
    assert len(batches) == 1
    aside = spark.read.parquet(str(tmp_path / "tables" / "quarantine")).collect()
    assert sorted((r.line_no or 0, r.kind, r.reason, r.line) for r in aside) == [
        (0, "info", "field_count", "8,short"), (4, "info", "blank", ""), (5, "info", "field_count", "7,short")]


def test_arriving_lines_are_joined_with_their_headers_once(spark, tmp_path, monkeypatch):
    # Made-up batch: an upload with a header and a repeated line, one without a header, and lines without a name or a time.
    at, info = dt.datetime(2026, 4, 1, 9, 0, 0), "landing/info/info_20260401_p000_000"
    batch = [(f"{info}0.csv", 1, HEADER, at), (f"{info}0.csv", 2, "a", at), (f"{info}0.csv", 2, "a", at),
             (f"{info}1.csv", 2, "b", at), (None, 2, "c", at), (f"{info}0.csv", 3, "d", None), (f"{info}0.csv", None, "e", at)]
    arrivals, plans = upload_stream.Arrivals(spark, str(tmp_path / "arrivals")), []
    write = arrivals.kept.write
    monkeypatch.setattr(arrivals.kept, "write", lambda df, n: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, n))
    with arrivals.complete(spark.createDataFrame(batch, upload_stream.UPLOAD_LINE_SCHEMA), 0) as (lines, _):
        assert sorted(r.line for r in lines.collect()) == [HEADER, "a", "a", "e"]
    assert sorted(r.line for r in arrivals.kept.read().collect()) == [HEADER, "b", "c", "d"]
    assert "Join" not in plans[0].partition("InMemoryRelation")[0]
    later = [(f"{info}1.csv", 1, HEADER, at)]
    with arrivals.complete(spark.createDataFrame(later, upload_stream.UPLOAD_LINE_SCHEMA), 1) as (lines, _):
        assert sorted(r.line for r in lines.collect()) == [HEADER, "b"]
    assert sorted(r.line for r in arrivals.waiting().collect()) == ["c", "d"]


def test_requests_are_answered_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="tabfit-stream-")
    landing, sink, ckpt = f"{root}/landing", f"{root}/answers", f"{root}/ckpt"
    model = LinearFit(features=request_stream.SCORES, intercept=0.5, coefficients=[1.0] * 6, n=10, r2=1.0)
    t0 = dt.datetime(2026, 5, 1, 8, 0, 0)

    def req(i, late_days=0):
        # Made-up request: scores i..i+5, received a little after it was made.
        made = t0 + dt.timedelta(minutes=i) - dt.timedelta(days=late_days)
        return (1000 + i, f"N{i}", i, i + 1, i + 2, i + 3, i + 4, i + 5, made, t0 + dt.timedelta(minutes=i, seconds=3))

    batches = [[req(1), req(2), req(2)], [req(2), req(3, late_days=9)], [req(4), req(4)]]
    for rows in batches:
        spark.createDataFrame(rows, request_stream.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = request_stream.read_request_stream(spark, landing)
        q = request_stream.score_request_stream(stream, model, sink, ckpt)
        q.awaitTermination()
    got = sorted((r.request_id, r.predicted_total, r.predicted_rounded) for r in spark.read.parquet(sink).collect())
    assert got == [(1001, 21.5, 22), (1002, 27.5, 28), (1003, 33.5, 34), (1004, 39.5, 40)]


def test_readers_before_any_info_row(spark):
    root = tempfile.mkdtemp(prefix="tabfit-stream-")
    assert upload_stream.current_table(spark, root).count() == 0
    assert upload_stream.quarantine_table(spark, root).columns == upload_stream.QUARANTINE_COLUMNS
    assert upload_stream.publisher_totals(spark, root).columns == ["Publisher", "lines", "named"]


def test_replayed_batches_write_the_same_tables(spark):
    from tabfit.streaming.state import BatchLog, SnapshotTable
    root = tempfile.mkdtemp(prefix="tabfit-state-")
    log, snap = BatchLog(spark, f"{root}/log"), SnapshotTable(spark, f"{root}/snap")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    for _ in range(2):
        log.write(rows, 0)
        snap.write(rows, 0)
    log.write(rows.limit(1), 1)
    snap.write(rows.limit(1), 1)
    assert log.read().count() == 3 and log.read(before=1).count() == 2
    assert snap.latest_version() == 1 and snap.latest_version(before=1) == 0
    assert snap.read(before=1).count() == 2 and snap.read().count() == 1


def test_a_request_hours_out_of_order_is_answered_and_a_resent_one_is_not(spark, tmp_path):
    from datetime import datetime, timedelta

    from tabfit.operators.regression import LinearFit
    from tabfit.streaming import requests

    model = LinearFit(requests.SCORES, intercept=1.0, coefficients=[1.0] * 6, n=1, r2=1.0)
    noon = datetime(2026, 5, 1, 12)
    arrivals = [(1, noon), (2, noon + timedelta(hours=1)), (3, noon + timedelta(hours=9)), (4, noon + timedelta(hours=2)),
                (2, noon + timedelta(days=3)), (5, noon + timedelta(days=4))]
    for number, (request, at) in enumerate(arrivals):
        row = [(request, "made up", 1, 2, 3, 4, 5, 6, noon, at)]
        spark.createDataFrame(row, requests.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = requests.read_request_stream(spark, str(tmp_path / "in"))
        requests.score_request_stream(stream, model, str(tmp_path / "out"), str(tmp_path / "progress")).awaitTermination()
        assert spark.read.parquet(str(tmp_path / "out")).count() == len({r for r, _ in arrivals[:number + 1]})
