"""The upload readers checked against a plain-Python reading of the same
lines with the csv module, on every data folder."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from tabfit.plans import uploads as jobs
from tabfit.sources import uploads

INFO, STATS, LABELLED = uploads.INFO_COLUMNS, uploads.STATS_COLUMNS, uploads.LABELLED_COLUMNS
INT_RE = re.compile(r"^[+-]?[0-9]+$")


def _clean(line, line_no):
    line = re.sub(r"\r+$", "", line)
    return line[1:] if line_no == 1 and line.startswith("﻿") else line


def _fields(text):
    return next(csv.reader([text])) if text else [""]


def _int32(v):
    if v is None or not INT_RE.match(v):
        return None
    n = int(v)
    return n if -2**31 <= n < 2**31 else None


def _none(v):
    return None if v == "" else v


def _utc(ts):
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1", "odd"])
def folder(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    rows = spark.read.parquet(f"{data_dir}/upload_lines.parquet").collect()
    uploads_of = defaultdict(dict)
    for r in rows:
        uploads_of[(r.file_name, _utc(r.uploaded_at))][r.line_no] = r.line
    latest = {}
    for (name, at) in uploads_of:
        latest[name] = max(latest.get(name, at), at)
    return data_dir, uploads_of, latest


def _judge(kind, lines):
    header = _clean(lines.get(1, ""), 1)
    header_n = len(_fields(header))
    out = {}
    for no, raw in sorted(lines.items()):
        if no == 1:
            continue
        text = _clean(raw, no)
        f = _fields(text)
        if text == "":
            reason = "blank"
        elif len(f) != header_n:
            reason = "field_count"
        elif kind == "labelled" and header != ",".join(LABELLED):
            reason = "bad_header"
        elif kind == "labelled" and any(v != "" and _int32(v) is None for v in (f + [""] * 10)[2:10]):
            reason = "not_integer"
        else:
            reason = None
        out[no] = (text, f, reason, header)
    return out


def _by_header(folder, kind, every_upload=False):
    _, uploads_of, latest = folder
    rows = []
    for (name, at), lines in uploads_of.items():
        if not name.startswith(f"landing/{kind}/") or (not every_upload and latest[name] != at):
            continue
        judged = _judge(kind, lines)
        names = _fields(_clean(lines.get(1, ""), 1))
        for no, (text, f, reason, _) in judged.items():
            if reason is None:
                rec = {c: _none(f[names.index(c)]) if c in names else None for c in uploads.KIND_COLUMNS[kind]}
                rows.append((rec, name, no, at))
    return rows


def test_info_scan(spark, folder):
    data_dir = folder[0]
    want = sorted(((r["ID"] and int(r["ID"]), r["Name"], r["Height"] and float(r["Height"]), f, n)
                   for r, f, n, _ in _by_header(folder, "info")), key=repr)
    got = jobs.info_csv_scan_inferred(spark, data_dir)
    assert dict(got.dtypes)["ID"] == "bigint" and dict(got.dtypes)["Height"] == "double"
    assert sorted(((r.ID, r.Name, r.Height, r.file_name, r.line_no) for r in got.collect()), key=repr) == want


def test_stats_scan_binds_by_name(spark, folder):
    data_dir = folder[0]
    want = sorted(((r["Name"], _int32(r["Total"]), _int32(r["Power"]), f, n)
                   for r, f, n, _ in _by_header(folder, "stats")), key=repr)
    got = jobs.stats_csv_scan_inferred(spark, data_dir).collect()
    assert sorted(((r.Name, r.Total, r.Power, r.file_name, r.line_no) for r in got), key=repr) == want


def _positional(folder, strict):
    _, uploads_of, latest = folder
    want = []
    for (name, at), lines in uploads_of.items():
        if not name.startswith("landing/labelled/") or latest[name] != at:
            continue
        for no, (text, f, reason, header) in _judge("labelled", lines).items():
            if text == "":
                continue
            if strict and reason not in (None, "not_integer"):
                continue
            f = (f + [""] * 10)[:10]
            want.append((_none(f[0]), _none(f[1]), *[_int32(v) for v in f[2:]], name, no))
    return sorted(want, key=repr)


@pytest.mark.parametrize("strict", [False, True])
def test_labelled_scans(spark, folder, strict):
    data_dir = folder[0]
    fn = jobs.labelled_csv_scan_strict if strict else jobs.labelled_csv_scan_typed
    got = sorted((tuple(r) for r in fn(spark, data_dir).collect()), key=repr)
    assert got == _positional(folder, strict)


def test_quarantine_and_manifest(spark, folder):
    data_dir, uploads_of, latest = folder
    want, per_file = [], {}
    for (name, at), lines in uploads_of.items():
        if latest[name] != at:
            continue
        kind = name.split("/")[1]
        judged = _judge(kind, lines)
        for no, (_, _, reason, _) in judged.items():
            if reason is not None:
                want.append((name, no, kind, reason, lines[no]))
        data_rows = sum(1 for _, _, reason, _ in judged.values() if reason in (None, "not_integer"))
        per_file[name] = (kind, len(lines), data_rows, len(lines) - 1 - data_rows)
    got = sorted((tuple(r) for r in jobs.upload_quarantine(spark, data_dir).collect()), key=repr)
    assert got == sorted(want, key=repr)
    man = {r.file_name: r for r in jobs.upload_manifest(spark, data_dir).collect()}
    assert set(man) == set(latest)
    for name, (kind, n, data_rows, rejected) in per_file.items():
        m = man[name]
        assert (m.kind, m.lines, m.data_rows, m.rejected) == (kind, n, data_rows, rejected)
        assert m.uploads == sum(1 for (f, _) in uploads_of if f == name)
        day = dt.datetime.strptime(re.search(r"_(\d{8})_", name).group(1), "%Y%m%d").date()
        assert m.batch_date == day and m.late_days == (latest[name].date() - day).days


def test_upsert_keeps_newest_line_per_id(spark, folder):
    data_dir = folder[0]
    best = {}
    for rec, name, no, at in _by_header(folder, "info", every_upload=True):
        if rec["ID"] is None:
            continue
        key = int(rec["ID"])
        if key not in best or (at, name, no) > best[key][0]:
            best[key] = ((at, name, no), rec["Name"], rec["Weight"] and float(rec["Weight"]))
    got = {r.ID: ((_utc(r.uploaded_at), r.file_name), r.Name, r.Weight)
           for r in jobs.info_upload_upsert(spark, data_dir).collect()}
    assert got == {k: ((v[0][0], v[0][1]), v[1], v[2]) for k, v in best.items()}


def _half_away(value, places):
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(value).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_info_job_answers(spark, folder):
    from decimal import Decimal
    data_dir = folder[0]
    sums = {}
    for rec, *_ in _by_header(folder, "info"):
        if rec["Publisher"] != "Meridian Comics" or rec["Gender"] in (None, "-"):
            continue
        s = sums.setdefault(rec["Gender"], [Decimal(0), 0, Decimal(0), 0])
        if rec["Height"] is not None:
            s[0] += Decimal(rec["Height"])
            s[1] += 1
        if rec["Weight"] is not None:
            s[2] += Decimal(rec["Weight"])
            s[3] += 1
    want = [(g, _half_away(s[0] / s[1], 2) if s[1] else None, _half_away(s[2] / s[3], 0) if s[3] else None)
            for g, s in sums.items()]
    want.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    got = [tuple(r) for r in jobs.info_sql_report(spark, data_dir).collect()]
    assert got == want


def test_regression_job_matches_numpy(spark, folder):
    import numpy as np
    data_dir = folder[0]
    scores = ["Intelligence", "Strength", "Speed", "Durability", "Power", "Combat"]
    rows = [[_int32(r[c]) for c in [*scores, "Total"]] for r, *_ in _by_header(folder, "stats")]
    rows = np.array([r for r in rows if None not in r], dtype=float)
    x = np.column_stack([np.ones(len(rows)), rows[:, :6]])
    beta, *_ = np.linalg.lstsq(x, rows[:, 6], rcond=None)
    resid = rows[:, 6] - x @ beta
    r2 = 1 - resid @ resid / ((rows[:, 6] - rows[:, 6].mean()) @ (rows[:, 6] - rows[:, 6].mean()))
    got = {r.term: r for r in jobs.stats_regression_report(spark, data_dir).collect()}
    assert list(got) == ["intercept", *[s.lower() for s in scores]]
    assert [got[t].coefficient for t in got] == pytest.approx(beta.tolist(), rel=1e-7, abs=1e-7)
    assert {round(r.r2, 9) for r in got.values()} == {round(r2, 9)}
    assert {r.r2_pct for r in got.values()} == {int(np.floor(100 * r2 + 0.5))}


def test_classifier_job_matches_newton(spark, folder):
    import hashlib

    import numpy as np
    data_dir = folder[0]
    rows = [r for r in _positional(folder, strict=True) if None not in r[1:10]]
    # A NULL name has no bucket and counts as a training row.
    side = {r: r[0] is not None and int(hashlib.md5(f"42:{r[0]}".encode()).hexdigest()[:8], 16) % 100 >= 70
            for r in rows}
    train = [r for r in rows if not side[r]]
    counts = {}
    for r in train:
        counts[r[1]] = counts.get(r[1], 0) + 1
    vocab = sorted(counts, key=lambda v: (-counts[v], v))
    test = [r for r in rows if side[r] and r[1] in counts]
    (got,) = jobs.alignment_classification_report(spark, data_dir).collect()
    if not train:
        assert (got.tp, got.tn, got.fp, got.fn, got.total, got.test_rows) == (0, 0, 0, 0, 0, 0)
        assert got.accuracy_pct is None and got.share_tp is None
        return

    def design(rs):
        return np.array([[1.0, *[1.0 if r[1] == v else 0.0 for v in vocab[:-1]], *map(float, r[3:10])] for r in rs])

    x, y = design(train), np.array([float(r[2]) for r in train])
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        # Total is the sum of the scores, so the columns depend on each other and the shortest step is taken.
        w += np.linalg.lstsq((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p), rcond=None)[0]
    p1 = 1 / (1 + np.exp(-design(test) @ w))
    lab = np.array([float(r[2]) for r in test])
    near = int(np.sum(np.abs(p1 - 0.5) < 1e-4))
    assert abs(got.tp - int(np.sum((lab == 1) & (p1 > 0.5)))) <= near
    assert abs(got.tn - int(np.sum((lab == 0) & (p1 <= 0.5)))) <= near
    assert got.test_rows == len(test)
    assert got.total == int(np.sum(np.isin(lab, [0.0, 1.0])))


def test_reconciliation_of_uploads_and_table(spark, folder):
    data_dir = folder[0]
    best = {}
    for rec, name, no, at in _by_header(folder, "info", every_upload=True):
        if rec["ID"] is None:
            continue
        key = int(rec["ID"])
        vals = tuple(rec[c] for c in INFO[1:9]) + tuple(rec[c] and float(rec[c]) for c in INFO[9:])
        if key not in best or (at, name, no) > best[key][0]:
            best[key] = ((at, name, no), vals)
    versions = {}
    for r in spark.read.parquet(f"{data_dir}/char_info.parquet").distinct().collect():
        versions.setdefault(r.id, set()).add(tuple(r)[1:])
    got = {r.ID: r for r in jobs.info_upload_reconciliation(spark, data_dir).collect()}
    assert set(got) == set(best) | set(versions)
    for key, r in got.items():
        assert (r.in_uploads, r.in_table, r.table_versions) == (key in best, key in versions,
                                                                len(versions.get(key, ())))
        if key in best and key in versions:
            assert r.upload_matches_table == (best[key][1] in versions[key])
        else:
            assert r.upload_matches_table is None
