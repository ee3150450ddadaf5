"""The clean catalogue and the scores on file for each request, against brute force over whole tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from tabfit.plans import catalogue
from tabfit.plans import uploads as upload_jobs
from tabfit.plans.stats import SCORES
from tabfit.sources import uploads
from tabfit.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"


def clean(value):
    value = value.strip(SPACE) if isinstance(value, str) else value
    return None if value in ("", "-", -99.0) else value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue_equals_brute_force(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    columns = upload_jobs.TABLE_COLUMNS
    loaded = [[r[0], *map(clean, r[1:])] for r in read_table(spark, data_dir, "char_info").select(*columns).collect()]
    lines = read_table(spark, data_dir, "upload_lines")
    newest = {}
    for r in sorted(upload_jobs.info_updates(lines).collect(), key=lambda r: (r.uploaded_at, r.file_name, r.line_no)):
        newest[r.ID] = [r.ID, *(clean(r[c]) for c in uploads.INFO_COLUMNS[1:])]
    newest.pop(None, None)
    at = columns.index("publisher")
    carried = Counter(p for _, p in {(r[0], r[at]) for r in [*loaded, *newest.values()]} if p is not None)
    spelling = {}
    for p in sorted(carried, key=lambda p: (-carried[p], p.encode())):
        spelling.setdefault(p.lower(), p)
    values = defaultdict(lambda: [set() for _ in columns])
    for r in loaded:
        for i, v in enumerate(r):
            values[r[0]][i] |= set() if v is None else {spelling[v.lower()] if i == at else v}
    expected = {}
    for key in values.keys() | newest.keys():
        record, disputed = [key], []
        for i, c in enumerate(columns[1:], 1):
            new, old = newest[key][i] if key in newest else None, values[key][i]
            new = spelling[new.lower()] if i == at and new is not None else new
            record.append(new if new is not None else next(iter(old)) if len(old) == 1 else None)
            disputed += [c] if new is None and len(old) > 1 else []
        expected[key] = (*record, disputed)
    got = catalogue.character_catalogue(spark, data_dir, path=str(tmp_path / "catalogue"))
    assert got.columns == [*columns, "disputed"]
    rows = got.collect()
    assert len(rows) == len(expected) and {r.id: tuple(r) for r in rows} == expected
    assert any(r.disputed for r in rows)


def test_records_are_not_shuffled_by_publisher(spark, data_root, tmp_path, monkeypatch):
    plans, write = [], upload_jobs.write_table
    monkeypatch.setattr(upload_jobs, "write_table", lambda df, path: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, path))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")  # less than the tables, more than the spellings
    try:
        catalogue.character_catalogue(spark, os.path.join(data_root, "sf0.001"), path=str(tmp_path / "catalogue"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [publisher_key" in plans[0] and "hashpartitioning(publisher_key" not in plans[0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_on_file_equal_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    types = {c: "int" for c in uploads.STATS_COLUMNS[2:]}
    lines = uploads.scan_by_header(read_table(spark, data_dir, "upload_lines"), "stats", types=types, latest_only=False, keep_uploaded_at=True)
    by_name = defaultdict(list)
    for r in sorted(lines.collect(), key=lambda r: (r.uploaded_at, r.file_name, r.line_no)):
        by_name[r.Name].append(r)
    expected = {}
    for r in read_table(spark, data_dir, "score_requests").collect():
        before = [x for x in by_name[r.name] if x.uploaded_at <= r.requested_at] if r.name is not None else []
        found = (None, None, None)
        if before:
            x = before[-1]
            found = (x.uploaded_at, x.Total, sum(r[s] != x[u] for s, u in zip(SCORES, upload_jobs.STAT_SCORES)))
        expected[r.request_id] = (r.request_id, r.name, r.requested_at, *found)
    rows = catalogue.request_scores_on_file(spark, data_dir).collect()
    assert len(rows) == len(expected) and {r.request_id: tuple(r) for r in rows} == expected
    assert any(r.differing is not None for r in rows)
