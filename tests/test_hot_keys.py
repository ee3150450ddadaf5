"""A key, group or file holding a large share of the rows, spread over many
partitions, gives the same answers as a direct computation."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.operators import merge, quality, regression
from tabfit.sources import uploads

SCORES = ["intelligence", "strength", "speed", "durability", "power", "combat"]


def test_newest_version_of_a_hot_key(spark):
    rnd = random.Random(5)
    # Made-up versions: key 7 holds a third of the rows.
    rows = [(7 if i % 3 == 0 else i, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rnd.randrange(10_000)),
             f"f{rnd.randrange(5)}", rnd.randrange(100), f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, at timestamp, file string, line int, value string").repartition(16)
    got = {r.id: r.value for r in merge.latest_per_key(df, "id", ["at", "file", "line"], ["value"]).collect()}
    want = {}
    for key, at, f, line, value in rows:
        if key not in want or (at, f, line) > want[key][0]:
            want[key] = ((at, f, line), value)
    assert got == {k: v[1] for k, v in want.items()}


def test_conflicts_of_a_hot_id(spark):
    # Made-up records: id 1 has 500 exact copies and two other versions.
    rows = [(1, "a", 1.0)] * 500 + [(1, "a", 2.0), (1, "b", 2.0)] + [(i, "x", None) for i in range(2, 200)]
    df = spark.createDataFrame(rows, "id long, name string, weight double").repartition(8)
    out = quality.conflicting_versions(df, "id").collect()
    assert [(r.id, r.versions, r.differing) for r in out] == [(1, 3, "name,weight")]
    dups = quality.exact_duplicates(df, ["id", "name"]).collect()
    assert [(r.id, r.copies) for r in dups] == [(1, 500)]


def test_fit_of_a_dominant_group(spark):
    rng = np.random.default_rng(11)
    n = 4000
    group = np.where(np.arange(n) % 10 < 8, "big", "small")
    x = rng.integers(0, 101, size=(n, 6))
    y = x.sum(axis=1) + rng.integers(-9, 10, size=n)
    rows = [(g, *map(int, xi), int(yi)) for g, xi, yi in zip(group, x, y)]
    df = spark.createDataFrame(rows, "g string, " + ", ".join(f"{s} int" for s in SCORES) + ", total int")
    got = regression.linear_fit_table(df.repartition(16), "total", SCORES, by=["g"]).toPandas()
    for g in ("big", "small"):
        m = group == g
        design = np.column_stack([np.ones(m.sum()), x[m]])
        beta, *_ = np.linalg.lstsq(design, y[m].astype(float), rcond=None)
        mine = got[got.g == g].set_index("term").coefficient
        assert [mine[t] for t in ["intercept", *SCORES]] == pytest.approx(beta.tolist(), rel=1e-8, abs=1e-8)


def test_one_large_upload_spread_over_partitions(spark):
    header = ",".join(uploads.INFO_COLUMNS)
    at = dt.datetime(2026, 6, 1, 12, 0)
    # Made-up upload: one file with most of the lines, a small one, and a copy of the small one.
    big = [("landing/info/info_20260601_p000_0000.csv", 1, header, at)] + [
        ("landing/info/info_20260601_p000_0000.csv", i, f"{i},N{i},good,Male,-,-,-,P,-,1{i % 90}.5,{i % 70}.0", at)
        for i in range(2, 3000)]
    small = [("landing/info/info_20260601_p000_0001.csv", 1, header, at),
             ("landing/info/info_20260601_p000_0001.csv", 2, "5,Five,bad,Female,-,-,-,Q,-,170.0,60.0", at),
             ("landing/info/info_20260601_p000_0001.csv", 3, "6,short", at)]
    lines = spark.createDataFrame(big + small + small, uploads.LINE_COLUMNS_DDL).repartition(16)
    rows = uploads.scan_by_header(lines, "info")
    assert rows.count() == 2998 + 1
    assert rows.where(F.col("file_name").endswith("0001.csv")).count() == 1
    assert dict(rows.dtypes)["ID"] == "int" and dict(rows.dtypes)["Weight"] == "double"
    rejected = uploads.quarantine(lines).collect()
    assert [(r.line_no, r.reason) for r in rejected] == [(3, "field_count")]
