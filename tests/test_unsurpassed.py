"""Rows that no other surpasses, against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from tabfit.operators.unsurpassed import unsurpassed_rows


def test_blocks_give_what_all_pairs_give(spark):
    # Made-up rows near a plane, so that many aren't surpassed, with repeats and equal totals.
    x = np.random.default_rng(5).integers(0, 9, (600, 3))
    x = np.concatenate([x[x.sum(axis=1) <= 14], x[:50][x[:50].sum(axis=1) <= 14]])
    rows = set(map(tuple, x.tolist()))
    expected = {a for a in rows if not any(b != a and all(v >= u for u, v in zip(a, b)) for b in rows)}
    df = spark.createDataFrame(x.tolist(), "a int, b int, c int").repartition(5)
    for block in (7, 50_000):
        got = [tuple(r) for r in unsurpassed_rows(df, ["a", "b", "c"], block=block).collect()]
        assert len(got) == len(expected) > 14 and set(got) == expected


def test_no_rows_leave_none(spark):
    assert unsurpassed_rows(spark.createDataFrame([], "a int, b int"), ["a", "b"]).collect() == []
