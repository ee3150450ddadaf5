"""Properties over generated inputs: CSV fields survive a write and a parse,
confusion-matrix cells account for every row, hash buckets match md5."""

from __future__ import annotations

import csv
import hashlib
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabfit.functions import hash_bucket
from tabfit.operators import evaluation
from tabfit.sources import uploads

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"é\'x1-.')), max_size=8)
ROW = st.lists(FIELD, min_size=1, max_size=6)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _csv_line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@SLOW
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_csv_fields_round_trip(spark, rows):
    lines = [_csv_line(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    out = df.select("i", uploads.field_count(F.col("line")).alias("n"),
                    uploads.split_fields(F.col("line"), 6).alias("f")).orderBy("i").collect()
    for r, fields, line in zip(out, rows, lines):
        if line == "":
            continue
        assert r.n == len(fields), line
        assert r.f[: len(fields)] == [v if v != "" else None for v in fields], line


@SLOW
@given(pairs=st.lists(st.tuples(st.sampled_from([0, 1, 2, None]), st.sampled_from([0.0, 1.0, None])), max_size=60))
def test_cells_and_invalid_rows_add_up(spark, pairs):
    df = spark.createDataFrame(pairs, "label int, prediction double")
    (cm,) = evaluation.confusion_matrix(df).collect()
    assert cm.tp + cm.tn + cm.fp + cm.fn + cm.invalid == cm.rows == len(pairs)
    if cm.total:
        assert abs(cm.share_tp + cm.share_tn + cm.share_fp + cm.share_fn - 1.0) < 1e-12
    else:
        assert cm.share_tp is None


@SLOW
@given(names=st.lists(st.text(max_size=12), min_size=1, max_size=50))
def test_hash_bucket_matches_md5(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.b for r in df.select(hash_bucket("name").alias("b")).collect()]
    want = [int(hashlib.md5(f"42:{n}".encode()).hexdigest()[:8], 16) % 100 for n in names]
    assert got == want
