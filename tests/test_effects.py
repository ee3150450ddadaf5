"""Estimates from two categories, against a dense least-squares fit."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.operators.effects import with_two_way_estimate
from tabfit.plans import characters


def dense(rows, measure):
    """Estimates for all (gender, race) of the rows; None where the design doesn't determine them."""
    columns = {key: i for i, key in enumerate(sorted({(k, r[k]) for r in rows for k in ("gender", "race")}, key=repr), 1)}

    def design(pairs):
        x = np.zeros((len(pairs), len(columns) + 1))
        x[:, 0] = 1
        for i, (gender, race) in enumerate(pairs):
            x[i, columns["gender", gender]] = x[i, columns["race", race]] = 1
        return x

    fitted = [r for r in rows if r[measure] is not None and r[measure] > 0]
    pairs = sorted({(r["gender"], r["race"]) for r in rows}, key=repr)
    if not fitted:
        return dict.fromkeys(pairs)
    x, wanted = design([(r["gender"], r["race"]) for r in fitted]), design(pairs)
    gram = x.T @ x
    inverse = np.linalg.pinv(gram, rcond=1e-10, hermitian=True)
    estimate = wanted @ (inverse @ (x.T @ np.log([r[measure] for r in fitted])))
    determined = np.abs(wanted @ inverse @ gram - wanted).max(axis=1) < 1e-6
    return {p: float(np.exp(e)) if ok else None for p, e, ok in zip(pairs, estimate, determined)}


def check(spark, folder):
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/char_info.parquet").collect()]
    fits = {m: dense(rows, m) for m in ("height", "weight")}
    got = characters.unknown_measure_estimates(spark, folder).collect()
    unknown = [r for r in rows if any(r[m] is None or r[m] <= 0 for m in fits)]
    assert sorted((r.id, repr(r.name)) for r in got) == sorted((r["id"], repr(r["name"])) for r in unknown)
    known = {m: {(r["id"], r[m]) for r in rows} for m in fits}
    for r in got:
        for m, fit in fits.items():
            if r[f"{m}_estimated"]:
                assert r[m] == (None if fit[r.gender, r.race] is None else pytest.approx(fit[r.gender, r.race], rel=1e-7))
            else:
                assert r[m] > 0 and (r.id, r[m]) in known[m]
    return got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimates_equal_a_dense_fit(spark, data_root, folder):
    assert any(r.height_estimated and r.height for r in check(spark, os.path.join(data_root, folder)))


def test_pairs_that_no_known_rows_link_have_no_estimate(spark, tmp_path):
    # Made-up rows in two parts that share neither gender nor race, and a race and a gender without any known height.
    rows = [("Male", "Elf", 100.0), ("Male", "Orc", 200.0), (None, "Elf", 50.0), ("-", None, 70.0), (None, "Orc", None),
            ("Male", None, -99.0), ("-", "Orc", None), ("-", "Fay", None), ("Female", "Elf", 0.0), ("-", None, None)]
    table = spark.createDataFrame([(i, "made up", *r, None) for i, r in enumerate(rows)], "id long, name string, gender string, race string, height double, weight double")
    table.write.parquet(str(tmp_path / "char_info.parquet"))
    height = {r.id: r.height for r in check(spark, str(tmp_path)) if r.height_estimated}
    assert height == {4: pytest.approx(100.0), 5: None, 6: None, 7: None, 8: None, 9: pytest.approx(70.0)}


def test_many_values_belong_second(spark):
    rows = spark.range(1100).select(F.col("id").cast("string").alias("many"), F.lit("x").alias("few"), F.lit(1.0).alias("y"))
    with pytest.raises(ValueError, match="more than"):
        with_two_way_estimate(rows, F.col("y"), "many", "few", "estimate")
    assert with_two_way_estimate(rows, F.col("y"), "few", "many", "estimate").where("estimate = 1").count() == 1100
