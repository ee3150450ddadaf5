"""Small CSV files written by the tests and read with the CSV file readers:
known answers for filtering, grouping, profiles, encodings, the fit and the
classifier. All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabfit.operators import classification, evaluation, features, regression, relational
from tabfit.operators.profile import describe_columns
from tabfit.sources import csv_files
from tabfit.sources.uploads import LABELLED_SCHEMA

# Made-up character records: a NULL name, a NULL and a '-' gender, -99 sentinels,
# a lower-cased publisher and a NULL publisher.
INFO_CSV = """ID,Name,Alignment,Gender,EyeColor,Race,HairColor,Publisher,SkinColor,Height,Weight
0,Alder,good,Male,blue,Human,Black,North Press,-,180.0,80.0
1,Birch,bad,Male,green,Mutant,No Hair,North Press,green,201.0,121.0
2,Cedar,good,Male,-,-,-,North Press,-,-99.0,-99.0
3,Dahlia,good,Female,brown,Human,Red,North Press,-,170.0,60.0
4,Dahlia,neutral,Female,blue,Alien,Blond,North Press,-,165.5,57.0
5,Elm,bad,-,red,Android,No Hair,North Press,silver,300.0,900.0
6,,good,,blue,Human,Black,North Press,-,175.0,70.0
7,Fern,good,Female,green,Human,Brown,North Press,-,,
8,Gorse,bad,Male,blue,Human,Black,South Press,-,190.0,95.0
9,Hazel,good,Female,blue,Human,Black,north press,-,160.0,50.0
10,Ivy,good,Female,green,Human,Red,,-,168.0,55.0
"""

# Made-up labelled scores; Total is the sum of the six scores.
LABELLED_CSV = """Name,Alignment,Validation,Intelligence,Strength,Speed,Durability,Power,Combat,Total
Alder,good,1,50,10,23,28,40,64,215
Birch,bad,0,63,80,53,90,55,95,436
Cedar,good,1,88,14,35,42,35,85,299
Dahlia,good,1,38,80,25,100,98,64,405
Elm,bad,0,75,10,12,14,100,28,239
Fern,good,1,100,32,67,56,17,42,314
Gorse,bad,0,25,93,47,70,62,30,327
Hazel,good,1,69,48,83,20,71,56,347
Ivy,neutral,0,44,27,91,63,9,77,311
Juniper,good,1,1,1,1,1,0,1,5
Kale,bad,0,81,66,18,37,84,12,298
Larch,good,1,13,55,72,85,26,49,300
"""
SCORES = ["Intelligence", "Strength", "Speed", "Durability", "Power", "Combat"]


def _file(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="tabfit-fixture-"), "data.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


@pytest.fixture(scope="module")
def info(spark):
    return csv_files.csv_scan_inferred(spark, _file(INFO_CSV))


@pytest.fixture(scope="module")
def labelled(spark):
    return csv_files.csv_scan_typed(spark, _file(LABELLED_CSV), LABELLED_SCHEMA)


def test_inferred_types(info):
    types = dict(info.dtypes)
    assert types["ID"] == "int" and types["Height"] == "double" and types["Name"] == "string"


def test_publisher_questions(spark, info):
    rows = relational.filter_equals(info, "Publisher", "North Press")
    assert sorted(r.ID for r in rows.collect()) == list(range(8))
    assert rows.agg(F.count("Name")).first()[0] == 7
    known = relational.filter_known(rows, "Gender")
    means = relational.group_mean(known, ["Gender"], ["Height", "Weight"], digits={"Height": 2, "Weight": 0})
    ordered = means.orderBy(F.desc_nulls_last("Height"), "Gender").collect()
    assert [tuple(r) for r in ordered] == [("Female", 167.75, 59.0), ("Male", 94.0, 34.0)]
    missing = relational.group_mean(known, ["Gender"], ["Height", "Weight"], digits={"Height": 2, "Weight": 0},
                                    missing=-99.0)
    ordered = missing.orderBy(F.desc_nulls_last("Height"), "Gender").collect()
    assert [tuple(r) for r in ordered] == [("Male", 190.5, 101.0), ("Female", 167.75, 59.0)]


def test_sql_over_a_view(spark, info):
    out = csv_files.sql_over_view(spark, info, "SELECT count(Name) AS n FROM fixture_info "
                                              "WHERE Publisher = 'North Press'", "fixture_info")
    assert out.first().n == 7


def test_profile(info):
    prof = {r.column_name: r for r in describe_columns(info, ["ID", "Name", "Gender"]).collect()}
    assert (prof["ID"].n, prof["ID"].mean, prof["ID"].min_num, prof["ID"].max_num) == (11, 5.0, 0.0, 10.0)
    assert prof["ID"].stddev == pytest.approx(3.3166247903554)
    assert (prof["Name"].n, prof["Name"].mean, prof["Name"].min_text, prof["Name"].max_text) == (10, None, "Alder", "Ivy")
    assert (prof["Gender"].n, prof["Gender"].min_text, prof["Gender"].max_text) == (10, "-", "Male")


def test_encodings_and_assembled_vector(spark, labelled):
    idx = {r.Alignment: r.idx for r in features.category_index(labelled, "Alignment").collect()}
    assert idx == {"good": 0.0, "bad": 1.0, "neutral": 2.0}
    codes = {}
    for r in features.one_hot_table(features.category_index(labelled, "Alignment"), "Alignment").collect():
        codes.setdefault(r.Alignment, [0.0, 0.0])[r.position] = r.value
    assert codes == {"good": [1.0, 0.0], "bad": [0.0, 1.0], "neutral": [0.0, 0.0]}
    stages, vec = features.encoder_stages("Alignment")
    indexed = stages[0].fit(labelled).transform(labelled)
    encoded = stages[1].fit(indexed).transform(indexed)
    out = features.assembler([vec, *SCORES, "Total"]).transform(encoded)
    alder = out.where(F.col("Name") == "Alder").select(vector_to_array("features").alias("f")).first().f
    assert alder == [1.0, 0.0, 50.0, 10.0, 23.0, 28.0, 40.0, 64.0, 215.0]


def test_sum_of_scores_fit_and_prediction(spark, labelled):
    fit = regression.fit_linear(labelled, "Total", SCORES)
    assert fit.intercept == pytest.approx(0.0, abs=1e-6)
    assert fit.coefficients == pytest.approx([1.0] * 6, rel=1e-6)
    assert fit.r2 == pytest.approx(1.0, rel=1e-9)
    new = spark.createDataFrame([(88, 55, 60, 74, 58, 85)], ", ".join(f"{s} int" for s in SCORES))
    assert new.select(F.floor(fit.prediction() + 0.5)).first()[0] == 420


def test_leaky_classifier_and_unseen_category(spark, labelled):
    rows = labelled.withColumn("label", F.col("Validation").cast("double"))
    model = classification.fit_pipeline(classification.classifier_pipeline("Alignment", [*SCORES, "Total"]), rows)
    scored = classification.with_prediction(model.transform(rows))
    (cm,) = evaluation.confusion_matrix(scored).collect()
    assert (cm.tp, cm.tn, cm.fp, cm.fn) == (7, 5, 0, 0)
    without_ivy = rows.where(F.col("Name") != "Ivy")
    model = classification.fit_pipeline(classification.classifier_pipeline("Alignment", [*SCORES, "Total"]),
                                        without_ivy)
    with pytest.raises(Exception):
        model.transform(rows.where(F.col("Name") == "Ivy")).collect()


def test_declared_schema_binds_by_position(spark):
    # Made-up labelled file with its columns in another order, a decimal and a short line.
    text = ("Alignment,Name,Validation,Intelligence,Strength,Speed,Durability,Power,Combat,Total\n"
            "good,Alder,1,1.0,10,23,28,40,64,215\n"
            "bad,Birch,0,63\n"
            "good,Cedar,1,88,14,35,42,35,85,299,17\n")
    path = _file(text)
    rows = {r.Alignment: r for r in csv_files.csv_scan_typed(spark, path, LABELLED_SCHEMA).collect()}
    assert rows["Alder"].Name == "good"
    assert rows["Alder"].Intelligence is None and rows["Alder"].Strength == 10
    assert rows["Birch"].Intelligence == 63 and rows["Birch"].Total is None
    assert rows["Cedar"].Total == 299
    with pytest.raises(Exception):
        csv_files.csv_scan_typed(spark, path, LABELLED_SCHEMA, check_header=True).collect()


def test_rounding_rules(spark):
    from tabfit.functions import round_half_away, round_half_up
    df = spark.createDataFrame([(2.5,), (-2.5,), (1.005,), (0.5,)], "x double")
    got = df.select(round_half_away("x", 0).alias("a"), round_half_up("x").alias("b"),
                    round_half_away("x", 2).alias("c")).collect()
    assert [(r.a, r.b) for r in got] == [(3.0, 3), (-3.0, -2), (1.0, 1), (1.0, 1)]
    assert got[2].c == 1.01


def test_equal_counts_are_indexed_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    assert [(r.v, r.idx) for r in features.category_index(df, "v").orderBy("idx").collect()] == [
        ("c", 0.0), ("a", 1.0), ("b", 2.0)]
    model = features.encoder_stages("v")[0][0].fit(df.where(F.col("v").isNotNull()))
    assert list(model.labels) == ["c", "a", "b"]
