"""Types of characters and each publisher's strongest, against brute force. All rows built here are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tabfit.plans import characters
from tabfit.plans.stats import SCORES

STATS = "name string, alignment string, " + ", ".join(f"{s} int" for s in SCORES) + ", total int"


def stats_folder(spark, tmp_path, rows):
    spark.createDataFrame(rows, STATS).write.parquet(str(tmp_path / "char_stats.parquet"))
    return str(tmp_path)


def lloyd(x, k, seed):
    centre = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    for _ in range(60):
        near = ((x[:, None] - centre) ** 2).sum(axis=2).argmin(axis=1)
        centre = np.array([x[near == i].mean(axis=0) if (near == i).any() else centre[i] for i in range(k)])
    return ((x - centre[near]) ** 2).sum()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archetypes_are_close_to_the_best_division(spark, data_root, tmp_path, folder):
    path = str(tmp_path / "types")
    got = characters.character_archetypes(spark, os.path.join(data_root, folder), path=path).toPandas()
    rows = spark.read.parquet(f"{data_root}/{folder}/char_stats.parquet").toPandas().dropna(subset=SCORES)
    assert sorted(map(tuple, got[["name", *SCORES]].values)) == sorted(map(tuple, rows[["name", *SCORES]].values))
    x, group = got[SCORES].to_numpy(float), got.archetype.to_numpy()
    assert set(group) == set(range(5))
    means = np.array([x[group == i].mean(axis=0) for i in range(5)])
    apart = ((x[:, None] - means) ** 2).sum(axis=2)
    own = apart[np.arange(len(x)), group]
    assert np.allclose(np.sqrt(own), got.distance)
    assert (apart.min(axis=1) < own - 1e-9).mean() <= 0.02
    assert own.sum() <= 1.05 * min(lloyd(x, 5, seed) for seed in range(10))
    table = {r.archetype: r for r in spark.read.parquet(path).collect()}
    for i in range(5):
        assert table[i].rows == (group == i).sum()
        assert [table[i][f"mean_{s}"] for s in SCORES] == pytest.approx(means[i].tolist())


def test_types_are_found_without_shuffling_the_characters(spark, data_root, tmp_path):
    df = characters.character_archetypes(spark, os.path.join(data_root, "sf0.001"), path=str(tmp_path / "types"))
    assert "hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()


def test_close_vectors_that_fill_few_cells_are_all_types(spark, tmp_path):
    rows = [(f"N{i}", "good", 41 + i % 6, 42, 43, 44, 45, 46, 260) for i in range(60)]
    got = characters.character_archetypes(spark, stats_folder(spark, tmp_path, rows), path=str(tmp_path / "types")).collect()
    assert len(got) == 60 and {r.archetype for r in got} == set(range(5))


def test_few_distinct_vectors_are_a_group_each(spark, tmp_path):
    rows = [("A", None, 1, 1, 1, 1, 1, 0, 5)] * 3 + [("B", "good", 9, 9, 9, 9, 9, 9, 54), ("C", "bad", None, 1, 1, 1, 1, 1, 5)]
    got = characters.character_archetypes(spark, stats_folder(spark, tmp_path, rows), path=str(tmp_path / "types")).collect()
    assert sorted((r.name, r.distance) for r in got) == [("A", 0.0)] * 3 + [("B", 0.0)]
    assert {r.archetype for r in got} == {0, 1}


def test_no_complete_row_has_no_type(spark, tmp_path):
    folder = stats_folder(spark, tmp_path, [("C", "bad", None, 1, 1, 1, 1, 1, 5)])
    assert characters.character_archetypes(spark, folder, path=str(tmp_path / "types")).collect() == []


def test_strongest_keep_ties_and_are_cut_before_the_shuffle(spark, tmp_path):
    strengths = {f"N{i}": i // 3 for i in range(60)}  # three names share each strength
    rows = [(n, "good", s, 0, 0, 0, 0, 0, 999) for n, s in strengths.items()] + [("N0", "bad", 0, 0, 0, 0, 0, 0, 0), ("N59", "bad", None, 99, 99, 9, 9, 9, 1)]
    folder = stats_folder(spark, tmp_path, rows)
    owned = [("Big", n) for n in strengths] * 2 + [(" big", "N5"), (None, "N7"), ("Big", None), ("Small", "nobody")]
    spark.createDataFrame(owned, "publisher string, name string").write.parquet(str(tmp_path / "char_info.parquet"))
    df = characters.strongest_characters_per_publisher(spark, folder)
    expected = {(" big", 1, "N5", 1)}
    for name, s in strengths.items():
        rank = 1 + sum(other > s for other in strengths.values())
        if rank <= 10:
            expected.add(("Big", rank, name, s))
    got = list(map(tuple, df.collect()))
    assert len(got) == len(expected) == 13 and set(got) == expected
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("WindowGroupLimit") == 2, "a publisher's rows should be cut in each task before they meet"
