"""Every job with SQL beside it must return exactly what the SQL
returns, on the small, medium and deliberately messy data folders."""

from __future__ import annotations

import importlib
import inspect
import os

import pytest

from oracle import assert_matches

PLAN_MODULES = ["tabfit.plans.info", "tabfit.plans.stats", "tabfit.plans.classifier",
                "tabfit.plans.uploads", "tabfit.plans.characters"]
ORDERED = {"publisher_gender_averages", "info_sql_report"}
# Folders checked: the three scales, and the copy with extra nulls and repeats.
FOLDERS = ["sf0.001", "sf0.01", "sf0.1", "odd"]
LOOSE = {"linear_fit_coefficients": 1e-7, "linear_r2": 1e-7, "linear_score_requests": 1e-7,
         "linear_score_stats_rows": 1e-6, "regression_report": 1e-7, "linear_fit_per_alignment": 1e-6,
         "stats_regression_report": 1e-7, "regression_largest_residuals": 1e-6,
         "score_correlation_matrix": 1e-9}


def _jobs_with_sql():
    found = []
    for mod_name in PLAN_MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if fn.__module__ == mod_name and isinstance(sql, str):
                found.append((name, fn, sql))
    return found


JOBS = _jobs_with_sql()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,fn,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, data_root, folder, name, fn, sql):
    data_dir = os.path.join(data_root, folder)
    tol = LOOSE.get(name, 1e-9)
    assert_matches(fn(spark, data_dir), sql, data_dir, ordered=name in ORDERED, rel=tol, abs_=tol)


DUCK_TO_SPARK = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
                 "BOOLEAN": "boolean", "DOUBLE[]": "array<double>", "TIMESTAMP WITH TIME ZONE": "timestamp"}


@pytest.mark.parametrize("name,fn,sql", JOBS, ids=[j[0] for j in JOBS])
def test_sql_types_match(spark, data_root, name, fn, sql):
    from oracle import duckdb_views
    data_dir = os.path.join(data_root, "sf0.001")
    con = duckdb_views(data_dir)
    described = con.execute(f"DESCRIBE {sql}").fetchall()
    duck = [(row[0], DUCK_TO_SPARK.get(row[1], row[1])) for row in described]
    assert duck == fn(spark, data_dir).dtypes
