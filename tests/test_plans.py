"""Physical plans: profiles scan once, filters and projections reach the
parquet scan, aggregates combine map-side, the keyed split needs no shuffle,
and no job evaluates Python row by row."""

from __future__ import annotations

import os

import pytest

from tabfit.plans import classifier, info, stats


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [info.profile_info_columns, info.missing_value_report,
                                 info.approx_distinct_per_column, stats.score_correlation_matrix,
                                 classifier.profile_labelled_columns])
def test_profiles_scan_once(spark, data_dir, job):
    assert _plan(job(spark, data_dir)).count("FileScan parquet") == 1


def test_publisher_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(info.publisher_gender_averages(spark, data_dir))
    assert "PushedFilters: [IsNotNull(publisher), IsNotNull(gender), EqualTo(publisher,Meridian Comics)" in plan
    assert "ReadSchema: struct<gender:string,publisher:string,height:double,weight:double>" in plan
    assert "partial_avg" in plan


def test_keyed_split_is_a_projection(spark, data_dir):
    plan = _plan(classifier.keyed_train_test_split(spark, data_dir))
    assert "Exchange" not in plan and "Sort" not in plan


def test_grouped_jobs_combine_map_side(spark, data_dir):
    for job in (info.named_count_per_publisher, stats.unknown_stats_rows, info.duplicate_info_rows):
        plan = _plan(job(spark, data_dir))
        assert "partial_count" in plan


@pytest.mark.parametrize("name", ["publisher_roster", "category_value_counts", "conflicting_info_ids",
                                  "character_card_by_name", "linear_score_requests", "classifier_score_test",
                                  "requests_per_day", "stats_coverage"])
def test_no_row_at_a_time_python(spark, data_dir, name):
    mod = next(m for m in (info, stats, classifier) if hasattr(m, name))
    plan = _plan(getattr(mod, name)(spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_join_inputs_are_aggregated_first(spark, data_dir):
    plan = _plan(stats.character_card_by_name(spark, data_dir))
    join = plan.index("Join")
    assert "HashAggregate" in plan[join:]
