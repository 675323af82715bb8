"""Physical plans: no Python in row paths, filters below the dedup, small dimensions broadcast."""

import contextlib
import io
import os

import pytest

from stormlake.plans import jobs, pipeline
from stormlake.session import new_work_dir


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["clean_readings", "weather_aggregate",
                                  "monthly_climate_snapshot", "alert_episodes",
                                  "fact_hourly_observation", "column_profile_approx"])
def test_no_python_in_row_paths(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_cleaning_filters_run_below_the_dedup_shuffle(spark, folder):
    plan = _plan(jobs.clean_readings(spark, folder))
    exchange = plan.index("Exchange hashpartitioning")
    assert plan.index("Filter", exchange) > exchange


def test_marts_from_bronze_need_no_join(spark, folder):
    plan = _plan(jobs.weather_aggregate(spark, folder))
    assert "SortMergeJoin" not in plan


def test_star_join_broadcasts_small_dimensions(spark, folder):
    root = new_work_dir(spark, "plan-silver")
    pipeline.build_silver(spark, jobs.bronze(spark, folder), root)
    plan = _plan(pipeline.read_star(spark, root))
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan


def test_dimensions_over_the_row_bound_are_not_broadcast(spark, folder):
    root = new_work_dir(spark, "plan-silver-bound")
    pipeline.build_silver(spark, jobs.bronze(spark, folder), root)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(pipeline.read_star(spark, root, broadcast_max_rows=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("SortMergeJoin") == 2
