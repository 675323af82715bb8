"""How often the readings move between tasks on their way to the layers."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stormlake.operators import clean, forecast, marts, star
from stormlake.operators.standardize import classify
from stormlake.plans import jobs, pipeline
from stormlake.schemas import READING_COLUMNS, NUMERIC_COLUMNS
from stormlake.streaming.feed_stream import fingerprint


def made_readings(spark, count=400):
    """Readings made for the test, each of them twice."""
    rows = spark.range(count).select(F.explode(F.array(F.lit(0), F.lit(1))), "id")
    texts = {c: (F.col("id") % 3).cast("string") for c in ("state", "station_name", "station_code", "region", "source_file")}
    readings = rows.select(F.col("id").cast("string").alias("observation_id"), F.date_add(F.lit(date(2020, 1, 1)), (F.col("id") % 90).cast("int")).alias("date"),
                           F.format_string("1%d:00", F.col("id") % 3).alias("hour"), *(F.col("id").cast("double").alias(c) for c in NUMERIC_COLUMNS),
                           *(value.alias(c) for c, value in texts.items()))
    return classify(readings).select(*READING_COLUMNS)


def executed(df):
    """The plan of a query that has run, without the plan it began with."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_repeats_are_combined_only_after_the_shuffle(spark):
    for dedup in (clean.dedup_exact, clean.dedup_by_reading):
        found = dedup(made_readings(spark))
        assert len(found.collect()) == 400
        after, before = executed(found).split("Exchange hashpartitioning")
        assert "Aggregate" in after and "Aggregate" not in before


def test_one_shuffle_removes_repeats_and_orders_the_facts(spark):
    readings = made_readings(spark)
    facts = star.ranged_facts(readings).sortWithinPartitions("date_time_key", "location_key")
    found = facts.collect()
    keys = [(r.date_time_key, r.location_key) for r in found]
    assert keys == sorted(keys) and executed(facts).count("Exchange ") == 1
    expected = star.fact_hourly_observation(clean.dedup_exact(readings))
    assert sorted(found) == sorted(expected.collect()) and len(found) == 400


def test_more_readings_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 50)
    readings = made_readings(spark)
    tasks = clean.tasks_for(readings)
    assert tasks == 16  # the session itself would deal them to 8 at most
    for dedup in (clean.dedup_exact, clean.dedup_by_reading):
        assert dedup(readings, tasks=tasks).rdd.getNumPartitions() == tasks
    assert star.ranged_facts(readings).rdd.getNumPartitions() > 8


@pytest.mark.parametrize("name", ["clean_sentinels_as_null", "fact_hourly_observation", "weather_aggregate"])
def test_jobs_deal_the_readings_by_their_number(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 200)
    folder = f"{data_root}/sf0.001"
    tasks = clean.tasks_for(jobs.stored_bronze(spark, folder), jobs.feed_lines(spark, folder))
    assert tasks > 8 and getattr(jobs, name)(spark, folder).rdd.getNumPartitions() == tasks


def test_one_shuffle_serves_cleaning_and_the_hourly_summary(spark):
    readings = made_readings(spark).where("temperature < 60")
    dealt = star.wide_view(clean.clean(readings, star.CALENDAR_COLUMNS))
    anyhow = star.wide_view(clean.clean(readings))
    for build in (marts.weather_aggregate, marts.weather_aggregate_mode_direction):
        found = build(dealt)
        rows = found.collect()
        assert executed(found).count("Exchange ") == 1
        assert len(rows) == 60 and set(rows) == set(build(anyhow).collect())


def test_hourly_marts_are_put_in_order_once_for_all(spark):
    view = star.wide_view(clean.dedup_exact(made_readings(spark)))
    expected = {name: set(getattr(marts, name)(view).collect()) for name in marts.HOURLY_MARTS}
    with pipeline.mart_inputs(spark, view) as wide:
        for name, mart in marts.gold_tables(wide).items():
            if name in expected:
                stored = mart.orderBy("date_time_key")
                rows = stored.collect()
                assert "Exchange" not in executed(stored).split("InMemoryRelation")[0]
                assert set(rows) == expected[name]
                assert [r.date_time_key for r in rows] == sorted(r.date_time_key for r in rows)


def test_forecast_cases_read_the_readings_once(spark):
    cases = forecast.alert_cases(made_readings(spark), hours=1)
    assert len(cases.collect()) == 0 and "Join" not in executed(cases)
