"""Laws between the layers, checked on the sf0.001 tables and on the odd tables."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stormlake.operators import clean, marts, star
from stormlake.plans import jobs, pipeline
from stormlake.session import new_work_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _bag(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def test_ingest_splits_every_line(spark, folder):
    r = jobs.ingest_reconciliation(spark, folder).first()
    assert r["valid_rows"] + r["invalid_rows"] == r["input_rows"]
    assert jobs.ingest_bronze(spark, folder).count() == r["valid_rows"]
    assert jobs.ingest_quarantine(spark, folder).count() == r["invalid_rows"]
    per_file = jobs.ingest_file_reconciliation(spark, folder).agg(
        F.sum("input_rows"), F.sum("valid_rows"), F.sum("invalid_rows")).first()
    assert tuple(per_file) == (r["input_rows"], r["valid_rows"], r["invalid_rows"])


def test_filter_order_does_not_matter(spark, folder):
    readings = clean.dedup_exact(jobs.standardized(spark, folder))
    a = clean.filter_ranges(clean.filter_non_negative(clean.filter_required(readings)))
    b = clean.filter_required(clean.filter_non_negative(clean.filter_ranges(readings)))
    assert _bag(a) == _bag(b)


def test_in_place_view_equals_star_join(spark, folder):
    cleaned = jobs.cleaned(spark, folder)
    t = star.silver_tables(cleaned)
    joined = star.star_join(t["fact_hourly_observation"], t["dim_location"], t["dim_date_time"],
                            t["dim_weather_condition"], t["dim_alert"])
    assert _bag(joined) == _bag(star.wide_view(cleaned))


def test_key_lookup_equals_in_place_keys(spark, folder):
    looked_up = jobs.key_lookup(spark, folder).select(
        "observation_id", "source_file", "location_key", "date_time_key")
    in_place = star.with_keys(jobs.cleaned(spark, folder)).select(
        "observation_id", "source_file", "location_key", "date_time_key")
    assert _bag(looked_up) == _bag(in_place)


def test_mart_laws(spark, folder):
    wide = jobs.wide(spark, folder)
    n_fact = wide.count()
    assert marts.weather_monthly(wide).count() == marts.precipitation_analysis(wide).count()
    risk = marts.regional_risk_daily(wide).agg(F.sum("cumulative_alert_duration")).first()[0]
    assert risk == n_fact
    yearly = marts.extreme_event_yearly(wide)
    total = yearly.agg(F.sum("extreme_event_count"), F.sum("total_event_duration")).first()
    assert total[0] == total[1] == marts.extreme_events(wide).count()


def test_repartitioning_changes_nothing(spark, folder):
    wide = jobs.wide(spark, folder)
    shuffled = wide.repartition(7, "fact_key")
    for build in (marts.weather_aggregate, marts.monthly_climate_snapshot):
        assert _bag(build(wide)) == _bag(build(shuffled))


def test_silver_round_trip_and_rerun(spark, folder):
    bronze = jobs.bronze(spark, folder)
    root = new_work_dir(spark, "silver-test")
    first = dict(pipeline.bronze_to_silver(spark, bronze, root).collect())
    tables = {n: _bag(spark.read.parquet(f"{root}/{n}")) for n in first}
    second = dict(pipeline.bronze_to_silver(spark, bronze, root).collect())
    assert first == second
    for n in first:
        assert _bag(spark.read.parquet(f"{root}/{n}")) == tables[n]
        assert sum(tables[n].values()) == first[n]
    integrity = {r["key_name"]: r for r in jobs.silver_key_integrity(spark, folder).collect()}
    for k in ("date_time_key", "condition_key", "alert_key"):
        assert tuple(integrity[k])[1:] == (0, 0, 0)
    assert integrity["location_key"]["unresolved_rows"] == 0
