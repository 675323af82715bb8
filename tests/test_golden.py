"""The rule-by-rule fixture through every layer, with hand-computed results."""

import hashlib

import pytest
from pyspark.sql import functions as F

from golden import FILE_PATH, feed_frames
from stormlake.operators import clean, ingest, marts, star
from stormlake.operators.standardize import standardize
from stormlake.sources.feed import landed_rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def layers(spark):
    feed, files = feed_frames(spark)
    raw = landed_rows(feed, files)
    bronze = ingest.bronze_rows(raw)
    quarantine = ingest.quarantine_rows(raw)
    cleaned = clean.clean(standardize(bronze))
    wide = star.wide_view(cleaned)
    return {"raw": raw, "bronze": bronze, "quarantine": quarantine, "cleaned": cleaned,
            "wide": wide}


def test_ingest_split(layers):
    assert layers["bronze"].count() == 11
    q = layers["quarantine"].collect()
    assert sorted(r["indice"] for r in q) == ["7", "8"]
    assert {r["error_reason"] for r in q} == {"invalid_or_missing_required_fields"}
    assert len({r["ingestion_timestamp"] for r in q}) == 1
    row3 = layers["bronze"].filter(F.col("indice") == "3").first()
    assert row3["data"] == "2021-01-15" and row3["region"] == "SE"
    assert row3["source_file"] == FILE_PATH


def test_reconciliation_adds_up(layers):
    r = ingest.reconciliation(layers["raw"]).first()
    assert (r["input_rows"], r["valid_rows"], r["invalid_rows"]) == (13, 11, 2)


def test_cleaning_keeps_six_facts(layers):
    ids = sorted(int(r["observation_id"]) for r in layers["cleaned"].collect())
    assert ids == [1, 2, 3, 4, 5, 6]


def test_labels(layers):
    got = {r["observation_id"]: (r["temp_category"], r["humidity_category"], r["wind_level"],
                                 r["alert_type"])
           for r in layers["cleaned"].collect()}
    assert got["1"] == ("hot", "humid", "high", "normal")
    assert got["2"] == ("hot", "humid", "high", "heatwave")
    assert got["3"] == ("hot", "humid", "high", "storm_risk")
    assert got["4"] == ("cold", "dry", "high", "windstorm")
    assert got["5"] == ("normal", "normal", "medium", "normal")
    assert got["6"] == ("normal", "humid", "high", "normal")


def test_dimensions_have_four_rows_each(layers):
    c = layers["cleaned"]
    for build in (star.dim_location, star.dim_date_time, star.dim_weather_condition,
                  star.dim_alert):
        assert build(c).count() == 4


def test_keys_of_first_reading(layers):
    fact = star.fact_hourly_observation(layers["cleaned"])
    row = fact.filter(F.col("observation_id") == "1").first()
    assert row["date_time_key"] == sha("2021-01-15||12:00")
    assert row["date_time_key"] == "21d3d7fc744645d8728cf71ce58f6911507337030c5fd0914eb3e1679c2a8a38"
    assert row["location_key"] == sha("A701||sp||se||-23.5||-46.5")
    assert row["fact_key"] == sha(f"1||{row['date_time_key']}||{row['location_key']}")
    incomplete = fact.filter(F.col("observation_id") == "6").first()
    assert incomplete["location_key"] is None


def test_hourly_marts(layers):
    agg = {(r["date_time_key"], r["region"], r["state"]): r
           for r in marts.weather_aggregate(layers["wide"]).collect()}
    precip = {(r["date_time_key"], r["region"], r["state"]): r
              for r in marts.precipitation_analysis(layers["wide"]).collect()}
    k = sha("2021-01-15||12:00")
    first = agg[(k, "se", "sp")]
    assert (first["avg_temp"], first["wind_speed"], first["dominant_direction"]) == (33.0, 12.0, "90.0")
    assert (first["min_temp"], first["max_temp"], first["max_gust"]) == (-9999.0, 42.125, 20.5)
    assert first["total_rainfall"] == 50.0
    p = precip[(k, "se", "sp")]
    assert (p["drought_index"], p["flood_risk"]) == (0.1, 0.0)
    k13 = sha("2021-01-15||13:00")
    assert agg[(k13, "se", "sp")]["dominant_direction"] is None
    assert (precip[(k13, "se", "sp")]["drought_index"], precip[(k13, "se", "sp")]["flood_risk"]) == (0.1, 1.0)
    k0 = sha("2021-07-01||00:00")
    assert precip[(k0, "s", "rs")]["total_rainfall"] is None
    assert (precip[(k0, "s", "rs")]["drought_index"], precip[(k0, "s", "rs")]["flood_risk"]) == (0.1, 0.0)
    k1 = sha("2021-07-01||01:00")
    assert agg[(k1, None, None)]["dominant_direction"] == "0.0"
    assert (precip[(k1, None, None)]["drought_index"], precip[(k1, None, None)]["flood_risk"]) == (0.1, 0.5)
    assert (precip[(k1, "s", "rs")]["drought_index"], precip[(k1, "s", "rs")]["flood_risk"]) == (0.9, 0.0)
    monthly = marts.weather_monthly(layers["wide"]).collect()
    assert len(monthly) == len(precip) == 5


def test_monthly_climate(layers):
    assert marts.global_temperature_baseline(layers["wide"]).first()[0] == 20.0
    got = {(r["region"], r["state"], r["month"]): r
           for r in marts.monthly_climate_snapshot(layers["wide"]).collect()}
    assert tuple(got[("se", "sp", 1)][4:]) == (35.3, 150.5, 3, 15.3)
    assert tuple(got[("s", "rs", 7)][4:]) == (-5.0, 0.0, 0, -25.0)
    assert tuple(got[(None, None, 7)][4:]) == (24.0, 100.0, 1, 4.0)


def test_events_and_risk(layers):
    events = marts.extreme_events(layers["wide"]).collect()
    assert sorted(r["event_type"] for r in events) == ["heatwave", "storm_risk", "windstorm"]
    risk = marts.regional_risk_daily(layers["wide"]).collect()
    assert sorted(r["risk_index_score"] for r in risk) == [1.0, 1.0, 1.0, 2.0, 3.0, 3.0]
    assert all(r["cumulative_alert_duration"] == 1 for r in risk)
    yearly = {(r["region"], r["state"]): tuple(r)[3:]
              for r in marts.extreme_event_yearly(layers["wide"]).collect()}
    assert yearly == {("se", "sp"): (2, 2, 3.0), ("s", "rs"): (1, 1, 2.0)}
