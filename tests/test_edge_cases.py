"""Boundary and dirty-input cases of the ingest, standardize and clean rules."""

import hashlib

from pyspark.sql import functions as F

from golden import feed_frames, feed_row
from stormlake.operators import clean, ingest, marts, star
from stormlake.operators.standardize import standardize
from stormlake.sources.feed import landed_rows


def _layers(spark, rows, paths=None):
    feed, files = feed_frames(spark, rows, paths)
    bronze = ingest.bronze_rows(landed_rows(feed, files))
    readings = standardize(bronze)
    return bronze, readings, clean.clean(readings)


def base(indice, **over):
    args = dict(indice=indice, data="2021-07-01", hora="01:00", region="S", state="RS",
                code="A801", lat="-30", lon="-51", temp="10", humidity="40", wind="3",
                rain="0", direction="45")
    args.update(over)
    return feed_row(**args)


def test_near_miss_dates_are_rejected(spark):
    rows = [base("1", data="2020-1-5"), base("2", data="2020-01-05 x"), base("3", data="15/01/2013"),
            base("4", data="n/a"), base("5", data="2019-02-30"), base("6", data=" 2020-01-05\r")]
    feed, files = feed_frames(spark, rows)
    raw = landed_rows(feed, files)
    assert [r["indice"] for r in ingest.bronze_rows(raw).collect()] == ["6"]
    assert ingest.quarantine_rows(raw).count() == 5


def test_range_boundaries(spark):
    rows = [base("1", temp="60"), base("2", temp="60.25"), base("3", humidity="100"),
            base("4", temp="-20"), base("5", humidity="100.5"), base("6", temp="1,5"),
            base("7", humidity="NaN")]
    _, _, cleaned = _layers(spark, rows)
    assert sorted(r["observation_id"] for r in cleaned.collect()) == ["1", "3", "4"]


def test_sentinel_in_unchecked_measure_flows_on(spark):
    rows = [base("1", tmin="-9999"), base("2", rain="-9999")]
    _, readings, cleaned = _layers(spark, rows)
    kept = cleaned.collect()
    assert [r["observation_id"] for r in kept] == ["1"]
    assert kept[0]["temperature_min"] == -9999.0
    opt_in = clean.clean_sentinels_as_null(readings).collect()
    assert sorted(r["observation_id"] for r in opt_in) == ["1", "2"]
    assert all(r["temperature_min"] is None for r in opt_in if r["observation_id"] == "1")


def test_nan_wind_is_high_and_windstorm(spark):
    _, _, cleaned = _layers(spark, [base("1", wind="NaN")])
    row = cleaned.first()
    assert (row["wind_level"], row["alert_type"], row["severity"]) == ("high", "windstorm", "medium")


def test_all_space_station_code_is_kept_as_empty(spark):
    _, _, cleaned = _layers(spark, [base("1", code="   ")])
    assert cleaned.first()["station_code"] == ""


def test_one_reading_in_two_files_gives_two_facts_with_one_key(spark):
    rows = [base("1"), base("1", file_id=2)]
    _, readings, cleaned = _layers(spark, rows)
    facts = star.fact_hourly_observation(cleaned).collect()
    assert len(facts) == 2 and len({f["fact_key"] for f in facts}) == 1
    assert clean.clean_by_reading(readings).count() == 1


def test_negative_zero_latitude_shares_a_location_key(spark):
    rows = [base("1", lat="-0.0"), base("2", lat="0.0")]
    _, _, cleaned = _layers(spark, rows)
    assert star.dim_location(cleaned).count() == 1
    keys = {r["location_key"] for r in star.fact_hourly_observation(cleaned).collect()}
    expected = hashlib.sha256("A801||rs||s||0.0||-51.0".encode()).hexdigest()
    assert keys == {expected}


def test_rain_of_exactly_twenty(spark):
    rows = [base("1", rain="12.5"), base("2", code="A802", rain="7.5")]
    _, _, cleaned = _layers(spark, rows)
    p = marts.precipitation_analysis(star.wide_view(cleaned)).first()
    assert (p["total_rainfall"], p["drought_index"], p["flood_risk"]) == (20.0, 0.5, 0.0)


def test_rounding_is_half_up_on_decimal_value(spark):
    rows = [base("1", temp="1.005", wind="2.675"), base("2", code="A802", temp="1.005",
                                                          wind="2.675")]
    _, _, cleaned = _layers(spark, rows)
    a = marts.weather_aggregate(star.wide_view(cleaned)).first()
    assert (a["avg_temp"], a["wind_speed"]) == (1.01, 2.68)


def test_mode_direction_breaks_ties_to_least(spark):
    rows = [base("1", direction="180"), base("2", code="A802", direction="90"),
            base("3", code="A803", direction="180"), base("4", code="A804", direction="90"),
            base("5", code="A805", direction=None)]
    _, _, cleaned = _layers(spark, rows)
    a = marts.weather_aggregate_mode_direction(star.wide_view(cleaned)).first()
    assert a["dominant_direction"] == "90.0"


def test_hour_spellings_give_two_calendar_rows(spark):
    rows = [base("1", hora="12:00"), base("2", hora="1200 UTC")]
    _, _, cleaned = _layers(spark, rows)
    assert star.dim_date_time(cleaned).count() == 2


def test_alert_episodes_merge_consecutive_hours(spark):
    rows = [base(str(i), hora=f"{h:02d}:00", temp="41") for i, h in enumerate([1, 2, 3, 5])]
    rows += [base("9", hora="0600 UTC", temp="41"), base("10", hora="07:30", temp="41")]
    rows += [base("11", hora="02:00", temp="41", file_id=2)]
    _, _, cleaned = _layers(spark, rows)
    from stormlake.operators.episodes import alert_episodes
    eps = sorted((r["start_time"].hour, r["end_time"].hour, r["hours"])
                 for r in alert_episodes(star.wide_view(cleaned)).collect())
    assert eps == [(1, 3, 3), (5, 6, 2)]


def test_repeated_and_dotted_columns_are_renamed_without_error(spark):
    from pyspark.sql import types as T
    from stormlake.operators.standardize import rename_to_canonical
    from stormlake.schemas import BRONZE_SCHEMA
    names = BRONZE_SCHEMA.names + ["region", "extra.col"]
    row = tuple(f"v{i}" for i in range(len(names)))
    values = [None if n == "parsed_date" else v for n, v in zip(names, row)]
    schema = T.StructType([T.StructField(n, T.DateType() if n == "parsed_date" else
                                         T.StringType()) for n in names])
    renamed = rename_to_canonical(spark.createDataFrame([tuple(values)], schema))
    assert renamed.columns[-1] == "extra.col"
    assert renamed.columns.count("region") == 1
    assert renamed.first()["region"] == values[names.index("region")]
    assert renamed.first()["observation_id"] == values[0]
