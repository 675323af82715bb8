"""Ready-to-run jobs over a data folder of landed tables.

A data folder holds three Parquet tables: ``weather_feed`` (one row per landed
CSV line, with its ``file_id``), ``feed_files`` (one row per delivered file)
and ``bronze_readings`` (the bronze layer of earlier loads).  The bronze layer
a job works on is the stored bronze plus the lines today's ingest accepts from
the feed.  Every function takes ``(spark, data_dir)`` and returns a lazy
DataFrame; jobs that rebuild layers write them below a fresh folder in the
session's shared checkpoint directory and return what they wrote.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stormlake.operators import clean as cleaning
from stormlake.operators import ingest as ingesting
from stormlake.operators import coverage, forecast, marts, profile, rainfall, star, stations, trend
from stormlake.operators.episodes import alert_episodes as _alert_episodes
from stormlake.operators.standardize import (
    cast_measures as _cast_measures, classify, rename_to_canonical as _rename,
    standardize, trim_and_lowercase as _trim_lower,
)
from stormlake.plans import deliveries, incremental, pipeline, publication, repairs
from stormlake.schemas import BRONZE_SCHEMA, GOLD_SCHEMAS, QUARANTINE_SCHEMA, SILVER_SCHEMAS
from stormlake.session import new_work_dir
from stormlake.sources.bronze import bronze_layer, read_bronze
from stormlake.sources.feed import landed_rows, read_feed
from stormlake.sources.staging import stage
from stormlake.sources.store import add_part, finish_state, read_stored
from stormlake.sources.tables import read_layer
from stormlake.streaming import feed_stream


# ---------------------------------------------------------------- inputs

def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line with its ``source_file``."""
    feed, files = read_feed(spark, data_dir)
    return landed_rows(feed, files)


def stored_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows stored by earlier loads, read with the declared schema."""
    return read_bronze(spark, f"{data_dir}/bronze_readings.parquet")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bronze plus the lines ingest accepts from the feed."""
    return bronze_layer(stored_bronze(spark, data_dir),
                        ingesting.bronze_rows(feed_lines(spark, data_dir)))


def standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze layer standardized: canonical names, trimmed text, numbers, labels."""
    return standardize(bronze(spark, data_dir))


def _tasks(spark: SparkSession, data_dir: str) -> int | None:
    """How many tasks share the rows of the bronze layer, so that each can hold its own in memory."""
    return cleaning.tasks_for(stored_bronze(spark, data_dir), read_feed(spark, data_dir)[0])


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized readings without exact repeats and rows that break the rules."""
    return cleaning.clean(standardized(spark, data_dir), tasks=_tasks(spark, data_dir))


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star-join rows of the cleaned bronze layer, computed in place."""
    return star.wide_view(cleaned(spark, data_dir))


def wide_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows, dealt to tasks by date and hour for the hourly marts."""
    return star.wide_view(cleaning.clean(standardized(spark, data_dir), star.CALENDAR_COLUMNS, _tasks(spark, data_dir)))


# ---------------------------------------------------------------- ingest

def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that pass the ingest rule, in bronze form."""
    return ingesting.bronze_rows(feed_lines(spark, data_dir))


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that fail the ingest rule, with reason and run time."""
    return ingesting.quarantine_rows(feed_lines(spark, data_dir))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: landed lines, how many the ingest rule accepts and rejects."""
    feed, _ = read_feed(spark, data_dir)
    return ingesting.reconciliation(feed)


def ingest_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: its lines, accepted and rejected."""
    feed, files = read_feed(spark, data_dir)
    return ingesting.file_reconciliation(feed, files)


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: whether its header is canonical, has a repeat or mismatches."""
    _, files = read_feed(spark, data_dir)
    return ingesting.header_check(files)


def scrub_and_parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed line: scrubbed date and region text and the strictly parsed date."""
    feed, _ = read_feed(spark, data_dir)
    return ingesting.scrubbed_dates(feed)


def ingest_to_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one ingest of the whole feed into a fresh bronze and quarantine; the counts."""
    root = new_work_dir(spark, "ingest")
    return pipeline.ingest(spark, feed_lines(spark, data_dir), f"{root}/bronze",
                           f"{root}/quarantine")


def _ingested(spark: SparkSession, data_dir: str) -> str:
    root = new_work_dir(spark, "ingest")
    counts = pipeline.ingest(spark, feed_lines(spark, data_dir), f"{root}/bronze",
                             f"{root}/quarantine")
    counts.write.parquet(f"{root}/counts")
    return root


def ingest_bronze_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a fresh bronze (by region) and quarantine; the bronze rows appended."""
    return read_bronze(spark, f"{_ingested(spark, data_dir)}/bronze")


def ingest_quarantine_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a fresh bronze and quarantine; the quarantine rows appended."""
    root = _ingested(spark, data_dir)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{root}/quarantine")


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files whose path is not yet in bronze; the rows appended."""
    feed, files = read_feed(spark, data_dir)
    root = new_work_dir(spark, "incremental-ingest")
    deliveries.ingest_deliveries(spark, feed, files, root,
                                 known_files=stored_bronze(spark, data_dir))
    return deliveries.read_ingested(spark, root)


# ---------------------------------------------------------------- streams

def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    _, files = read_feed(spark, data_dir)
    return feed_stream.stored_feed_stream(spark, f"{data_dir}/weather_feed.parquet", files)


def streaming_extreme_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme events of the feed alone, emitted by a stream that drains it."""
    root = new_work_dir(spark, "stream-events")
    feed_stream.stream_extreme_events(_feed_stream(spark, data_dir), f"{root}/events",
                                      f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/events")


def streaming_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly summary of the feed alone, kept current by a stream that drains it."""
    root = new_work_dir(spark, "stream-summary")
    feed_stream.stream_hourly_summary(_feed_stream(spark, data_dir), f"{root}/changes",
                                      f"{root}/_checkpoint")
    return feed_stream.read_hourly_summary(spark, f"{root}/changes")


# ---------------------------------------------------------------- bronze

def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bronze rows as stored, with the declared schema."""
    return stored_bronze(spark, data_dir)


def bronze_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze files holding repeated rows, with their repeat counts."""
    return profile.duplicate_files(stored_bronze(spark, data_dir))


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of stored bronze, its exact row count, and the read's splits and files."""
    return profile.table_profile(
        read_bronze(spark, f"{data_dir}/bronze_readings.parquet"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows of the three landed tables."""
    feed, files = read_feed(spark, data_dir)
    return profile.row_counts({"weather_feed": feed, "feed_files": files,
                               "bronze_readings": stored_bronze(spark, data_dir)})


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw feed column: NULLs, longest value and estimated distinct values."""
    feed, _ = read_feed(spark, data_dir)
    return profile.column_profile_approx(feed)


# ---------------------------------------------------------------- standardize

def rename_to_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with canonical column names and the parsed date as date."""
    return _rename(bronze(spark, data_dir))


def trim_and_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed bronze rows with spaces trimmed and state, station and region lower-cased."""
    return _trim_lower(_rename(bronze(spark, data_dir)))


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed bronze rows with measures, coordinates and elevation as doubles."""
    return _cast_measures(_trim_lower(_rename(bronze(spark, data_dir))))


def classify_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings with their condition labels, alert type and severity."""
    labelled = classify(_cast_measures(_trim_lower(_rename(bronze(spark, data_dir)))))
    return labelled.select("observation_id", "source_file", "temperature", "humidity",
                           "wind_speed", "temp_category", "humidity_category", "wind_level",
                           "alert_type", "severity")


def standardize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 33-column standardized readings of the bronze layer."""
    return standardized(spark, data_dir)


# ---------------------------------------------------------------- clean

def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized readings with exact repeats removed."""
    return cleaning.dedup_exact(standardized(spark, data_dir), tasks=_tasks(spark, data_dir))


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized readings that have a date, an hour and a station code."""
    return cleaning.filter_required(standardized(spark, data_dir))


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized readings without a negative value in the five non-negative measures."""
    return cleaning.filter_non_negative(standardized(spark, data_dir))


def filter_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized readings with temperature and humidity in their plausible ranges."""
    return cleaning.filter_ranges(standardized(spark, data_dir))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned readings: exact repeats removed, then the three row rules."""
    return cleaned(spark, data_dir)


def quarantine_dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings that cleaning drops to a quarantine table; its rows, with the columns at fault."""
    stored = pipeline.quarantine_dropped(spark, standardized(spark, data_dir),
                                         f"{new_work_dir(spark, 'dropped-readings')}/quarantine", _tasks(spark, data_dir))
    return stored.drop("quarantined_at")


def clean_sentinels_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in cleaning that reads -9999 as missing before the rules."""
    return cleaning.clean_sentinels_as_null(standardized(spark, data_dir), tasks=_tasks(spark, data_dir))


def dedup_by_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in cleaning that keeps one row per reading across files."""
    return cleaning.clean_by_reading(standardized(spark, data_dir), _tasks(spark, data_dir))


def cross_file_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours that reach the cleaned readings more than once."""
    readings, _ = stage(spark, cleaned(spark, data_dir).select(
        "station_code", "date", "hour", "source_file", "observation_id"), "cleaned")
    return profile.cross_file_repeats(readings)


# ---------------------------------------------------------------- silver

def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station dimension of the cleaned readings."""
    return star.dim_location(cleaned(spark, data_dir))


def dim_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension of the cleaned readings (northern seasons)."""
    return star.dim_date_time(cleaned(spark, data_dir))


def dim_date_time_southern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in calendar dimension with southern-hemisphere seasons."""
    return star.dim_date_time(cleaned(spark, data_dir), southern=True)


def dim_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition-label dimension of the cleaned readings."""
    return star.dim_weather_condition(cleaned(spark, data_dir))


def dim_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert dimension of the cleaned readings."""
    return star.dim_alert(cleaned(spark, data_dir))


def fact_hourly_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact per cleaned reading with its keys, lineage and measures."""
    return star.fact_hourly_observation(cleaned(spark, data_dir))


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three facts in key order."""
    return profile.preview(fact_hourly_observation(spark, data_dir))


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned reading's location and calendar keys found by natural-column joins."""
    c, _ = stage(spark, cleaned(spark, data_dir).select(
        "observation_id", "source_file", *dict.fromkeys(star.LOCATION_COLUMNS + star.CALENDAR_COLUMNS)),
        "cleaned")
    return star.key_lookup(c, star.dim_location(c), star.dim_date_time(c))


def _stored_silver(spark: SparkSession, data_dir: str) -> str:
    root = new_work_dir(spark, "silver")
    pipeline.build_silver(spark, bronze(spark, data_dir), root)
    return root


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five silver tables from the bronze layer; rows written per table."""
    return pipeline.bronze_to_silver(spark, bronze(spark, data_dir),
                                     new_work_dir(spark, "silver"))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined to its four stored dimensions."""
    return pipeline.read_star(spark, _stored_silver(spark, data_dir))


def silver_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact foreign key: NULL, unresolved and ambiguous rows in stored silver."""
    tables = read_layer(spark, _stored_silver(spark, data_dir), SILVER_SCHEMAS)
    return star.key_integrity(tables["fact_hourly_observation"], tables)


def silver_layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and row counts of every stored silver table."""
    return profile.layer_profile(spark, _stored_silver(spark, data_dir), SILVER_SCHEMAS)


# ---------------------------------------------------------------- gold

def weather_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather summary per region and state."""
    return marts.weather_aggregate(wide_by_hour(spark, data_dir))


def weather_aggregate_mode_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in hourly summary with the most frequent wind direction."""
    return marts.weather_aggregate_mode_direction(wide_by_hour(spark, data_dir))


def precipitation_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rain per region and state with drought and flood scores."""
    return marts.precipitation_analysis(wide_by_hour(spark, data_dir))


def extreme_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alerting station-hour as an extreme event."""
    return marts.extreme_events(wide(spark, data_dir))


def monthly_climate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate per region and state with the anomaly to the all-time mean."""
    return marts.monthly_climate_snapshot(wide(spark, data_dir))


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each state's monthly temperatures rise or fall over the years, and how surely."""
    return trend.temperature_trend(monthly_climate_snapshot(spark, data_dir))


def monthly_rainy_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in monthly climate counting rainy calendar dates."""
    return marts.monthly_rainy_dates(wide(spark, data_dir))


def weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rain and drought level tagged with month and year."""
    return marts.weather_monthly(wide_by_hour(spark, data_dir))


def weather_monthly_true_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in monthly mean of hourly rain and drought level."""
    return marts.weather_monthly_true_grain(wide_by_hour(spark, data_dir))


def regional_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alert hours per region, state and alert type, weighted by severity."""
    return marts.regional_risk_daily(wide(spark, data_dir))


def extreme_event_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly event count, duration and mean severity per region and state."""
    return marts.extreme_event_yearly(wide(spark, data_dir))


def global_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-time mean temperature the monthly anomaly subtracts."""
    return marts.global_temperature_baseline(wide(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive alerting hours of one station and alert type merged into runs."""
    return _alert_episodes(wide(spark, data_dir))


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze, then the seven gold marts; rows written per mart."""
    silver_root = _stored_silver(spark, data_dir)
    return pipeline.silver_to_gold(spark, silver_root, new_work_dir(spark, "gold"))


def gold_layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and row counts of every gold mart built from stored silver."""
    silver_root = _stored_silver(spark, data_dir)
    gold_root = new_work_dir(spark, "gold")
    pipeline.build_gold(spark, silver_root, gold_root)
    return profile.layer_profile(spark, gold_root, GOLD_SCHEMAS)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bronze, rebuild silver, profile silver, rebuild gold; tables written."""
    written, _ = pipeline.full_refresh(spark, stored_bronze(spark, data_dir), bronze(spark, data_dir),
                                       new_work_dir(spark, "silver"),
                                       new_work_dir(spark, "gold"))
    return written



# ---------------------------------------------------------------- incremental

COUNTS = ["table_name", "row_count"]


def incremental_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from stored bronze, merge the feed's accepted lines; final rows per table."""
    root = new_work_dir(spark, "silver-merge")
    incremental.build_mergeable_silver(spark, stored_bronze(spark, data_dir), root)
    incremental.merge_silver(spark, ingest_bronze(spark, data_dir), root, load_id="1")
    return profile.row_counts(incremental.read_mergeable_silver(spark, root))


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from stored bronze, merge the feed into silver, then refresh
    only the touched years of gold; final rows per mart."""
    silver_root = new_work_dir(spark, "silver-merge")
    gold_root = new_work_dir(spark, "gold-merge")
    incremental.build_mergeable_silver(spark, stored_bronze(spark, data_dir), silver_root)
    incremental.merge_gold(spark, silver_root, gold_root)
    added = incremental.merge_silver(spark, ingest_bronze(spark, data_dir), silver_root,
                                     load_id="1")
    counts = incremental.merge_gold(spark, silver_root, gold_root, added)
    return spark.createDataFrame(list(counts.items()), "table_name STRING, row_count BIGINT")


# ---------------------------------------------------------------- publication and repairs

def publish_gold_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold by name from stored bronze, then with the feed; per mart the rows added and removed."""
    run = uuid.uuid4().hex[:12]
    silver, gold = f"silver_{run}", f"gold_{run}"
    publication.publish_silver(spark, stored_bronze(spark, data_dir), silver)
    publication.publish_gold(spark, silver, gold)
    return publication.refresh_published(spark, bronze(spark, data_dir), silver, gold)


def withdraw_misread_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw files with a mismatched header from every layer; rows per table before and after."""
    root = new_work_dir(spark, "layers")
    repairs.store_bronze(spark, bronze(spark, data_dir), root)
    repairs.build_layers(spark, root)
    before = repairs.layer_counts(spark, root)
    misread = file_header_check(spark, data_dir).where("header_status = 'mismatch'").select("file_path")
    repairs.withdraw_files(spark, root, misread)
    after = repairs.layer_counts(spark, root)
    return spark.createDataFrame([(*key, before[key], after[key]) for key in before],
                                 "layer string, table_name string, rows_before bigint, rows_after bigint")


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, then move quarantined lines that can be repaired to bronze; the lines moved."""
    root = new_work_dir(spark, "ingested")
    feed, files = read_feed(spark, data_dir)
    lines = landed_rows(feed, files, "file_id")
    quarantined = add_part(ingesting.quarantine_rows(lines, keep=["file_id"]), root, "quarantine")
    accepted = add_part(ingesting.bronze_rows(lines), root, "bronze", by_region=True)
    finish_state(spark, root, {"quarantine": [quarantined], "bronze": [accepted]})
    return repairs.reprocess_quarantine(spark, root, feed.where(ingesting.raw_is_valid()).select("file_id", "region"))


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undo whole-file repeats of the stored bronze layer and store it in fewer files; its rows."""
    root = new_work_dir(spark, "bronze")
    repairs.store_bronze(spark, stored_bronze(spark, data_dir), root)
    repairs.compact_bronze(spark, root)
    return read_stored(spark, root, "bronze", BRONZE_SCHEMA)


# ---------------------------------------------------------------- data quality

def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feed lines per region and arrival year, with how late their files landed."""
    feed, files = read_feed(spark, data_dir)
    return profile.late_arrivals(ingesting.scrub_required(feed).where(ingesting.is_valid()), files)


def _staged_readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Columns of the cleaned readings, stored once for jobs that read them several times."""
    return stage(spark, cleaned(spark, data_dir).select(*columns), "readings")[0]


STATION_COLUMNS = ["station_code", *stations.TEXTS, *stations.NUMBERS]


def station_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One settled record per station, and the readings it could give back their place."""
    return stations.station_master(_staged_readings(spark, data_dir, *STATION_COLUMNS))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station-hour beside the median temperature of the stations within 300 km."""
    readings = _staged_readings(spark, data_dir, *STATION_COLUMNS, "date", "hour", "temperature")
    places, _ = stage(spark, stations.positions(stations.station_master(readings)), "places")
    return stations.neighbour_temperatures(stations.hourly_temperatures(readings), places)


def rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rain expected once in 10, 50 and 100 years at every station."""
    return rainfall.return_levels(rainfall.station_days(cleaned(spark, data_dir)))


def daily_rain_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rain on a one-degree grid, from the stations within 300 km of each point."""
    readings = _staged_readings(spark, data_dir, *STATION_COLUMNS, "date", "hour", "rainfall_hourly")
    places = stations.positions(stations.station_master(readings))
    return rainfall.rain_grid(rainfall.station_days(readings), places)


def alert_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each station-hour from 2020 on is followed by an alert six hours later."""
    return forecast.forecast_alerts(forecast.alert_cases(cleaned(spark, data_dir)), datetime(2020, 1, 1))


def station_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month, hours without a clean reading between its first and last one."""
    return coverage.station_hour_gaps(cleaned(spark, data_dir))


def swapped_header_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of files with a mismatched header get through to the clean readings."""
    return coverage.swapped_header_impact(*read_feed(spark, data_dir))


def sensor_failure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days of the bronze layer where a measure failed in every reading."""
    return profile.sensor_failure_days(standardized(spark, data_dir))
