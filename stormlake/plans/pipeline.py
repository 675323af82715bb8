"""The layer-to-layer jobs: ingest, bronze to silver, silver to gold, full refresh.

Each job reads whole layers, writes whole tables and returns what it wrote as
a small DataFrame of counts.  Cleaned readings are computed once per silver
build and staged as Parquet in the cluster's shared checkpoint folder, so the
five silver writes read back only their columns instead of standardizing
bronze again, and a lost executor costs a re-read of the staged files, not a
recomputation from bronze.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stormlake.operators.clean import apply_row_rules, dropped_readings
from stormlake.operators.ingest import is_valid, scrub_required
from stormlake.operators.marts import gold_tables, ordered_hours
from stormlake.operators.profile import layer_profile, table_profile
from stormlake.operators.standardize import standardize
from stormlake.operators.star import FACT, ranged_silver_tables, star_join
from stormlake.schemas import (
    BRONZE_SCHEMA, ERROR_REASON, GOLD_SCHEMAS, SILVER_SCHEMAS,
)
from stormlake.sources.staging import drop_staged, stage
from stormlake.sources.bronze import append_bronze, append_quarantine
from stormlake.sources.tables import read_layer, write_layer

COUNTS_DDL = "table_name STRING, row_count BIGINT"


def ingest(spark: SparkSession, raw: DataFrame, bronze_path: str,
           quarantine_path: str) -> DataFrame:
    """Append valid landed lines to bronze (by region) and the rest to the quarantine.

    Input, valid and invalid counts are observed while the two appends run, so
    the feed is scanned once per output and never counted separately.  Earlier
    rows in both places are kept; running twice appends twice.
    """
    scrubbed = scrub_required(raw)
    valid_seen = Observation(f"valid_{uuid.uuid4().hex}")
    invalid_seen = Observation(f"invalid_{uuid.uuid4().hex}")
    valid = (scrubbed.filter(is_valid()).select(*BRONZE_SCHEMA.names)
             .observe(valid_seen, F.count(F.lit(1)).alias("n")))
    invalid = (scrubbed.filter(~is_valid())
               .select(*BRONZE_SCHEMA.names,
                       F.lit(ERROR_REASON).alias("error_reason"),
                       F.current_timestamp().alias("ingestion_timestamp"))
               .observe(invalid_seen, F.count(F.lit(1)).alias("n")))
    append_bronze(valid, bronze_path)
    append_quarantine(invalid, quarantine_path)
    n_valid, n_invalid = int(valid_seen.get["n"]), int(invalid_seen.get["n"])
    return spark.createDataFrame(
        [(n_valid + n_invalid, n_valid, n_invalid)],
        "input_rows BIGINT, valid_rows BIGINT, invalid_rows BIGINT")


def quarantine_dropped(spark: SparkSession, readings: DataFrame, path: str, tasks: int | None = None) -> DataFrame:
    """Write the readings that cleaning drops, their faulty columns and the time of the run.

    The table is replaced, as every run judges all readings anew; returns what it holds.
    """
    dropped = dropped_readings(readings, tasks).withColumn("quarantined_at", F.current_timestamp())
    dropped.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(dropped.schema).parquet(path)


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), COUNTS_DDL)


def build_silver(spark: SparkSession, bronze: DataFrame, silver_root: str) -> dict[str, int]:
    """Standardize and clean bronze once, then replace the five silver tables."""
    readings, staged = stage(spark, apply_row_rules(standardize(bronze)), "cleaned")
    try:
        return write_layer(ranged_silver_tables(readings), silver_root, SILVER_SCHEMAS, ranged={FACT})
    finally:
        drop_staged(spark, staged)


def bronze_to_silver(spark: SparkSession, bronze: DataFrame, silver_root: str) -> DataFrame:
    """Replace the silver star from the whole bronze layer; rows written per table."""
    return _counts(spark, build_silver(spark, bronze, silver_root))


# Largest location or calendar dimension broadcast to every task (about 100 MB of
# keys and attributes); a larger one is joined by sort-merge instead.
DIMENSION_BROADCAST_ROWS = 1_000_000


# The columns of the wide view that the gold marts read.
MART_INPUTS = ["fact_key", "date_time_key", "location_key", "region", "state", "date", "hour",
               "day", "month", "year", "temperature", "temperature_min", "temperature_max",
               "rainfall_hourly", "wind_speed", "wind_gust", "wind_direction",
               "alert_type", "severity"]


def join_star(t: dict[str, DataFrame],
              broadcast_max_rows: int | None = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """The wide view over the five silver tables."""
    return star_join(t["fact_hourly_observation"], t["dim_location"], t["dim_date_time"],
                     t["dim_weather_condition"], t["dim_alert"], broadcast_max_rows)


def read_star(spark: SparkSession, silver_root: str,
              broadcast_max_rows: int | None = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """The wide view over stored silver tables."""
    return join_star(read_layer(spark, silver_root, SILVER_SCHEMAS), broadcast_max_rows)


@contextmanager
def mart_inputs(spark: SparkSession, star: DataFrame) -> Iterator[DataFrame]:
    """The wide view to build all marts from while the context is open.

    It is staged once with only the columns the marts read, so that they do not
    each repeat the star join.  The summary that the hourly marts share is kept on
    the executors' disks in its storage order, so its rows are shuffled once for
    all of them.
    """
    wide, staged = stage(spark, star.select(*MART_INPUTS), "wide")
    hours = ordered_hours(wide).persist(StorageLevel.DISK_ONLY)
    try:
        yield wide
    finally:
        hours.unpersist()
        drop_staged(spark, staged)


def build_gold(spark: SparkSession, silver_root: str, gold_root: str) -> dict[str, int]:
    """Replace the seven gold marts from stored silver.

    The marts are made as in ``mart_inputs``.
    """
    with mart_inputs(spark, read_star(spark, silver_root)) as wide:
        return write_layer(gold_tables(wide), gold_root, GOLD_SCHEMAS)


def silver_to_gold(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Replace the gold marts from stored silver; rows written per mart."""
    return _counts(spark, build_gold(spark, silver_root, gold_root))


def full_refresh(spark: SparkSession, stored: DataFrame, bronze: DataFrame, silver_root: str,
                 gold_root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Profile bronze, rebuild silver, profile silver, rebuild gold, in that order.

    ``stored`` is the scan of the stored layer, which the profile describes;
    ``bronze`` has all rows to build from, those ingested today included.
    A failing stage raises and later stages never start.  Returns the tables
    written per layer and the two profiles.
    """
    bronze_report = table_profile(stored)
    bronze_report.collect()
    silver_counts = build_silver(spark, bronze, silver_root)
    silver_report = layer_profile(spark, silver_root, SILVER_SCHEMAS)
    failed = silver_report.filter(F.col("error").isNotNull()).limit(1).collect()
    if failed:
        raise RuntimeError(f"silver table unreadable: {failed[0]['table_name']}")
    gold_counts = build_gold(spark, silver_root, gold_root)
    rows = ([("silver", k, v) for k, v in silver_counts.items()]
            + [("gold", k, v) for k, v in gold_counts.items()])
    written = spark.createDataFrame(rows, "layer STRING, table_name STRING, row_count BIGINT")
    return written, {"bronze": bronze_report, "silver": silver_report}
