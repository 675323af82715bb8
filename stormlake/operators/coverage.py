"""How much of the stations' time the clean readings cover, and what misread files put into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stormlake.functions.dates import HOUR_SHAPE
from stormlake.operators.clean import clean
from stormlake.operators.ingest import bronze_rows, header_check, raw_is_valid
from stormlake.operators.standardize import standardize
from stormlake.schemas import RAW_COLUMNS


def station_hour_gaps(readings: DataFrame) -> DataFrame:
    """Per station and month, the hours of the station's span and those without a reading.

    A span runs from a station's first to its last reading time, and each month it
    touches has a row.  Readings whose hour is not a full hour are left out, and
    an hour counts once however often it was read.
    """
    def hour_number(day):
        return F.datediff(day, F.lit("1970-01-01").cast("date")) * 24

    hours = readings.where(F.col("hour").rlike(HOUR_SHAPE)).select(
        "station_code", F.trunc("date", "month").alias("month_start"),
        (hour_number(F.col("date")) + F.substring("hour", 1, 2).cast("int")).alias("at")).distinct()
    months = hours.groupBy("station_code", "month_start").agg(
        F.count(F.lit(1)).alias("read"), F.min("at").alias("first"), F.max("at").alias("last"))
    spans = months.groupBy("station_code").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.explode(F.sequence(F.min("month_start"), F.max("month_start"), F.expr("interval 1 month"))).alias("month_start"))
    in_month = F.least(F.col("last") + 1, hour_number(F.add_months("month_start", 1))) \
        - F.greatest("first", hour_number(F.col("month_start")))
    return spans.join(months.select("station_code", "month_start", "read"), ["station_code", "month_start"], "left") \
        .select("station_code", F.year("month_start").alias("year"), F.month("month_start").alias("month"),
                in_month.cast("int").alias("span_hours"),
                (in_month - F.coalesce("read", F.lit(0))).cast("int").alias("missing_hours"))


def swapped_header_impact(weather_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per file with a mismatched header: its lines, and how many are accepted, clean and alerting.

    Each delivery is judged alone: lines repeated within it count once when
    clean, whatever other deliveries hold.
    """
    suspects = header_check(feed_files).where("header_status = 'mismatch'").select("file_id", "file_path")
    lines = weather_feed.join(suspects.select("file_id"), "file_id", "left_semi")
    landed = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("input_rows"), F.count_if(raw_is_valid()).alias("valid_rows"))
    # Exact repeats are removed per source file, so the delivery stands in for its path.
    readings = clean(standardize(bronze_rows(lines.select(*RAW_COLUMNS, F.col("file_id").cast("string").alias("source_file")))))
    cleaned = readings.groupBy(F.col("source_file").cast("bigint").alias("file_id")).agg(
        F.count(F.lit(1)).alias("clean_rows"), F.count_if(F.col("alert_type") != "normal").alias("alert_rows"))
    counts = ["input_rows", "valid_rows", "clean_rows", "alert_rows"]
    return suspects.join(landed, "file_id", "left").join(cleaned, "file_id", "left") \
        .select("file_id", "file_path", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))
