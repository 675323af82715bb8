"""Alert episodes: consecutive alerting hours of one station merged into runs.

A run is a maximal set of distinct reading times, each one hour after the
previous, for one location key and alert type.  Times are first made distinct
per (location, alert, hour) by an aggregation that combines map-side, so a
station never contributes more rows than hours in the covered span, however
many files repeat its readings.  Runs are then found with the classic
"time minus row number" grouping over those distinct hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormlake.functions.dates import reading_time


def alert_episodes(wide: DataFrame) -> DataFrame:
    """One row per run: location, region, state, alert type, first and last hour, length."""
    alert = F.col("alert_type")
    time = reading_time(F.col("date"), F.col("hour"))
    # Whole hours since 1970-01-01, free of any time zone or daylight saving.
    hour_index = (F.datediff(F.col("date"), F.lit("1970-01-01").cast("date")) * 24
                  + F.hour(time))
    hours = (wide
             .filter(F.col("location_key").isNotNull() & alert.isNotNull()
                     & (alert != "normal"))
             .select("location_key", "region", "state", "alert_type",
                     time.alias("reading_time"), hour_index.alias("_hour"))
             .filter(F.col("reading_time").isNotNull())
             .groupBy("location_key", "alert_type", "reading_time", "_hour")
             .agg(F.min("region").alias("region"), F.min("state").alias("state")))
    order = Window.partitionBy("location_key", "alert_type").orderBy("_hour")
    runs = hours.withColumn("_run", F.col("_hour") - F.row_number().over(order))
    return (runs.groupBy("location_key", "alert_type", "_run")
            .agg(F.min("region").alias("region"), F.min("state").alias("state"),
                 F.min("reading_time").alias("start_time"),
                 F.max("reading_time").alias("end_time"),
                 F.count(F.lit(1)).cast("int").alias("hours"))
            .select("location_key", "region", "state", "alert_type", "start_time",
                    "end_time", "hours"))
