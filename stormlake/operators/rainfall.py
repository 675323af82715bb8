"""Rain per station and day, and what it says about rare floods and places without a station."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from stormlake.functions.numeric import exact_sum
from stormlake.operators.stations import distance_km, space_cube, station_hours, touching_cubes

EULER_GAMMA = 0.5772156649
RETURN_YEARS = (10, 50, 100)


def station_days(readings: DataFrame) -> DataFrame:
    """Rain of every station-day: the sum over its hours of the greatest rain reported for each."""
    finite = readings.where("rainfall_hourly < double('infinity') and rainfall_hourly > double('-infinity')")
    hours = station_hours(finite, F.max("rainfall_hourly").alias("rain"))
    return hours.groupBy("station_code", F.col("reading_time").cast("date").alias("date")).agg(exact_sum(F.col("rain")).alias("rain"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def return_levels(days: DataFrame) -> DataFrame:
    """Daily rain expected once in 10, 50 and 100 years, by a Gumbel fit to each station's annual maxima.

    The fit matches mean and standard deviation.  A station has one maximum per
    year, so they are collected in order and the result never depends on the rows'
    order.  Stations with fewer than two years have no row.
    """
    maxima = days.groupBy("station_code", F.year("date").alias("year")).agg(F.max("rain").alias("rain"))
    stations = maxima.groupBy("station_code").agg(F.sort_array(F.collect_list("rain")).alias("maxima")) \
        .withColumn("years", F.size("maxima")).where("years > 1")
    stations = stations.withColumn("mean", _sum(F.col("maxima")) / F.col("years"))
    squares = F.transform("maxima", lambda v: (v - F.col("mean")) * (v - F.col("mean")))
    scale = F.sqrt(_sum(squares) / (F.col("years") - 1)) * math.sqrt(6) / math.pi
    fitted = stations.withColumn("scale", scale).withColumn("location", F.col("mean") - EULER_GAMMA * F.col("scale"))
    levels = [(F.col("location") - F.col("scale") * math.log(-math.log(1 - 1 / t))).alias(f"rain_{t}y") for t in RETURN_YEARS]
    return fitted.select("station_code", "years", F.element_at("maxima", -1).alias("max_daily_rain"), *levels)


def rain_grid(days: DataFrame, places: DataFrame, km: float = 300.0) -> DataFrame:
    """Daily rain at every whole degree within ``km`` of a station, weighted by inverse square distance.

    Points and stations are paired once, through cubes of space; the days of a
    station are then added up at its points.  Distances below one kilometre weigh
    as one.
    """
    spark = days.sparkSession
    points = spark.range(-89, 90).select(F.col("id").cast("int").alias("point_latitude")) \
        .withColumn("point_longitude", F.explode(F.sequence(F.lit(-180), F.lit(179))))
    points = points.withColumn("cube", F.explode(touching_cubes(space_cube(F.col("point_latitude"), F.col("point_longitude"), km))))
    away = distance_km(F.col("latitude"), F.col("longitude"), F.col("point_latitude"), F.col("point_longitude"))
    reached = places.withColumn("cube", space_cube(F.col("latitude"), F.col("longitude"), km)).join(points, "cube") \
        .withColumn("away", away).where(F.col("away") <= km) \
        .select("station_code", "point_latitude", "point_longitude", (1 / F.pow(F.greatest("away", F.lit(1.0)), F.lit(2))).alias("weight"))
    mean = F.sum(F.col("rain") * F.col("weight")) / F.sum("weight")
    inside = F.greatest(F.min("rain"), F.least(F.max("rain"), mean))
    return days.join(reached, "station_code").groupBy("point_latitude", "point_longitude", "date") \
        .agg(F.count(F.lit(1)).cast("int").alias("stations"), inside.alias("rain")) \
        .select(F.col("point_latitude").alias("latitude"), F.col("point_longitude").alias("longitude"), "date", "stations", "rain")
