"""Gold marts over the wide view (the fact joined to its dimensions).

Every mart is one aggregation at its grain; NULL region and state form their
own group.  Rounded sums and means are computed on exact decimals (see
``stormlake.functions.numeric``) so the result does not depend on how Spark
split the data.  The monthly anomaly subtracts one all-time baseline, the exact
total sum over the total count of every row's temperature, evaluated as a
scalar subquery (never collected by hand, never a mean of monthly means).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormlake.functions.labels import drought_index, flood_risk, severity_score
from stormlake.functions.numeric import (
    double_text, exact_mean, rounded_mean, rounded_sum,
)
from stormlake.schemas import GOLD_SCHEMAS

CALENDAR_COLUMNS = ["date", "hour"]
HOUR_GRAIN = ["date_time_key", "region", "state"]
MONTH_GRAIN = ["region", "state", "month", "year"]


def _cols(name: str) -> list[str]:
    return GOLD_SCHEMAS[name].names


def hourly_measures(rain: str = "total_rainfall"):
    """Aggregates of the hourly summary other than the wind direction."""
    return [
        rounded_mean(F.col("temperature"), 2).alias("avg_temp"),
        F.min("temperature_min").alias("min_temp"),
        F.max("temperature_max").alias("max_temp"),
        rounded_sum(F.col("rainfall_hourly"), 2).alias(rain),
        rounded_mean(F.col("wind_speed"), 2).alias("wind_speed"),
        F.max("wind_gust").alias("max_gust"),
    ]


def first_direction():
    """Aggregate: wind direction of the row with the least fact key (ties: least direction, NULL first)."""
    return F.min_by(F.col("wind_direction"),
                    F.struct(F.col("fact_key"), F.col("wind_direction")))


def hour_summary(wide: DataFrame) -> DataFrame:
    """Everything the hourly marts show, one row per hour, region and state.

    The date and the hour settle the hour key.  They are grouped by as well, so rows
    dealt to tasks by date and hour are not shuffled again.
    """
    summary = wide.groupBy(*CALENDAR_COLUMNS, *HOUR_GRAIN).agg(
        *hourly_measures(), first_direction().alias("_direction"))
    return summary.withColumns({"month": F.month("date"), "year": F.year("date")})


def ordered_hours(wide: DataFrame, *order: str) -> DataFrame:
    """``hour_summary`` in the storage order of the hourly marts, or in the given one."""
    return hour_summary(wide).orderBy(*(order or ["date_time_key"]))


def _weather(hours: DataFrame) -> DataFrame:
    return hours.withColumn("dominant_direction", double_text(F.round("_direction", 2)))


def weather_aggregate(wide: DataFrame) -> DataFrame:
    """Hourly summary per region and state with a representative wind direction."""
    return _weather(hour_summary(wide)).select(*_cols("weather_aggregate"))


def weather_aggregate_mode_direction(wide: DataFrame) -> DataFrame:
    """Opt-in hourly summary whose direction is the most frequent one (ties to the least).

    Every row first learns how often its direction occurs in its hour, so the mode
    comes from the same aggregation as the measures and no group is collected.
    """
    grain = [*CALENDAR_COLUMNS, *HOUR_GRAIN]
    direction = F.col("wind_direction") + F.lit(0.0)
    counted = wide.withColumn("wind_direction", direction).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*grain, "wind_direction")))
    rank = F.when(F.col("wind_direction").isNotNull(), F.struct(-F.col("_n"), F.col("wind_direction")))
    return counted.groupBy(*grain).agg(
        *hourly_measures(), double_text(F.min_by("wind_direction", rank)).alias("dominant_direction"),
    ).select(*_cols("weather_aggregate"))


def _banded(hours: DataFrame) -> DataFrame:
    rain = F.col("total_rainfall")
    return hours.withColumns({"drought_index": drought_index(rain),
                              "flood_risk": flood_risk(rain)})


def precipitation_analysis(wide: DataFrame) -> DataFrame:
    """Hourly rain per region and state, banded into drought and flood scores."""
    return _banded(hour_summary(wide)).select(*_cols("precipitation_analysis"))


def _rain_levels(hours: DataFrame) -> DataFrame:
    return _banded(hours).withColumnsRenamed({"total_rainfall": "avg_rainfall",
                                              "drought_index": "drought_level"})


def weather_monthly(wide: DataFrame) -> DataFrame:
    """Rainfall and drought level per hour, region and state, tagged with month and year.

    Its grain includes the hour key, so each group holds one precipitation row
    and the means equal that row's values; it is computed from the same
    aggregation instead of a second one.
    """
    return _rain_levels(hour_summary(wide)).select(*_cols("weather_monthly"))


def weather_monthly_true_grain(wide: DataFrame) -> DataFrame:
    """Opt-in: mean hourly rain and drought level per region, state and calendar month."""
    return _banded(hour_summary(wide)).groupBy("month", "year", "region", "state").agg(
        exact_mean(F.col("total_rainfall")).alias("avg_rainfall"),
        exact_mean(F.col("drought_index")).alias("drought_level"))


def _events(wide: DataFrame) -> DataFrame:
    alert = F.col("alert_type")
    return (wide.filter(alert.isNotNull() & (alert != "normal"))
            .select("date_time_key", "region", "state", alert.alias("event_type"),
                    F.lit(1).alias("duration"), "severity", "year"))


def extreme_events(wide: DataFrame) -> DataFrame:
    """Every alerting station-hour as an event of duration 1; repeats stay."""
    return _events(wide).select(*_cols("extreme_events"))


def extreme_event_yearly(wide: DataFrame) -> DataFrame:
    """Yearly event count, total duration and mean severity score per region and state."""
    return _events(wide).groupBy("year", "region", "state").agg(
        F.count("event_type").alias("extreme_event_count"),
        F.sum("duration").cast("bigint").alias("total_event_duration"),
        F.round(F.avg(severity_score(F.col("severity"))), 2).alias("avg_severity"))


def regional_risk_daily(wide: DataFrame) -> DataFrame:
    """Daily alert hours per region, state and alert type (normal included), weighted by severity."""
    out = wide.groupBy("day", "month", "year", "region", "state", "alert_type").agg(
        F.count("alert_type").alias("_hours"),
        F.max(severity_score(F.col("severity"))).alias("_score"))
    return out.select(
        "day", "month", "year", "region", "state", "alert_type",
        F.col("_hours").cast("int").alias("cumulative_alert_duration"),
        F.round(F.col("_hours") * F.col("_score"), 2).cast("double").alias("risk_index_score"))


def global_temperature_baseline(wide: DataFrame) -> DataFrame:
    """One row: the unrounded mean temperature of every row, each weighing one."""
    return wide.agg(exact_mean(F.col("temperature")).alias("baseline_temp"))


def _monthly(wide: DataFrame, rainy_dates: bool, baseline=None) -> DataFrame:
    rainy = F.col("rainfall_hourly") > 0
    if rainy_dates:
        rainy_count = F.count_distinct(F.when(rainy, F.col("date")))
    else:
        rainy_count = F.count_if(rainy)
    monthly = wide.groupBy(*MONTH_GRAIN).agg(
        rounded_mean(F.col("temperature"), 1).alias("avg_temp_monthly"),
        rounded_sum(F.col("rainfall_hourly"), 1).alias("total_rainfall_monthly"),
        rainy_count.cast("bigint").alias("rainy_days_count"))
    if baseline is None:
        baseline = global_temperature_baseline(wide).scalar()
    return monthly.withColumn(
        "temp_anomaly", F.round(F.col("avg_temp_monthly") - baseline, 3)
    ).select(*_cols("monthly_climate_snapshot"))


def monthly_climate_snapshot(wide: DataFrame, baseline=None) -> DataFrame:
    """Monthly mean temperature, rain, rainy station-hours and anomaly per region and state.

    ``baseline`` (a Column) replaces the all-time mean of ``wide`` when the rows
    given are only part of the data.
    """
    return _monthly(wide, rainy_dates=False, baseline=baseline)


def monthly_rainy_dates(wide: DataFrame) -> DataFrame:
    """Opt-in monthly climate whose rainy count is of calendar dates with rain."""
    return _monthly(wide, rainy_dates=True)


GOLD_BUILDERS = {
    "weather_aggregate": weather_aggregate,
    "precipitation_analysis": precipitation_analysis,
    "extreme_events": extreme_events,
    "monthly_climate_snapshot": monthly_climate_snapshot,
    "regional_risk_daily": regional_risk_daily,
    "extreme_event_yearly": extreme_event_yearly,
    "weather_monthly": weather_monthly,
}


# The marts that are columns of one hourly summary, each from that summary.
HOURLY_MARTS = {
    "weather_aggregate": _weather,
    "precipitation_analysis": _banded,
    "weather_monthly": _rain_levels,
}


def gold_tables(wide: DataFrame) -> dict[str, DataFrame]:
    """The seven gold marts of one wide view.

    The hourly ones share ``ordered_hours(wide)``; a caller that writes them all
    persists it first, so it is computed and put in order once.
    """
    hours = ordered_hours(wide)
    return {name: HOURLY_MARTS[name](hours).select(*_cols(name)) if name in HOURLY_MARTS else build(wide)
            for name, build in GOLD_BUILDERS.items()}
