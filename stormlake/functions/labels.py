"""First-match classifiers over the readings and the marts.

Each label is one ``CASE WHEN`` chain.  A NULL fails every comparison, so it
takes the chain's last label; NaN compares above every number, as Spark orders
doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def temp_category(temperature: Column) -> Column:
    """Below 10 cold, below 25 normal, else hot."""
    return (F.when(temperature < 10, "cold")
            .when(temperature < 25, "normal")
            .otherwise("hot"))


def humidity_category(humidity: Column) -> Column:
    """Below 40 dry, below 70 normal, else humid."""
    return (F.when(humidity < 40, "dry")
            .when(humidity < 70, "normal")
            .otherwise("humid"))


def wind_level(wind_speed: Column) -> Column:
    """Below 3 low, below 8 medium, else high."""
    return (F.when(wind_speed < 3, "low")
            .when(wind_speed < 8, "medium")
            .otherwise("high"))


def alert_type(temperature: Column, humidity: Column, wind_speed: Column) -> Column:
    """One alert per reading: heat first, then storm risk, then wind."""
    return (F.when(temperature > 40, "heatwave")
            .when(humidity > 90, "storm_risk")
            .when(wind_speed > 15, "windstorm")
            .otherwise("normal"))


def severity(alert: Column) -> Column:
    """normal is low, windstorm medium, everything else high."""
    return (F.when(alert == "normal", "low")
            .when(alert == "windstorm", "medium")
            .otherwise("high"))


def severity_score(sev: Column) -> Column:
    """low 1, medium 2, high 3, anything else 0."""
    return (F.when(sev == "low", 1)
            .when(sev == "medium", 2)
            .when(sev == "high", 3)
            .otherwise(0))


def season(month: Column, southern: bool = False) -> Column:
    """Meteorological season of a month; northern hemisphere unless asked."""
    names = (["Summer", "Autumn", "Winter", "Spring"] if southern
             else ["Winter", "Spring", "Summer", "Autumn"])
    return (F.when(month.isin(12, 1, 2), names[0])
            .when(month.isin(3, 4, 5), names[1])
            .when(month.isin(6, 7, 8), names[2])
            .otherwise(names[3]))


def drought_index(total_rainfall: Column) -> Column:
    """Below 20 mm 0.9, below 50 mm 0.5, else (and for NULL) 0.1."""
    return (F.when(total_rainfall < 20, F.lit(0.9))
            .when(total_rainfall < 50, F.lit(0.5))
            .otherwise(F.lit(0.1)))


def flood_risk(total_rainfall: Column) -> Column:
    """Above 100 mm 1.0, above 50 mm 0.5, else (and for NULL) 0.0."""
    return (F.when(total_rainfall > 100, F.lit(1.0))
            .when(total_rainfall > 50, F.lit(0.5))
            .otherwise(F.lit(0.0)))
