"""Early warning: how likely a station is to be under an alert some hours later."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Window, functions as F

from stormlake.functions.numeric import exact_mean
from stormlake.operators.stations import station_hours
from stormlake.sources.staging import stage


def alert_cases(readings: DataFrame, hours: int = 6) -> DataFrame:
    """Station-hours whose station also has a reading ``hours`` later, with what was known then.

    ``alert`` tells whether that later hour is under an alert; every other column
    comes from the station-hour itself.
    """
    known = station_hours(
        readings, exact_mean(F.col("temperature")).alias("temperature"), exact_mean(F.col("humidity")).alias("humidity"),
        F.max((F.col("alert_type") != "normal").cast("int")).alias("alerting"))
    # A station has one row an hour, so the frame holds that later hour or nothing.
    hour_number = F.date_diff(F.to_date("reading_time"), F.lit(date(1970, 1, 1))) * 24 + F.hour("reading_time")
    later = Window.partitionBy("station_code").orderBy(hour_number).rangeBetween(hours, hours)
    followed = known.where("station_code is not null").withColumns(
        {"followed": F.count(F.lit(1)).over(later) > 0, "alert": F.max("alerting").over(later)}).where("followed")
    return followed.select(
        "station_code", "reading_time", "alert", "temperature", "humidity", F.col("alerting").cast("double").alias("alerting"),
        F.hour("reading_time").cast("double").alias("hour"), (F.month("reading_time") - 1).cast("double").alias("month"))


def _classifier() -> Pipeline:
    """A logistic regression whose view of temperature and humidity depends on the hour of the day."""
    hour, month = OneHotEncoder(inputCol="hour", outputCol="hour_is", dropLast=False), OneHotEncoder(inputCol="month", outputCol="month_is")
    weather = VectorAssembler(inputCols=["temperature", "humidity", "alerting"], outputCol="weather")
    by_hour = Interaction(inputCols=["hour_is", "weather"], outputCol="weather_by_hour")
    features = VectorAssembler(inputCols=["hour_is", "month_is", "weather_by_hour"], outputCol="features")
    learner = LogisticRegression(labelCol="alert", featuresCol="features", probabilityCol="chances", regParam=1e-4, maxIter=50)
    return Pipeline(stages=[hour, month, weather, by_hour, features, learner])


def alert_probability(learned: LogisticRegressionModel) -> Column:
    """The learned probability of an alert, computed from the columns of a case.

    The weights come in the order of ``features``: 24 hours, the months but the
    last, which weighs nothing, then three measures for each hour.
    """
    weights = [float(w) for w in learned.coefficients.toArray()]
    hour, month = F.col("hour").cast("int"), F.col("month").cast("int")

    def of(position: Column, values: list[float]) -> Column:
        return F.get(F.array(*map(F.lit, values)), position)

    score = F.lit(float(learned.intercept)) + of(hour, weights[:24]) + of(month, [*weights[24:35], 0.0])
    for i, measure in enumerate(("temperature", "humidity", "alerting")):
        score = score + of(hour, weights[35 + i::3]) * F.col(measure)
    return 1 / (1 + F.exp(-score))


def forecast_alerts(cases: DataFrame, start: datetime, hours: int = 6) -> DataFrame:
    """Probability of an alert for every case from ``start`` on, learned from cases that ended before.

    A case counts for learning only if its later hour lies before ``start``, so
    nothing of the judged time is known to the model.  If all learning cases have
    one outcome or there are none, every probability is their share of alerts, or
    one half.  The cases are stored first, as every round of learning reads them.
    """
    cases, _ = stage(cases.sparkSession, cases, "cases")
    began = F.lit(start).cast("timestamp_ntz")
    learning = cases.where(F.col("reading_time") + F.expr(f"interval {hours} hours") < began)
    judged = cases.where(F.col("reading_time") >= began)
    share, least, most = learning.agg(F.avg("alert"), F.min("alert"), F.max("alert")).first()
    if least == most:
        return judged.select("station_code", "reading_time", "alert", F.lit(0.5 if share is None else share).alias("probability"))
    seen = cases.sparkSession.range(24).select(F.col("id").cast("double").alias("hour"), (F.col("id") % 12).cast("double").alias("month"))
    # One row of no weight per hour and month tells the encoders every value there is.
    weighted = learning.withColumn("weight", F.lit(1.0)).unionByName(seen.withColumn("weight", F.lit(0.0)), allowMissingColumns=True)
    weighted = weighted.fillna(0, ["alert", "temperature", "humidity", "alerting"])
    pipeline = _classifier()
    pipeline.getStages()[-1].setWeightCol("weight")
    learned = pipeline.fit(weighted).stages[-1]
    return judged.select("station_code", "reading_time", "alert", alert_probability(learned).alias("probability"))
