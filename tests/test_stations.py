"""Station records, neighbours, rare rain and alert forecasts on small readings made for the tests."""

import math
import random
import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from stormlake.operators import forecast, rainfall


def km(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lon1 - lon2)
    return 6371 * math.acos(max(-1.0, min(1.0, cosine)))


def scattered(seed, count):
    """Positions around the date line, both poles and the equator."""
    rng = random.Random(seed)
    centres = [(0, 180), (88, 10), (-89, -120), (60, -180), (-10, -50)]
    return [(max(-90.0, min(90.0, lat + rng.uniform(-4, 4))), (lon + rng.uniform(-5, 5) + 180) % 360 - 180)
            for lat, lon in (rng.choice(centres) for _ in range(count))] + [(90.0, 0.0), (90.0, 77.0), (0.0, 180.0), (0.0, -180.0)]


def test_return_levels_by_hand(spark):
    readings = [("A", date(2001, 1, 1), "10:00", 10.0), ("A", date(2001, 1, 1), "1000 UTC", 7.0), ("A", date(2001, 1, 1), "11:00", 5.0),
                ("A", date(2002, 1, 1), "10:00", 25.0), ("A", date(2002, 3, 1), "10:30", 99.0), ("A", date(2002, 3, 1), "10:00", float("inf")),
                ("B", date(2001, 1, 1), "10:00", 3.0)]
    days = rainfall.station_days(spark.createDataFrame(readings, "station_code string, date date, hour string, rainfall_hourly double"))
    (row,) = rainfall.return_levels(days).collect()
    scale = math.sqrt(50) * math.sqrt(6) / math.pi
    expected = [20 - 0.5772156649 * scale - scale * math.log(-math.log(1 - 1 / t)) for t in (10, 50, 100)]
    assert tuple(row)[:3] == ("A", 2, 25.0) and list(row)[3:] == pytest.approx(expected)


def test_rain_grid_equals_brute_force(spark):
    places = scattered(3, 6)
    rain = {(i, day): float(i * day) for i in range(len(places)) for day in (1, 2) if (i + day) % 3}
    expected = {}
    for lat in range(-89, 90):
        for lon in range(-180, 180):
            away = {i: km(p, (lat, lon)) for i, p in enumerate(places)}
            for day in (1, 2):
                near = [(rain[i, day], 1 / max(d, 1) ** 2) for i, d in away.items() if d <= 300 and (i, day) in rain]
                if near:
                    expected[lat, lon, day] = (len(near), pytest.approx(sum(r * w for r, w in near) / sum(w for _, w in near)))
    days = spark.createDataFrame([(f"S{i}", date(2020, 1, day), v) for (i, day), v in rain.items()], "station_code string, date date, rain double")
    got = rainfall.rain_grid(days, spark.createDataFrame([(f"S{i}", *p) for i, p in enumerate(places)], "station_code string, latitude double, longitude double"))
    assert {(r[0], r[1], r[2].day): (r[3], r[4]) for r in got.collect()} == expected and expected


def weather(spark, days, changed_from=None):
    """Hourly readings of one station made for the test: humid, alerting nights after warm evenings."""
    rows, start = [], datetime(2019, 12, 1)
    for hour in range(24 * days):
        at = start + timedelta(hours=hour)
        alert = at.hour < 6 and at.day % 2 == 0 and not (changed_from and at >= changed_from)
        rows.append(("A", at.date(), f"{at.hour:02}:00", 20.0 + at.hour % 7, 95.0 if alert else 60.0 + at.day % 2, "storm_risk" if alert else "normal"))
    return spark.createDataFrame(rows, "station_code string, date date, hour string, temperature double, humidity double, alert_type string")


def test_forecasts_rank_alerts_and_never_look_ahead(spark):
    start, later = datetime(2020, 1, 1), datetime(2020, 1, 20)
    found = forecast.forecast_alerts(forecast.alert_cases(weather(spark, 60)), start).collect()
    alerts, quiet = ([r.probability for r in found if r.alert == a] for a in (1, 0))
    ranked = sum((a > q) + (a == q) / 2 for a in alerts for q in quiet) / (len(alerts) * len(quiet))
    assert len(found) == 29 * 24 - 6 and ranked >= 0.8 and all(0 <= r.probability <= 1 for r in found)
    changed = forecast.forecast_alerts(forecast.alert_cases(weather(spark, 60, changed_from=later)), start).collect()
    before = {r.reading_time: r.probability for r in found if r.reading_time < later}
    assert before == pytest.approx({r.reading_time: r.probability for r in changed if r.reading_time < later})


def test_forecasts_equal_those_of_the_learned_model(spark, scratch):
    cases = forecast.alert_cases(weather(spark, 60))
    # A fresh model refers to its session, which cannot be sent to tasks once it has observed a query.
    forecast._classifier().fit(cases).save(f"{scratch}/model")
    model = PipelineModel.load(f"{scratch}/model")
    expected = {r.reading_time: r.chances[1] for r in model.transform(cases).select("reading_time", "chances").collect()}
    found = cases.select("reading_time", forecast.alert_probability(model.stages[-1]).alias("probability"))
    assert "UDF" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.reading_time: r.probability for r in found.collect()} == pytest.approx(expected)


def test_forecasts_without_anything_to_learn_from(spark):
    cases = forecast.alert_cases(weather(spark, 60))
    assert {r.probability for r in forecast.forecast_alerts(cases, datetime(2019, 1, 1)).collect()} == {0.5}
    assert {r.probability for r in forecast.forecast_alerts(cases.where("alert = 0"), datetime(2020, 1, 1)).collect()} == {0.0}
    assert forecast.forecast_alerts(cases.where(F.lit(False)), datetime(2020, 1, 1)).count() == 0
