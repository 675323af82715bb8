import pytest

from stormlake.operators.clean import apply_row_rules, dropped_readings
from stormlake.operators.trend import temperature_trend
from stormlake.plans import jobs

MONTHLY = "region string, state string, year int, month int, avg_temp_monthly double"


def test_trend_by_hand(spark):
    rows = [("n", "am", 2000, 1, 20.0), ("n", "am", 2001, 1, 20.3), ("n", "am", 2003, 1, 20.3),
            ("n", "am", 2000, 2, 25.1), ("n", "am", 2002, 2, 24.9), ("n", "am", 2000, 3, 1.0),
            ("s", "rs", 2000, 1, 10.0), ("s", "rs", 2001, 1, 10.7), ("s", "rs", 2000, 2, 10.7), ("s", "rs", 2001, 2, 10.0),
            ("s", "sc", 2000, 1, 10.0), (None, None, 2000, 1, 1.0), (None, None, 2001, 1, 2.0)]
    found = {r.state: r for r in temperature_trend(spark.createDataFrame(rows, MONTHLY)).collect()}
    assert set(found) == {"am", "rs"}  # one month in one year has no pair
    # Slopes of am in tenths a year: 3, 1, 0 and -1; three and two years on record.
    assert tuple(found["am"])[2:6] == (4, 2, 1, 0.5)
    assert found["am"].z_score == 0.0  # a lead of one is corrected to none
    assert tuple(found["rs"])[2:] == (2, 1, 1, 0.0, 0.0)


def test_steady_rise_is_significant_and_ignores_a_shift(spark):
    rows = [("n", "am", 2000 + y, m, (200 + m * 10 + y) / 10) for y in range(10) for m in range(1, 13)]
    shifted = [(*r[:4], (round(r[4] * 10) - 305) / 10) for r in rows]
    first, second = (temperature_trend(spark.createDataFrame(x, MONTHLY)).collect() for x in (rows, shifted))
    assert first == second and first[0].trend_per_decade == 1.0
    assert first[0].z_score == pytest.approx((540 - 1) / (12 * 10 * 9 * 25 / 18) ** 0.5)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dropped_and_clean_readings_are_all_readings(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    dropped = jobs.quarantine_dropped_readings(spark, path).drop("faulty_columns")
    everything = dropped.unionAll(jobs.clean_readings(spark, path))
    expected = jobs.dedup_exact(spark, path)
    assert dropped.count() > 0
    assert everything.exceptAll(expected).isEmpty() and expected.exceptAll(everything).isEmpty()


def test_every_fault_of_a_reading_is_named(spark):
    columns = ["date", "hour", "station_code", "rainfall_hourly", "pressure", "solar_radiation", "wind_speed", "temperature", "humidity"]
    nan = float("nan")
    rows = [("d", "", "a", None, nan, 0.0, 1.0, -20.0, 100.0), (None, "h", None, -1.0, -1.0, -1.0, -1.0, nan, None),
            ("d", "h", "a", 0.0, 0.0, 0.0, 0.0, 60.5, -0.5)]
    readings = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if i < 3 else 'double'}" for i, c in enumerate(columns)))
    assert sorted(r.faulty_columns for r in dropped_readings(readings).collect()) == [
        ["date", "humidity", "pressure", "rainfall_hourly", "solar_radiation", "station_code", "temperature", "wind_speed"],
        ["humidity", "temperature"]]
    assert apply_row_rules(readings).count() == 1
