"""Property checks on generated feeds: the ingest split, the cleaning laws, numeric reading."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from golden import feed_frames, feed_row
from stormlake.functions.numeric import rounded_mean
from stormlake.operators import clean, ingest
from stormlake.operators.standardize import standardize
from stormlake.sources.feed import landed_rows

# Generated feed values, made up for the tests: well-formed and dirty dates and regions,
# numbers, junk text, the failed-sensor code, NaN and empty fields.
dates = st.sampled_from(["2021-07-01", "\t2021-07-02\r", " 2021-7-3", "2019-02-30", "n/a",
                         "15/01/2013", None, "2020-02-29"])
regions = st.sampled_from(["S", " se ", "", " ", None, "NE"])
numbers = st.one_of(st.none(), st.sampled_from(["abc", "NaN", "-9999", "21,5", "1e3", ""]),
                    st.decimals(min_value=-30, max_value=120, places=2).map(str))
rows = st.lists(st.tuples(dates, regions, numbers, numbers, numbers, numbers), min_size=1,
                max_size=25)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _feed(spark, generated):
    lines = [feed_row(str(i % 7), d, "01:00", r, "RS", "A801", "-30", "-51", t, h, w, rain, "45",
                      file_id=1 + i % 3)
             for i, (d, r, t, h, w, rain) in enumerate(generated)]
    feed, files = feed_frames(spark, lines)
    return landed_rows(feed, files)


@SETTINGS
@given(rows)
def test_valid_and_rejected_lines_add_up(spark, generated):
    raw = _feed(spark, generated)
    assert (ingest.bronze_rows(raw).count() + ingest.quarantine_rows(raw).count()
            == len(generated))
    counts = ingest.reconciliation(raw).first()
    assert counts["valid_rows"] + counts["invalid_rows"] == counts["input_rows"]


@SETTINGS
@given(rows)
def test_filters_commute_and_dedup_is_idempotent(spark, generated):
    readings = standardize(ingest.bronze_rows(_feed(spark, generated)))
    once = clean.clean(readings)
    key = lambda r: tuple("NaN" if isinstance(v, float) and math.isnan(v) else repr(v) for v in r)
    a = sorted(map(key, once.collect()))
    b = sorted(map(key, clean.dedup_exact(clean.filter_required(clean.filter_ranges(
        clean.filter_non_negative(readings)))).collect()))
    assert a == b
    assert sorted(map(key, clean.clean(once).collect())) == a


@SETTINGS
@given(st.lists(st.decimals(min_value=-50, max_value=50, places=3), min_size=1, max_size=12),
       st.integers(min_value=1, max_value=5))
def test_rounded_mean_is_half_up_on_the_exact_mean(spark, values, parts):
    from decimal import ROUND_HALF_UP, Decimal
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(parts)
    got = df.agg(rounded_mean(F.col("x"), 2)).first()[0]
    exact = (sum(Decimal(str(float(v))) for v in values) / len(values))
    exact = exact.quantize(Decimal("1e-16"), rounding=ROUND_HALF_UP)
    assert got == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
