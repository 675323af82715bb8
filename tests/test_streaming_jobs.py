"""Streaming jobs over a landing folder the test writes itself."""

import csv
import math
import os
from collections import Counter

from pyspark.sql import types as T

from golden import feed_row
from stormlake.operators import clean, ingest, marts, star
from stormlake.operators.standardize import standardize
from stormlake.schemas import BRONZE_SCHEMA, RAW_COLUMNS
from stormlake.sources.feed import landed_rows, read_landing_csv
from stormlake.streaming import feed_stream


def _bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                   for r in df.collect())


def _land(root, rel_path, lines, arrived):
    """Write one delivered file (made-up readings) with its arrival time as mtime."""
    path = os.path.join(root, rel_path)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        out = csv.writer(fh, lineterminator="\n")
        out.writerow(RAW_COLUMNS)
        for line in lines:
            out.writerow(["" if v is None else v for v in line[1:]])
    os.utime(path, (arrived, arrived))


def _line(i, date, hour, temp, region="S"):
    return feed_row(str(i), date, hour, region, "RS", "A801", "-30", "-51", temp, "95", "3",
                    "1,5" if i % 2 else "2.5", "45")


def test_ingest_new_files_once_each_and_skips_known(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = lambda name: os.path.join(scratch, name)
    _land(landing, "s/A801/a.csv", [_line(1, "2021-07-01", "01:00", "41"),
                                    _line(2, "n/a", "02:00", "20")], 1_600_000_000)
    _land(landing, "s/A801/b.csv", [_line(3, "2021-07-01", "03:00", "20")], 1_600_000_100)
    known = spark.createDataFrame([("s/A801/b.csv",)], "source_file string")

    def run():
        lines = feed_stream.landed_stream(spark, landing, landing, max_files_per_trigger=1)
        feed_stream.ingest_new_files(lines, out("bronze"), out("quarantine"),
                                     out("ckpt"), known_files=known)
        return (spark.read.schema(BRONZE_SCHEMA).parquet(out("bronze")),
                spark.read.parquet(out("quarantine")))

    bronze, quarantine = run()
    assert [r["indice"] for r in bronze.collect()] == ["1"]
    assert [r["indice"] for r in quarantine.collect()] == ["2"]
    _land(landing, "n/A101/late.csv", [_line(4, "2003-01-05", "04:00", "22", region="N")],
          1_600_000_200)
    bronze, quarantine = run()
    assert sorted(r["indice"] for r in bronze.collect()) == ["1", "4"]
    assert run()[0].count() == 2 and run()[1].count() == 1


def test_streamed_marts_equal_batch_marts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    files = {"s/A801/a.csv": [_line(1, "2021-07-01", "01:00", "41"),
                              _line(2, "2021-07-01", "02:00", "39")],
             "s/A801/b.csv": [_line(1, "2021-07-01", "01:00", "41"),
                              _line(3, "2021-07-01", "01:00", "25")],
             "s/A801/resent.csv": [_line(2, "2021-07-01", "02:00", "39")]}
    for n, (path, readings) in enumerate(files.items()):
        _land(landing, path, readings, 1_600_000_000 + n)
    ev, ch = os.path.join(scratch, "events"), os.path.join(scratch, "changes")
    lines = feed_stream.landed_stream(spark, landing, landing, max_files_per_trigger=1)
    feed_stream.stream_extreme_events(lines, ev, os.path.join(scratch, "c1"))
    feed_stream.stream_hourly_summary(lines, ch, os.path.join(scratch, "c2"))
    raw = read_landing_csv(spark, landing, path_prefix=landing)
    wide = star.wide_view(clean.clean(standardize(ingest.bronze_rows(raw))))
    assert _bag(spark.read.parquet(ev)) == _bag(marts.extreme_events(wide))
    assert _bag(feed_stream.read_hourly_summary(spark, ch)) == _bag(marts.weather_aggregate(wide))


def test_stored_feed_streams_equal_batch_after_each_append(spark, scratch):
    """Empty text is kept, a path delivered twice counts twice, late files are added."""
    schema = T.StructType([T.StructField("file_id", T.LongType()),
                           *[T.StructField(c, T.StringType()) for c in RAW_COLUMNS]])
    files = spark.createDataFrame([(1, "s/a.csv"), (2, "s/a.csv"), (3, "late.csv")],
                                  "file_id long, file_path string")
    feed = os.path.join(scratch, "feed")
    ev, ch = os.path.join(scratch, "events"), os.path.join(scratch, "changes")
    deliveries = [[(1, *_line(1, "2021-07-01", "", "41")[1:]),
                   (2, *_line(1, "2021-07-01", "", "41")[1:]),
                   (2, *_line(2, "2021-07-01", "02:00", "42")[1:])],
                  [(3, *_line(3, "2003-07-01", "02:00", "43")[1:]),
                   (3, *_line(5, "2021-07-01", "02:00", "40")[1:])]]
    for lines in deliveries:
        spark.createDataFrame(lines, schema).write.mode("append").parquet(feed)
        for _ in range(2):  # the second run finds nothing new
            stream = feed_stream.stored_feed_stream(spark, feed, files, max_files_per_trigger=2)
            feed_stream.stream_extreme_events(stream, ev, os.path.join(scratch, "c1"))
            feed_stream.stream_hourly_summary(stream, ch, os.path.join(scratch, "c2"))
        wide = star.wide_view(clean.clean(standardize(
            ingest.bronze_rows(landed_rows(spark.read.parquet(feed), files)))))
        assert _bag(spark.read.parquet(ev)) == _bag(marts.extreme_events(wide))
        assert _bag(feed_stream.read_hourly_summary(spark, ch)) == _bag(marts.weather_aggregate(wide))
    assert spark.read.parquet(ev).count() >= 3


def test_fingerprint_treats_negative_zero_and_nan_like_batch_dedup(spark):
    df = spark.createDataFrame([(-0.0, float("nan"), "a"), (0.0, float("nan"), "a"),
                                (1.0, None, "a")], "x double, y double, s string")
    prints = feed_stream.fingerprint(df, ["x", "y", "s"]).select("_row").distinct().count()
    assert prints == df.dropDuplicates().count() == 2
