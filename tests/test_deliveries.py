"""Ingest of delivered files: each path once, restartable, repeatable."""

import datetime as dt
import os

import pytest

from golden import feed_row
from pyspark.sql import types as T

from stormlake.plans.deliveries import ingest_deliveries, read_ingested
from stormlake.schemas import RAW_COLUMNS

FEED = T.StructType([T.StructField("file_id", T.LongType()),
                     *[T.StructField(c, T.StringType()) for c in RAW_COLUMNS]])


def _line(number, file_id, date="2021-07-01", hour="01:00", region="S"):
    return feed_row(str(number), date, hour, region, "RS", "A801", "-30", "-51", "20", "95", "3",
                    "1", "45", file_id=file_id)


def _files(spark, *rows):
    return spark.createDataFrame([(i, path, dt.datetime(2021, 7, day)) for i, path, day in rows],
                                 "file_id long, file_path string, arrived_at timestamp")


def _readings(spark, root):
    return sorted((r["indice"], r["source_file"], r["hora"]) for r in read_ingested(spark, root).collect())


@pytest.fixture
def feed(spark):
    return spark.createDataFrame([
        _line(1, 1, hour=""), _line(2, 1, date="n/a"), _line(3, 2), _line(4, 3, region="N"),
        _line(5, 4)], FEED)


def test_first_delivery_of_a_path_wins_and_reruns_add_nothing(spark, scratch, feed):
    known = spark.createDataFrame([("known.csv",)], "source_file string")
    files = _files(spark, (1, "a b+%.csv", 1), (2, "a b+%.csv", 2), (3, "known.csv", 1))
    assert ingest_deliveries(spark, feed, files, scratch, known) == 1
    assert _readings(spark, scratch) == [("1", "a b+%.csv", "")]
    assert ingest_deliveries(spark, feed, files, scratch, known) == 0
    later = _files(spark, (2, "a b+%.csv", 2), (4, "late.csv", 9))
    assert ingest_deliveries(spark, feed, later, scratch, known) == 1
    assert _readings(spark, scratch) == [("1", "a b+%.csv", ""), ("5", "late.csv", "01:00")]
    rejected = spark.read.parquet(os.path.join(scratch, "quarantine")).collect()
    assert [r["indice"] for r in rejected] == ["2"]


def test_a_run_stopped_before_its_commit_is_redone(spark, scratch, feed, monkeypatch):
    files = _files(spark, (1, "a.csv", 1), (3, "b.csv", 2))
    ingest_deliveries(spark, feed, files.where("file_id = 1"), scratch)
    before = _readings(spark, scratch)

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "range", stopped)  # the commit row is made last
        with pytest.raises(KeyboardInterrupt):
            ingest_deliveries(spark, feed, files, scratch)
    assert _readings(spark, scratch) == before
    assert ingest_deliveries(spark, feed, files, scratch) == 1
    assert _readings(spark, scratch) == [("1", "a.csv", ""), ("4", "b.csv", "01:00")]


def test_nothing_delivered(spark, scratch, feed):
    assert ingest_deliveries(spark, feed, _files(spark, (1, "a.csv", 1)).limit(0), scratch) == 0
    assert read_ingested(spark, scratch).count() == 0
