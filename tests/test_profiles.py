"""Profiles checked against exact computations and against a layer with a broken table."""

import math
import os

from pyspark.sql import functions as F
from stormlake.plans import jobs
from stormlake.schemas import BRONZE_SCHEMA


def test_column_profile_estimates_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    feed = spark.read.parquet(f"{folder}/weather_feed.parquet")
    got = {r["column_name"]: r for r in jobs.column_profile_approx(spark, folder).collect()}
    exact = feed.agg(*[F.count_distinct(c).alias(c) for c in feed.columns]).first()
    nulls = feed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in feed.columns]).first()
    longest = feed.agg(*[F.max(F.char_length(c)).alias(c) for c in feed.columns[1:]]).first()
    assert [r["position"] for r in sorted(got.values(), key=lambda r: r["position"])] == \
        list(range(1, len(feed.columns) + 1))
    for c in feed.columns:
        assert abs(got[c]["distinct_estimate"] - exact[c]) <= math.ceil(0.05 * exact[c]), c
        assert got[c]["null_count"] == nulls[c]
        assert got[c]["max_length"] == (None if c == "file_id" else longest[c])


def test_bronze_profile_lists_declared_columns_with_exact_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = sorted(jobs.bronze_profile(spark, folder).collect(), key=lambda r: r["position"])
    assert [r["column_name"] for r in rows] == BRONZE_SCHEMA.names
    assert rows[BRONZE_SCHEMA.names.index("parsed_date")]["data_type"] == "date"
    n = spark.read.parquet(f"{folder}/bronze_readings.parquet").count()
    assert {r["row_count"] for r in rows} == {n}
    assert all(r["partitions"] >= 1 and r["files"] >= 1 for r in rows)
