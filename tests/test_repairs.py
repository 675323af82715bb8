"""Layers change all at once: published names, repairs, withdrawals and stopped runs."""

from collections import Counter

import pytest

from stormlake.operators.repair import greatest_common_divisor, rewritten_date
from stormlake.plans import publication
from stormlake.schemas import BRONZE_SCHEMA
from stormlake.session import new_work_dir
from stormlake.sources import published
from pyspark.sql import functions as F
from pyspark.sql import types as T

READING = {"indice": "1", "data": "2020-01-05", "hora": "10:00", "precipitacao_total_mm": "1.5", "temp_ar_bulbo_seco_c": "20",
           "umidade_rel_pct": "50", "vento_velocidade_ms": "2", "state": "SP", "station": "x", "station_code": "A1",
           "latitude": "1", "longitude": "2", "height": "3", "source_file": "a.csv", "region": "SE"}


def bronze(spark, *changes):
    """Bronze rows made for the test: one plain reading each, with some fields changed."""
    rows = []
    for change in changes:
        row = READING | change
        rows.append(tuple(row.get(c) for c in BRONZE_SCHEMA.names if c != "parsed_date"))
    names = [f"{c} string" for c in BRONZE_SCHEMA.names if c != "parsed_date"]
    return spark.createDataFrame(rows, ", ".join(names)).withColumn("parsed_date", F.expr("cast(data as date)")) \
        .select(*BRONZE_SCHEMA.names)


def counted(df):
    return Counter(map(str, df.collect()))


def failing(df):
    """The same rows, but reading the last of them fails."""
    return df.withColumn(df.columns[0], F.when(F.rand() < 2, F.raise_error(F.lit("stopped midway"))).otherwise(F.col(df.columns[0])))


def test_a_failed_publication_leaves_the_old_content_readable_by_name(spark):
    schema = {"t": T.StructType().add("k", "integer")}
    old, new = spark.range(3).select(F.col("id").cast("int").alias("k")), spark.range(5).select(F.col("id").cast("int").alias("k"))
    published.publish(spark, {"t": old}, "names_test", new_work_dir(spark, "p"), schema)
    with pytest.raises(Exception, match="stopped midway"):
        published.publish(spark, {"t": new.withColumn("k", F.expr("if(k = 4, raise_error('stopped midway'), k)"))},
                          "names_test", new_work_dir(spark, "p"), schema)
    assert spark.table("names_test.t").count() == 3
    reading = published.read_published(spark, "names_test", ["t"])["t"]
    published.publish(spark, {"t": new}, "names_test", new_work_dir(spark, "p"), schema)
    assert (reading.count(), spark.table("names_test.t").count()) == (3, 5)  # a running query keeps its version
    spark.sql("DROP DATABASE names_test CASCADE")


def test_changed_rows_are_counted_copy_by_copy(spark):
    nan = float("nan")
    before = spark.createDataFrame([(1, nan), (1, nan), (None, 2.0), (3, None)], "a int, b double")
    after = spark.createDataFrame([(1, nan)] * 4 + [(None, 2.0), (4, 0.0)], "a int, b double")
    assert tuple(published.changed_rows(before, after).first()) == (4, 6, 3, 1)
    assert tuple(published.changed_rows(before.limit(0), after.limit(0)).first()) == (0, 0, 0, 0)


def test_publishing_unchanged_input_changes_nothing_and_matches_the_files(spark):
    rows = bronze(spark, {}, {"hora": "11:00", "umidade_rel_pct": "95"}, {"hora": "12:00", "state": None})
    first = publication.refresh_published(spark, rows, "silver_test", "gold_test")
    assert {r.table_name: (r.rows_before, r.rows_after, r.rows_added, r.rows_removed) for r in first.collect()}["extreme_events"] == (0, 1, 1, 0)
    again = publication.refresh_published(spark, rows, "silver_test", "gold_test").collect()
    assert len(again) == 7 and all(r.rows_before == r.rows_after > 0 and r.rows_added == r.rows_removed == 0 for r in again)
    more = publication.refresh_published(spark, rows.union(bronze(spark, {"hora": "13:00"})), "silver_test", "gold_test")
    assert all(r.rows_before + r.rows_added - r.rows_removed == r.rows_after for r in more.collect())
    for name in ("silver_test", "gold_test"):
        spark.sql(f"DROP DATABASE {name} CASCADE")


def test_common_divisors(spark):
    cases = [([4, 6], 2), ([7], 7), ([12, 18, 30], 6), ([5, 1], 1), ([832040 * 3, 514229 * 3], 3)]
    got = spark.createDataFrame(cases, "counts array<bigint>, want long").select(greatest_common_divisor(F.col("counts")), "want")
    assert all(a == b for a, b in got.collect())


def test_dates_are_respelled_only_if_they_name_a_day(spark):
    cases = {"2013-1-5": "2013-01-05", "15/01/2013": "2013-01-15", "2019-02-30": None, "n/a": None, "1/1/2013": None,
             "31/02/2013": None, "2013-01-05 ": None, "": None, None: None, "2012-2-29": "2012-02-29"}
    got = spark.createDataFrame(list(cases.items()), "text string, want string").select(rewritten_date(F.col("text")), "want")
    assert all(a == b for a, b in got.collect())
