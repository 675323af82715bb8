"""Sources and sinks: appends, partition discovery, declared schemas, CSV landing files."""

import os

import pytest
from pyspark.sql import functions as F

from golden import feed_frames, feed_row
from stormlake.operators import ingest
from stormlake.plans import pipeline
from stormlake.schemas import BRONZE_SCHEMA, GOLD_SCHEMAS, RAW_COLUMNS
from stormlake.sources.bronze import append_bronze, read_bronze
from stormlake.sources.feed import landed_rows, read_landing_csv
from stormlake.sources.tables import overwrite_table, read_table


def _line(i, region):
    return feed_row(str(i), "2021-07-01", "01:00", region, "RS", "A801", "-30", "-51", "10",
                    "40", "3", "0", "45")


def test_bronze_append_partitions_by_region_and_keeps_text(spark, scratch):
    feed, files = feed_frames(spark, [_line(1, "01"), _line(2, "1"), _line(3, "SE")])
    rows = ingest.bronze_rows(landed_rows(feed, files))
    path = os.path.join(scratch, "bronze")
    append_bronze(rows, path)
    append_bronze(rows, path)
    folders = sorted(n for n in os.listdir(path) if n.startswith("region="))
    assert folders == ["region=01", "region=1", "region=SE"]
    back = read_bronze(spark, path)
    assert back.schema == BRONZE_SCHEMA
    assert sorted(r["region"] for r in back.collect()) == ["01", "01", "1", "1", "SE", "SE"]


def test_missing_bronze_reads_as_empty(spark, scratch):
    back = read_bronze(spark, os.path.join(scratch, "nothing-here"))
    assert back.count() == 0 and back.schema == BRONZE_SCHEMA


def test_overwrite_checks_declared_columns_and_replaces(spark, scratch):
    schema = GOLD_SCHEMAS["extreme_events"]
    path = os.path.join(scratch, "events")
    df = spark.createDataFrame([("k", "se", "sp", "heatwave", 1, "high")], schema)
    assert overwrite_table(df, path, schema) == 1
    assert overwrite_table(df.union(df), path, schema) == 2
    assert read_table(spark, path, schema).count() == 2
    with pytest.raises(ValueError):
        overwrite_table(df.drop("severity"), path, schema)
    widened = df.withColumn("duration", F.col("duration").cast("bigint"))
    assert overwrite_table(widened, path, schema) == 1
    assert read_table(spark, path, schema).schema == schema


def test_ingest_appends_both_layers_and_counts(spark, scratch):
    feed, files = feed_frames(spark, [_line(1, "S"), _line(2, " "), _line(3, None)])
    counts = pipeline.ingest(spark, landed_rows(feed, files), os.path.join(scratch, "b"),
                             os.path.join(scratch, "q")).first()
    assert tuple(counts) == (3, 1, 2)
    quarantine = spark.read.parquet(os.path.join(scratch, "q"))
    assert quarantine.count() == 2
    assert {r["error_reason"] for r in quarantine.collect()} == {
        "invalid_or_missing_required_fields"}


def test_landing_csv_keeps_quoted_commas_and_carriage_returns(spark, scratch):
    folder = os.path.join(scratch, "landing", "s", "A801")
    os.makedirs(folder)
    header = ",".join(RAW_COLUMNS)
    # A made-up delivery: one line with a decimal comma and a CR inside the date field,
    # one short line padded with NULLs.
    fields = ["7", "\"2021-07-01\r\"", "01:00", "\"21,5\""] + [""] * 23
    fields[-1] = "S"
    short = ["8", "2021-07-02", "02:00"]
    with open(os.path.join(folder, "A801_20210701_1d.csv"), "w", newline="") as fh:
        fh.write(header + "\n" + ",".join(fields) + "\n" + ",".join(short) + "\n")
    raw = read_landing_csv(spark, os.path.join(scratch, "landing"),
                           path_prefix=os.path.join(scratch, "landing")).orderBy("indice")
    first, second = raw.collect()
    assert first["data"] == "2021-07-01\r" and first["precipitacao_total_mm"] == "21,5"
    assert first["region"] == "S" and first["source_file"] == "s/A801/A801_20210701_1d.csv"
    assert second["region"] is None and second["hora"] == "02:00"
    accepted = ingest.bronze_rows(raw).collect()
    assert [r["indice"] for r in accepted] == ["7"] and accepted[0]["data"] == "2021-07-01"


def test_ingest_jobs_append_and_read_back(spark, data_root):
    from stormlake.plans import jobs
    folder = os.path.join(data_root, "sf0.001")
    appended = jobs.ingest_bronze_layer(spark, folder)
    assert appended.schema == BRONZE_SCHEMA
    assert appended.count() == jobs.ingest_bronze(spark, folder).count()
    quarantined = jobs.ingest_quarantine_layer(spark, folder)
    assert quarantined.count() == jobs.ingest_quarantine(spark, folder).count()
    assert quarantined.select("ingestion_timestamp").distinct().count() == 1


def test_declaring_a_layer_twice_creates_typed_empty_tables_once(spark, scratch):
    from stormlake.schemas import SILVER_SCHEMAS
    from stormlake.sources.tables import declare_layer
    root = os.path.join(scratch, "silver")
    names = declare_layer(spark, "silver_test", root, SILVER_SCHEMAS)
    assert names == [f"silver_test.{n}" for n in SILVER_SCHEMAS]
    fact = SILVER_SCHEMAS["fact_hourly_observation"]
    assert spark.table("silver_test.fact_hourly_observation").schema == fact
    assert spark.table("silver_test.dim_alert").count() == 0
    row = spark.createDataFrame([("k", "heatwave", "high")], SILVER_SCHEMAS["dim_alert"])
    overwrite_table(row, os.path.join(root, "dim_alert"), SILVER_SCHEMAS["dim_alert"])
    declare_layer(spark, "silver_test", root, SILVER_SCHEMAS)
    spark.catalog.refreshTable("silver_test.dim_alert")
    assert spark.table("silver_test.dim_alert").count() == 1


def test_empty_bronze_gives_empty_typed_layers(spark, scratch):
    from stormlake.schemas import SILVER_SCHEMAS
    empty = read_bronze(spark, os.path.join(scratch, "no-bronze"))
    silver, gold = os.path.join(scratch, "silver"), os.path.join(scratch, "gold")
    assert dict(pipeline.bronze_to_silver(spark, empty, silver).collect()) == \
        dict.fromkeys(SILVER_SCHEMAS, 0)
    assert dict(pipeline.silver_to_gold(spark, silver, gold).collect()) == \
        dict.fromkeys(GOLD_SCHEMAS, 0)
    for name, schema in GOLD_SCHEMAS.items():
        assert read_table(spark, os.path.join(gold, name), schema).schema == schema
