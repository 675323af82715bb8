"""Restartable ingest of delivered files, each path once.

An ingest folder holds ``bronze`` and ``quarantine`` (one subfolder per load),
``taken`` (the files each load took) and ``commits`` (one row per finished load).
A load becomes visible with its commit row, which is written last.  A run that
stops midway leaves an uncommitted load, which the next run overwrites, so no
line is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlake.operators.ingest import bronze_rows, quarantine_rows
from stormlake.schemas import BRONZE_SCHEMA
from stormlake.sources.feed import landed_rows
from stormlake.sources.staging import drop_staged, stage
from stormlake.sources.tables import read_or_empty

COMMITS = T.StructType().add("load", "integer")
TAKEN = T.StructType().add("file_id", "long").add("file_path", "string").add("load", "integer")


def _last_load(spark: SparkSession, root: str) -> int:
    last = read_or_empty(spark, f"{root}/commits", COMMITS).agg(F.max("load")).first()[0]
    return -1 if last is None else last


def untaken_files(feed_files: DataFrame, taken_paths: DataFrame) -> DataFrame:
    """``(file_id, file_path)`` of the first delivery to every path not in ``taken_paths``."""
    first = F.min_by("file_id", F.struct("arrived_at", "file_id"))
    return (feed_files.groupBy("file_path").agg(first.alias("file_id"))
            .join(taken_paths, "file_path", "left_anti").select("file_id", "file_path"))


def ingest_deliveries(spark: SparkSession, weather_feed: DataFrame, feed_files: DataFrame,
                      root: str, known_files: DataFrame | None = None) -> int:
    """Ingest every file whose path was not taken before; the number of files taken.

    ``known_files`` lists paths (``source_file``) that are in bronze from elsewhere.
    """
    last = _last_load(spark, root)
    paths = (read_or_empty(spark, f"{root}/taken", TAKEN).where(F.col("load") <= last)
             .select("file_path"))
    if known_files is not None:
        paths = paths.unionByName(known_files.select(F.col("source_file").alias("file_path")))
    files, staged = stage(spark, untaken_files(feed_files, paths), "untaken")
    count = files.count()
    if count:
        load = f"load={last + 1}"
        lines = landed_rows(weather_feed, files).where("source_file is not null")
        (bronze_rows(lines).write.mode("overwrite").option("compression", "zstd")
         .partitionBy("region").parquet(f"{root}/bronze/{load}"))
        (quarantine_rows(lines).write.mode("overwrite").option("compression", "zstd")
         .parquet(f"{root}/quarantine/{load}"))
        files.write.mode("overwrite").parquet(f"{root}/taken/{load}")
        spark.range(1).select(F.lit(last + 1).alias("load")).write.mode("append").parquet(
            f"{root}/commits")
    drop_staged(spark, staged)
    return count


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The bronze rows of all finished loads."""
    schema = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("load", T.IntegerType())])
    return (read_or_empty(spark, f"{root}/bronze", schema)
            .where(F.col("load") <= _last_load(spark, root)).select(*BRONZE_SCHEMA.names))
