"""Structured Streaming jobs over the feed as it lands.

The feed is read either from a folder of delivered CSV files (``landed_stream``)
or from the landed-rows table as its Parquet files are added
(``stored_feed_stream``).  Every file is read once and tracked in the query's
checkpoint, so a stopped run restarts where it left off and a run with nothing
new adds nothing.  ``trigger(availableNow=True)`` drains what has landed and
stops, which suits scheduled runs; the same queries run continuously with a
processing-time trigger.  No result depends on the order in which files land.

Three jobs take such a stream of lines:

* ``ingest_new_files`` appends accepted lines to bronze (one folder per
  region) and rejected lines to the quarantine, through two file sinks whose
  logs make each append exactly-once.
* ``stream_extreme_events`` appends alerting station-hours as they land; a
  late file adds its events and changes nothing already written.
* ``stream_hourly_summary`` keeps the hourly summary per region and state in
  aggregation state and writes every changed group of a micro-batch to a
  change log; ``read_hourly_summary`` returns the latest row per group.

The last two remove exact repeats across all files ever seen.  That state grows
with the feed, so they keep it in RocksDB on the executors' disks, backed up in
the checkpoint, and not in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.operators.clean import apply_row_rules
from stormlake.operators.ingest import is_valid, scrub_required
from stormlake.operators.marts import HOUR_GRAIN, first_direction, hourly_measures
from stormlake.operators.standardize import standardize
from stormlake.operators.star import wide_view
from stormlake.functions.numeric import double_text
from stormlake.schemas import BRONZE_SCHEMA, ERROR_REASON, GOLD_SCHEMAS, READING_COLUMNS
from stormlake.sources.feed import landed_rows, read_landing_csv

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's setting is put back."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def landed_stream(spark: SparkSession, landing: str, path_prefix: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines of files as they land, with their landing path as ``source_file``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return read_landing_csv(spark, landing, path_prefix, stream=True, reader=reader)


def stored_feed_stream(spark: SparkSession, feed_path: str, feed_files: DataFrame,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the landed-rows table as its Parquet files are added, with their ``source_file``.

    Empty text stays empty and two deliveries to one path both count.
    """
    reader = (spark.readStream.schema(spark.read.parquet(feed_path).schema)
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only as a pattern; this one matches just the given path.
    folder, name = feed_path.rstrip("/").rsplit("/", 1)
    return landed_rows(reader.parquet(f"{folder}/{{{name}}}"), feed_files)


def _without_known(lines: DataFrame, known_files: DataFrame | None) -> DataFrame:
    """Drop lines of files already loaded (a static list of source paths)."""
    if known_files is None:
        return lines
    known = known_files.select(F.col("source_file").alias("_known")).distinct()
    return (lines.join(known, lines["source_file"] == known["_known"], "left")
            .filter(F.col("_known").isNull()).drop("_known"))


def fingerprint(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``_row`` = SHA-256 of the row's values in a fixed JSON encoding.

    Streaming dedup keeps only this 64-character key per distinct row in its
    state instead of the whole row.  Doubles fold -0.0 into 0.0 first, so rows
    equal for a batch dedup get equal fingerprints.
    """
    types = dict(df.dtypes)
    values = [(F.col(c) + F.lit(0.0)).alias(c) if types[c] == "double" else F.col(c)
              for c in columns]
    return df.withColumn("_row", F.sha2(F.to_json(F.struct(*values)), 256))


def cleaned_stream(bronze_lines: DataFrame) -> DataFrame:
    """Standardized readings that pass the row rules, exact repeats across all files removed."""
    readings = apply_row_rules(standardize(bronze_lines))
    return (fingerprint(readings, READING_COLUMNS)
            .dropDuplicates(["_row"]).drop("_row"))


def accepted_lines(lines: DataFrame) -> DataFrame:
    scrubbed = scrub_required(lines)
    return scrubbed.filter(is_valid()).select(*BRONZE_SCHEMA.names)


def ingest_new_files(lines: DataFrame, bronze_path: str, quarantine_path: str,
                     checkpoint_root: str, known_files: DataFrame | None = None) -> None:
    """Ingest the lines of every file not seen before, then stop.

    ``known_files`` lists source paths already in bronze from earlier batch
    loads; their lines are skipped.  Bronze and quarantine written here must
    not be shared with batch appends: a file sink reads back only what its
    own log lists.
    """
    scrubbed = scrub_required(_without_known(lines, known_files))
    valid = scrubbed.filter(is_valid()).select(*BRONZE_SCHEMA.names)
    invalid = (scrubbed.filter(~is_valid())
               .select(*BRONZE_SCHEMA.names, F.lit(ERROR_REASON).alias("error_reason"),
                       F.current_timestamp().alias("ingestion_timestamp")))
    queries = [
        (valid.writeStream.format("parquet").option("compression", "zstd")
         .partitionBy("region").option("path", bronze_path)
         .option("checkpointLocation", f"{checkpoint_root}/bronze")
         .trigger(availableNow=True).start()),
        (invalid.writeStream.format("parquet").option("compression", "zstd")
         .option("path", quarantine_path)
         .option("checkpointLocation", f"{checkpoint_root}/quarantine")
         .trigger(availableNow=True).start()),
    ]
    for q in queries:
        q.awaitTermination()


def stream_extreme_events(lines: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append alerting station-hours of newly landed files, then stop."""
    wide = wide_view(cleaned_stream(accepted_lines(lines)))
    alert = F.col("alert_type")
    events = (wide.filter(alert.isNotNull() & (alert != "normal"))
              .select("date_time_key", "region", "state", alert.alias("event_type"),
                      F.lit(1).alias("duration"), "severity"))
    with _state_on_disk(lines.sparkSession):
        q = (events.writeStream.format("parquet").option("path", out_path)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    q.awaitTermination()


SUMMARY_COLUMNS = GOLD_SCHEMAS["weather_aggregate"].names


def stream_hourly_summary(lines: DataFrame, changes_path: str, checkpoint: str) -> None:
    """Update the hourly summary with newly landed files, then stop.

    Each micro-batch's changed groups are written to ``changes_path/batch=<id>``
    with overwrite, so a batch replayed after a failure rewrites the same rows.
    """
    wide = wide_view(cleaned_stream(accepted_lines(lines)))
    summary = (wide.groupBy(*HOUR_GRAIN)
               .agg(*hourly_measures(), first_direction().alias("_direction"))
               .withColumn("dominant_direction", double_text(F.round("_direction", 2)))
               .select(*SUMMARY_COLUMNS))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").option("compression", "zstd")
         .parquet(f"{changes_path}/batch={batch_id}"))

    with _state_on_disk(lines.sparkSession):
        q = (summary.writeStream.outputMode("update").foreachBatch(write_changes)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    q.awaitTermination()


def read_hourly_summary(spark: SparkSession, changes_path: str) -> DataFrame:
    """The current summary: per group, the row of the latest micro-batch that changed it."""
    changes = spark.read.parquet(changes_path)
    latest = changes.groupBy(*HOUR_GRAIN).agg(
        F.max_by(F.struct(*[c for c in SUMMARY_COLUMNS if c not in HOUR_GRAIN]),
                 F.col("batch")).alias("_row"))
    return latest.select(*HOUR_GRAIN, "_row.*").select(*SUMMARY_COLUMNS)
