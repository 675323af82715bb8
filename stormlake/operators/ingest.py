"""Ingest rules: scrub the required fields, parse the date, split valid from rejected.

A landed line is valid when its scrubbed ``data`` text is a real
``yyyy-MM-dd`` date and its trimmed ``region`` is neither NULL nor empty.
Valid lines go to bronze, the exact complement goes to the quarantine; the
two always add up to the input.  Nothing else is checked at this stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake.functions.dates import scrub_date_text, strict_date, trim_spaces
from stormlake.schemas import BRONZE_SCHEMA, ERROR_REASON, RAW_COLUMNS


def scrub_required(raw: DataFrame) -> DataFrame:
    """Scrub ``data`` and ``region`` and add ``parsed_date``; other fields stay as landed."""
    return raw.withColumns({
        "data": scrub_date_text(F.col("data")),
        "region": trim_spaces(F.col("region")),
    }).withColumn("parsed_date", strict_date(F.col("data")))


def is_valid(parsed_date: Column | None = None, region: Column | None = None) -> Column:
    """The ingest rule on scrubbed fields; never NULL, so it splits rows exactly."""
    parsed_date = F.col("parsed_date") if parsed_date is None else parsed_date
    region = F.col("region") if region is None else region
    return (parsed_date.isNotNull() & region.isNotNull() & (region != "")).eqNullSafe(True)


def raw_is_valid(data: Column | None = None, region: Column | None = None) -> Column:
    """The ingest rule applied straight to landed text."""
    data = F.col("data") if data is None else data
    region = F.col("region") if region is None else region
    return is_valid(strict_date(scrub_date_text(data)), trim_spaces(region))


def bronze_rows(raw: DataFrame) -> DataFrame:
    """Accepted lines in bronze form: 26 raw fields, lineage, parsed date, region."""
    scrubbed = scrub_required(raw)
    return scrubbed.filter(is_valid()).select(*BRONZE_SCHEMA.names)


def quarantine_rows(raw: DataFrame, run_time: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Rejected lines with the reason, the run's time (one value per run) and any columns to ``keep``."""
    scrubbed = scrub_required(raw)
    stamp = run_time if run_time is not None else F.current_timestamp()
    return (scrubbed.filter(~is_valid())
            .select(*BRONZE_SCHEMA.names,
                    F.lit(ERROR_REASON).alias("error_reason"),
                    stamp.alias("ingestion_timestamp"), *keep))


def scrubbed_dates(weather_feed: DataFrame) -> DataFrame:
    """Per landed line: file, reading number, scrubbed date and region, parsed date."""
    return scrub_required(weather_feed).select(
        "file_id", "indice", "data", "region", "parsed_date")


def reconciliation(raw: DataFrame) -> DataFrame:
    """One row: input, accepted and rejected line counts, in a single pass."""
    valid = raw_is_valid()
    return raw.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(~valid).alias("invalid_rows"),
    )


def file_reconciliation(weather_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per delivered file: its lines, accepted and rejected; a file without lines has zeros.

    Lines are counted per file first (partial aggregation keeps a file that holds
    a third of the feed to one row per task), then matched to the file list.
    """
    valid = raw_is_valid()
    per_file = weather_feed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(~valid).alias("invalid_rows"),
    )
    counts = ["input_rows", "valid_rows", "invalid_rows"]
    return (feed_files.select("file_id", "file_path")
            .join(per_file, "file_id", "left")
            .select("file_id", "file_path",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


def header_check(feed_files: DataFrame) -> DataFrame:
    """Compare each delivered file's header with the canonical column order.

    ``canonical`` when equal; ``repeated_column`` when equal after dropping every
    later repeat of a name; otherwise ``mismatch``, whose lines are misread
    because fields bind by position.
    """
    canonical = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    header = F.col("header")
    status = (F.when(header == canonical, "canonical")
              .when(F.array_distinct(header) == canonical, "repeated_column")
              .otherwise("mismatch"))
    return feed_files.select("file_id", "file_path", status.alias("header_status"),
                             F.size(header).cast("int").alias("n_fields"))
