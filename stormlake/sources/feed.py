"""The landed feed: raw CSV lines with the landing path of their file.

Two physical forms carry the same rows.  A landing folder of CSV files is
read with one positional all-text schema, exactly as a permissive CSV reader
binds fields to the canonical header (a file whose header swaps two names is
still read by position).  A landed-rows table keeps one row per CSV line with
its ``file_id`` next to a table of delivered files; joining the two gives every
line its ``source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.schemas import RAW_COLUMNS, RAW_CSV_SCHEMA


def read_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The landed-rows table and the delivered-files table of a data folder."""
    feed = spark.read.parquet(f"{data_dir}/weather_feed.parquet")
    files = spark.read.parquet(f"{data_dir}/feed_files.parquet")
    return feed, files


def landed_rows(weather_feed: DataFrame, feed_files: DataFrame, *keep: str) -> DataFrame:
    """The 27 raw fields of every landed line plus ``source_file``, and any columns to ``keep``.

    ``feed_files`` has one row per delivered file, so the join never multiplies
    lines; Spark broadcasts it while its files are small and sort-merges
    beyond that, with AQE splitting a file that holds a large share of lines.
    """
    files = feed_files.select("file_id", F.col("file_path").alias("source_file"))
    return (weather_feed.join(files, "file_id", "left")
            .select(*RAW_COLUMNS, "source_file", *keep))


def read_landing_csv(spark: SparkSession, path: str, path_prefix: str | None = None,
                     stream: bool = False, reader=None, multi_line: bool = False) -> DataFrame:
    """Raw lines of the CSV files under ``path``, tagged with their file.

    Fields bind by position to the canonical header (each file's own header
    line is skipped), every value stays text, an empty field is NULL and a
    short line is padded with NULLs.  A quoted field may hold commas, doubled
    quotes and carriage returns.  Every line feed ends a record, so that Spark can
    split large files; with ``multi_line`` quoted fields may hold line feeds and
    lines may end in CR LF, but each file is then read by one task.
    ``source_file`` is the file's path, made relative by removing
    ``path_prefix`` when given.
    """
    if reader is None:
        reader = spark.readStream if stream else spark.read
    if not multi_line:
        reader = reader.option("lineSep", "\n")
    raw = (reader.schema(RAW_CSV_SCHEMA)
           .option("header", True)
           .option("enforceSchema", True)
           .option("mode", "PERMISSIVE")
           .option("multiLine", multi_line)
           .option("escape", '"')
           .option("recursiveFileLookup", True)
           .option("maxFileAge", "36500d")
           .option("pathGlobFilter", "*.csv")
           .csv(path))
    # Spark reports the path percent-encoded, with a plus sign left as it is.
    source = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    if path_prefix:
        # Match on the path alone: file URIs are spelled file:/ or file:/// by
        # different parts of Spark.
        marker = path_prefix.split("://")[-1].split(":", 1)[-1].strip("/") + "/"
        pos = F.instr(source, marker)
        source = F.when(pos > 0, source.substr(pos + F.lit(len(marker)), F.length(source))
                        ).otherwise(source)
    return raw.select(*RAW_COLUMNS, source.alias("source_file"))
