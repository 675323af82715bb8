"""The bronze layer: accepted raw rows, one folder per region value.

Bronze is always read with its declared 29-column schema, never inferred from
one file's footer: regions stay text (``01`` and ``1`` stay distinct), a layer
with extra columns in some files still reads, and an empty or missing layer
gives zero rows instead of an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormlake.schemas import BRONZE_SCHEMA, QUARANTINE_SCHEMA
from stormlake.sources.tables import read_or_empty


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Every stored bronze row, repeats kept, with the declared schema."""
    return read_or_empty(spark, path, BRONZE_SCHEMA)


def bronze_layer(stored: DataFrame, ingested: DataFrame | None = None) -> DataFrame:
    """The bronze layer as the union of stored rows and newly accepted rows."""
    stored = stored.select(*BRONZE_SCHEMA.names)
    if ingested is None:
        return stored
    return stored.unionByName(ingested.select(*BRONZE_SCHEMA.names))


def append_bronze(valid: DataFrame, path: str) -> None:
    """Append accepted rows, partitioned by their region text."""
    (valid.select(*BRONZE_SCHEMA.names)
     .write.mode("append")
     .option("compression", "zstd")
     .partitionBy("region")
     .parquet(path))


def append_quarantine(invalid: DataFrame, path: str) -> None:
    """Append rejected rows with their reason and ingestion time, unpartitioned."""
    (invalid.select(*QUARANTINE_SCHEMA.names)
     .write.mode("append")
     .option("compression", "zstd")
     .parquet(path))
