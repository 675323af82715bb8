"""Declared tables: checked by name, cast to their types, replaced in full.

A layer is a folder with one Parquet table per name.  Overwriting a table
first checks that every declared column is present (a missing column is an
error, never a silent NULL), matches columns by name, casts them to the
declared types, orders the rows by the table's declared sort keys and writes
ZSTD-compressed Parquet.  Plain Parquet replacement is not atomic and keeps no
history; a reader that runs during a rewrite may see a partial table.
"""

from __future__ import annotations

import uuid
from collections.abc import Container

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlake.schemas import SORT_KEYS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to their declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"frame lacks declared columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def overwrite_table(df: DataFrame, path: str, schema: T.StructType,
                    sort_keys: list[str] | None = None, ranged: bool = False) -> int:
    """Replace the table at ``path`` with ``df``; returns the rows written.

    ``ranged`` says that the partitions of ``df`` already hold ascending ranges of
    the first sort key, so they are sorted without another shuffle.

    The row count is observed while the rows are written, so it costs no
    second pass over the data.
    """
    out = conform(df, schema)
    if sort_keys:
        out = out.sortWithinPartitions(*sort_keys) if ranged else out.orderBy(*sort_keys)
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    out = out.observe(seen, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return int(seen.get["rows"])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a declared table; an absent table is an error."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a declared table; an absent one has no rows."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def write_layer(frames: dict[str, DataFrame], root: str, schemas: dict[str, T.StructType],
                ranged: Container[str] = ()) -> dict[str, int]:
    """Overwrite each named table below ``root``; returns rows written per table.

    ``ranged`` names the frames whose partitions hold ascending ranges of their first sort key.
    """
    counts = {}
    for name, df in frames.items():
        counts[name] = overwrite_table(df, f"{root}/{name}", schemas[name], SORT_KEYS.get(name), name in ranged)
    return counts


def read_layer(spark: SparkSession, root: str,
               schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Every declared table of a layer folder."""
    return {name: read_table(spark, f"{root}/{name}", schema)
            for name, schema in schemas.items()}


def try_read_table(spark: SparkSession, path: str, schema: T.StructType):
    """A table and no error, or no table and the failure message."""
    try:
        return read_table(spark, path, schema), None
    except AnalysisException as err:
        return None, str(err).splitlines()[0]


def declare_layer(spark: SparkSession, database: str, root: str,
                  schemas: dict[str, T.StructType]) -> list[str]:
    """Declare a layer once: a catalog database and one Parquet table per declared schema.

    A table folder that does not exist yet is created empty with its declared
    schema (ZSTD); tables and folders already present are left as they are, so
    declaring twice changes nothing.  Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, schema in schemas.items():
        path = f"{root}/{name}"
        _, missing = try_read_table(spark, path, schema)
        if missing is not None:
            (spark.createDataFrame([], schema).write.mode("ignore")
             .option("compression", "zstd").parquet(path))
        qualified = f"{database}.{name}"
        if not spark.catalog.tableExists(qualified):
            spark.catalog.createTable(qualified, path=path, source="parquet", schema=schema)
        names.append(qualified)
    return names
