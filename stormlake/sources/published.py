"""Tables published under catalog names and replaced by switching the name.

Each publication writes a fresh folder and then points the table's name to it
in one catalog change.  A query by name reads the old or the new folder, never
a mix; a write that fails never reaches the name.  Old folders are left for
queries that began before the switch.
"""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from stormlake.sources.tables import write_layer


def publish(spark: SparkSession, frames: dict[str, DataFrame], database: str, folder: str,
            schemas: dict[str, T.StructType], ranged: Container[str] = ()) -> dict[str, int]:
    """Write every table below ``folder``, which must be new, then switch the names; rows per table.

    No name is switched before all tables are written.  ``ranged`` is as in ``write_layer``.
    """
    counts = write_layer(frames, folder, schemas, ranged)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in frames:
        qualified, location = f"`{database}`.`{name}`", f"{folder}/{name}"
        if spark.catalog.tableExists(qualified):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        else:
            spark.catalog.createTable(qualified, path=location, source="parquet", schema=schemas[name])
    return counts


def read_published(spark: SparkSession, database: str, names) -> dict[str, DataFrame]:
    """The named tables as published now; later publications do not change these frames."""
    return {name: spark.table(f"`{database}`.`{name}`") for name in names}


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: both row counts, and the rows that only one side has, copy by copy.

    Rows are compared over all columns of ``before``; NULL equals NULL and NaN
    equals NaN.  A row held three times before and five times after adds two.
    """
    columns = [F.col(f"`{c}`") for c in before.columns]
    side = before.select(*columns, F.lit(-1).alias("_side")).unionAll(after.select(*columns, F.lit(1).alias("_side")))
    surplus = side.groupBy(*columns).agg(
        F.count_if(F.col("_side") < 0).alias("_before"), F.count_if(F.col("_side") > 0).alias("_after"))
    more = F.col("_after") - F.col("_before")
    totals = {"rows_before": F.col("_before"), "rows_after": F.col("_after"),
              "rows_added": F.greatest(more, F.lit(0)), "rows_removed": F.greatest(-more, F.lit(0))}
    return surplus.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in totals.items()))
