"""Silver and gold as named tables, replaced while others read them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormlake.operators.clean import apply_row_rules
from stormlake.operators.marts import gold_tables
from stormlake.operators.standardize import standardize
from stormlake.operators.star import FACT, ranged_silver_tables
from stormlake.plans.pipeline import join_star, mart_inputs
from stormlake.schemas import GOLD_SCHEMAS, SILVER_SCHEMAS
from stormlake.session import new_work_dir
from stormlake.sources.published import changed_rows, publish, read_published
from stormlake.sources.staging import drop_staged, stage


def publish_silver(spark: SparkSession, bronze: DataFrame, database: str) -> dict[str, int]:
    """Build the silver tables from bronze and publish them in ``database``; rows per table."""
    readings, staged = stage(spark, apply_row_rules(standardize(bronze)), "cleaned")
    try:
        return publish(spark, ranged_silver_tables(readings), database, new_work_dir(spark, "silver"), SILVER_SCHEMAS, {FACT})
    finally:
        drop_staged(spark, staged)


def publish_gold(spark: SparkSession, silver: str, gold: str) -> dict[str, int]:
    """Build the marts from the tables named in database ``silver`` and publish them in ``gold``."""
    with mart_inputs(spark, join_star(read_published(spark, silver, SILVER_SCHEMAS))) as wide:
        return publish(spark, gold_tables(wide), gold, new_work_dir(spark, "gold"), GOLD_SCHEMAS)


def refresh_published(spark: SparkSession, bronze: DataFrame, silver: str, gold: str) -> DataFrame:
    """Publish both layers anew from ``bronze``; per mart the rows added and removed.

    Marts that were not published before start out empty.
    """
    known = [name for name in GOLD_SCHEMAS if spark.catalog.tableExists(f"`{gold}`.`{name}`")]
    before = read_published(spark, gold, known)
    publish_silver(spark, bronze, silver)
    publish_gold(spark, silver, gold)
    after = read_published(spark, gold, GOLD_SCHEMAS)
    changes = [changed_rows(before.get(name, after[name].limit(0)), after[name])
               .select(F.lit(name).alias("table_name"), "*") for name in GOLD_SCHEMAS]
    return reduce(DataFrame.unionAll, changes)
