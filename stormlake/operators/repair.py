"""Repairs of the bronze layer and its quarantine: undone repeats and recovered lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stormlake.functions.dates import scrub_date_text, strict_date, trim_spaces
from stormlake.operators.ingest import is_valid

#: Dates written as year-month-day without leading zeros, or as dd/MM/yyyy.
SHORT_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
DAY_FIRST_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"

#: Euclid's algorithm ends within so many steps for any two numbers below 10^12.
_DIVISIONS = 60


def _common_divisor(a: Column, b: Column) -> Column:
    def divide(pair, _):
        return F.when(pair["b"] == 0, pair).otherwise(F.struct(pair["b"].alias("a"), (pair["a"] % pair["b"]).alias("b")))
    start = F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_DIVISIONS)), start, divide)["a"]


def greatest_common_divisor(counts: Column) -> Column:
    """The greatest number that divides every number of an array of positive counts."""
    return F.aggregate(counts, F.lit(0).cast("long"), _common_divisor)


def row_copies(bronze: DataFrame) -> DataFrame:
    """Each distinct row once, with its number of ``copies``."""
    return bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("copies"))


def undo_repeated_loads(copies: DataFrame) -> DataFrame:
    """Bronze rows without whole-file repeats, from ``row_copies`` of the layer.

    A file was loaded as often as the greatest number that divides the copies of
    all its rows.  A line written twice in a file that was loaded once stays twice.
    A file has few different numbers of copies, so collecting these is bounded by
    the square root of its rows.
    """
    loads = copies.groupBy("source_file").agg(greatest_common_divisor(F.collect_set("copies")).alias("loads")) \
        .where("loads > 1").withColumnRenamed("source_file", "_file")
    kept = F.expr("copies div coalesce(loads, 1)")
    rows = copies.join(loads, F.col("source_file").eqNullSafe(F.col("_file")), "left")
    once = [c for c in copies.columns if c != "copies"]
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), kept))).select(*once)


def rewritten_date(text: Column) -> Column:
    """A date text as ``yyyy-MM-dd`` if it names a real day in one of the known spellings, else NULL."""
    def spelled(shape: str, year: int, month: int, day: int) -> Column:
        def part(group):
            return F.lpad(F.regexp_extract(text, shape, group), 2, "0")
        return F.when(text.rlike(shape), F.concat_ws("-", F.regexp_extract(text, shape, year), part(month), part(day)))
    found = F.coalesce(spelled(SHORT_DATE, 1, 2, 3), spelled(DAY_FIRST_DATE, 3, 2, 1))
    return F.when(strict_date(found).isNotNull(), found)


def settled_regions(accepted: DataFrame) -> DataFrame:
    """``(file_id, settled)``: the region that all accepted lines of a file share, in lower case."""
    region = F.lower(trim_spaces(F.col("region")))
    return accepted.groupBy("file_id").agg(F.min(region).alias("settled"), F.max(region).alias("_last")) \
        .where("settled = _last").drop("_last")


def repair_rejected(rejected: DataFrame, settled: DataFrame) -> DataFrame:
    """Rejected lines with a ``repaired`` flag; repaired ones pass the ingest rule.

    ``rejected`` has a ``file_id`` besides its bronze columns.  A line is repaired
    if its date is only spelled differently and its region is given or settled by
    the accepted lines of its file.  Other lines are returned as they are.
    """
    data = scrub_date_text(F.col("data"))
    region = F.when(trim_spaces(F.col("region")) != "", trim_spaces(F.col("region")))
    new = F.struct(F.coalesce(rewritten_date(data), data).alias("data"), F.coalesce(region, "settled").alias("region"))
    joined = rejected.join(settled, "file_id", "left").withColumn("_new", new)
    day = strict_date(F.col("_new.data"))
    joined = joined.withColumn("repaired", is_valid(day, F.col("_new.region")))
    fixed = {"data": F.col("_new.data"), "region": F.col("_new.region"), "parsed_date": day}
    return joined.withColumns({c: F.when(F.col("repaired"), v).otherwise(F.col(c)) for c, v in fixed.items()}) \
        .select(*rejected.columns, "repaired")
