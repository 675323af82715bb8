"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words from its weight.  Whole epochs of a source
come first; what is left of the budget is filled by an Efraimidis-Spirakis
sample: every document draws an exponential key, divided by its quality weight,
and documents are taken by ascending key until their running size reaches the
budget.  Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stormlake.sources.staging import stage

#: Weights of the sources in code point order, repeated; a null source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source is read more often than this.
MAX_EPOCHS = 3
#: The plan of up to so many sources (about 100 bytes each) is broadcast; a longer one is joined by a shuffle.
BROADCAST_SOURCES = 100_000
#: Intervals of the keys of one source whose sizes are summed before documents are ranked.
KEY_BINS = 65_536

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``target`` words per source from one ``(source, source_size)`` row each.

    The targets share the total by weight, but none exceeds ``max_epochs`` times
    its source; the excess goes to the others by weight until none is above.
    Sources reach their limit in the order of limit per weight, so running sums
    in that order give the level at which the others share the rest.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1)
    limits = sizes.withColumn("weight", weight).withColumn("most", (max_epochs * F.col("source_size")).cast("double"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = limits.withColumn("level", left / sharing)
    # The first source that stays below its limit sets the level for all after it.
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(
        F.col("most") / F.col("weight"), "level"))).over(everything)["level"]
    return level.withColumn("target", F.least("most", F.coalesce(open_level * F.col("weight"), F.col("most")))) \
        .select("source", "source_size", "target")


def mix(docs: DataFrame, size: Column, quality: Column | None = None, id_col: str = "doc_id",
        source_col: str = "source", weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
        seed: int = 0, key_bins: int = KEY_BINS) -> DataFrame:
    """Per document ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the whole document, from 0 to
    ``max_epochs``.  Keys are drawn from the id and ``seed``, so reruns agree;
    a repeated id repeats its decision.  Null sizes count as 0 and documents of size
    0 are taken with their source's full epochs only.  ``quality`` scales the
    chance of the fractional part; null or non-positive weights count as 1 and
    a tiny one, respectively.  No rows give no rows.

    Sizes are summed per source and key interval with map-side combining.  Only
    the interval in which the budget ends has its documents ranked, so no task
    has to hold or sort a source.
    """
    uniform = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weight = F.greatest(F.coalesce(quality if quality is not None else F.lit(1.0), F.lit(1.0)), F.lit(1e-9))
    keyed = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"), (-F.log(uniform) / weight).alias("key")) \
        .withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * key_bins))
    keyed, _ = stage(docs.sparkSession, keyed, "keyed")  # the texts are read once

    bins = keyed.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, max_epochs) \
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)) \
        .withColumn("room", F.col("target") - F.col("epochs") * F.col("source_size"))
    through = Window.partitionBy("source").orderBy("bin")
    last = bins.withColumn("sum", F.sum("bin_size").over(through)) \
        .join(targets.select(F.col("source").alias("of"), "room"), F.col("source").eqNullSafe(F.col("of"))) \
        .where("sum > room").groupBy("source") \
        .agg(F.min("bin").alias("last_bin"), F.min(F.col("sum") - F.col("bin_size")).alias("taken_before"))
    plan = targets.join(last.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left") \
        .select(F.col("source").alias("of"), "source_size", "target", "epochs", "room", "last_bin", "taken_before")

    plan, _ = stage(docs.sparkSession, plan, "source-plan")
    small = plan.count() <= BROADCAST_SOURCES
    planned = keyed.join(F.broadcast(plan) if small else plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    columns = ["doc_id", "source", "size", "source_size", "target"]
    at_end = F.col("bin") == F.col("last_bin")
    clear = planned.where(~F.coalesce(at_end, F.lit(False))).withColumn(
        "copies", F.col("epochs") + F.coalesce(((F.col("bin") < F.col("last_bin")) & (F.col("size") > 0)).cast("int"), F.lit(0)))
    # A document is taken if more than half of it fits.
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id"))
    ranked = planned.where(at_end).withColumn("end", F.col("taken_before") + so_far).withColumn(
        "copies", F.col("epochs") + ((F.col("end") - F.col("size") / 2 < F.col("room")) & (F.col("size") > 0)).cast("int"))
    return clear.select(*columns, F.col("copies").cast("int").alias("copies")) \
        .unionByName(ranked.select(*columns, F.col("copies").cast("int").alias("copies")))
