"""Long-term temperature trends from the monthly climate mart.

The trend is the median of the slopes between all years of the same calendar
month (Theil-Sen), and its significance comes from the seasonal Kendall test.  Both
compare a month only with itself, so seasons and missing months do not bias them, and
single odd months hardly move them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def temperature_trend(monthly: DataFrame) -> DataFrame:
    """Per region and state: pairs of years, rises and falls, trend per decade and z-score.

    ``monthly`` has a row per region, state, year and month.  Its rounded means count as
    whole tenths of a degree, so opposite slopes cancel exactly.  A place has at
    most one row per calendar month and year, so the pairs are bounded by the years on record.
    """
    season = ["region", "state", "month"]
    rows = (monthly.where(F.col("region").isNotNull() & F.col("state").isNotNull())
            .select(*season, "year", F.round(F.col("avg_temp_monthly") * 10).cast("long").alias("tenths")))
    years = F.array_sort(F.collect_list(F.struct("year", "tenths")))
    n = F.size("years").cast("long")
    seasons = rows.groupBy(*season).agg(years.alias("years")).withColumn("spread", n * (n - 1) * (2 * n + 5))
    # Tenths per year are degrees per decade.
    slopes = F.flatten(F.transform("years", lambda a: F.transform(
        F.filter("years", lambda b: b["year"] > a["year"]),
        lambda b: (b["tenths"] - a["tenths"]) / (b["year"] - a["year"]))))
    # The spread of a month is counted once, on its first slope.
    pairs = (seasons.select("region", "state", "spread", F.posexplode(slopes).alias("at", "slope"))
             .withColumn("spread", F.when(F.col("at") == 0, F.col("spread"))))
    found = pairs.groupBy("region", "state").agg(
        F.count("*").cast("int").alias("pairs"),
        F.count_if(F.col("slope") > 0).cast("int").alias("rises"),
        F.count_if(F.col("slope") < 0).cast("int").alias("falls"),
        F.median("slope").alias("trend_per_decade"),
        F.sum("spread").alias("spread"))
    lead = F.col("rises") - F.col("falls")
    return found.select("region", "state", "pairs", "rises", "falls", "trend_per_decade",
                        ((lead - F.signum(lead)) / F.sqrt(F.col("spread") / 18)).alias("z_score"))
