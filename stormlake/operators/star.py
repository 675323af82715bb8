"""The silver star schema: four dimensions, one fact, and the wide view.

Every surrogate key is a hash of natural columns of the same row, so the fact
computes its keys in place instead of looking them up by four joins.  The
location key is NULL whenever ``state``, ``latitude`` or ``longitude`` is NULL,
exactly the rows a lookup by plain equality would miss.  Dimensions are the
distinct natural tuples of the cleaned readings; they grow with stations and
hours, not with readings, and partial aggregation keeps their shuffles small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlake.functions.keys import key_text, surrogate_key
from stormlake.functions.labels import season
from stormlake.operators.clean import tasks_for
from stormlake.operators.standardize import classify
from stormlake.schemas import LABEL_COLUMNS, SILVER_SCHEMAS

LOCATION_COLUMNS = ["station_code", "region", "state", "latitude", "longitude"]
CALENDAR_COLUMNS = ["date", "hour"]
CONDITION_COLUMNS = ["temp_category", "humidity_category", "wind_level"]
ALERT_COLUMNS = ["alert_type", "severity"]

FACT = "fact_hourly_observation"

_DOUBLE = T.DoubleType()


def _coord(name: str) -> Column:
    return F.col(name) + F.lit(0.0)


def location_key(nullable_lookup: bool = True) -> Column:
    """H(station_code, state, region, latitude, longitude), state before region.

    With ``nullable_lookup`` the key is NULL when state, latitude or longitude is
    NULL, as a lookup by equality would leave it; otherwise NULLs are skipped.
    """
    key = surrogate_key(F.col("station_code"), F.col("state"), F.col("region"),
                        key_text(F.col("latitude"), _DOUBLE),
                        key_text(F.col("longitude"), _DOUBLE))
    if not nullable_lookup:
        return key
    complete = (F.col("station_code").isNotNull() & F.col("state").isNotNull()
                & F.col("region").isNotNull() & F.col("latitude").isNotNull()
                & F.col("longitude").isNotNull())
    return F.when(complete, key)


def date_time_key() -> Column:
    """H(date, hour), the date as yyyy-MM-dd."""
    return surrogate_key(F.col("date").cast("string"), F.col("hour"))


def condition_key() -> Column:
    return surrogate_key(*[F.col(c) for c in CONDITION_COLUMNS])


def alert_key() -> Column:
    return surrogate_key(*[F.col(c) for c in ALERT_COLUMNS])


def dim_location(cleaned: DataFrame) -> DataFrame:
    """Each distinct station tuple with its key; NULL is a value, -0.0 equals 0.0."""
    tuples = cleaned.select(
        "station_code", "region", "state",
        _coord("latitude").alias("latitude"), _coord("longitude").alias("longitude"),
    ).distinct()
    return tuples.select(location_key(nullable_lookup=False).alias("location_key"),
                         *LOCATION_COLUMNS)


def dim_date_time(cleaned: DataFrame, southern: bool = False) -> DataFrame:
    """Each observed (date, hour text) with calendar parts, season and key; no gaps filled."""
    pairs = cleaned.select(*CALENDAR_COLUMNS).distinct()
    month = F.month("date")
    return pairs.select(
        date_time_key().alias("date_time_key"), "date", "hour",
        F.dayofmonth("date").alias("day"), month.alias("month"),
        F.year("date").alias("year"), season(month, southern).alias("season"))


def dim_weather_condition(cleaned: DataFrame) -> DataFrame:
    """Each observed label triple (at most 27) with its key."""
    return (cleaned.select(*CONDITION_COLUMNS).distinct()
            .select(condition_key().alias("condition_key"), *CONDITION_COLUMNS))


def dim_alert(cleaned: DataFrame) -> DataFrame:
    """Each observed alert type with its severity (at most 4) and key."""
    return (cleaned.select(*ALERT_COLUMNS).distinct()
            .select(alert_key().alias("alert_key"), *ALERT_COLUMNS))


def with_keys(cleaned: DataFrame) -> DataFrame:
    """Cleaned readings plus their four dimension keys and the fact key, computed in place."""
    keyed = cleaned.withColumns({
        "date_time_key": date_time_key(),
        "location_key": location_key(),
        "condition_key": condition_key(),
        "alert_key": alert_key(),
    })
    return keyed.withColumn(
        "fact_key", surrogate_key(F.col("observation_id"), F.col("date_time_key"),
                                  F.col("location_key")))


def fact_hourly_observation(cleaned: DataFrame) -> DataFrame:
    """One fact per cleaned reading: keys, lineage and the 17 measures.

    One reading delivered in two files gives two facts with one ``fact_key``.
    """
    return with_keys(cleaned).select(*SILVER_SCHEMAS["fact_hourly_observation"].names)


def ranged_facts(readings: DataFrame) -> DataFrame:
    """The facts of the distinct readings, dealt to tasks in ascending ranges of ``date_time_key``.

    Sorted within its tasks, the result is in order as a whole.  Repeated readings
    have one calendar key and so meet in one task: a single shuffle serves the
    removal of repeats and the order, and it carries the readings' own columns,
    from which the long key texts are computed afterwards.  The readings should be
    stored ones, as they are counted to find the number of tasks.
    """
    start = F.conv(F.substring(date_time_key(), 1, 7), 16, 10).cast("int")
    tasks = tasks_for(readings)
    dealt = readings.drop(*LABEL_COLUMNS).withColumn("_start", start) \
        .repartitionByRange(*([tasks] if tasks else []), "_start")
    return fact_hourly_observation(classify(dealt.distinct()))


def silver_tables(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The five silver tables, all derived from one cleaned frame."""
    return {
        "dim_location": dim_location(cleaned),
        "dim_date_time": dim_date_time(cleaned),
        "dim_weather_condition": dim_weather_condition(cleaned),
        "dim_alert": dim_alert(cleaned),
        "fact_hourly_observation": fact_hourly_observation(cleaned),
    }


def ranged_silver_tables(readings: DataFrame) -> dict[str, DataFrame]:
    """The silver tables of readings that may hold exact repeats, the facts as ``ranged_facts``.

    Repeats change no dimension, so only the facts have them removed.
    """
    return silver_tables(readings) | {FACT: ranged_facts(readings)}


STAR_COLUMNS = (
    SILVER_SCHEMAS["fact_hourly_observation"].names
    + LOCATION_COLUMNS
    + ["date", "hour", "day", "month", "year", "season"]
    + CONDITION_COLUMNS + ALERT_COLUMNS
)


def sized_broadcast(dim: DataFrame, max_rows: int | None) -> DataFrame:
    """Mark a dimension for broadcast when it holds at most ``max_rows`` rows.

    With ``max_rows`` None the choice is left to Spark's size estimate and
    broadcast threshold.  Counting a stored dimension reads only Parquet footers.
    """
    if max_rows is None:
        return dim
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def star_join(fact: DataFrame, dim_loc: DataFrame, dim_dt: DataFrame,
              dim_cond: DataFrame, dim_al: DataFrame,
              broadcast_max_rows: int | None = None) -> DataFrame:
    """Every fact with its dimension attributes, matched on the surrogate keys.

    Left joins keep every fact; a NULL or unmatched key gives NULL attributes.
    The condition and alert dimensions hold at most 27 and 4 rows and are always
    broadcast.  Location and calendar grow with stations and hours, not with
    readings: with ``broadcast_max_rows`` they are broadcast when their counted
    size is at most that many rows, otherwise (and without it) Spark broadcasts
    them under its size threshold and falls back to a sort-merge join above it.
    """
    out = (fact
           .join(sized_broadcast(dim_loc, broadcast_max_rows), "location_key", "left")
           .join(sized_broadcast(dim_dt, broadcast_max_rows), "date_time_key", "left")
           .join(F.broadcast(dim_cond), "condition_key", "left")
           .join(F.broadcast(dim_al), "alert_key", "left"))
    return out.select(*STAR_COLUMNS)


def wide_view(cleaned: DataFrame) -> DataFrame:
    """The star-join rows computed in place from cleaned readings, with no join.

    Equal to ``star_join`` over the silver tables built from the same readings:
    the location attributes are NULL exactly where the location key is, and the
    calendar parts come from the date itself.
    """
    keyed = with_keys(cleaned)
    located = F.col("location_key").isNotNull()
    month = F.month("date")
    return keyed.select(
        *SILVER_SCHEMAS["fact_hourly_observation"].names,
        *[F.when(located, F.col(c) if c not in ("latitude", "longitude") else _coord(c))
          .alias(c) for c in LOCATION_COLUMNS],
        "date", "hour", F.dayofmonth("date").alias("day"), month.alias("month"),
        F.year("date").alias("year"), season(month).alias("season"),
        *CONDITION_COLUMNS, *ALERT_COLUMNS)


def key_lookup(cleaned: DataFrame, dim_loc: DataFrame, dim_dt: DataFrame) -> DataFrame:
    """Each cleaned reading's location and calendar keys, found by natural-column equality."""
    loc = dim_loc.select("location_key", *LOCATION_COLUMNS)
    cal = dim_dt.select("date_time_key", *CALENDAR_COLUMNS)
    return (cleaned
            .join(loc, LOCATION_COLUMNS, "left")
            .join(cal, CALENDAR_COLUMNS, "left")
            .select("observation_id", "source_file", "station_code", "date", "hour",
                    "location_key", "date_time_key"))


FOREIGN_KEYS = [
    ("date_time_key", "dim_date_time"),
    ("location_key", "dim_location"),
    ("condition_key", "dim_weather_condition"),
    ("alert_key", "dim_alert"),
]


def key_integrity(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: NULL fact keys, keys absent from the dimension, keys it holds twice.

    Each dimension is first reduced to key multiplicities, then the fact is
    scanned once with all four lookups and counted in a single aggregation.
    """
    scan = fact.select(*[k for k, _ in FOREIGN_KEYS])
    aggs = []
    for key, dim_name in FOREIGN_KEYS:
        mult = (dims[dim_name].groupBy(key).agg(F.count(F.lit(1)).alias(f"_n_{key}")))
        scan = scan.join(mult, key, "left")
        k, n = F.col(key), F.col(f"_n_{key}")
        aggs += [F.count_if(k.isNull()).alias(f"{key}__null"),
                 F.count_if(k.isNotNull() & n.isNull()).alias(f"{key}__unresolved"),
                 F.count_if(n > 1).alias(f"{key}__multi")]
    totals = scan.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(key).alias("key_name"),
                 F.col(f"{key}__null").alias("null_rows"),
                 F.col(f"{key}__unresolved").alias("unresolved_rows"),
                 F.col(f"{key}__multi").alias("multi_rows"))
        for key, _ in FOREIGN_KEYS])
    return totals.select(F.inline(rows))
