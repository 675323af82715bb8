"""Standardize bronze rows into typed, labelled readings.

The steps run as one projection: canonical names (the parsed date becomes
``date``), spaces trimmed from every text, lower-cased ``state``,
``station_name`` and ``region``, the 20 numeric texts read as doubles with junk
becoming NULL, then the condition and alert labels.  Catalyst fuses the whole
chain into one stage next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlake.functions.dates import trim_spaces
from stormlake.functions.labels import (
    alert_type, humidity_category, severity, temp_category, wind_level,
)
from stormlake.schemas import (
    CANONICAL_COLUMNS, MEASURES, NUMERIC_COLUMNS, RAW_TO_CANONICAL, READING_COLUMNS,
)

LOWERCASE_COLUMNS = ["state", "station_name", "region"]


def rename_to_canonical(bronze: DataFrame) -> DataFrame:
    """Canonical names; the text date is dropped and ``parsed_date`` becomes ``date``.

    Columns the map does not know are kept after the canonical ones; absent
    ones are skipped.  Repeated names keep their first occurrence.
    """
    seen, firsts = set(), []
    for i, name in enumerate(bronze.columns):
        if name not in seen:
            seen.add(name)
            firsts.append(i)
    if len(firsts) < len(bronze.columns):
        positional = [f"_c{i}" for i in range(len(bronze.columns))]
        bronze = bronze.toDF(*positional).select(
            *[F.col(positional[i]).alias(bronze.columns[i]) for i in firsts])
    renamed = bronze.drop("data").withColumnsRenamed(
        {raw: canon for raw, canon in RAW_TO_CANONICAL.items()
         if raw != "data" and raw != canon})
    renamed = renamed.withColumnRenamed("parsed_date", "date")
    known = [c for c in CANONICAL_COLUMNS if c in renamed.columns]
    extra = [c for c in renamed.columns if c not in CANONICAL_COLUMNS]
    return renamed.select(*[F.col(f"`{c}`") for c in known + extra])


def trim_and_lowercase(renamed: DataFrame) -> DataFrame:
    """Trim spaces from every string column; lower-case state, station name and region."""
    updates = {}
    for field in renamed.schema.fields:
        if isinstance(field.dataType, T.StringType):
            value = trim_spaces(F.col(f"`{field.name}`"))
            if field.name in LOWERCASE_COLUMNS:
                value = F.lower(value)
            updates[field.name] = value
    return renamed.withColumns(updates)


def cast_measures(text: DataFrame) -> DataFrame:
    """Read measures, coordinates and elevation as doubles; text that is no number gives NULL."""
    return text.withColumns({c: F.col(c).try_cast("double")
                             for c in NUMERIC_COLUMNS if c in text.columns})


def classify(typed: DataFrame) -> DataFrame:
    """Add the temperature, humidity and wind classes, the alert and its severity."""
    t, h, w = F.col("temperature"), F.col("humidity"), F.col("wind_speed")
    alert = alert_type(t, h, w)
    return typed.withColumns({
        "temp_category": temp_category(t),
        "humidity_category": humidity_category(h),
        "wind_level": wind_level(w),
        "alert_type": alert,
        "severity": severity(alert),
    })


def relabel(readings: DataFrame) -> DataFrame:
    """Recompute the labels of readings whose measures changed."""
    return classify(readings.drop("temp_category", "humidity_category", "wind_level",
                                  "alert_type", "severity")).select(*READING_COLUMNS)


def standardize(bronze: DataFrame) -> DataFrame:
    """Bronze rows to the 33 columns of a standardized reading, one row per row."""
    out = classify(cast_measures(trim_and_lowercase(rename_to_canonical(bronze))))
    return out.select(*READING_COLUMNS)


def sentinels_as_null(readings: DataFrame, sentinel: float = -9999.0) -> DataFrame:
    """Read the failed-sensor code as missing in every measure, then relabel."""
    nulled = readings.withColumns({
        m: F.when(F.col(m) == sentinel, F.lit(None).cast("double")).otherwise(F.col(m))
        for m in MEASURES})
    return relabel(nulled)
