"""Cleaning rules over standardized readings.

Exact repeats are removed first, then three row filters: required fields,
non-negative measures and plausible ranges.  The filters are deterministic per
row, so Catalyst moves them below the dedup and only surviving rows are
shuffled.  ``clean`` drops the other rows without a trace; ``dropped_readings``
gives them back with the columns at fault.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlake.operators.standardize import sentinels_as_null
from stormlake.schemas import READING_COLUMNS

REQUIRED_COLUMNS = ["date", "hour", "station_code"]
NON_NEGATIVE_COLUMNS = ["rainfall_hourly", "pressure", "solar_radiation", "humidity",
                        "wind_speed"]
RANGES = {"temperature": (-20.0, 60.0), "humidity": (0.0, 100.0)}


#: Whole readings that one task compares or sorts at a time: a few hundred MB of memory.
ROWS_PER_TASK = 250_000


def tasks_for(*tables: DataFrame) -> int | None:
    """How many tasks to deal the rows of ``tables`` to, so that none has much more than ``ROWS_PER_TASK``.

    None leaves the number to Spark, as the rows are few for the cores there are.
    Counting stored tables reads only Parquet footers.
    """
    tasks = math.ceil(sum(t.count() for t in tables) / ROWS_PER_TASK)
    return tasks if tasks > tables[0].sparkSession.sparkContext.defaultParallelism else None


def _dealt(readings: DataFrame, columns: Sequence[str], tasks: int | None) -> DataFrame:
    """Rows dealt to tasks by those of ``columns`` that are no floating-point numbers.

    Few readings repeat, so combining them before the shuffle saves little of it
    and makes every reading task hold all its rows in memory.
    """
    keys = [f"`{c}`" for c, kind in readings.select(*[f"`{c}`" for c in columns]).dtypes if kind not in ("double", "float")]
    if not keys:
        return readings
    return readings.repartition(tasks, *keys) if tasks else readings.repartition(*keys)


def dedup_exact(readings: DataFrame, dealt_by: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """One row per distinct row over every column (NULL equals NULL, NaN equals NaN).

    With ``dealt_by`` the rows are dealt to tasks by these columns only, so a later
    step that groups by them needs no shuffle of its own.  ``tasks`` is the number
    of tasks, as ``tasks_for`` finds it; without it the session's settings decide
    how many rows a task has to hold.
    """
    return _dealt(readings, dealt_by or readings.columns, tasks).dropDuplicates()


def filter_required(readings: DataFrame) -> DataFrame:
    """Keep rows with a date, an hour and a station code; empty text counts as present."""
    return readings.dropna(subset=REQUIRED_COLUMNS)


def filter_non_negative(readings: DataFrame) -> DataFrame:
    """Drop rows with a negative value in a measure that cannot be negative; NULL and NaN pass."""
    cond = F.lit(True)
    for c in NON_NEGATIVE_COLUMNS:
        cond = cond & (F.col(c).isNull() | (F.col(c) >= 0))
    return readings.filter(cond)


def filter_ranges(readings: DataFrame) -> DataFrame:
    """Keep rows whose temperature and humidity lie in their inclusive ranges; NULL and NaN fail."""
    cond = F.lit(True)
    for c, (low, high) in RANGES.items():
        cond = cond & F.col(c).between(low, high)
    return readings.filter(cond)


def apply_row_rules(readings: DataFrame) -> DataFrame:
    """The three row filters, in their usual order."""
    return filter_ranges(filter_non_negative(filter_required(readings)))


def clean(readings: DataFrame, dealt_by: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Remove exact repeats, then apply the row rules; the other arguments are as in ``dedup_exact``."""
    return apply_row_rules(dedup_exact(readings, dealt_by, tasks))


def faulty_columns() -> Column:
    """Names of all columns that break a row rule, in alphabetical order."""
    faults = {c: F.col(c).isNull() for c in REQUIRED_COLUMNS}
    faults |= {c: F.col(c) < 0 for c in NON_NEGATIVE_COLUMNS}
    faults |= {c: ~F.coalesce(F.col(c).between(low, high), F.lit(False)) for c, (low, high) in RANGES.items()}
    return F.array_compact(F.array(*(F.when(faults[c], F.lit(c)) for c in sorted(faults))))


def dropped_readings(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """The distinct rows that ``clean`` drops, each with its ``faulty_columns``."""
    return (dedup_exact(readings, tasks=tasks).withColumn("faulty_columns", faulty_columns())
            .where(F.size("faulty_columns") > 0))


def clean_sentinels_as_null(readings: DataFrame, sentinel: float = -9999.0, tasks: int | None = None) -> DataFrame:
    """Opt-in: read the failed-sensor code as NULL and relabel before cleaning."""
    return clean(sentinels_as_null(readings, sentinel), tasks=tasks)


def dedup_by_reading(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Opt-in: one row per reading regardless of the file it came in.

    Rows equal in every column but ``source_file`` collapse to one, keeping the
    least path.
    """
    keys = [c for c in READING_COLUMNS if c != "source_file"]
    return (_dealt(readings, keys, tasks).groupBy(*keys)
            .agg(F.min("source_file").alias("source_file"))
            .select(*READING_COLUMNS))


def clean_by_reading(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Opt-in cleaning with reading-level dedup, then the usual row rules."""
    return apply_row_rules(dedup_by_reading(readings, tasks))
