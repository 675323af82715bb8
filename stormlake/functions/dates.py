"""Scrubbing and strict parsing of the feed's date and hour text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four, two and two ASCII digits; anything looser is not a feed date.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Hour texts that name a whole hour: 'HH:00' or 'HHMM UTC' with minutes 00.
HOUR_SHAPE = r"^([01][0-9]|2[0-3])(:00|00 UTC)\z"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(c)


def scrub_date_text(c: Column) -> Column:
    """Delete every tab, CR and LF, then trim spaces."""
    return F.trim(F.regexp_replace(c, r"[\t\r\n]", ""))


def strict_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; any other shape or an impossible day gives NULL."""
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def reading_time(date: Column, hour: Column) -> Column:
    """Timestamp (without zone) of a reading, or NULL for an hour text that is not whole."""
    hh = F.regexp_extract(hour, HOUR_SHAPE, 1)
    return F.when(
        hour.rlike(HOUR_SHAPE),
        F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                             hh.cast("int"), F.lit(0), F.lit(0)),
    )
