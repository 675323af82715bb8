"""Deterministic surrogate keys.

A key is the lower-case hex SHA-256 of its arguments' text joined by ``||``,
with NULL arguments skipped.  Doubles hash in Spark's own text form
(``-23.5``, ``1.0E-4``) with ``-0.0`` folded to ``0.0``; dates hash as
``yyyy-MM-dd``.  Keys depend only on the row, so any executor can compute
them in place without a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_SEPARATOR = "||"


def key_text(c: Column, data_type: T.DataType | None = None) -> Column:
    """Text a value contributes to a key; doubles fold -0.0 into 0.0."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return (c + F.lit(0.0)).cast("string")
    return c.cast("string")


def surrogate_key(*parts: Column) -> Column:
    """SHA-256 hex digest of the non-NULL parts joined by ``||``."""
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)
