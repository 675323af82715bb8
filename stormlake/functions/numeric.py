"""Order-independent sums and means, and rounding on the shortest decimal form.

A double sum depends on the order in which partitions meet, so the same data
split differently can flip the last digit and, after rounding, a whole
decimal place.  The marts therefore add finite readings as decimals: every
double whose shortest text has at most 12 decimals and whose magnitude is
below 10^12 converts exactly, sums exactly, and rounds half up on the true
decimal value (1.005 to two places is 1.01).  Other values (NaN, infinities,
huge or very fine numbers) are summed as doubles beside them and added at the
end, which keeps Spark's NaN and infinity semantics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(38,12)"
EXACT_LIMIT = 1e12


def _as_exact(c: Column) -> Column:
    """The value as an exact decimal, or NULL when it has no exact form."""
    d = c.try_cast(EXACT_TYPE)
    return F.when((F.abs(c) < EXACT_LIMIT) & (d.cast("double") == c), d)


def _rest(c: Column) -> Column:
    """Aggregate: sum of the values without an exact form, or NULL if there are none."""
    return F.sum(F.when(_as_exact(c).isNull(), c))


def exact_sum(c: Column) -> Column:
    """Aggregate: sum of a double column, independent of summation order."""
    exact = F.sum(_as_exact(c)).cast("double")
    return F.coalesce(F.coalesce(exact, F.lit(0.0)) + _rest(c), exact)


def exact_mean(c: Column) -> Column:
    """Aggregate: mean of a double column, independent of summation order."""
    return F.when(_rest(c).isNotNull(), exact_sum(c) / F.count(c)) \
        .otherwise(F.avg(_as_exact(c)).cast("double"))


def rounded_sum(c: Column, places: int) -> Column:
    """Aggregate: sum rounded half up to ``places`` decimals."""
    return F.when(_rest(c).isNotNull(), F.round(exact_sum(c), places)) \
        .otherwise(F.round(F.sum(_as_exact(c)), places).cast("double"))


def rounded_mean(c: Column, places: int) -> Column:
    """Aggregate: mean rounded half up to ``places`` decimals."""
    return F.when(_rest(c).isNotNull(), F.round(exact_mean(c), places)) \
        .otherwise(F.round(F.avg(_as_exact(c)), places).cast("double"))


def double_text(c: Column) -> Column:
    """Spark's text form of a double (``90.0``, ``1.0E-4``)."""
    return c.cast("double").cast("string")
