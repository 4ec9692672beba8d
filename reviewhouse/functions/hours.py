"""Opening-hours expressions.

A day's hours are a string ``'H:M-H:M'`` (24-hour clock, no zero padding).
A close at or before the open time wraps past midnight, so ``'0:0-0:0'``
means open around the clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

# Hours 0-23 and minutes 0-59, one or two digits each.
DAY_HOURS_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9])-([01]?[0-9]|2[0-3]):([0-5]?[0-9])\z"


def _part(day: Column, idx: int) -> Column:
    return F.regexp_extract(day, DAY_HOURS_PATTERN, idx).cast("int")


def is_parsable(day: Column) -> Column:
    return F.coalesce(day.rlike(DAY_HOURS_PATTERN), F.lit(False))


def open_minute(day: Column) -> Column:
    """Minute of the day the business opens, NULL if the string does not parse."""
    return F.when(is_parsable(day), _part(day, 1) * 60 + _part(day, 2))


def close_minute(day: Column) -> Column:
    return F.when(is_parsable(day), _part(day, 3) * 60 + _part(day, 4))


def wraps(day: Column) -> Column:
    """True when the interval runs past midnight (close at or before open)."""
    return close_minute(day) <= open_minute(day)


def open_minutes(day: Column) -> Column:
    """Minutes open that day; 0 for NULL or unparsable strings."""
    span = close_minute(day) - open_minute(day)
    return F.coalesce(F.when(span > 0, span).otherwise(span + MINUTES_PER_DAY), F.lit(0))
