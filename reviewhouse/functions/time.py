"""Time column expressions that do not depend on the session time zone.

Timestamps are instants; the warehouse reports them on the UTC calendar.
Deriving dates from epoch seconds (instead of ``to_date``) and parsing with an
explicit ``+0000`` offset keeps results identical whatever time zone the
calling session uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Accepted layouts of a textual timestamp: ISO with a blank or a 'T' between
# date and time, seconds precision, no zone (UTC is implied).
TIMESTAMP_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")


def parse_utc_timestamp(col: Column, patterns=TIMESTAMP_PATTERNS) -> Column:
    """Parse a string as a UTC timestamp; anything that does not match one of
    ``patterns`` exactly (including impossible days) gives NULL."""
    tagged = F.concat(col, F.lit(" +0000"))
    parsed = [F.try_to_timestamp(tagged, F.lit(p + " xx")) for p in patterns]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def epoch_days(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(epoch_days(ts))


def utc_hour(ts: Column) -> Column:
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def iso_weekday(date: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(date) + F.lit(1)


def iso_date(col: Column) -> Column:
    """Parse an ISO ``yyyy-MM-dd`` string to a date, NULL when it does not parse."""
    return F.try_to_date(col, "yyyy-MM-dd")


def utc_instant(day: str) -> Column:
    """The instant of UTC midnight starting ``day`` (ISO date), as a timestamp literal."""
    start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(start.timestamp())))
