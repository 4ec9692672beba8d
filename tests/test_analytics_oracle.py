"""Analytics and data-quality jobs equal their reference SQL on the small
tables and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from reviewhouse import jobs
from reviewhouse.plans import analytics, quality, reports

from oracle import assert_same


def test_open_at_other_times(spark, sf001):
    for weekday, time in [("Monday", "0:30"), ("Sunday", "12:00"), ("Friday", "23:59")]:
        assert_same(jobs.open_at_time(spark, sf001, weekday, time), analytics.open_at_time_sql(weekday, time), sf001)
