"""Companions on small visits made up for the tests."""

import datetime as dt
import random

import duckdb

from reviewhouse import jobs
from reviewhouse.plans import companions

from oracle import assert_same, normalize

START = dt.datetime(2021, 3, 1)
COLUMNS = "review_id string, user_id string, business_id string, date timestamp, text string, stars int"


def reviews(spark, visits):
    """``visits`` are (user, business, hours after START)."""
    return spark.createDataFrame([(str(i), user, business, None if hours is None else START + dt.timedelta(hours=hours), "", 1)
                                  for i, (user, business, hours) in enumerate(visits)], COLUMNS)


def test_week_is_exact_and_one_meeting_is_not_enough(spark):
    visits = [("a", "x", 0), ("b", "x", 168), ("a", "y", 500), ("b", "y", 332), ("b", "z", 0),
              ("c", "x", 336.001), ("c", "y", 332), ("d", "x", 0), ("d", "x", 1), ("d", "y", None), (None, "x", 0), (None, "y", 500)]
    found = companions.review_companions(reviews(spark, visits)).collect()
    assert sorted(map(tuple, found)) == [("a", "b", 2, 2 / 3), ("b", "a", 2, 2 / 3)]


def test_crowded_businesses_lose_no_pair(spark):
    draw = random.Random(5)
    visits = [(f"u{draw.randrange(40)}", f"b{int(draw.random() ** 3 * 12)}", draw.randrange(3000)) for _ in range(500)]
    table = reviews(spark, visits)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    review = table.toPandas()
    review["date"] = review["date"].dt.tz_localize("UTC")
    con.register("review", review)
    expected = con.execute(companions.REVIEW_COMPANIONS_SQL).fetchall()
    assert len(expected) > 20
    assert normalize(companions.review_companions(table).collect()) == normalize(expected)


def test_matches_reference_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same(jobs.review_companions(spark, folder), companions.REVIEW_COMPANIONS_SQL, folder)
