"""Hand-sized inputs with results worked out by hand.

All rows are made up for the test.  They hold the cases the cleaning and the
facts must get right: an exact duplicate listing, untrimmed category tokens, a
NULL weekday inside the hours, NULL and 'None' categories, a listing without
hours, an id without its 2-character prefix, an unparsable tip date, repeated
reviews, a review of an unknown business with no date, and repeated edges.
"""

import datetime as dt

import pytest

from reviewhouse import schemas
from reviewhouse.plans import cleaning, dimensions, reports

HOURS = ("8:0-22:0", "8:0-22:0", "8:0-22:0", "8:0-22:0", "8:0-23:0", "9:0-23:0", None)


def _business(bid, categories, stars, hours=HOURS):
    return (bid, f"name {bid}", "1 Main St", "Springfield", "ST", "00001", 40.0, -75.0, stars, 10, 1,
            categories, hours)


@pytest.fixture(scope="module")
def tables(spark):
    business = spark.createDataFrame([
        _business("b1", "Pizza, Bars", 4.0),
        _business("b1", "Pizza, Bars", 4.0),
        _business("b2", "Pizza", 3.0),
        _business("b3", None, 2.0),
        _business("b4", "None", 2.0),
        _business("b5", "Cafe", 2.0, hours=None),
        _business("b6", "Cafe,None", 5.0),
    ], schemas.BUSINESS)
    checkin = spark.createDataFrame([
        ("x-b1", "2019-01-01 10:00:00, 2019-01-02 11:00:00, 2019-01-03 12:00:00"),
        ("b2", "2019-01-01 10:00:00"),
        ("x-b6", None),
    ], schemas.CHECKIN)
    tip = spark.createDataFrame([
        ("b1", "u1", "good", "2019-01-01 10:00:00", "1"),
        ("b1", "u1", "later", "2019-02-01 10:00:00", "0"),
        ("b1", "u2", None, "junk", "2"),
        ("b1", "u3", "ok", "2019-03-01 10:00:00", "0"),
    ], schemas.TIP)

    def ts(day):
        return None if day is None else dt.datetime.fromisoformat(day + " 12:00:00")

    review = spark.createDataFrame([
        ("r1", "b1", "u1", ts("2018-01-05"), "fine", 0, 5),
        ("r1", "b1", "u1", ts("2018-01-05"), "fine", 0, 5),
        ("r2", "b1", "u2", ts("2018-01-05"), "meh", 0, 3),
        ("r3", "b1", "u1", ts("2018-02-10"), "good", 0, 4),
        ("r4", "b2", "u2", ts("2019-03-01"), "bad", 0, 2),
        ("r5", "b9", "u3", None, "lost", 0, 1),
    ], schemas.REVIEW)
    reviewer = spark.createDataFrame([
        ("u1", "Ann", 1, 1, 1, 1, 4.0, 3, dt.date(2010, 1, 1)),
        ("u1", "Ann", 2, 2, 2, 2, 4.0, 5, dt.date(2010, 1, 1)),
        ("u2", "Bob", 1, 1, 1, 1, 3.0, 2, dt.date(2012, 1, 1)),
        ("u3", "Cy", 1, 1, 1, 1, 2.0, 1, dt.date(2015, 1, 1)),
    ], schemas.REVIEWER)
    friend = spark.createDataFrame([("u1", "u2", 0), ("u1", "u2", 3), ("u1", "u3", 1), ("u2", "u1", 2)],
                                   schemas.FRIEND)
    elite = spark.createDataFrame([("u1", 2018), ("u1", 2018), ("u1", 2019), ("u2", 2019)], schemas.ELITE)
    calendar = spark.createDataFrame(
        [tuple(day if c == "A_DATE" else "0" for c in schemas.CALENDAR_COLUMNS)
         for day in ("2018-01-05", "2018-02-10")], schemas.CALENDAR)
    return dict(business=business, checkin=checkin, tip=tip, review=review, reviewer=reviewer,
                friend=friend, elite=elite, calendar=calendar)


@pytest.fixture(scope="module")
def dims(tables):
    clean = cleaning.clean_business(tables["business"])
    return dict(
        clean=clean,
        rating=dimensions.dim_rating(clean),
        category=dimensions.dim_category(clean),
        hours=dimensions.dim_hours(clean),
        location=dimensions.dim_location(clean),
        checkin=dimensions.dim_checkin(tables["checkin"]),
        tip=dimensions.dim_tip(tables["tip"]),
        review=dimensions.dim_review(tables["review"]),
        temps=dimensions.dim_temps(tables["calendar"]),
        base=dimensions.fact_user_base(tables["reviewer"]),
        friend=dimensions.dim_friend(tables["friend"]),
        elite=dimensions.dim_elite(tables["elite"]),
    )


def test_cleaning_keeps_untrimmed_tokens(dims):
    rows = sorted((r.business_id, r.category_name) for r in dims["clean"].collect())
    assert rows == [("b1", " Bars"), ("b1", "Pizza"), ("b2", "Pizza"), ("b6", "Cafe")]
    assert dims["clean"].where("business_id = 'b1'").first().hours.Sunday is None
    assert dims["rating"].count() == 4


def test_one_category_per_business(dims):
    rows = sorted((r.business_id, r.category_name) for r in dims["category"].collect())
    assert rows == [("b1", " Bars"), ("b2", "Pizza"), ("b6", "Cafe")]


def test_checkins_lose_two_characters(dims):
    rows = sorted((r.business_id, r.total_checkin) for r in dims["checkin"].collect())
    assert rows == [("", 1), ("b1", 3), ("b6", -1)]


def test_tip_survivors(dims):
    rows = {(r.business_id, r.user_id): (r.text, r.date) for r in dims["tip"].collect()}
    assert len(rows) == 3
    assert rows[("b1", "u1")][0] == "good"
    assert rows[("b1", "u2")][1] is None


def test_reports(dims):
    per_category = [(r.category_name, r.total_reviews)
                    for r in reports.reviews_per_category(dims["category"], dims["review"]).collect()]
    assert per_category == [(" Bars", 3), ("Pizza", 1)]
    by_date = [(r.year, r.month, r.total_reviews) for r in reports.reviews_by_date(dims["review"]).collect()]
    assert sorted(by_date, key=str) == sorted([(None, None, 5), (None, None, 1), (None, None, 1), (2018, None, 3),
                                               (2018, 1, 2), (2018, 2, 1), (2019, None, 1), (2019, 3, 1)], key=str)
    assert [r[:2] for r in by_date] == [(None, None)] * 3 + [(2018, None), (2018, 1), (2018, 2), (2019, None),
                                                            (2019, 3)]
