"""Jobs over time, and the checks of types and references, on small rows made up for the tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from reviewhouse.plans import histories, quality


def at(day, hour=0, minute=0):
    return dt.datetime(2021, 3, day, hour, minute)


def test_versions_and_past_states(spark):
    rows = [("r", at(5), "new"), ("r", None, "undated"), ("r", at(2), "old"), ("r", at(5), "new"), ("s", at(3), "only")]
    reviews = spark.createDataFrame([(i, "b", "u", date, text, 1, 5) for i, date, text in rows],
                                    "review_id string, business_id string, user_id string, date timestamp, text string, funny int, stars int")
    history = histories.review_version_history(reviews)
    found = [(r.review_id, r.version, r.text, r.valid_to, r.is_current) for r in history.orderBy("review_id", "version").collect()]
    assert found == [("r", 1, "undated", at(2), False), ("r", 2, "old", at(5), False), ("r", 3, "new", None, True), ("s", 1, "only", None, True)]
    state = lambda moment: {r.review_id: r.text for r in histories.valid_at(history, F.lit(moment)).collect()}
    assert state(at(1)) == {} and state(at(4)) == {"r": "old", "s": "only"} and state(at(5)) == {"r": "new", "s": "only"}


def test_only_earlier_friends_lead(spark):
    reviews = spark.createDataFrame([("a", "x", at(2)), ("a", "x", at(1)), ("b", "x", at(1)), ("c", "x", at(3)), ("c", "y", at(1)), ("c", "z", at(5))],
                                    "user_id string, business_id string, date timestamp")
    friends = spark.createDataFrame([("a", "b"), ("c", "a"), ("c", "b"), ("c", "c"), ("b", "c")], "user_id string, friend_id string")
    found = {r.user_id: (r.businesses, r.friend_led) for r in histories.friend_led_reviews(reviews, friends).collect()}
    assert found == {"a": (1, 0), "b": (1, 0), "c": (3, 1)}


def test_elite_runs_split_at_gaps(spark):
    elite = spark.createDataFrame([("u", year) for year in (2010, 2011, 2013, 2011, 20)], "user_id string, year int")
    reviews = spark.createDataFrame([("u", dt.datetime(year, 6, 1), stars) for year, stars in ((2010, 4), (2011, 2), (2012, 5), (2013, None))],
                                    "user_id string, date timestamp, stars int")
    found = sorted(tuple(row)[1:] for row in histories.user_elite_transitions(elite, reviews).collect())
    assert found == [(20, 20, 1, 0, None, 1, 5.0), (2010, 2011, 2, 2, 3.0, 1, 5.0), (2013, 2013, 1, 1, None, 1, 5.0)]


def test_hours_past_midnight(spark):
    days = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    hours = ["18:0-2:30", None, "0:0-0:0", "closed", "9:0-17:0", None, "22:0-1:0"]
    listing = spark.createDataFrame([("b", tuple(hours))], "business_id string, hours struct<" + ", ".join(f"{day}: string" for day in days) + ">")
    # 1 March 2021 is a Monday; each time and whether the business is open then.
    visits = {at(1, 0, 59): True, at(1, 1, 0): False, at(1, 18): True, at(2, 2, 29): True, at(2, 2, 30): False, at(3, 0): True, at(3, 23, 59): True,
              at(4, 0): False, at(5, 9): True, at(5, 17): False}
    for moment, inside in visits.items():
        checkin = spark.createDataFrame([("c_b", str(moment))], "business_id string, date string")
        row = histories.checkin_business_hours_match(checkin, listing).collect()[0]
        assert (row.checkins, row.inside_hours) == (1, int(inside)), moment


def test_misfits_are_counted_by_type(spark):
    values = [1.0, math.nan, math.inf, -1e15, 999_999_999_999_999.0, 999_999_999_999_999.99999, None]
    texts = ["a" * 4000, "é" * 2001, "é" * 2000, "", None, "b" * 4001, "c"]
    table = spark.createDataFrame([(*row, None, 1) for row in zip(values, texts)], "Stars double, text string, day date, n bigint")
    found = {r.column_name: (r.table_name, r.warehouse_type, r.filled, r.misfits) for r in quality.type_check({"t": table, "u": table.limit(0)}).collect()
             if r.table_name == "t"}
    assert found == {"stars": ("t", "NUMBER(19,4)", 6, 4), "text": ("t", "VARCHAR2(4000)", 6, 2), "day": ("t", "DATE", 0, 0), "n": ("t", "NUMBER(19)", 7, 0)}


def test_missing_and_repeated_references(spark):
    ids = lambda column, values: spark.createDataFrame([(value,) for value in values], f"{column} string")
    keyed = {name: ids("user_id", []).withColumn("business_id", F.col("user_id")) for name in ("dim_review", "dim_tip", "dim_checkin", "dim_elite", "fact_user")}
    fact = spark.createDataFrame([(1, 1, 1, None, "x", dt.date(2021, 3, 1)), (1, 2, 9, None, "X", dt.date(2021, 3, 2))],
                                 "id_rating long, id_category long, location_id long, hours_id long, business_id_checkin string, a_date date")
    tables = keyed | {
        "fact_business": fact, "dim_checkin": ids("business_id", ["x", None]), "dim_user": ids("user_id", ["a", "b", "b", None]),
        "dim_friend": spark.createDataFrame([("a", "b"), ("a", "z"), ("c", None), ("a", "b")], "user_id string, friend_id string"),
        "dim_rating": spark.range(3).toDF("rating_id"), "dim_category": spark.range(3).toDF("category_id"), "dim_hours": spark.range(3).toDF("hours_id"),
        "dim_location": spark.createDataFrame([(1, "x"), (2, "x")], "location_id long, business_id string"),
        "dim_temps": ids("a_date", ["2021-03-01", "2021-03-01"])}
    found = {(r.table_name, r.column_name): (r.filled, r.missing, r.ambiguous) for r in quality.reference_check(tables).collect()}
    assert len(found) == len(quality.REFERENCES) == 15
    assert {key: counts for key, counts in found.items() if counts != (0, 0, 0)} == {
        ("fact_business", "id_rating"): (2, 0, 0), ("fact_business", "id_category"): (2, 0, 0), ("fact_business", "location_id"): (2, 1, 0),
        ("fact_business", "business_id_checkin"): (2, 1, 0), ("fact_business", "a_date"): (2, 1, 1), ("dim_checkin", "business_id"): (1, 0, 1),
        ("dim_friend", "user_id"): (4, 1, 0), ("dim_friend", "friend_id"): (3, 1, 2)}
