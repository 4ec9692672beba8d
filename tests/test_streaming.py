"""Streaming writers on built micro-batches, each delivered twice as after a restart."""

from datetime import datetime, timedelta

from reviewhouse.schemas import REVIEW, TIP
from reviewhouse.streaming import pipelines as P


def review(review_id, business_id, day, stars):
    row = dict.fromkeys(REVIEW.fieldNames())
    row.update(review_id=review_id, business_id=business_id, date=day and datetime(2020, 1, day), stars=stars)
    return tuple(row.values())


def deliver(spark, write, schema, batches):
    for number, rows in enumerate(batches):
        for _ in range(2):
            write(spark.createDataFrame(rows, schema), number)


def test_edit_moves_a_review_to_another_business(spark, tmp_path):
    versions, ratings = str(tmp_path / "versions"), str(tmp_path / "ratings")
    P._create(spark, versions, P._VERSIONS)
    P._create(spark, ratings, P._RATINGS)
    deliver(spark, P.rating_upsert_writer(versions, ratings), REVIEW, [
        [review("r1", "b1", 1, 2), review("r2", "b2", 1, 5), review(None, "b3", 1, None)],
        [review("r1", "b2", 3, 4), review("r1", "b1", 1, 2), review(None, "b3", 1, None)],
        [review("r1", "b1", 2, 1)]])
    assert sorted(map(tuple, P.business_ratings(spark, ratings).collect())) == [("b2", 2, 2, 4.5), ("b3", 1, 0, None)]


def test_first_versions_are_emitted_once(spark, tmp_path):
    path = str(tmp_path / "firsts")
    P._create(spark, path, P._EMITTED)
    deliver(spark, P.first_version_writer(path), REVIEW, [
        [review("r1", "b1", 2, 2), review("r1", "b1", 1, 3), review(None, "b1", 1, 1)],
        [review("r1", "b1", 3, 5), review("r2", "b1", 2, 4), review("r2", "b1", None, 1), review(None, "b1", 2, 1)]])
    found = P.review_first_versions(spark, path).select("review_id", "stars").collect()
    assert sorted(map(tuple, found), key=str) == [("r1", 3), ("r2", 1), (None, 1)]


def test_tips_with_unparsable_dates_are_set_aside(spark, tmp_path):
    counts, aside = str(tmp_path / "counts"), str(tmp_path / "aside")
    tip = lambda date: tuple((dict.fromkeys(TIP.fieldNames()) | {"business_id": "b1", "date": date}).values())
    deliver(spark, P.tip_writer(counts, aside), TIP, [[tip("2020-01-02 03:04:05"), tip("soon")], [tip("2020-01-09 00:00:00")]])
    assert [r.tips for r in P.tip_counts(spark, counts).collect()] == [2]
    assert [r.date for r in spark.read.parquet(aside).collect()] == ["soon"]


def test_review_counts_once_in_each_week(spark, tmp_path):
    path = str(tmp_path / "days")
    days = [("b1", 1, "r1"), ("b1", 4, "r1"), ("b1", 20, "r1"), ("b1", 4, "r2"), ("b2", 4, "r3")]
    rows = [(business, datetime(2020, 1, day), review_id, 1) for business, day, review_id in days]
    log = "business_id string, day_start timestamp, review_id string, rows long"
    deliver(spark, P.changelog_writer(path), log, [rows[:3], rows[2:]])
    expected = {}
    for start in (datetime(2019, 12, 20) + timedelta(days=i) for i in range(40)):
        for business in ("b1", "b2"):
            found = {row[2] for row in rows if row[0] == business and start <= row[1] < start + timedelta(days=7)}
            if found:
                expected[start, business] = len(found)
    assert {(row.window_start, row.business_id): row.reviews for row in P.trending(spark, path).collect()} == expected
