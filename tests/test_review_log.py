"""The log of a review feed before, during and after compaction, on rows made up for the tests."""

import datetime as dt

import pytest

from reviewhouse.plans.cleaning import latest_review_versions
from reviewhouse.schemas import REVIEW
from reviewhouse.streaming import review_log


def review(review_id, month, stars):
    row = dict.fromkeys(REVIEW.fieldNames()) | dict(review_id=review_id, date=month and dt.datetime(2021, month, 1), stars=stars)
    return tuple(row.values())


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


BATCHES = [[review("a", 3, 1), review("b", 1, 2), review("b", 1, 2), review("c", None, 3)],
           [review("a", 2, 4), review("c", 2, 5)], [review("b", 4, 1), review("a", 3, 1), review("d", None, 2)]]


def test_feed_goes_on_after_compaction(spark, tmp_path):
    source, path, checkpoint = (str(tmp_path / name) for name in ("source", "log", "checkpoint"))

    def deliver(batch):
        spark.createDataFrame(batch, REVIEW).write.mode("append").parquet(source)
        query = review_log.log_reviews(spark.readStream.schema(REVIEW).parquet(source), path, checkpoint)
        query.processAllAvailable()
        query.stop()

    deliver(BATCHES[0])
    deliver(BATCHES[1])
    assert rows(review_log.read_review_log(spark, path)) == sorted(BATCHES[0] + BATCHES[1], key=str)
    report = rows(review_log.compact_review_log(spark, path))
    month = lambda number: dt.date(2021, number, 1)
    assert report == sorted([(None, 1, 0, 1, 0), (month(1), 2, 1, 0, 1), (month(2), 2, 0, 1, 1), (month(3), 1, 0, 0, 1)], key=str)
    deliver(BATCHES[2])
    current = rows(latest_review_versions(spark.createDataFrame(sum(BATCHES, []), REVIEW)))
    review_log.compact_review_log(spark, path)
    assert rows(review_log.read_review_log(spark, path)) == current
    again = review_log.compact_review_log(spark, path).collect()
    assert all(row.delivered == row.kept for row in again) and sum(row.kept for row in again) == 4
    assert rows(review_log.read_review_log(spark, path)) == current


def test_stopped_compaction_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "log")
    for number, batch in enumerate(BATCHES):
        review_log.changelog_writer(f"{path}/delivered")(spark.createDataFrame(batch, REVIEW), number)
    before = rows(review_log.read_review_log(spark, path))

    def fail_on_last_row(log):
        return latest_review_versions(log).selectExpr(
            "if(review_id = 'd', raise_error('stopped'), review_id) AS review_id", *REVIEW.fieldNames()[1:])

    with monkeypatch.context() as patch:
        patch.setattr(review_log, "latest_review_versions", fail_on_last_row)
        with pytest.raises(Exception, match="stopped"):
            review_log.compact_review_log(spark, path)
    assert rows(review_log.read_review_log(spark, path)) == before
    review_log.compact_review_log(spark, path)
    assert [row[0] for row in rows(review_log.read_review_log(spark, path))] == ["a", "b", "c", "d"]


def test_empty_log(spark, tmp_path):
    assert review_log.compact_review_log(spark, str(tmp_path / "log")).collect() == []
