"""User documents, also after a round trip through JSON; all rows are made up for the tests."""

import datetime as dt

from reviewhouse.plans import exports
from reviewhouse.schemas import ELITE, FRIEND, REVIEW, REVIEWER, TIP

from oracle import assert_same


def table(spark, schema, *rows):
    return spark.createDataFrame([tuple((dict.fromkeys(schema.fieldNames()) | row).values()) for row in rows], schema)


def test_documents_survive_json(spark, tmp_path):
    posted = dt.datetime(2021, 3, 5, 6, 7, 8, 123456)
    odd_text = 'two\nlines, "quotes", \\ and \U0001f600'
    review = [dict(user_id="a", review_id="r2", text=odd_text, date=posted, stars=3), dict(user_id="a", review_id="r1"), dict(user_id="b", review_id="r3")]
    documents = exports.user_documents(
        spark.createDataFrame([("a",), ("a",), ("none",), (None,)], "user_id string"),
        table(spark, REVIEWER, dict(user_id="a", name="A", average_stars=float("nan")), dict(user_id="a", name=None)),
        table(spark, REVIEW, *review, review[0]), table(spark, TIP, dict(user_id="A", text="another user")),
        table(spark, FRIEND, dict(user_id="a", friend_id="c"), dict(user_id="a", friend_id="a"), dict(user_id="b", friend_id="a")),
        table(spark, ELITE, dict(user_id="a", year=2012), dict(user_id="a", year=2010), dict(user_id="a", year=2012)))
    found = {row.user_id: row for row in exports.write_documents(documents, str(tmp_path / "documents")).collect()}
    assert set(found) == {"a", "none"}
    assert all(found["none"][name] == [] for name in documents.columns[1:])
    a = found["a"]
    assert [profile.name for profile in a.profiles] == [None, "A"] and str(a.profiles[1].average_stars) == "nan"
    assert [(r.review_id, r.text, r.date, r.stars) for r in a.reviews] == [("r1", None, None, None), ("r2", odd_text, posted, 3)]
    assert (a.tips, a.friends, a.listed_by, a.elite_years) == ([], ["a", "c"], ["a", "b"], [2010, 2012])


def test_matches_reference_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
        documents = exports.user_documents(read("reviewer"), *map(read, ["reviewer", "review", "tip", "friend", "elite"]))
        assert_same(documents, exports.user_documents_sql("SELECT user_id FROM reviewer"), folder)
