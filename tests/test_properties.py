"""Properties: results do not depend on how the input is partitioned, keyed
deduplication is idempotent, and surrogate ids are unique."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewhouse.operators.dedup import first_row_per_key
from reviewhouse.sources.tables import SourceSet


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3) | st.none(),
                          st.sampled_from(["x", "y", None])), min_size=0, max_size=30))
def test_dedup_is_idempotent_and_picks_least(spark_session_for_properties, rows):
    spark = spark_session_for_properties
    df = spark.createDataFrame(rows, "k string, v int, w string")
    once = first_row_per_key(df, ["k"], ["v", "w"])
    twice = first_row_per_key(once, ["k"], ["v", "w"])
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)

    def order(r):
        return (r[1] is None, r[1] or 0, r[2] is None, r[2] or "")
    expected = {}
    for r in rows:
        if r[0] not in expected or order(r) < order(expected[r[0]]):
            expected[r[0]] = r
    assert sorted(map(tuple, once.collect()), key=str) == sorted(expected.values(), key=str)


@pytest.fixture(scope="session")
def spark_session_for_properties(spark):
    return spark


def test_weighted_prefix_sums_agree(spark, odd_dir):
    """The prefix sum does not depend on the number of partitions."""
    from pyspark.sql import functions as F

    from reviewhouse.operators.keys import add_prefix_sum
    reviews = SourceSet(spark, odd_dir).review.select("review_id", "date", F.coalesce("stars", F.lit(0)).alias("w"))
    order = ["review_id", "date", "w"]
    small = add_prefix_sum(reviews, "s", order, weight="w", num_partitions=1)
    large = add_prefix_sum(reviews, "s", order, weight="w", num_partitions=7)
    assert sorted(small.collect(), key=repr) == sorted(large.collect(), key=repr)
    total = reviews.agg(F.sum("w")).first()[0]
    last = large.orderBy(F.desc("s")).first()
    assert last.s + last.w == total
