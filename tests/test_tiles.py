"""Jobs that count paths in tiles give the same when their input fills many of them."""

import pytest

from reviewhouse import jobs
from reviewhouse.operators import overlap, tiles
from reviewhouse.plans import analytics, companions, graph, histories

from oracle import assert_same

JOBS = {
    "also_reviewed_businesses": analytics.ALSO_REVIEWED_BUSINESSES_SQL,
    "friend_recommendations": graph.FRIEND_RECOMMENDATIONS_SQL,
    "two_hop_reach": graph.TWO_HOP_REACH_SQL,
    "friend_led_reviews": histories.FRIEND_LED_REVIEWS_SQL,
    "review_companions": companions.REVIEW_COMPANIONS_SQL,
}


@pytest.mark.parametrize("name", JOBS)
def test_many_tiles_equal_reference_sql(spark, sf001, monkeypatch, name):
    monkeypatch.setattr(tiles, "TILE_STEPS", 150)
    assert_same(getattr(jobs, name)(spark, sf001), JOBS[name], sf001)


def test_only_the_best_partners_leave_a_tile(spark):
    """60 items in 20 common sets lie on 70,800 paths; one tile gives three partners of each."""
    members = spark.range(60).withColumnRenamed("id", "item").crossJoin(spark.range(20).withColumnRenamed("id", "via"))
    found = tiles.in_tiles(overlap._best(3), "item long, other long, shared long", members, members.selectExpr("via", "item AS other"))
    rows = sorted(map(tuple, found.collect()))
    assert len(rows) == 180 and rows[:3] == [(0, 1, 20), (0, 2, 20), (0, 3, 20)]
