"""Top-k overlap against all pairs in plain Python."""

import random
from collections import Counter

import pytest

from reviewhouse.operators.overlap import most_shared


def expected(members, k, barred=frozenset()):
    sets = {}
    for item, group in set(members):
        sets.setdefault(group, []).append(item)
    shared = {}
    for items in sets.values():
        for a in items:
            shared.setdefault(a, Counter()).update(b for b in items if b != a and (a, b) not in barred)
    return {(a, rank, b, n) for a, found in shared.items()
            for rank, (b, n) in enumerate(sorted(found.items(), key=lambda pair: (-pair[1], pair[0]))[:k], 1)}


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("with_barred", [False, True])
def test_large_sets_give_the_same_as_all_pairs(spark, seed, with_barred):
    chance = random.Random(seed)
    # Sets of all sizes; some items are only in the largest ones, some in nearly all.
    members = [(item, group) for group in range(14) for item in range(120)
               if chance.random() < (0.9 if item < 4 else (0.02, 0.1, 0.6)[group % 3] * (item % 4 + 1) / 4)] + [(500 + i, 2) for i in range(9)]
    members += members[:20]
    pairs = {(a, b) for a in range(120) for b in range(a) if chance.random() < 0.3} | {(500, b) for b in range(100)} if with_barred else set()
    pairs |= {(b, a) for a, b in pairs}
    barred = spark.createDataFrame(sorted(pairs), "item int, other int") if pairs else None
    top = most_shared(spark.createDataFrame(members, "item int, set_id int"), 3, barred, small_set=4)
    assert {tuple(row) for row in top.collect()} == expected(members, 3, pairs)


def test_members_of_one_huge_set_do_not_meet_each_other(spark, tmp_path):
    """2,000 items share only one set: each meets a few of them, not all."""
    top = most_shared(spark.range(2000).selectExpr("id AS item", "0 AS set_id"), 2)
    rows = {(row.item, row.rank): (row.other, row.shared) for row in top.collect()}
    assert len(rows) == 4000 and rows[0, 1] == (1, 1) and rows[1, 2] == (2, 1) and rows[1999, 2] == (1, 1)
