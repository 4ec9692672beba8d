"""Users who keep reviewing the same businesses at about the same time.

Two users meet where both reviewed a business within a week.  All pairs that meet are
far more rows than the reviews, so meetings are counted in tiles.  How much two
users overlap lies between bounds that follow from their meetings and from how many businesses
each reviewed.  Only partners whose bounds reach the best one are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.operators import tiles
from reviewhouse.operators.overlap import shared_sets
from reviewhouse.operators.topk import top_k_per_group
from reviewhouse.plans.dimensions import DIM_REVIEW_SQL
from reviewhouse.session import staged

#: Two reviews at most this far apart are a meeting.
WEEK = 168 * 3600 * 1_000_000
MEETINGS = 2


def _partners(tile: tiles.Tile) -> Iterator[tuple[int, ...]]:
    business, other, at = (column[np.lexsort((tile.second[2], tile.second[0]))] for column in tile.second)
    held = np.bincount(np.unique(business * tile.width + other) % tile.width, minlength=tile.width + 1)
    # Businesses and times as one ascending number, so that a week at a business is one stretch.
    times = np.unique(at)
    moment = business * (len(times) + 1) + np.searchsorted(times, at)
    visited, when = tile.first[1:]
    low, high = (np.searchsorted(moment, visited * (len(times) + 1) + np.searchsorted(times, when + shift, side))
                 for shift, side in ((-WEEK, "left"), (WEEK, "right")))
    for user, visits, _ in tile.items():
        size = high[visits] - low[visits]
        if np.count_nonzero(size) < MEETINGS:
            continue
        places, place = np.unique(visited[visits], return_inverse=True)
        met = np.concatenate([other[a:b] for a, b in zip(low[visits].tolist(), high[visits].tolist())])
        partner, meetings = np.unique(np.unique(np.repeat(place, size) * tile.width + met) % tile.width, return_counts=True)
        often = (meetings >= MEETINGS) & (partner != tile.own(user))
        if often.any():
            partner, meetings = partner[often], meetings[often]
            theirs = held[partner]
            reach = meetings / np.maximum(len(places), theirs) >= (meetings / (len(places) + theirs - meetings)).max()
            for found in zip(tile.number(partner[reach]).tolist(), meetings[reach].tolist(), theirs[reach].tolist()):
                yield user, *found, len(places)


def review_companions(reviews: DataFrame) -> DataFrame:
    """For each user with such a partner, the one who shares most of their businesses at about the same time.

    ``overlap`` is the share of all businesses that either reviewed at which they met; ties go to more meetings, then to
    the least id.  Reviews without date, user or business take no part.
    """
    dated = reviews.where("date IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL")
    visits = staged(dated.select("user_id", "business_id", F.unix_micros("date").alias("at")).distinct(), "visits")
    users, businesses = tiles.numbers(visits.select("user_id")), tiles.numbers(visits.select("business_id"))
    visits = staged(tiles.numbered(visits, user_id=users, business_id=businesses)
                    .select(F.col("user_id").alias("item"), F.col("business_id").alias("via"), "at"), "visits")
    pairs = tiles.in_tiles(_partners, "item long, other long, meetings long, theirs long, own long", visits,
                           visits.select("via", F.col("item").alias("other"), "at"))
    least = F.col("meetings") / (F.col("own") + F.col("theirs") - F.col("meetings"))
    pairs = staged(pairs.withColumn("best", F.max(least).over(Window.partitionBy("item")))
                   .where(F.col("meetings") / F.greatest("own", "theirs") >= F.col("best")), "companions")
    shared = shared_sets(pairs, visits.select("item", F.col("via").alias("set_id")).distinct())
    rated = pairs.join(shared, ["item", "other"]).select(
        F.col("item").alias("user_id"), F.col("other").alias("companion_id"), "meetings",
        (F.col("meetings") / (F.col("own") + F.col("theirs") - F.col("shared"))).alias("overlap"))
    top = top_k_per_group(rated, ["user_id"], [F.desc("overlap"), F.desc("meetings"), F.asc("companion_id")], 1)
    return tiles.named(top, user_id=users, companion_id=users).select("user_id", "companion_id", "meetings", "overlap")


REVIEW_COMPANIONS_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, business_id, date FROM ({DIM_REVIEW_SQL}) WHERE date IS NOT NULL),
places AS (SELECT user_id, list(DISTINCT business_id) AS ids FROM r GROUP BY 1),
met AS (SELECT a.user_id, b.user_id AS companion_id, count(DISTINCT a.business_id) AS meetings
        FROM r a JOIN r b ON a.business_id = b.business_id AND a.user_id <> b.user_id
             AND b.date BETWEEN a.date - INTERVAL 168 HOUR AND a.date + INTERVAL 168 HOUR
        GROUP BY 1, 2 HAVING count(DISTINCT a.business_id) >= 2)
SELECT DISTINCT ON (m.user_id) m.user_id, companion_id, meetings, meetings / len(list_distinct(list_concat(u.ids, c.ids))) AS overlap
FROM met m JOIN places u ON u.user_id = m.user_id JOIN places c ON c.user_id = companion_id
ORDER BY m.user_id, overlap DESC, meetings DESC, companion_id
"""
