"""Friendship-graph analytics.

The friend table lists directed edges ``user_id -> friend_id``.  Jobs that
ignore direction use the undirected simple graph (an edge when either
direction is listed; self-loops and repeats ignored).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators import graph as G
from reviewhouse.operators import tiles
from reviewhouse.operators.overlap import most_shared
from reviewhouse.plans.dimensions import DIM_USER_SQL
from reviewhouse.session import staged


def _edges(friend: DataFrame) -> DataFrame:
    return friend.select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst"))


def friend_components(friend: DataFrame) -> DataFrame:
    """Every id with the least id of its connected component (direction ignored)."""
    return G.connected_components(_edges(friend)).select(F.col("id").alias("user_id"),
                                                         F.col("component").alias("component_id"))


def friend_pagerank(dim_friend: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every id of the directed graph without self-loops."""
    return G.pagerank(_edges(dim_friend), damping=damping).select(F.col("id").alias("user_id"), "rank")


def friend_triangles(friend: DataFrame) -> DataFrame:
    """Degree and triangle count of every id with at least one edge."""
    return G.triangle_counts(_edges(friend)).select(F.col("id").alias("user_id"), "degree", "triangles")


FRIEND_TRIANGLES_SQL = """
WITH e AS (SELECT DISTINCT user_id AS a, friend_id AS b FROM friend WHERE user_id <> friend_id
           UNION SELECT DISTINCT friend_id, user_id FROM friend WHERE user_id <> friend_id),
deg AS (SELECT a AS user_id, count(*) AS degree FROM e GROUP BY a),
tri AS (SELECT e1.a AS user_id, count(*) AS triangles
        FROM e e1 JOIN e e2 ON e1.a = e2.a AND e1.b < e2.b JOIN e e3 ON e3.a = e1.b AND e3.b = e2.b
        GROUP BY e1.a)
SELECT user_id, degree, coalesce(triangles, 0) AS triangles FROM deg LEFT JOIN tri USING (user_id)
"""


def friend_recommendations(friend: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` non-adjacent people per user, ranked by mutual friends."""
    links = staged(G.undirected_simple(_edges(friend)), "links")
    top = most_shared(links.toDF("item", "set_id"), k, barred=links.toDF("item", "other"))
    return top.select(F.col("item").alias("user_id"), F.col("rank").cast("int").alias("rank"),
                      F.col("other").alias("candidate_id"), F.col("shared").alias("mutual_friends"))


FRIEND_RECOMMENDATIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id AS a, friend_id AS b FROM friend WHERE user_id <> friend_id
           UNION SELECT DISTINCT friend_id, user_id FROM friend WHERE user_id <> friend_id),
c AS (SELECT e1.a AS u, e2.b AS v, count(*) AS mutual_friends
      FROM e e1 JOIN e e2 ON e1.b = e2.a WHERE e1.a <> e2.b
        AND NOT EXISTS (SELECT 1 FROM e x WHERE x.a = e1.a AND x.b = e2.b)
      GROUP BY 1, 2),
r AS (SELECT u, v, mutual_friends, row_number() OVER (PARTITION BY u ORDER BY mutual_friends DESC, v) AS rank FROM c)
SELECT u AS user_id, CAST(rank AS INTEGER) AS rank, v AS candidate_id, mutual_friends FROM r WHERE rank <= 5
"""


def friend_degree_distribution(dim_friend: DataFrame, dim_user: DataFrame) -> DataFrame:
    """How many users have each number of listed friends (0 included)."""
    degrees = dim_friend.groupBy("user_id").agg(F.count_distinct("friend_id").alias("degree"))
    users = dim_user.select("user_id").unionByName(dim_friend.select("user_id")).distinct()
    per_user = users.join(degrees, "user_id", "left").select(F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))
    return per_user.groupBy("degree").agg(F.count(F.lit(1)).alias("users"))


FRIEND_DEGREE_DISTRIBUTION_SQL = f"""
WITH dim_user AS ({DIM_USER_SQL}),
f AS (SELECT DISTINCT user_id, friend_id FROM friend),
users AS (SELECT user_id FROM dim_user UNION SELECT user_id FROM f),
deg AS (SELECT user_id, count(DISTINCT friend_id) AS degree FROM f GROUP BY 1)
SELECT coalesce(degree, 0) AS degree, count(*) AS users FROM users LEFT JOIN deg USING (user_id) GROUP BY 1
"""


def _reach(tile: tiles.Tile) -> Iterator[tuple[int, int]]:
    others, last = tile.second[1], np.empty(tile.width, np.int64)
    for user, friends, _ in tile.reached():
        met = np.concatenate([others[theirs] for theirs in friends])
        # Of several paths to the same user, the one written last counts.
        path = np.arange(len(met))
        last[met] = path
        yield user, np.count_nonzero((last[met] == path) & (met != tile.own(user)))


def two_hop_reach(dim_friend: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Distinct ids each user reaches in one, and in at most two, directed hops."""
    e = _edges(dim_friend).where("src IS NOT NULL AND dst IS NOT NULL").distinct()
    users = tiles.numbers(e.select("src").unionByName(e.select(F.col("dst").alias("src"))))
    first = staged(tiles.numbered(e, src=users, dst=users).toDF("item", "via"), "steps")
    # With a step from each id to itself, paths of two steps also lead to where one does.
    second = first.toDF("via", "other").unionByName(first.select("via", F.col("via").alias("other"))).distinct()
    found = tiles.in_tiles(_reach, "src long, reached long", first, second)
    r1 = e.where("src != dst").groupBy("src").agg(F.count(F.lit(1)).alias("reach_1"))
    r2 = tiles.named(found.groupBy("src").agg(F.sum("reached").alias("reach_2")), src=users)
    known = dim_user.select(F.col("user_id").alias("src"))
    return known.join(r1, "src", "left").join(r2, "src", "left").select(
        F.col("src").alias("user_id"), F.coalesce("reach_1", F.lit(0)).cast("long").alias("reach_1"),
        F.coalesce("reach_2", F.lit(0)).cast("long").alias("reach_2"))


TWO_HOP_REACH_SQL = f"""
WITH dim_user AS ({DIM_USER_SQL}),
e AS (SELECT DISTINCT user_id AS a, friend_id AS b FROM friend),
one AS (SELECT a, b FROM e WHERE a <> b),
two AS (SELECT e1.a, e2.b FROM e e1 JOIN e e2 ON e1.b = e2.a WHERE e1.a <> e2.b),
r1 AS (SELECT a, count(*) AS reach_1 FROM one GROUP BY a),
r2 AS (SELECT a, count(*) AS reach_2 FROM (SELECT a, b FROM one UNION SELECT a, b FROM two) GROUP BY a)
SELECT u.user_id, coalesce(reach_1, 0) AS reach_1, coalesce(reach_2, 0) AS reach_2
FROM dim_user u LEFT JOIN r1 ON r1.a = u.user_id LEFT JOIN r2 ON r2.a = u.user_id
"""


def friend_communities(friend: DataFrame) -> DataFrame:
    """Communities found by label propagation on the undirected graph."""
    return G.label_propagation(_edges(friend)).select(
        F.col("id").alias("user_id"), F.col("community").alias("community_id"))
