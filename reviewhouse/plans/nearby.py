"""Exact k-nearest businesses without comparing every pair.

Points are bucketed into grid cells at several resolutions, finest first.
At each resolution a point is compared only with the points of its own and
the eight surrounding cells.  Its answer is final when its k-th nearest
candidate is closer than the nearest edge of that 3x3 block, because every
point outside the block is at least that far away.  Points not yet settled
move on to the next, coarser resolution; the last one puts every point in
one cell, so every point is settled exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.geo import EARTH_RADIUS_KM, haversine_km
from reviewhouse.operators.topk import top_k_per_group
from reviewhouse.session import checkpoint_root

# Cell sizes in degrees, finest first; None puts all points in one cell.
CELL_DEGREES = (0.01, 0.1, 1.0, 10.0, None)


def _cells(c):
    if c is None:
        return F.lit(0), F.lit(0)
    return F.floor(F.col("latitude") / F.lit(c)).cast("long"), _column(F.floor(F.col("longitude") / F.lit(c)), c)


def _column(index, c):
    """Column of a cell; columns wrap where longitude 180 meets -180."""
    return F.pmod(index, F.lit(round(360 / c) if c else 1)).cast("long")


def _safe_radius_km(c):
    """Lower bound on the distance from a point to anything outside its 3x3 block."""
    if c is None:
        return F.lit(float("inf"))
    width = math.radians(c)
    along_meridian = F.lit(EARTH_RADIUS_KM * width)
    to_meridian = F.lit(EARTH_RADIUS_KM) * F.asin(
        F.least(F.lit(1.0), F.cos(F.radians(F.col("latitude"))) * F.lit(math.sin(min(width, math.pi / 2)))))
    return F.least(along_meridian, to_meridian)


def nearest_neighbours(points: DataFrame, k: int = 5) -> DataFrame:
    """(business_id, rank, neighbor_id, distance_km) for the ``k`` nearest
    other points of every point, ties by neighbour id."""
    checkpoint_root(points.sparkSession)
    pts = points.select("business_id", "latitude", "longitude").persist()
    settled = []

    sizes = pts.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("crowd"))
    crowd = pts.join(sizes, ["latitude", "longitude"])
    crowded = crowd.where(F.col("crowd") > k)
    least = top_k_per_group(crowded.select("latitude", "longitude", F.col("business_id").alias("neighbor_id")),
                            ["latitude", "longitude"], [F.asc("neighbor_id")], k + 1, rank_col="slot")
    same_point = (crowded.select("business_id", "latitude", "longitude")
                  .join(least, ["latitude", "longitude"]).where(F.col("neighbor_id") != F.col("business_id")))
    same_point = top_k_per_group(same_point, ["business_id"], [F.asc("neighbor_id")], k)
    settled.append(same_point.select("business_id", "rank", "neighbor_id", F.lit(0.0).alias("distance_km")))
    pending = crowd.where(F.col("crowd") <= k).select("business_id", "latitude", "longitude").checkpoint()
    for c in CELL_DEGREES:
        cy, cx = _cells(c)
        grid = pts.select(F.col("business_id").alias("neighbor_id"), F.col("latitude").alias("nlat"),
                          F.col("longitude").alias("nlon"), cy.alias("cy"), cx.alias("cx"))
        offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                            for dy in (-1, 0, 1) for dx in (-1, 0, 1)]) if c is not None else \
            F.array(F.struct(F.lit(0).alias("dy"), F.lit(0).alias("dx")))
        probes = pending.select("business_id", "latitude", "longitude", cy.alias("py"), cx.alias("px"),
                                F.explode(offsets).alias("o"))
        probes = probes.select("business_id", "latitude", "longitude",
                               (F.col("py") + F.col("o.dy")).alias("cy"), _column(F.col("px") + F.col("o.dx"), c).alias("cx"))
        cand = (probes.join(grid, ["cy", "cx"]).where(F.col("neighbor_id") != F.col("business_id"))
                .select("business_id", "latitude", "neighbor_id",
                        haversine_km(F.col("latitude"), F.col("longitude"), F.col("nlat"), F.col("nlon"))
                        .alias("distance_km")))
        top = top_k_per_group(cand, ["business_id"], [F.asc("distance_km"), F.asc("neighbor_id")], k)
        top = top.withColumn("safe", _safe_radius_km(c)).checkpoint()
        if c is None:
            settled.append(top.select("business_id", "rank", "neighbor_id", "distance_km"))
            break
        status = top.groupBy("business_id").agg(F.count(F.lit(1)).alias("found"),
                                               F.max("distance_km").alias("kth"), F.first("safe").alias("safe"))
        done = status.where((F.col("found") >= k) & (F.col("kth") < F.col("safe"))).select("business_id")
        settled.append(top.join(done, "business_id", "left_semi").select("business_id", "rank", "neighbor_id",
                                                                         "distance_km"))
        pending = pending.join(done, "business_id", "left_anti").checkpoint()
    pts.unpersist()
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select("business_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance_km")


NEARBY_BUSINESSES_SQL = f"""
WITH pts AS (SELECT business_id, p.lat AS lat, p.lon AS lon FROM (
               SELECT business_id, min({{'lat': latitude, 'lon': longitude}}) AS p FROM business
               WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1)),
d AS (SELECT a.business_id, b.business_id AS neighbor_id,
             2 * {EARTH_RADIUS_KM} * asin(least(1.0, sqrt(
                 pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))))
             AS distance_km
      FROM pts a JOIN pts b ON a.business_id <> b.business_id),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, neighbor_id) AS rank FROM d)
SELECT business_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance_km FROM r WHERE rank <= 5
"""
